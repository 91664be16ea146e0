"""Tests for URL rule matching, alias links and block propagation. All URLs are synthetic."""

from __future__ import annotations

import random
import re
from urllib.parse import urljoin

from pyspark.sql.functions import col

from salesloom.llm import queries, urls
from salesloom.llm.components import connected_components
from salesloom.llm.url_filter import filter_urls, extract_page_links, create_rule_table
from tests.llm.support import (
    assert_colliding_columns_preserved,
    make_df,
    groups_of,
    with_colliding_columns,
)
from tests.support import collect_tuples

LINK_SCHEMA = "url string, target string"


def reference_url_verdict(url: str | None, rules) -> tuple:
    """Return the expected host, path, rule and verdict for a URL without aliases."""
    parts = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (parts[1].encode().lower().decode(), parts[2]) if parts else ("", "")
    matching_rules = [
        (-len(domain + prefix), action, domain + prefix)
        for action, domain, prefix in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    _, verdict, rule = min(matching_rules, default=(0, "allow", None))
    return host, path, rule, verdict


def test_connected_components_match_union_find(spark, store, either_size):
    rng = random.Random(1)
    chain = [(n, n + 1) for n in range(40)]
    star = [(100, n) for n in range(101, 400)]
    random_edges = [
        (rng.randrange(500, 600), rng.randrange(500, 600)) for _ in range(50)
    ]
    edges = [
        (src, dst) for src, dst in chain + chain + star + random_edges if src != dst
    ]
    edges_df = make_df(spark, [*edges, (900, 900), (901, None)], "one long, other long")
    labels = dict(connected_components(edges_df, store).collect())
    expected = groups_of({node for edge in edges for node in edge}, edges)
    assert {
        n: {m for m in labels if labels[m] == label} for n, label in labels.items()
    } == expected


def test_longest_matching_rule_takes_precedence(spark, either_size):
    rules = [*queries.URL_RULES, ("block", "a.org", "/xy"), ("allow", "b.a.org", "/")]
    rules += [("block", "whole.org", "")]
    hosts = [
        "www.example.com",
        "A.WWW.Example.COM",
        "xexample.com",
        "example.com",
        "net",
        ".net",
    ]
    hosts += [
        "x.net:80",
        "É.net",
        "b.a.org",
        "a.org",
        "whole.org",
        "",
        "a." * 20_000 + "net",
    ]
    paths = [
        "",
        "/",
        "/en",
        "/en/",
        "/EN/",
        "/es/x?y#z",
        "?/fr/",
        "#/fr/",
        "/xyz",
        "/fr/\n://q",
    ]
    input_urls = [f"http://{host}{path}" for host in hosts for path in paths]
    input_urls += [None, "", "example.com/en/", "http://x.net/es/", "http://x.net/es/"]
    pages_df = with_colliding_columns(
        make_df(spark, enumerate(input_urls), "page_id long, url string"),
        "HOST",
        "rule",
    )
    invalid_rules = [
        ("block", None, "/"),
        ("block", "", ""),
        (None, "org", "/"),
        ("maybe", "org", "/"),
    ]
    rows = filter_urls(
        pages_df,
        create_rule_table(spark, rules + invalid_rules),
        make_df(spark, [], LINK_SCHEMA),
    ).collect()
    assert sorted(row.page_id for row in rows) == list(range(len(input_urls)))
    for row in rows:
        assert (row.host, row.path, row.rule, row.verdict) == reference_url_verdict(
            row.url, rules
        )
    assert_colliding_columns_preserved(rows)


def test_block_propagates_to_aliases_unless_explicitly_allowed(spark):
    pages = [
        ("http://a.org/1", '<meta http-equiv="Refresh" content="0; URL=//b.org/2">'),
        ("https://b.org/2#top", "<LINK href='http://ok.com/3' rel=canonical>"),
        ("http://ok.com/3", '<link rel="canonical" href="http://uncrawled.net/es/4">'),
        ("http://www.a.org/1/?utm_source=feed", None),
        ("http://c.org/5", '<!-- <link rel="canonical" href="//a.org/1"> -->'),
        ("http://d.org/6", '<link rel="stylesheet" href="//a.org/1">'),
        ("http://e.org/7", ""),
        (None, '<link rel="canonical" href="//a.org/1">'),
    ]
    pages_df = make_df(spark, pages, "url string, html string")
    known_links_df = make_df(
        spark,
        [("ftp://B.org/2", "http://e.org/7"), (None, "http://c.org/5")],
        LINK_SCHEMA,
    )
    rules = create_rule_table(spark, queries.URL_RULES)
    verdicts_df = filter_urls(
        pages_df, rules, extract_page_links(pages_df).union(known_links_df)
    )
    verdicts = {
        row.url: (row.rule, row.verdict, row.alias_rule)
        for row in verdicts_df.collect()
    }
    alias_block = (None, "block", "net/es/")
    default_allow = (None, "allow", None)
    assert [verdicts[url] for url, _ in pages] == [
        alias_block,
        alias_block,
        ("com/", "allow", None),
        alias_block,
        default_allow,
        default_allow,
        alias_block,
        default_allow,
    ]


def test_url_resolution_matches_urljoin(spark):
    references = [
        "x",
        "./x/",
        "../x?q=/../1",
        "../../../x",
        "..",
        ".",
        "/a/./b/../c",
        "?n=2",
        "#f",
    ]
    references += ["//other.org/p", "https://other.org/?a", "x?to=http://y"]
    pairs = [
        (base, ref)
        for base in ("http://h.org/a/b/c", "http://h.org")
        for ref in references
    ]
    resolved = urls.resolve(urls.normalize_url(col("url")), col("target"))
    df = make_df(
        spark, [*pairs, ("http://h.org/", "mailto:a@h.org")], LINK_SCHEMA
    ).select(resolved)
    expected = [
        "://" + urljoin(*pair).split("://", 1)[1].split("#")[0] for pair in pairs
    ]
    assert [url for (url,) in df.collect()] == [*expected, None]


def test_filter_handles_empty_pages_and_rules(spark):
    pages_df = make_df(spark, [], "url string, html string")
    assert (
        filter_urls(
            pages_df, create_rule_table(spark, []), extract_page_links(pages_df)
        ).count()
        == 0
    )


def test_crawl_verdicts_match_reference(spark, medium_tables):
    pages = collect_tuples(
        queries.read_corpus_table(spark, medium_tables, "pages"), "page_id", "url"
    )
    expected = [
        (page_id, *reference_url_verdict(url, queries.URL_RULES), None)
        for page_id, url in pages
    ]
    assert collect_tuples(queries.url_verdicts(spark, medium_tables)) == expected
