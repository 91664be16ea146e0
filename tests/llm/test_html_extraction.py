"""Tests for main-text extraction from HTML, with and without semantic markup. All pages are synthetic."""

from __future__ import annotations

import html
import math
import random
import re
import time

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from salesloom.llm import queries
from salesloom.llm.html_extraction import (
    cluster_threshold,
    extract_main_text,
    main_text,
    gaussian_smooth,
)
from tests.llm.support import (
    assert_colliding_columns_preserved,
    make_df,
    get_query_plan,
    prose,
    with_colliding_columns,
)

ONE = prose(1, 60)
TWO = prose(2, 45)
OTHER = prose(3, 200)
BODY = f"<p>{ONE}</p><p>{TWO}</p>"


def make_link_list(count: int) -> str:
    items = (f'<li><a href="/{n}">{prose(n, 3)}</a></li>' for n in range(count))
    return f"<ul>{''.join(items)}</ul>"


def make_unlabelled_page(seed: int) -> tuple[str, str]:
    """Return a page built from divs with non-semantic class names, and its expected article text."""
    rng = random.Random(seed)

    def random_text(min_words: int, max_words: int) -> str:
        return prose(rng.randrange(10**9), rng.randint(min_words, max_words))

    def make_div(*children: str) -> str:
        return f'<div class="c{rng.randrange(10**6)}">{"".join(children)}</div>'

    blocks = [("h1", random_text(3, 8)), ("p", random_text(30, 90))]
    for _ in range(rng.randint(1, 10)):
        blocks.append(
            rng.choice(
                [
                    ("p", random_text(20, 120)),
                    ("p", random_text(1, 6)),
                    ("h2", random_text(2, 5)),
                ]
            )
        )
    article = make_div(*(f"<{tag}>{text}</{tag}>" for tag, text in blocks))
    comments = (
        f'<div class="r"><div><a href="/u">{random_text(1, 2)}</a></div><p>{random_text(5, 50)}</p></div>'
        for _ in range(rng.randint(0, 6))
    )
    columns = [
        make_div(article, make_div(*comments)),
        make_div(
            f"<h3>{random_text(1, 2)}</h3>{make_link_list(5)}<p>{random_text(5, 30)}"
        ),
    ]
    rng.shuffle(columns)
    header = make_div(make_link_list(7)) + make_div(f"<p>{random_text(15, 35)}</p>")
    footer = make_div(make_link_list(3), random_text(5, 20))
    return f"<body>{header}{make_div(*columns)}{footer}", "\n".join(
        text for _, text in blocks
    )


def extract_article_with_regex(source: str) -> str:
    inner_html = re.search("<article>(.*)</article>", source, re.DOTALL)[1]
    blocks = (
        " ".join(html.unescape(part).split())
        for part in re.split("<[^>]*>", inner_html)
    )
    return "\n".join(filter(None, blocks))


@given(
    st.lists(st.floats(0, 1000), min_size=1, max_size=12),
    st.sampled_from([0.5, 1.0, 2.0]),
)
def test_smoothing_matches_gaussian_weighted_mean(ratios, sigma):
    for i, actual in enumerate(gaussian_smooth(np.array(ratios), sigma)):
        window = [n for n in range(len(ratios)) if abs(n - i) <= math.ceil(3 * sigma)]
        weights = {n: math.exp(-((n - i) ** 2) / (2 * sigma**2)) for n in window}
        expected = sum(ratios[n] * weight for n, weight in weights.items()) / sum(
            weights.values()
        )
        assert actual == pytest.approx(expected)


@given(st.lists(st.integers(0, 50), min_size=2, max_size=12, unique=True))
def test_threshold_minimizes_within_cluster_variance(numbers):
    values = np.array(numbers, float)

    def sum_squared_errors(threshold: float) -> float:
        clusters = values[values < threshold], values[values >= threshold]
        return sum(len(cluster) * cluster.var() for cluster in clusters)

    assert sum_squared_errors(cluster_threshold(values)) == pytest.approx(
        min(map(sum_squared_errors, sorted(values)[1:]))
    )


@pytest.mark.parametrize(
    "noise",
    [
        f"<nav>{make_link_list(4)}</nav>",
        f"<aside><p>{OTHER}</p></aside>",
        f'<div class="cookieNotice"><p>{OTHER}</p><button>OK</button></div>',
        f'<section id="comments"><article><p>{OTHER}</p></article></section>',
        f'<form><label>{OTHER}</label><input name="q"></form>',
        f'<span class="ad">{OTHER}</span>',
        f'<div role="complementary">{OTHER}</div><footer>{OTHER}</footer>',
        f'<p hidden>{OTHER}</p><p style="display: none">{OTHER}</p><!-- <p>{OTHER}</p> -->',
        f'<script>write("<p>{OTHER}</p>")</script><style>p {{}}</style><svg><text>x</text></svg>',
        f'<div class="cookiebanner">{OTHER}</div><div id="commentbox"><p>{OTHER}</div>',
        f"<font><aside>Buy</font><p>{OTHER}</p></aside>",
        f"<form><table><tr><td>{OTHER}</form></table>",
        make_link_list(8),
    ],
)
def test_removes_boilerplate_in_any_position(noise):
    for tag in ("article", "div"):
        page = f"{noise}<{tag}><h1>Title</h1><p>{ONE}</p>{noise}<p>{TWO}</p>End.</{tag}>{noise}"
        assert main_text(page) == f"Title\n{ONE}\n{TWO}\nEnd."


@pytest.mark.parametrize(
    "page",
    [
        f'<body class="sidebar"><div class="has-sidebar tag-cookies"><h1>Title</h1>{BODY}',
        f"<form><nav>{make_link_list(3)}</nav><div><h1>Title</h1>{BODY}</div></form>",
        f"<nav>{make_link_list(3)}<article><h1>Title</h1>{BODY}</article>",
        f'<header><h1>Site</h1></header><article><header><h1><a href="/">Title</a></header>{BODY}',
        f'<h1>Title</h1><div class="share">Share</div><div>{BODY}</div><div>Imprint</div>',
        f"<div><h1>Title</h1><section><p>{ONE}</section><section><p>{TWO}</section></div>Imprint",
        f'<h1>Title</h1><div class="t"><p>{ONE}</div><div>Buy</div><div class="t"><p>{TWO}</div>',
        f"<table><tr><td>{make_link_list(6)}Welcome<td><h1>Title</h1>{ONE}<br>{TWO}<tr><td>Imprint</table>",
        f"<article><p>{prose(4, 12)}</p></article><div><h1>Title</h1>{BODY}</div>",
    ],
)
def test_extracts_full_article_from_unusual_layouts(page):
    assert main_text(page) == f"Title\n{ONE}\n{TWO}"


@pytest.mark.parametrize(
    "page",
    [
        f"<span><article><h1>Title</h1><p>{ONE}</span></p><p>{TWO}</p></article>",
        f"<article><h1>Title</h1><b><p>{ONE[:40]}</b>{ONE[40:]}</p><p>{TWO}</p></article>",
        f"<article><h1>Title</h1>{ONE}</br>{TWO}</article>",
        f"<article><h1>Title</h1>{ONE}</p>{TWO}</article>",
        f"<body><article><h1>Title</h1><p>{ONE}</p></body><p>{TWO}</p></article>",
        f"<div><article><h1>Title</h1><p>{ONE}<table><tr><td></div></table><p>{TWO}</article>",
    ],
)
def test_misplaced_end_tag_does_not_split_or_merge_text(page):
    assert main_text(page) == f"Title\n{ONE}\n{TWO}"


@pytest.mark.parametrize(
    "page",
    [
        f"<header>Site</header><main><header><h1>Title</h1></header>{BODY}</main>",
        f"<main><header>{prose(4, 20)}</header><h1>Title</h1>{BODY}</main>",
        f'<header>Site</header><div role="article"><header><h2>Title</h2></header>{BODY}</div>',
        f'<div><div class="entry-header"><h1>Title</h1></div><div>{BODY}</div></div>',
        f'<div><h1><a href="/">Site</a></h1></div><article><h2>Title</h2>{BODY}</article>',
        f'<article class="post comments-open"><h1>Title</h1>{BODY}</article>',
        f'<div class="sidebar-right"><article><h1>Title</h1>{BODY}</article></div>',
        f"<form><nav>{make_link_list(3)}</nav><article><h2>Title</h2>{BODY}</article></form>",
        f'<article><h1>Title</h1><p class="commentary">{ONE}<p class="subheader">{TWO}</article>',
    ],
)
def test_keeps_headline_and_body_despite_misleading_markup_and_long_comments(page):
    for suffix in ("", f'<div id="comments"><p>{OTHER}</div><footer>{OTHER}</footer>'):
        assert main_text(page + suffix) == f"Title\n{ONE}\n{TWO}"


def test_only_decodes_entities_and_normalizes_whitespace():
    page = """<article><h1> A &amp;amp;\n B </h1><p>in<b>line</b> &lt;p&gt;&nbsp;&#x1F600; &eacute;
        <a href="/">link</a>.<p>Twice.<p>Twice.<ul><li>one<li>two</ul>
        <pre>x  <span class="comment"># why</span></pre><table><tr><td>1<td>2</table>"""
    assert main_text(page).split("\n") == [
        "A &amp; B",
        "inline <p> 😀 é link.",
        "Twice.",
        "Twice.",
        "one",
        "two",
        "x # why",
        "1",
        "2",
    ]


def test_extracts_unlabelled_pages_using_ratios_alone():
    pages = map(make_unlabelled_page, range(1000, 1500))
    assert np.mean([main_text(page) == article for page, article in pages]) >= 0.95


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            re.findall(
                r"<[^<>]*>|\S+| ",
                """<p> </p> <div> </div> <li> <td>
    <a href> </a> <h1> <nav> <main> <p role=main> <section> <br/> <b hidden> <![ <!-- <? &# < > "
    <script> word é <table> </table> </td> <span> </span> </b> </br> <form> </form> <header>
    <article> <h2> <body> </body> <li role=article> <i class=ad>""",
            )
        )
    )
)
def test_handles_arbitrary_markup(fragments):
    assert all(
        line == line.strip() for line in main_text("".join(fragments)).split("\n")
    )


def test_long_and_deeply_nested_pages_take_linear_time():
    start_time = time.perf_counter()
    assert main_text("<div><b>" * 50_000 + "deep" + "</i>" * 50_000) == "deep"
    assert main_text("<p>line" * 100_000) == "\n".join(["line"] * 100_000)
    assert main_text(f"<p>&#{'9' * 9000}; &#{'0' * 9000}65;") == "� A"
    assert time.perf_counter() - start_time < 30


def test_preserves_edge_case_rows(spark):
    long_text = prose(5, 300_000)
    expected = {
        None: "",
        "": "",
        make_link_list(3): "",
        "😀 bare": "😀 bare",
        f"<p>{long_text}": long_text,
    }
    rows = [(page_id or None, source) for page_id, source in enumerate(expected)] * 2
    pages_df = with_colliding_columns(
        make_df(spark, rows, "page_id long, html string"), "Text", "n_chars"
    )
    actual = extract_main_text(pages_df).collect()
    assert [row[-2:] for row in actual] == [
        (text, len(text)) for text in expected.values()
    ] * 2
    assert_colliding_columns_preserved(actual)
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_extracts_corpus_articles_without_shuffle(spark, medium_tables, capsys):
    pages = queries.read_corpus_table(spark, medium_tables, "pages").collect()
    texts_df = queries.page_main_texts(spark, medium_tables)
    assert "Exchange" not in get_query_plan(texts_df, capsys)
    articles = [
        (page.page_id, page.url, extract_article_with_regex(page.html))
        for page in pages
    ]
    assert sorted(texts_df.collect()) == sorted(
        (*row, len(row[-1])) for row in articles
    )


def test_extracts_corpus_articles_without_semantic_tags(spark, medium_tables):
    pages = [
        row.html
        for row in queries.read_corpus_table(spark, medium_tables, "pages").collect()
    ]
    unlabelled_pages = [
        re.sub(r'(</?)(article|footer|nav|div class="ad")', r"\1div", page)
        for page in pages
    ]
    matches = [
        main_text(unlabelled) == extract_article_with_regex(page)
        for unlabelled, page in zip(unlabelled_pages, pages)
    ]
    assert np.mean(matches) >= 0.95
