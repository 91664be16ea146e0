"""Tests for text statistics and per-host boilerplate line removal. All texts are synthetic."""

from __future__ import annotations

import hashlib
import random
import re
import time
from collections import Counter, defaultdict

from pyspark.sql.functions import size, split

from salesloom.llm import queries, statements
from salesloom.llm.quality import QualityRules, evaluate_quality
from salesloom.llm.text_statistics import STATISTICS
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    assert_colliding_columns_preserved,
    duckdb_from_tables,
    make_df,
    edge_case_documents,
    get_query_plan,
    prose,
    with_colliding_columns,
    split_words,
)
from tests.support import assert_same_rows, collect_records, sql_rows, collect_tuples


def collect_verdicts(spark, rows: list[tuple], **thresholds) -> dict:
    documents_df = with_colliding_columns(
        make_df(spark, rows, DOCUMENT_SCHEMA), "removed"
    )
    verdicts_df = evaluate_quality(documents_df, "source", QualityRules(**thresholds))
    return {row.doc_id: row for row in verdicts_df.collect()}


def compute_text_stats(text: str) -> tuple:
    words = split_words(text)
    lines = list(filter(split_words, text.split("\n")))
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def reference_quality_rows(rows: list[tuple]) -> Counter:
    """Return a multiset of the input rows extended with the columns that ``evaluate_quality`` adds."""

    def get_line_key(host: str | None, line: str) -> tuple:
        return host, re.sub("[0-9]", "0", " ".join(split_words(line)).lower())

    def is_depleted(text: str, removed_lines: list[str]) -> bool:
        n_words = len(split_words(text))
        n_removed_words = len(split_words(" ".join(removed_lines)))
        return 2 * n_removed_words > n_words or n_words - n_removed_words < 50

    def get_rank_key(text: str) -> tuple:
        return len(split_words(text)), hashlib.md5(text.encode()).digest()

    distinct_texts = {(host, text or "") for _, text, host in rows}
    texts_by_line = defaultdict(set)
    for host, text in distinct_texts:
        for line in filter(split_words, text.split("\n")):
            texts_by_line[get_line_key(host, line)].add(text)
    frequent_lines = {
        line: texts for line, texts in texts_by_line.items() if len(texts) > 5
    }
    depleted_texts = {
        (host, text)
        for host, text in distinct_texts
        if is_depleted(
            text,
            [
                line
                for line in text.split("\n")
                if get_line_key(host, line) in frequent_lines
            ],
        )
    }
    canonical_text_by_line = {
        line: (
            max(texts, key=get_rank_key)
            if all((line[0], t) in depleted_texts for t in texts)
            else None
        )
        for line, texts in frequent_lines.items()
    }
    results = Counter()
    for doc_id, raw_text, host in rows:
        text, retained_lines, removed_lines = raw_text or "", [], []
        for line in text.split("\n"):
            (
                retained_lines
                if canonical_text_by_line.get(get_line_key(host, line), text) == text
                else removed_lines
            ).append(line)
        stats = compute_text_stats(text)
        base_failed = stats[0] < 50 or 2 * stats[-1] > stats[0]
        is_kept, n_removed_words = not base_failed and not is_depleted(
            text, removed_lines
        ), len(split_words(" ".join(removed_lines)))
        clean_text = raw_text and "\n".join(retained_lines)
        results[
            (
                doc_id,
                raw_text,
                host,
                *stats,
                base_failed,
                len(removed_lines),
                n_removed_words,
                is_kept,
                clean_text,
            )
        ] += 1
    return results


def test_statistics_match_hand_computed_values(spark):
    texts = ["a b c d\n\n \na b c\n \na b c\n<é😀> #", "x x x x", "ab c d a bc d", None]
    rows = collect_verdicts(spark, [(n, text, "") for n, text in enumerate(texts)])
    assert [tuple(rows[n][name] for name in STATISTICS) for n in range(4)] == [
        (12, 15, 3, 1, 9),
        (4, 4, 0, 0, 4),
        (6, 8, 0, 0, 0),
        (0, 0, 0, 0, 0),
    ]
    assert (rows[3].base_failed, rows[3].kept, rows[3].clean_text) == (
        True,
        False,
        None,
    )


def test_removes_line_only_from_hosts_where_it_is_frequent(spark):
    footers = ["Page 1 of 9", "PAGE 2 OF 9 ", "page\t3  of 7\r", "Page 4 of 9"]
    shop_docs = [
        (n, f"{prose(n, 60)}\n\n{footers[n % 4]}\nend{'x' * n}", None) for n in range(6)
    ]
    blog_docs = [(n, prose(n, 60) + "\nPage 1 of 9" * 2, "blog") for n in range(10, 15)]
    rows = collect_verdicts(spark, shop_docs + blog_docs)
    for n, _, _ in shop_docs:
        assert rows[n].clean_text == f"{prose(n, 60)}\n\nend{'x' * n}"
        assert (rows[n].kept, rows[n].n_removed_lines, rows[n].n_removed_words) == (
            True,
            1,
            4,
        )
    assert all(rows[n].kept and rows[n].clean_text == text for n, text, _ in blog_docs)


def test_rejects_mostly_boilerplate_documents_but_keeps_exact_duplicates(spark):
    menu = prose(99, 60)
    pages = [(n, f"{menu}\n{prose(n, 57 + n)}", "a") for n in range(6)]
    duplicates = [(n, prose(7, 60), "a") for n in range(10, 40)]
    rows = collect_verdicts(spark, pages + duplicates)
    assert [n for n, row in sorted(rows.items()) if not row.kept] == [0, 1, 2]
    assert not any(row.base_failed for row in rows.values())


def test_removes_shared_line_on_host_with_many_unrelated_documents(spark):
    menu = prose(99, 60)
    pages = [(n, f"{menu}\n{prose(n, 57 + n)}", "a") for n in range(6)]
    unrelated_docs = [(n, prose(n, 60), "a") for n in range(100, 3100)]
    rows = collect_verdicts(spark, pages + unrelated_docs)
    assert [n for n, row in sorted(rows.items()) if not row.kept] == [0, 1, 2]
    assert all(rows[n].clean_text == prose(n, 57 + n) for n in range(6))


def test_keeps_one_near_duplicate_per_group_with_only_boilerplate_removed(spark):
    def make_near_duplicate(seed: int, n: int) -> str:
        lines = [prose(seed + i, 20) for i in range(8)]
        lines[n % 8] += f" {prose(n, 2)}"
        return "\n".join(lines)

    groups = {1000: range(8), 2000: range(100, 400)}
    bodies = {
        n: make_near_duplicate(seed, n)
        for seed, doc_ids in groups.items()
        for n in doc_ids
    }
    bodies[500] = prose(500, 60)
    rows = collect_verdicts(
        spark, [(n, f"{body}\nFollow us", "a") for n, body in bodies.items()]
    )
    for doc_ids in groups.values():
        (canonical_id,) = (n for n in doc_ids if rows[n].kept)
        assert rows[canonical_id].clean_text == bodies[canonical_id]


def test_rejects_documents_too_short_after_line_removal(spark):
    rows = collect_verdicts(
        spark, [(n, f"{prose(n, 47 + n)}\nFollow us now", "a") for n in range(6)]
    )
    assert [n for n, row in sorted(rows.items()) if not row.kept] == [0, 1, 2]
    assert not any(row.base_failed for row in rows.values())


def test_fully_evaluates_million_line_document_within_time_limit(spark):
    line_expr = "translate(string(n), '0123456789', 'abcdefghij')"
    text_expr = f"array_join(transform(sequence(id, IF(id = 0, 999999, 9)), n -> {line_expr}), '\\n')"
    documents_df = spark.range(6).selectExpr(
        "id", f"{text_expr} AS text", "'logs' AS host"
    )
    start_time = time.perf_counter()
    verdicts_df = evaluate_quality(documents_df).filter("id = 0")
    n_remaining_lines = size(split("clean_text", "\n"))
    assert verdicts_df.select(
        "n_words", "n_removed_lines", n_remaining_lines
    ).collect() == [(10**6, 5, 10**6 - 5)]
    assert time.perf_counter() - start_time < 120


def test_corpus_with_edge_cases_matches_brute_force_reference(spark, medium_tables):
    documents_df = queries.read_corpus_table(spark, medium_tables, "documents")
    rows = [
        (n, text, "ab"[n % 2])
        for n, text in collect_tuples(documents_df, "doc_id", "text")
    ]
    rows += edge_case_documents() + [
        (n, f"{prose(9, 70)}\n{prose(n, 3)}", None) for n in range(9)
    ]
    verdicts_df = evaluate_quality(make_df(spark, rows, DOCUMENT_SCHEMA), "source")
    assert Counter(map(tuple, verdicts_df.collect())) == reference_quality_rows(rows)


def test_edge_case_documents_match_reference_sql(spark, either_size):
    rng = random.Random(1)
    fragments = [
        "a",
        "b",
        "A 1",
        "a 2",
        "#",
        "é",
        " ",
        "\n",
        "\n",
        "\r",
        "\t",
        prose(5, 30),
    ]
    random_docs = [
        (n, "".join(rng.choices(fragments, k=40)), rng.choice("aab"))
        for n in range(20, 200)
    ]
    documents_df = make_df(spark, edge_case_documents() + random_docs, DOCUMENT_SCHEMA)
    expected = sql_rows(
        duckdb_from_tables(documents=documents_df), statements.QUALITY_VERDICTS
    )
    rows = collect_records(
        evaluate_quality(
            with_colliding_columns(documents_df, "KEPT", "host", "stats"), "source"
        )
    )
    assert_same_rows(
        ({name: row[name] for name in expected[0]} for row in rows), expected
    )
    assert_colliding_columns_preserved(rows)


def test_empty_input_returns_no_verdicts(spark):
    assert collect_verdicts(spark, []) == {}


def test_corpus_matches_reference_sql_without_shuffling_text(
    spark, medium_tables, as_if_large, capsys
):
    documents_df = queries.read_corpus_table(spark, medium_tables, "documents")
    verdicts_df = queries.quality_verdicts(spark, medium_tables)
    exchanges = re.findall(r"\) Exchange\nInput.*", get_query_plan(verdicts_df, capsys))
    assert exchanges and not any(
        re.search(r"\b(text|row)#", exchange) for exchange in exchanges
    )
    expected = sql_rows(
        duckdb_from_tables(documents=documents_df), statements.QUALITY_VERDICTS
    )
    assert_same_rows(collect_records(verdicts_df), expected)
    assert collect_tuples(verdicts_df.filter("n_removed_lines > 0 AND kept"))
