"""Tests for secret spans against a Python regex reference, and incremental scans with the ledger.

All credentials in this file are fake test data.
"""

from __future__ import annotations

import hashlib
import random
import re
from dataclasses import replace

import pytest
from pyspark.sql.functions import spark_partition_id

from salesloom.llm import queries
from salesloom.llm.secret_rules import BASE_RULES, DEFAULT_RULES
from salesloom.llm.secret_scan import BlobLedger, redact_secrets, scan_secrets
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    assert_colliding_columns_preserved,
    make_df,
    edge_case_documents,
    with_colliding_columns,
)
from tests.support import collect_tuples

FILE_VERSION_SCHEMA = "path string, revision long, text string"
HEX = "0123456789abcdef"
FRAGMENTS = [
    "token",
    "API_KEY",
    "Secret",
    "passwd",
    "=",
    ": ",
    '"',
    "'",
    " ",
    "\n",
    "😀",
    "é",
    "AKIA",
    "x",
    "EXAMPLE1234567",
    HEX,
    "fed",
    "ghp_" + "x" * 36,
    "xoxb-" + "1" * 20,
    "db://user:made-up@host",
    "eyJmade-up-1.eyJmade-up-2.made-up-signature",
    "-----BEGIN TEST PRIVATE KEY-----\nAAAA\n-----END TEST PRIVATE KEY-----",
]


def reference_secret_scan(text: str | None, rules=DEFAULT_RULES) -> list[tuple]:
    findings = [
        (rule.kind, *match.span())
        for rule in rules
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    ]
    return sorted(findings, key=lambda secret: secret[1])


@pytest.fixture
def ledger(spark, tmp_path) -> BlobLedger:
    return BlobLedger(spark, str(tmp_path / "ledger"))


def test_spans_match_python_reference_for_every_row(spark, ledger, either_size):
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=25)) for _ in range(300)]
    texts += [texts[0]] * 150 + [f"{HEX} é " * 30_000]
    input_rows = [
        *edge_case_documents(),
        *((n, text, "a") for n, text in enumerate(texts)),
    ]
    scanned_df = scan_secrets(
        with_colliding_columns(
            make_df(spark, input_rows, DOCUMENT_SCHEMA), "Secrets", "blob_id"
        ),
        ledger,
    )
    actual = scanned_df.collect()
    expected = sorted(
        repr((doc_id, reference_secret_scan(text))) for doc_id, text, _ in input_rows
    )
    assert (
        sorted(repr((row.doc_id, list(map(tuple, row.secrets)))) for row in actual)
        == expected
    )
    assert {s.kind for row in actual for s in row.secrets} == {
        rule.kind for rule in DEFAULT_RULES
    }
    assert_colliding_columns_preserved(actual)


def test_match_below_min_length_still_consumes_input(spark, ledger):
    versions = [
        ("a", 1, "token=secret: long-enough-value"),
        ("b", 1, f"😀 Token = '{HEX}'"),
    ]
    assert collect_tuples(
        scan_secrets(make_df(spark, versions, FILE_VERSION_SCHEMA), ledger),
        "path",
        "secrets",
    ) == [
        ("a", []),
        ("b", [("assign", 2, 27), ("hex", 11, 27)]),
    ]


def test_scans_only_new_blob_rule_pairs(spark, ledger):
    def scan_and_count_pairs(history: list[tuple], rules) -> int:
        scanned_df = scan_secrets(
            make_df(spark, history, FILE_VERSION_SCHEMA), ledger, rules
        )
        expected = [
            (path, revision, reference_secret_scan(text, rules))
            for path, revision, text in history
        ]
        assert collect_tuples(scanned_df, "path", "revision", "secrets") == sorted(
            expected
        )
        return ledger.entries().selectExpr("sum(size(rule_versions))").first()[0]

    history = [
        ("app.cfg", 1, f"token={HEX}"),
        ("app.cfg", 2, "gone"),
        ("copy", 1, f"token={HEX}"),
    ]
    assert (
        scan_and_count_pairs(history, BASE_RULES)
        == scan_and_count_pairs(history, BASE_RULES)
        == 2 * 3
    )
    history += [("app.cfg", 3, f"token={HEX}"), ("new", 1, "cafe" * 3)]
    assert scan_and_count_pairs(history, BASE_RULES) == 3 * 3
    updated_rules = (*BASE_RULES[:2], replace(BASE_RULES[2], pattern="[a-f]{6,}"))
    assert (
        scan_and_count_pairs(history, updated_rules)
        == scan_and_count_pairs(history, BASE_RULES)
        == 3 * 3 + 3
    )


def test_redaction_merges_adjacent_and_overlapping_spans(spark, ledger, either_size):
    cases = {
        None: None,
        "nothing here": "nothing here",
        HEX: "[REDACTED]",
        f"\ufeff😀 token={HEX}x{HEX}, é {HEX}AKIA{'X' * 14}!": (
            "\ufeff😀 [REDACTED], é [REDACTED]!"
        ),
        f"{HEX} é " * 30_000: "[REDACTED] é " * 30_000,
    }
    redacted_df = redact_secrets(
        with_colliding_columns(make_df(spark, zip(cases), "text string"), "secrets"),
        ledger,
    )
    assert dict(redacted_df.select("text", "clean_text").collect()) == cases


def test_large_scale_redaction_reshuffles_only_rows_with_findings(
    spark, ledger, as_if_large
):
    text_expr = f"id || IF(id % 10 = 0, ' {HEX}', '') AS text"
    versions_df = spark.range(5000, numPartitions=1).selectExpr("id", text_expr)
    rows = (
        redact_secrets(versions_df, ledger)
        .withColumn("task", spark_partition_id())
        .collect()
    )
    expected = [(n, f"{n} [REDACTED]" if n % 10 == 0 else str(n)) for n in range(5000)]
    assert sorted((row.id, row.clean_text) for row in rows) == expected
    assert len({row.task for row in rows if row.id % 10}) == 1


def test_empty_input_returns_no_findings(spark, ledger):
    assert scan_secrets(make_df(spark, [], FILE_VERSION_SCHEMA), ledger).count() == 0


def test_corpus_findings_match_python_reference(spark, medium_tables):
    def format_spans(secrets: list[tuple]) -> str:
        return ",".join(f"{kind}:{start}:{end}" for kind, start, end in secrets)

    def summarize_findings(text: str) -> tuple:
        base_findings = reference_secret_scan(text, BASE_RULES)
        counts = [
            sum(secret[0] == rule.kind for secret in base_findings)
            for rule in BASE_RULES
        ]
        return (
            *counts,
            hashlib.sha256(format_spans(base_findings).encode()).hexdigest(),
            format_spans(reference_secret_scan(text)),
        )

    documents_df = queries.read_corpus_table(spark, medium_tables, "documents")
    expected = [
        (doc_id, *summarize_findings(text))
        for doc_id, text in collect_tuples(documents_df, "doc_id", "text")
    ]
    assert collect_tuples(queries.secret_findings(spark, medium_tables)) == expected
