"""Test that each stage's output propagates downstream. The documents and credential are synthetic."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import DataFrame

import corpus_pipeline
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    make_df,
    unpack_token_ids,
    edge_case_documents,
    prose,
    with_colliding_columns,
)

ORIGINAL_TEXT = prose(20, 3000)
INJECTED_DOCUMENTS = [
    (20, ORIGINAL_TEXT, "a"),
    (21, ORIGINAL_TEXT, "b"),
    (22, f"{ORIGINAL_TEXT} more", "b"),
    (23, f"{prose(23, 60)} password = not-a-real-password end", "c"),
    (24, "again and " * 50, "c"),
    *((n, f"{prose(n, 60)}\nFollow us", "c") for n in range(30, 36)),
]


def make_corpus(spark, rows: list[tuple]) -> DataFrame:
    docs_df = make_df(spark, rows, DOCUMENT_SCHEMA).selectExpr(
        "doc_id",
        "text",
        "string(NULL) AS lang",
        "source",
        "bigint(length(text)) AS n_chars",
    )
    return with_colliding_columns(docs_df, "kept", "clean_text", "epoch", "ids")


@pytest.fixture(scope="module")
def after(spark, tmp_path_factory) -> dict[str, list]:
    """Run the stages in order and return their output rows, keyed by stage name."""
    output_dir = tmp_path_factory.mktemp("stages")
    docs_df = make_corpus(spark, edge_case_documents() + INJECTED_DOCUMENTS)
    expected_dtypes = docs_df.dtypes
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == expected_dtypes
        stage(spark, docs_df, "unused").write.parquet(f"{output_dir}/{name}")
        docs_df = spark.read.parquet(f"{output_dir}/{name}")
        stage_outputs[name] = docs_df.collect()
    return stage_outputs


def test_removes_low_quality_documents_and_boilerplate(after):
    retained_rows = after["quality_rules"]
    expected = [7, 8, 8, 8, None, -9, 20, 21, 22, 23, *range(30, 36)]
    assert Counter(row.doc_id for row in retained_rows) == Counter(expected)
    assert all(
        row.text == prose(row.doc_id, 60)
        for row in retained_rows
        if row.doc_id in range(30, 36)
    )


def test_near_dedup_keeps_one_document_per_cluster(after):
    expected = [7, 8, None, -9, 20, 23, *range(30, 36)]
    assert Counter(row.doc_id for row in after["simhash_near_dedup"]) == Counter(
        expected
    )


def test_secret_scan_redacts_only_the_secret(after):
    (redacted_row,) = set(after["secret_scan"]) - set(after["simhash_near_dedup"])
    assert redacted_row.text == f"{prose(23, 60)} [REDACTED] end"
    assert len(after["secret_scan"]) == len(after["simhash_near_dedup"])
    assert all(row.n_chars == len(row.text) for row in after["secret_scan"])


def test_small_sources_are_upsampled_and_every_copy_is_packed(after, ids_of):
    copy_counts = Counter(after["source_mixing"])
    assert (
        set(copy_counts) <= set(after["secret_scan"]) and max(copy_counts.values()) == 3
    )
    expected = Counter(
        token_id for row in after["source_mixing"] for token_id in ids_of(row.text)
    )
    assert (
        Counter(
            token_id
            for chunk in after["packing"]
            for token_id in unpack_token_ids(chunk.ids)
        )
        == expected
    )


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("simhash_near_dedup", [1, 3]),
        ("secret_scan", [1, 2, 3, 3, None]),
        ("source_mixing", [1, 2, 3, 3, None]),
        ("packing", [1, 2, 3, 3, None]),
    ],
)
def test_downstream_stages_handle_unfiltered_rows(spark, name, expected):
    texts = [(1, None), (2, ""), (3, "twice"), (3, "twice"), (None, None)]
    docs_df = make_corpus(spark, [(doc_id, text, None) for doc_id, text in texts])
    rows = dict(corpus_pipeline.STAGES)[name](spark, docs_df, "unused").collect()
    assert Counter(row.doc_id for row in rows) == Counter(expected)
    assert name == "packing" or set(rows) <= set(docs_df.collect())


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    make_corpus(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_rerun_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    started_stages = []

    def make_stage(name: str):
        def run_stage(spark, docs_df, sf_dir):
            started_stages.append(name)
            if started_stages == ["a", "b", "c"]:
                raise ConnectionError("made-up crash")
            return docs_df.selectExpr(f"text || '{name}' AS text")

        return name, run_stage

    monkeypatch.setattr(corpus_pipeline, "STAGES", list(map(make_stage, "abcd")))
    make_corpus(spark, [(1, ">", None)]).write.parquet(f"{tmp_path}/documents.parquet")
    pipeline_dirs = str(tmp_path), f"{tmp_path}/work"
    with pytest.raises(ConnectionError):
        corpus_pipeline.run(spark, *pipeline_dirs)
    for _ in range(2):
        assert corpus_pipeline.run(spark, *pipeline_dirs).collect() == [(">abcd",)]
    assert started_stages == list("abccd")
    assert {file.parent.name[0] for file in (tmp_path / "work").rglob("*.parquet")} == {
        "d"
    }
    with pytest.raises(ValueError, match="another input"):
        corpus_pipeline.run(spark, "elsewhere", pipeline_dirs[1])
