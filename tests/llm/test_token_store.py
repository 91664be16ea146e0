"""Round-trip tests for the rANS codec and the token store built on it."""

from __future__ import annotations

import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr

from salesloom.llm import queries, rans
from salesloom.llm.token_store import read_token_store, write_token_store
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    make_df,
    unpack_token_ids,
    edge_case_documents,
    with_colliding_columns,
)
from tests.support import LARGE_DATA_CONF, override_spark_conf, collect_tuples


def make_coder(ids: np.ndarray) -> rans.RansCodec:
    unique_ids, counts = np.unique(ids, return_counts=True)
    return rans.RansCodec(unique_ids, rans.scale_counts(counts))


@pytest.fixture(scope="module")
def odd_store(spark, vocabulary, tmp_path_factory) -> str:
    store_dir = str(tmp_path_factory.mktemp("tokens"))
    documents_df = with_colliding_columns(
        make_df(spark, edge_case_documents(), DOCUMENT_SCHEMA), "ids", "digest", "shard"
    )
    with override_spark_conf(spark, LARGE_DATA_CONF):
        write_token_store(documents_df, vocabulary, store_dir, block_ids=200)
    return store_dir


@settings(deadline=None, database=None, max_examples=50)
@given(st.lists(st.integers(0, 200_000), min_size=1, max_size=30), st.integers(1, 90))
def test_codec_round_trips_arbitrary_ids(values, repeats):
    ids = np.repeat(values, repeats)
    stream, checkpoints = make_coder(ids).encode(ids)
    assert [
        i
        for checkpoint in checkpoints
        for i in make_coder(ids).decode(stream, checkpoint)
    ] == list(ids)


def test_checkpoints_decode_independently_and_size_is_near_entropy():
    ids = np.random.default_rng(1).zipf(1.3, 1_200_001) % 50_000
    coder = make_coder(ids)
    stream, checkpoints = coder.encode(ids)
    assert len(checkpoints) == 3
    reversed_chunks = [
        coder.decode(stream, checkpoint) for checkpoint in reversed(checkpoints)
    ]
    assert np.array_equal(np.concatenate(reversed_chunks[::-1]), ids)
    entropy = -np.log2(np.bincount(ids)[ids] / len(ids)).sum() / 8
    assert len(stream) < 1.01 * entropy


def test_codec_rejects_corrupt_stream_and_unknown_id():
    ids = np.arange(5000) % 70 * 2
    stream, (checkpoint,) = make_coder(ids).encode(ids)
    with pytest.raises(rans.CorruptBlockError):
        make_coder(ids).decode(bytes([stream[0] ^ 1]) + stream[1:], checkpoint)
    with pytest.raises(ValueError, match="missing"):
        make_coder(ids).encode(np.array([1]))


def test_edge_case_documents_round_trip_in_order(spark, odd_store, ids_of):
    rows = read_token_store(spark, odd_store).orderBy("start").collect()
    assert [row.doc_id for row in rows] == [-9, 1, 2, 3, 4, 5, 6, 7, 8, 8, 8, None]
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows[:-1]),
    ]
    expected = Counter(
        (doc_id, *ids_of(text)) for doc_id, text, _ in edge_case_documents()
    )
    assert Counter((row.doc_id, *unpack_token_ids(row.ids)) for row in rows) == expected


def test_block_files_are_sorted_by_doc_id(odd_store):
    files = sorted(Path(odd_store, "blocks").glob("*.parquet"))
    blocks = [
        block for file in files for block in pq.read_table(file)["doc_ids"].to_pylist()
    ]
    assert len(blocks) > len(files) > 1
    assert sum(blocks, []) == [-9, 1, 2, 3, 4, 5, 6, 7, 8, 8, 8, None]


@pytest.mark.parametrize(
    "damage", ["concat(X'00000000', stream)", "reverse(doc_lengths)"]
)
def test_reading_corrupt_store_raises_checksum_error(
    spark, odd_store, tmp_path, damage
):
    for table in ("frequencies", "shards", "blocks"):
        df = spark.read.parquet(f"{odd_store}/{table}")
        corrupt_cols = {
            name: expr(damage) for name in ("stream", "doc_lengths") if name in damage
        }
        (df.withColumns(corrupt_cols) if table == "blocks" else df).write.parquet(
            f"{tmp_path}/{table}"
        )
    with pytest.raises(PySparkException, match="checksum"):
        read_token_store(spark, str(tmp_path)).collect()


def test_range_read_can_start_mid_block(spark, vocabulary, tmp_path):
    documents_df = spark.range(12).selectExpr(
        "id AS doc_id", "repeat(id || ' a b ', 40000) AS text"
    )
    with override_spark_conf(spark, {"spark.sql.shuffle.partitions": "1"}):
        write_token_store(documents_df, vocabulary, str(tmp_path))
    all_rows = collect_tuples(read_token_store(spark, str(tmp_path)))
    assert (
        collect_tuples(read_token_store(spark, str(tmp_path), (5, 9))) == all_rows[5:10]
    )
    assert collect_tuples(read_token_store(spark, str(tmp_path), (20, 30))) == []


def test_empty_input_writes_empty_store(spark, vocabulary, tmp_path):
    write_token_store(make_df(spark, [], DOCUMENT_SCHEMA), vocabulary, str(tmp_path))
    assert read_token_store(spark, str(tmp_path)).count() == 0


def test_full_corpus_round_trips(spark, small_tables, ids_of):
    documents_df = queries.read_corpus_table(spark, small_tables, "documents")
    expected, offset = [], 0
    for doc_id, text in collect_tuples(documents_df, "doc_id", "text"):
        ids = np.array(ids_of(text), "<u4")
        expected.append((doc_id, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert collect_tuples(queries.stored_token_ids(spark, small_tables)) == expected
