"""Tests for vector search score bounds and top-k results against brute-force scoring."""

from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from salesloom.llm import queries, statements, vector_search
from salesloom.llm.va_cells import QuantizationCells, quantize_vectors, refine_top_k
from salesloom.llm.vector_search import (
    to_fixed_point,
    search_vector_file,
    write_vector_file,
)
from tests.llm.support import duckdb_from_tables, make_df, with_colliding_columns
from tests.support import assert_same_rows, collect_records, sql_rows, collect_tuples

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def compute_bounds(
    vectors: np.ndarray, query_vectors: np.ndarray, bits: int
) -> tuple[np.ndarray, np.ndarray]:
    cells = QuantizationCells(
        np.arange(len(vectors)), vectors.shape[1], *quantize_vectors(vectors, bits)
    )
    (bounds,) = cells.bounds(np.full(len(query_vectors), -1), query_vectors)
    return bounds


def brute_force_top_k(rows: list[tuple], k: int) -> list[tuple]:
    results = []
    for query_id, query in rows:
        candidates = (row for row in rows if row[0] != query_id)
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), n) for n, vector in candidates
        )
        results += [
            (query_id, rank, n, -score) for rank, (score, n) in enumerate(scored[:k], 1)
        ]
    return sorted(results)


def run_vector_search(spark, base_dir, rows: list[tuple], k: int) -> list[tuple]:
    vectors_df = with_colliding_columns(
        make_df(spark, rows, VECTOR_SCHEMA), "row_no", "page", "block"
    )
    write_vector_file(vectors_df, f"{base_dir}/index", bits=3, page_values=100)
    return collect_tuples(
        search_vector_file(vectors_df, f"{base_dir}/index", k, wave_values=2000)
    )


@settings(deadline=None, database=None)
@given(
    st.integers(0),
    st.integers(1, 8),
    st.integers(1, 300),
    st.sampled_from([1, 200, 2**29]),
)
def test_scores_lie_within_bounds(seed, bits, count, max_abs):
    vectors = np.random.default_rng(seed).integers(-max_abs, max_abs, (count, 7))
    lower, upper = compute_bounds(vectors, vectors[:9], bits)
    scores = (vectors[:9] @ vectors.T).astype(object)
    assert (lower.astype(object) <= scores).all() and (
        scores <= upper.astype(object)
    ).all()


def test_refinement_prunes_most_candidates():
    vectors = np.random.default_rng(1).normal(0, 32, (10_001, 64)).astype(np.int64)
    query, vectors = vectors[0], vectors[1:]
    _, (upper_bounds,) = compute_bounds(vectors, query[None], 6)
    scanned, scores = refine_top_k(query, upper_bounds, -np.inf, vectors, 5)
    assert sorted(scores)[-5:] == sorted(vectors @ query)[-5:]
    assert len(scanned) < 0.02 * len(vectors)


def test_ties_duplicates_and_edge_cases_match_brute_force(spark, tmp_path, either_size):
    rng = random.Random(1)
    rows = [(n, [rng.randint(-3, 3) for _ in range(6)]) for n in range(200)]
    rows += [(n, [3, 3, 3, 0, 0, 0]) for n in range(200, 300)]
    rows += [
        rows[0],
        (1, [9] * 6),
        (300, []),
        (301, [5]),
        (302, [1] * 9),
        (303, [-(2**30)] * 3),
    ]
    invalid_rows = [(None, [9] * 6), (400, None), (401, [9, None])]
    assert run_vector_search(
        spark, tmp_path, rows + invalid_rows, 5
    ) == brute_force_top_k(rows, 5)


def test_candidates_per_round_stay_bounded_with_duplicates_across_pages(
    spark, tmp_path, monkeypatch
):
    candidate_counts = []
    original_leading = vector_search.leading

    def leading_spy(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return original_leading(candidates_df, *args)

    component_expr = "IF(id % 3 = 0, 99L, pmod(xxhash64(id, n), 199) - 99)"
    vector_expr = f"transform(sequence(1, 4), n -> {component_expr}) AS vector"
    vectors_df = spark.range(15_000).selectExpr("id AS vec_id", vector_expr)
    write_vector_file(vectors_df, f"{tmp_path}/index", page_values=120)
    monkeypatch.setattr(vector_search, "leading", leading_spy)
    result_df = search_vector_file(
        vectors_df.filter("vec_id < 30"), f"{tmp_path}/index", 3
    )
    assert collect_tuples(result_df.filter("query_id = 3"), "rank", "vec_id") == [
        (1, 0),
        (2, 6),
        (3, 9),
    ]
    assert len(candidate_counts) == 3 and max(candidate_counts) < 30 * 3 * 25


def test_large_magnitude_vectors_match_brute_force(spark, tmp_path):
    rows = [
        (1, [2**40, 1, 0, 0]),
        (2, [3, 4, 0, 0]),
        (3, [-2, 5, 0, 0]),
        (4, [0, 0, 1, 1]),
    ]
    rows += [(5, [0, 0, 2**63 - 1, 0]), (6, [0, 0, 0, -(2**63)])]
    assert run_vector_search(spark, tmp_path, rows, 5) == brute_force_top_k(rows, 5)


def test_overflow_that_cancels_or_falls_outside_top_k_does_not_raise(spark, tmp_path):
    rows = [
        (1, [2**62, 2**62, 1]),
        (2, [2**62, -(2**62), 7]),
        (3, [-9, 0, 1]),
        (4, [0, 0, 1]),
    ]
    rows += [(5, [0, 0, -1])]
    assert run_vector_search(spark, tmp_path, rows, 2) == brute_force_top_k(rows, 2)


@pytest.mark.parametrize("component", [9, -9])
def test_raises_when_top_k_score_overflows_int64(spark, tmp_path, component):
    with pytest.raises(
        Exception, match=r"query \d+ and vector \d+ does not fit 64 bits"
    ):
        run_vector_search(
            spark, tmp_path, [(1, [component] * 6), (402, [2**62] * 6)], 5
        )


def test_fixed_point_raises_on_overflow(spark):
    df = make_df(spark, [([1e30],)], "embedding array<float>")
    with pytest.raises(Exception, match="component does not fit 64 bits"):
        df.select(to_fixed_point(col("embedding"), 256)).collect()


@pytest.mark.parametrize("count", [0, 1, 3])
def test_returns_all_candidates_when_fewer_than_k(spark, tmp_path, count):
    rows = [(n, [n - 1, 1]) for n in range(count)]
    assert run_vector_search(spark, tmp_path, rows, 5) == brute_force_top_k(rows, 5)


def test_fixed_point_rounds_down_and_maps_non_finite_values_to_null(spark):
    values = [0.999, -0.001, float("nan"), float("inf"), float("-inf"), None]
    df = make_df(spark, [(values,)], "embedding array<float>")
    assert (
        df.select(to_fixed_point(col("embedding"), 256)).first()[0]
        == [255, -1] + [None] * 4
    )


def test_nearest_embeddings_match_reference_sql(spark, medium_tables):
    embeddings_df = queries.read_corpus_table(spark, medium_tables, "embeddings")
    expected = sql_rows(
        duckdb_from_tables(embeddings=embeddings_df), statements.NEAREST_EMBEDDINGS
    )
    assert_same_rows(
        collect_records(queries.nearest_embeddings(spark, medium_tables)), expected
    )
