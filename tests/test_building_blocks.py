"""Check joins, ranking, forward fill and prefix sums against brute force on small and large data."""

from __future__ import annotations

import datetime as dt
import random
import time
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, spark_partition_id

from salesloom.functions.numbers import bucket_index
from salesloom.operators import ordering
from salesloom.operators.joins import lookup_join
from salesloom.session import map_concurrently
from salesloom.sources.scratch import (
    SHUFFLE_CLEANUP_SETTING,
    materialize,
    materialize_with_stats,
    scratch_space,
)
from tests.support import override_spark_conf, collect_tuples


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_null_safe_join(spark, either_size, how):
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 7 > 0 THEN id % 50 END AS key"
    fact_df = spark.range(600, numPartitions=6).selectExpr(key_expr, "id % 5 AS copy")
    dim_df = spark.range(40).selectExpr("nullif(id % 30, 29) AS key", "id AS value")
    expected_df = fact_df.join(dim_df, fact_df.key.eqNullSafe(dim_df.key), how).drop(
        dim_df.key
    )
    assert collect_tuples(lookup_join(fact_df, dim_df, ["key"], how)) == collect_tuples(
        expected_df
    )


def test_lookup_join_spreads_duplicate_hot_key_rows_across_partitions(
    spark, as_if_large
):
    fact_df = spark.range(8000, numPartitions=16).selectExpr(
        "IF(id % 4 = 0, id, 0) AS key"
    )
    dim_df = spark.range(8000).selectExpr("id AS key", "id AS value")
    partition_counts_df = (
        lookup_join(fact_df, dim_df, ["key"]).groupBy(spark_partition_id()).count()
    )
    assert max(size for _, size in partition_counts_df.collect()) < 4000


def test_size_estimate_includes_string_binary_and_nested_values(spark):
    def is_small(value_expr: str) -> bool:
        stats = materialize_with_stats(
            spark.range(10).selectExpr(f"{value_expr} AS value")
        )
        assert stats.count == 10
        return stats.is_small

    with override_spark_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "1KB"}):
        assert is_small("array('x')")
        assert not is_small("binary(repeat('x', 200))")
        for template in (
            "{}",
            "array({})",
            "struct({})",
            "map(1, {})",
            "array(struct(array({})))",
        ):
            assert not is_small(template.format("repeat('x', 200)"))


def test_scratch_space_cleans_up_tables_and_shuffle_files(spark):
    local_dirs = (
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).rglob("shuffle_*")
        }

    initial_files = list_shuffle_files()
    original_setting = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    with scratch_space(spark) as scratch_dir:
        with scratch_space(spark):
            assert materialize(spark.range(0)).isEmpty()
        (materialized_df,) = map_concurrently(
            spark, materialize, [spark.range(3).repartition(2)]
        )
        assert collect_tuples(materialized_df) == [(0,), (1,), (2,)]
        assert list(Path(scratch_dir.removeprefix("file:")).rglob("*.parquet"))
        deadline = time.monotonic() + 20
        while list_shuffle_files() - initial_files:
            assert time.monotonic() < deadline
            time.sleep(0.1)
    assert not Path(scratch_dir.removeprefix("file:")).exists()
    assert spark.conf.get(SHUFFLE_CLEANUP_SETTING) == original_setting


def test_row_numbers_are_consecutive_within_each_group(spark, either_size):
    rng = random.Random(1)
    rows = [(rng.choice("aaab"), rng.randrange(20), key) for key in range(300)] + [
        ("c", 0, 0)
    ]
    df = spark.createDataFrame(rows, "scope string, value int, key int")
    expected = []
    for scope in "abc":
        group_rows = sorted(
            (row for row in rows if row[0] == scope), key=lambda row: (-row[1], row[2])
        )
        expected += [
            (*row, rank, len(group_rows))
            for rank, row in enumerate(group_rows, start=1)
        ]
    assert collect_tuples(
        ordering.add_row_numbers(df, ["scope"], [desc("value"), "key"])
    ) == sorted(expected)


def test_quartile_bins_match_interpolated_quartiles(spark, either_size):
    rng = random.Random(2)
    samples = {
        size: [rng.randrange(-3, 9) for _ in range(size)] for size in range(1, 24)
    }
    rows = [(size, value) for size, values in samples.items() for value in values]
    ranked_df = ordering.add_row_numbers(
        spark.createDataFrame(rows, "size int, x int"), ["size"], ["x"]
    )
    edges_df = ordering.compute_quartile_edges(ranked_df, ["size"], "x")
    binned_df = ranked_df.join(edges_df, "size").withColumn(
        "bin", bucket_index("x", "edges")
    )
    expected = [
        (n, x, sum(np.quantile(samples[n], [0.25, 0.5, 0.75]) < x)) for n, x in rows
    ]
    assert collect_tuples(binned_df, "size", "x", "bin") == sorted(expected)


def test_forward_fill_propagates_across_all_null_chunks(
    spark, either_size, monkeypatch
):
    monkeypatch.setattr(ordering, "CHUNK_ROWS", 7)
    rng = random.Random(3)
    rows, expected = [], []
    for group in range(3):
        last_non_null = None
        for row_no in sorted(rng.sample(range(-20, 200), 90)):
            value = f"{group}/{row_no}" if rng.random() < 0.1 else None
            rows.append((group, row_no, value))
            expected.append((group, row_no, value, last_non_null))
            last_non_null = value or last_non_null
    df = spark.createDataFrame(
        rng.sample(rows, len(rows)), "g int, row_no long, value string"
    )
    assert (
        collect_tuples(ordering.forward_fill(df, ["g"], {"above": col("value")}))
        == expected
    )


def test_paginate_preserves_order_and_emits_a_page_for_empty_groups(spark, either_size):
    df = spark.range(5).selectExpr("'full' AS scope", "id")
    ranked_df = ordering.add_row_numbers(df, ["scope"], [desc("id")])
    scopes_df = spark.sql("SELECT explode(array('full', 'empty')) AS scope")
    assert collect_tuples(
        ordering.paginate(ranked_df, col("id"), scopes_df, size=2)
    ) == [
        ("empty", 1, 1, []),
        ("full", 1, 3, [4, 3]),
        ("full", 2, 3, [2, 1]),
        ("full", 3, 3, [0]),
    ]


def test_exclusive_prefix_sum_matches_window_function(spark, either_size):
    df = spark.range(900).selectExpr(
        "nullif(least(id % 9, 3), 0) AS k", "-id AS at", "id AS x"
    )
    expected_df = df.selectExpr(
        "*", "sum(x) OVER (PARTITION BY k ORDER BY at) - x AS before"
    )
    assert collect_tuples(
        ordering.add_exclusive_prefix_sum(
            materialize_with_stats(df), ["k"], ["at"], "x"
        )
    ) == collect_tuples(expected_df)
