"""Skew-aware joins between a large table and a smaller dimension table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from salesloom.session import get_shuffle_partitions
from salesloom.sources.scratch import MaterializedResult, materialize_with_stats

# Rows are counted per hash bucket rather than per key, which bounds the size of the hot key list.
NUM_KEY_BUCKETS = 65536

# Keys with this many rows or fewer are never worth salting.
SMALLEST_SHARE = 32


def lookup_join(
    df: DataFrame,
    dimension: DataFrame | MaterializedResult,
    keys: Sequence[str],
    how: str = "left",
    row_keys: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a dimension table using null-safe equality on ``keys``.

    The dimension's size is measured first. A small one is broadcast to avoid shuffling ``df``.
    Otherwise this falls back to ``salted_join``, which documents the remaining arguments.
    """
    materialized = (
        dimension
        if isinstance(dimension, MaterializedResult)
        else materialize_with_stats(dimension)
    )
    if materialized.is_small:
        return _null_safe_join(df, broadcast(materialized.rows), keys, how)
    return salted_join(df, materialized.rows, keys, how, row_keys)


def salted_join(
    df: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    row_keys: DataFrame | None = None,
) -> DataFrame:
    """Run a shuffle join, salting each hot key to spread its rows over as many tasks as needed.

    ``how`` is 'left', 'inner', 'left_semi' or 'left_anti'. Detecting hot keys takes an extra scan
    of ``df``; if that is expensive, pass ``row_keys``, a cheaper DataFrame with the same keys.
    """
    bucket = expr(f"pmod(xxhash64({', '.join(keys)}), {NUM_KEY_BUCKETS})")
    keys_df = df if row_keys is None else row_keys
    hot_buckets = _find_hot_buckets(keys_df.select(bucket.alias("_bucket")))
    if not hot_buckets.count:
        return _null_safe_join(df, dimension, keys, how)
    splits = broadcast(hot_buckets.rows)

    def add_salt(side: DataFrame, salt_expr: str) -> DataFrame:
        with_splits = side.withColumn("_bucket", bucket).join(splits, "_bucket", "left")
        return with_splits.withColumn("_salt", expr(salt_expr)).drop(
            "_bucket", "_splits"
        )

    # Salt by input partition id, which spreads even exact duplicates and is stable on task retry.
    salted_df = add_salt(df, "spark_partition_id() % coalesce(_splits, 1)")
    replicated_dimension = add_salt(
        dimension, "explode(sequence(0, coalesce(_splits, 1) - 1))"
    )
    return _null_safe_join(salted_df, replicated_dimension, [*keys, "_salt"], how).drop(
        "_salt"
    )


def _find_hot_buckets(df: DataFrame) -> MaterializedResult:
    """Return buckets that exceed the target rows per task, with the number of splits each needs."""
    target_tasks = min(
        4 * get_shuffle_partitions(df.sparkSession), NUM_KEY_BUCKETS // 4
    )
    bucket_stats = (
        df.groupBy("_bucket")
        .count()
        .selectExpr(
            f"greatest({SMALLEST_SHARE}, sum(count) div {target_tasks}) AS fair_share",
            "collect_list(struct(_bucket, count)) AS buckets",
        )
    )
    hot_buckets = bucket_stats.selectExpr("fair_share", "inline(buckets)").filter(
        "count > fair_share"
    )
    return materialize_with_stats(
        hot_buckets.selectExpr("_bucket", "int(ceil(count / fair_share)) AS _splits")
    )


def _null_safe_join(
    df: DataFrame, dimension: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    key_aliases = {key: f"_other_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return df.join(dimension.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )
