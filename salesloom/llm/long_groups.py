"""Isolate skewed groups that are too large for a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, spark_partition_id

from salesloom.operators.joins import lookup_join
from salesloom.operators.ordering import add_row_numbers
from salesloom.sources.scratch import materialize_with_stats


def split_by_group_size(
    df: DataFrame,
    key: str,
    order_by: Sequence[Column | str],
    max_group_size: int,
    row_keys: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into groups of at most ``max_group_size`` rows and larger groups (or None).

    Small groups are returned unchanged. Large groups are numbered across multiple tasks, adding
    ``place`` (the 1-based row number by ``order_by``) and ``scope_size`` (the group size).
    Counting scans ``df``; if that is expensive, pass ``row_keys``, a cheaper DataFrame with the
    same keys.
    """
    counts_df = (df if row_keys is None else row_keys).groupBy(key).count()
    skewed_keys = materialize_with_stats(
        counts_df.filter(col("count") > max_group_size).select(key)
    )
    if not skewed_keys.count:
        return df, None
    small_groups_df = lookup_join(df, skewed_keys, [key], "left_anti", row_keys)
    large_groups_df = lookup_join(df, skewed_keys, [key], "left_semi", row_keys)
    # Salt with the input partition id so that exact duplicates are also spread across tasks.
    salted_df = large_groups_df.withColumn("_origin", spark_partition_id())
    return small_groups_df, add_row_numbers(
        salted_df, [key], [*order_by, "_origin"]
    ).drop("_origin")
