"""Order-dependent operators that scale to groups too large for a single task.

A window function processes each group in a single task. These operators only apply a window to a
whole group after checking that the input is small. Otherwise they split the group into partitions
and propagate a small aggregate from each partition to the next.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, last, spark_partition_id

from salesloom.functions.records import collect_ordered_list
from salesloom.operators.joins import lookup_join
from salesloom.sources.scratch import (
    MaterializedResult,
    materialize,
    materialize_with_stats,
)

# Maximum number of rows per group that ``forward_fill`` processes in one window partition.
CHUNK_ROWS = 50_000


def add_row_numbers(
    rows: DataFrame | MaterializedResult,
    scope: Sequence[str],
    order: Sequence[Column | str],
) -> DataFrame:
    """Add the 1-based row number ``place`` and the row count ``scope_size`` per ``scope`` group.

    Supports any number of groups of any size. Rows are sorted by ``order``, which should have no ties.
    """
    materialized = (
        rows if isinstance(rows, MaterializedResult) else materialize_with_stats(rows)
    )
    if materialized.is_small:
        return add_row_numbers_by_window(materialized.gathered, scope, order)

    # After a global sort, the IDs increase across partitions and are consecutive within each one.
    sorted_df = materialize(
        materialized.rows.repartitionByRange(*scope, *order)
        .sortWithinPartitions(*scope, *order)
        .selectExpr(
            "*",
            "spark_partition_id() AS _piece",
            "monotonically_increasing_id() AS _id",
        )
    )
    partition_stats_df = sorted_df.groupBy(*scope, "_piece").agg(
        count("*").alias("_size"), F.max("_id").alias("_last_id")
    )
    scope_window = Window.partitionBy(*scope)
    last_row_number = F.sum("_size").over(scope_window.orderBy("_piece"))
    offsets_df = partition_stats_df.select(
        *scope,
        "_piece",
        (last_row_number - col("_last_id")).alias("_shift"),
        F.sum("_size").over(scope_window).alias("scope_size"),
    )
    joined_df = lookup_join(sorted_df, offsets_df, [*scope, "_piece"], "inner")
    return joined_df.select(
        *materialized.rows.columns, expr("_id + _shift AS place"), "scope_size"
    )


def add_row_numbers_by_window(
    rows: DataFrame, scope: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Like ``add_row_numbers``, but without materializing. Each group must fit in one task."""
    ordered_window = Window.partitionBy(*scope).orderBy(*order)
    scope_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return rows.select(
        "*",
        F.row_number().over(ordered_window).cast("bigint").alias("place"),
        count("*").over(scope_window).alias("scope_size"),
    )


def add_exclusive_prefix_sum(
    rows: MaterializedResult, scope: Sequence[str], order: Sequence[str], value: str
) -> DataFrame:
    """Add ``before``, the running sum of ``value`` per ``scope`` group, excluding the current row.

    Supports any number of groups of any size. Rows are sorted by ``order``, which must have no ties.
    """

    def sum_preceding(partition_by: Sequence[str], order_by: Sequence[str]) -> Column:
        return F.sum(value).over(
            Window.partitionBy(*partition_by).orderBy(*order_by)
        ) - col(value)

    partition_keys = [*scope, "_piece"]
    partition_id_expr = "spark_partition_id() AS _piece"
    if rows.is_small:
        single_partition_df = rows.gathered.selectExpr("*", partition_id_expr)
        return single_partition_df.withColumn(
            "before", sum_preceding(partition_keys, order)
        ).drop("_piece")
    partitioned_df = materialize(
        rows.rows.repartitionByRange(*scope, *order).selectExpr("*", partition_id_expr)
    )
    totals_df = partitioned_df.groupBy(*partition_keys).agg(F.sum(value).alias(value))
    offsets_df = totals_df.select(
        *partition_keys, sum_preceding(scope, ["_piece"]).alias("before")
    )
    joined_df = lookup_join(partitioned_df, offsets_df, partition_keys, "inner")
    return joined_df.withColumn(
        "before", col("before") + sum_preceding(partition_keys, order)
    ).drop("_piece")


def leading(
    rows: DataFrame, group: Sequence[str], order: Sequence[Column | str], size: int
) -> DataFrame:
    """Return the top ``size`` rows of each group, with their row number as ``place``.

    Spark limits every input partition to ``size`` rows per group before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return rows.withColumn("place", row_number).filter(col("place") <= size)


def compute_quartile_edges(
    rows: DataFrame | MaterializedResult, scope: Sequence[str], value: str
) -> DataFrame:
    """Return one row per ``scope`` group with the three bin ``edges`` of its exact quartiles.

    Each edge is the value at or just below the interpolated quartile. No value lies between the
    two, so both assign every row to the same bin, and floating-point error cannot affect ties.
    Only distinct values are shuffled, and only partitions that contain an edge are sorted.
    """
    materialized = (
        rows
        if isinstance(rows, MaterializedResult)
        else materialize_with_stats(rows.select(*scope, value))
    )
    counts_df = materialized.gathered.groupBy(*scope, value).agg(
        count("*").alias("_size")
    )
    positions = [f"{quartile} * (_total - 1) div 4" for quartile in (1, 2, 3)]
    scope_window = Window.partitionBy(*scope)
    total = F.sum("_size").over(scope_window).alias("_total")
    if materialized.is_small:
        cumulative_df = counts_df.select(
            "*", total, F.sum("_size").over(scope_window.orderBy(value))
        )
    else:
        repartitioned_df = counts_df.repartitionByRange(*scope, value)
        partition_counts_df = materialize(
            repartitioned_df.withColumn("_piece", spark_partition_id())
        )
        offset = F.sum("_size").over(scope_window.orderBy("_piece")) - col("_size")
        edge_partitions_df = (
            partition_counts_df.groupBy(*scope, "_piece")
            .agg(F.sum("_size").alias("_size"))
            .select("*", total, offset.alias("_before"))
            .filter(
                " OR ".join(
                    f"{pos} - _before BETWEEN 0 AND _size - 1" for pos in positions
                )
            )
        )
        running_count = F.sum("_size").over(
            Window.partitionBy(*scope, "_piece").orderBy(value)
        )
        candidates_df = lookup_join(
            partition_counts_df,
            edge_partitions_df.drop("_size"),
            [*scope, "_piece"],
            "inner",
        )
        cumulative_df = candidates_df.select(
            *counts_df.columns, "_total", col("_before") + running_count
        )
    edges_sql = ", ".join(
        f"min(IF(_reached > {pos}, {value}, NULL))" for pos in positions
    )
    renamed_df = cumulative_df.toDF(*counts_df.columns, "_total", "_reached")
    return renamed_df.groupBy(*scope).agg(expr(f"array({edges_sql}) AS edges"))


def approximate_quartiles(value: str) -> Column:
    """Return an aggregate of the three quartiles, each with a rank error of at most 0.01%."""
    return expr(f"percentile_approx(double({value}), array(0.25, 0.5, 0.75), 10000)")


def forward_fill(
    rows: DataFrame, group: Sequence[str], columns: Mapping[str, Column]
) -> DataFrame:
    """Add each named expression's last non-null value among the preceding rows of the group.

    Rows are ordered by ``row_no``, which is unique within a group but may have gaps.
    """
    materialized = materialize_with_stats(rows.withColumns(dict(columns)))
    if materialized.is_small:
        return materialized.rows.withColumns(
            _previous_non_null_values(columns, group, "row_no")
        )

    chunked_df = materialized.rows.withColumn(
        "_chunk", expr(f"row_no div {CHUNK_ROWS}")
    )
    chunk_keys = [*group, "_chunk"]
    carryover_columns = {name: f"_carried_{name}" for name in columns}
    last_in_chunk = (
        expr(
            f"max_by({name}, IF({name} IS NULL, NULL, row_no)) AS {carryover_columns[name]}"
        )
        for name in columns
    )
    carryover_df = (
        chunked_df.groupBy(*chunk_keys)
        .agg(*last_in_chunk)
        .withColumns(
            _previous_non_null_values(carryover_columns.values(), group, "_chunk")
        )
        .dropna(how="all", subset=list(carryover_columns.values()))
    )
    fill_exprs = {
        name: coalesce(previous_in_chunk, carryover_columns[name])
        for name, previous_in_chunk in _previous_non_null_values(
            columns, chunk_keys, "row_no"
        ).items()
    }
    filled_df = chunked_df.join(carryover_df, chunk_keys, "left").withColumns(
        fill_exprs
    )
    return filled_df.select(*materialized.rows.columns)


def _previous_non_null_values(
    columns: Iterable[str], group: Sequence[str], order: str
) -> dict[str, Column]:
    preceding_window = (
        Window.partitionBy(*group)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return {
        name: last(name, ignorenulls=True).over(preceding_window) for name in columns
    }


def page_number(place: str, size: int) -> Column:
    """Return the 1-based page number for the row number ``place``, with ``size`` rows per page."""
    return expr(f"({place} - 1) div {size} + 1")


def paginate(
    numbered_df: DataFrame,
    entry: Column,
    scopes_df: DataFrame,
    size: int,
    num_partitions: int | None = None,
) -> DataFrame:
    """Group the output of ``add_row_numbers`` into ordered pages of at most ``size`` entries.

    Returns the scope columns, ``page_no``, ``page_count`` and the array ``entries``. Every row
    of ``scopes_df`` gets a first page, even if it is empty. If ``num_partitions`` is omitted,
    Spark chooses it based on the data size.
    """
    entries_df = numbered_df.select(
        *scopes_df.columns,
        page_number("place", size).alias("page_no"),
        page_number("scope_size", size).alias("page_count"),
        "place",
        entry.alias("entry"),
    )
    first_pages_df = scopes_df.selectExpr("*", "1L AS page_no", "1L AS page_count")
    page_keys = (*scopes_df.columns, "page_no")
    # Rendering greatly increases a page's size, so repartition by page even for small inputs.
    return (
        entries_df.unionByName(first_pages_df, allowMissingColumns=True)
        .repartition(*([num_partitions] if num_partitions else []), *page_keys)
        .groupBy(*page_keys)
        .agg(
            expr("max(page_count) AS page_count"),
            collect_ordered_list("place", col("entry")).alias("entries"),
        )
    )
