"""Replay stored tables through a streaming job, for backfills or testing."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from salesloom.session import map_concurrently
from salesloom.sources.files import FileStore
from salesloom.sources.scratch import temporary_folder
from salesloom.streaming.runner import read_parquet_stream

DELIVERIES = 3


def scattered_delivery_number() -> Column:
    """Assign delivery numbers by row hash rather than date, to simulate late-arriving data."""
    return expr(f"pmod(xxhash64(*), {DELIVERIES})")


def ordered_delivery_number(df: DataFrame, column: str) -> Column:
    """Assign delivery numbers by quantile of a numeric column, for similarly sized deliveries."""
    quantiles = [number / DELIVERIES for number in range(1, DELIVERIES)]
    bounds = df.agg(percentile_approx(column, quantiles)).first()[0] or []
    return sum(((col(column) > bound).cast("int") for bound in bounds), lit(0))


def replay(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    delivery_expr: Column,
    start_query: Callable[..., StreamingQuery],
) -> None:
    """Replay the tables one delivery at a time, restarting the query for each delivery.

    ``start_query`` receives one stream per table, in order. Its query must terminate once all
    available data is processed.
    """
    with temporary_folder(spark, "replay") as root:
        storage = FileStore(spark, root)

        def stage_table(name: str) -> None:
            assigned_df = tables[name].withColumn("delivery", delivery_expr)
            assigned_df.write.partitionBy("delivery").parquet(f"{root}/waiting/{name}")
            storage.make_folder(f"{root}/arrived/{name}")

        map_concurrently(spark, stage_table, tables)
        for number in range(DELIVERIES):
            for partition in (f"{name}/delivery={number}" for name in tables):
                if storage.exists(f"{root}/waiting/{partition}"):
                    storage.publish(
                        f"{root}/waiting/{partition}", f"{root}/arrived/{partition}"
                    )
            streams = (
                read_parquet_stream(spark, f"{root}/arrived/{name}", name)
                for name in tables
            )
            start_query(*streams).awaitTermination()
