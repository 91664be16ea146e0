"""Queries that replay stored tables through the streaming jobs in batches, restarting after each."""

from __future__ import annotations

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from salesloom.queries.common import RUN_DATE
from salesloom.settings import CHANNELS
from salesloom.sources.inputs import union_channels, read_table
from salesloom.sources.warehouse import Warehouse
from salesloom.streaming import distinct_sales, running, uploads
from salesloom.streaming.admission import build_completion_manifest
from salesloom.streaming.replay import (
    ordered_delivery_number,
    replay,
    scattered_delivery_number,
)


def stream_file_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Route and record each spreadsheet exactly once as it appears in the drop folder listing."""
    warehouse = Warehouse.working_copy(spark)
    start_query = partial(uploads.start_file_intake, warehouse=warehouse)
    replay(
        spark,
        _tables(spark, folder, "drop_files"),
        scattered_delivery_number(),
        start_query,
    )
    return warehouse.table("arrival_status").read()


def stream_report_load(
    spark: SparkSession, folder: str, run_date: dt.date = RUN_DATE
) -> DataFrame:
    """Load both channels' reports as they arrive and return the appended rows."""
    warehouse = Warehouse.working_copy(spark, folder)
    delivery_number = ordered_delivery_number(
        read_table(spark, folder, "drop_files"), "file_id"
    )
    start_query = partial(
        uploads.start_report_load, warehouse=warehouse, load_date=run_date
    )
    grid = read_table(spark, folder, "report_grid")
    source_tables = {
        "report_grid": grid,
        "upload_manifest": build_completion_manifest(grid),
    }
    replay(spark, source_tables, delivery_number, start_query)
    loaded_sales = union_channels(
        {
            channel: uploads.read_streamed_sales(warehouse, channel)
            for channel in CHANNELS
        }
    )
    return loaded_sales.select(
        "channel",
        "invoice_date",
        "customer_id",
        "customer_name",
        "sku",
        "series_num",
        "qty_mc",
        "qty_packs",
        "amount",
        "city",
        "province",
        "system_date",
    )


def stream_reupload_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate streamed direct sales, regardless of how often or how late duplicates arrive."""
    warehouse = Warehouse.working_copy(spark)
    start_query = partial(distinct_sales.start, warehouse=warehouse)
    replay(
        spark,
        _tables(spark, folder, "sales_direct"),
        scattered_delivery_number(),
        start_query,
    )
    return distinct_sales.read(warehouse)


def stream_monthly_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update monthly totals per channel and province from both sales streams."""
    warehouse = Warehouse.working_copy(spark)
    table = running.province_months()

    def start_query(*streams: DataFrame) -> StreamingQuery:
        return table.start(union_channels(dict(zip(CHANNELS, streams))), warehouse)

    sales = _tables(spark, folder, *(f"sales_{channel}" for channel in CHANNELS))
    replay(spark, sales, scattered_delivery_number(), start_query)
    return table.read(warehouse)


def stream_rfm_features(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update each direct customer's RFM features as sales arrive."""
    return _run_stream_to_table(
        spark, folder, running.customer_features(), "sales_direct"
    ).drop("spend")


def stream_master_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert streamed master snapshots to keep the latest record for each customer."""
    return _run_stream_to_table(
        spark, folder, running.current_customers(), "customer_master"
    )


def _tables(spark: SparkSession, folder: str, *names: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, folder, name) for name in names}


def _run_stream_to_table(
    spark: SparkSession, folder: str, table: running.RunningTable, source: str
) -> DataFrame:
    warehouse = Warehouse.working_copy(spark)
    start_query = partial(table.start, warehouse=warehouse)
    replay(
        spark, _tables(spark, folder, source), scattered_delivery_number(), start_query
    )
    return table.read(warehouse)
