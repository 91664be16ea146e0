"""Audit and maintenance queries for the sales history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from salesloom.charts.windows import (
    window_start_date,
    latest_dates,
    preset_windows,
    window_totals,
)
from salesloom.functions.choices import lookup_value
from salesloom.functions.numbers import exact_sum
from salesloom.operators import history
from salesloom.plans import maintenance
from salesloom.session import map_concurrently
from salesloom.settings import CHANNELS
from salesloom.sources.inputs import union_channels, read_sales, read_table, union_all
from salesloom.sources.warehouse import Warehouse


def stored_history_import(spark: SparkSession, folder: str) -> DataFrame:
    """Import the stored tables into a new warehouse and return its batch registry."""
    return maintenance.import_history(Warehouse.working_copy(spark, folder))


def missing_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return all historical buyers missing from the current master, with the affected revenue."""
    master = read_table(spark, folder, "customer_master")
    return history.find_unmatched_buyers(read_sales(spark, folder), master)


def stored_problem_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return stored rows that fail the load-time validation rule."""
    return history.find_invalid_rows(read_sales(spark, folder))


def reupload_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the sales history by dropping lines repeated from the preceding batch."""
    sales = read_sales(spark, folder).select(
        "channel",
        "system_date",
        "invoice_date",
        "customer_name",
        "sku",
        "series_num",
        "qty_packs",
        "amount",
    )
    return history.deduplicate_reuploads(sales)


def lookback_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cutoff date and sales totals for each channel and preset lookback window."""
    sales = read_sales(spark, folder)
    windows = preset_windows(sales)
    return window_totals(sales, windows).select(
        "channel",
        "dt_range",
        "latest_date",
        window_start_date(windows).alias("cutoff"),
        "line_count",
        "qty_mc",
        "amount_million",
    )


def sales_geography_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill geography for sales with no city, then aggregate the updated tables by location."""
    warehouse = Warehouse.working_copy(spark, folder)
    backfill_results = map_concurrently(
        spark,
        lambda channel: maintenance.backfill_geography(warehouse, channel),
        CHANNELS,
    )
    updates = union_channels(dict(zip(CHANNELS, backfill_results))).select(
        "channel", "geography.province", "geography.city", "updated_lines"
    )
    lines = warehouse.sales().selectExpr(
        "channel", "province", "city", "1 AS line_count", "amount"
    )
    by_location = union_all([lines, updates]).groupBy("channel", "province", "city")
    return by_location.agg(*map(exact_sum, ("line_count", "updated_lines", "amount")))


def monthly_totals_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Store monthly totals for the older batches, then incrementally merge the latest batch."""
    warehouse = Warehouse.working_copy(spark, folder)
    sales = warehouse.sales()
    latest_by_channel = latest_dates(sales, "system_date")
    is_latest_batch = col("system_date") == lookup_value(
        "channel", ((c, latest_by_channel.get(c)) for c in CHANNELS)
    )
    maintenance.merge_monthly_totals(warehouse, sales.filter(~is_latest_batch), "older")
    maintenance.merge_monthly_totals(warehouse, sales.filter(is_latest_batch), "newest")
    return maintenance.read_monthly_totals(warehouse)
