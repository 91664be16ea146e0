"""Audits and repairs of the stored sales history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, collect_set, expr, lag, lead, lit, struct

from salesloom.functions.dates import month_start
from salesloom.functions.numbers import exact_sum
from salesloom.operators.joins import lookup_join
from salesloom.operators.master import (
    GEOGRAPHY_COLUMNS,
    buyer_key,
    get_buyer_geography,
    is_latest_snapshot,
)
from salesloom.operators.sales_lines import SALE, problem
from salesloom.settings import BUYER_COLUMN, UNKNOWN_CITY
from salesloom.sources.scratch import MaterializedResult, materialize_with_stats

BUYER_MONTH_KEYS = ("channel", "customer_name", "month_start")


def find_invalid_rows(sales: DataFrame) -> DataFrame:
    """Return stored rows that would fail load-time validation."""
    return sales.filter(problem().isNotNull()).select(
        "channel", "system_date", "customer_name", "sku", "invoice_date", "qty_mc"
    )


def find_unmatched_buyers(sales: DataFrame, master: DataFrame) -> DataFrame:
    """Return buyers missing from the latest master snapshot, with the affected revenue."""
    buyers = (
        sales.groupBy("channel", buyer_key())
        .agg(
            expr("count(1) AS line_count"),
            exact_sum("amount"),
            expr("min(invoice_date) AS first_invoice"),
            expr("max(invoice_date) AS last_invoice"),
        )
        .filter("buyer IS NOT NULL")
    )
    master_buyers = (
        master.withColumn("listed_now", is_latest_snapshot(master))
        .groupBy("channel", buyer_key())
        .agg(expr("any(listed_now) AS listed_now"))
    )
    return (
        buyers.join(master_buyers, ["channel", "buyer"], "left")
        .filter("listed_now IS NOT TRUE")
        .selectExpr(*buyers.columns, "listed_now IS NOT NULL AS listed_before")
    )


def deduplicate_reuploads(sales: DataFrame) -> DataFrame:
    """Drop rows whose sale also appears in the channel's previous batch.

    Only late-arriving rows, invoiced on or before the previous batch's last invoice date, can be
    duplicates. Only their keys are materialized and matched against the previous batch.
    """
    watermarks = sales.groupBy("channel", "system_date").agg(
        F.max("invoice_date").alias("last")
    )
    batch_window = Window.partitionBy("channel").orderBy("system_date")
    # One row per channel and load date, so this stays small regardless of sales volume.
    batches = materialize_with_stats(
        watermarks.coalesce(1).select(
            "channel",
            "system_date",
            lag("last").over(batch_window).alias("covered_until"),
            lead("system_date").over(batch_window).alias("next_batch"),
        )
    )
    with_batches = lookup_join(sales, batches, ["channel", "system_date"])
    is_late = expr("coalesce(invoice_date <= covered_until, false)")
    join_keys = ["channel", "system_date", *SALE]
    late_keys = materialize_with_stats(
        with_batches.filter(is_late).select(*join_keys).distinct()
    )
    previous_keys = with_batches.selectExpr(
        "channel", "next_batch AS system_date", *SALE
    )
    duplicates = late_keys.narrowed(
        lookup_join(previous_keys, late_keys, join_keys, "left_semi").distinct()
    )
    if duplicates.is_small:
        return lookup_join(sales, duplicates, join_keys, "left_anti")
    deduplicated_late = lookup_join(
        with_batches.filter(is_late), duplicates, join_keys, "left_anti"
    )
    return (
        with_batches.filter(~is_late)
        .unionByName(deduplicated_late)
        .select(*sales.columns)
    )


def monthly_additions(sales: DataFrame) -> DataFrame:
    """Aggregate line count, cartons and revenue by buyer, month and load date."""
    with_month = sales.withColumn("month_start", month_start("invoice_date"))
    return with_month.groupBy(*BUYER_MONTH_KEYS, "system_date").agg(
        expr("count(1) AS line_count"), exact_sum("qty_mc"), exact_sum("amount_million")
    )


def compute_monthly_delta(additions: DataFrame, undone: bool = False) -> DataFrame:
    """Sum ``monthly_additions`` output by buyer and month, negating it if ``undone``."""
    sign = "-" if undone else ""
    measures = additions.drop(*BUYER_MONTH_KEYS, "system_date").dtypes
    sums = (
        expr(f"CAST({sign}sum({name}) AS {dtype}) AS {name}")
        for name, dtype in measures
    )
    return additions.groupBy(*BUYER_MONTH_KEYS).agg(*sums)


def compute_monthly_upserts(existing: DataFrame, delta: DataFrame) -> DataFrame:
    """Add ``delta`` to ``existing`` and return the rows to upsert, with their ``merge_action``."""
    measures = [
        (name, dtype) for name, dtype in delta.dtypes if name not in BUYER_MONTH_KEYS
    ]
    before = existing.select(
        *BUYER_MONTH_KEYS, struct(*(name for name, _ in measures)).alias("before")
    )
    return delta.join(before, list(BUYER_MONTH_KEYS), "left").selectExpr(
        *BUYER_MONTH_KEYS,
        *(
            f"CAST({name} + coalesce(before.{name}, 0) AS {dtype}) AS {name}"
            for name, dtype in measures
        ),
        "IF(before IS NULL, 'inserted', 'updated') AS merge_action",
    )


def find_geography_fixes(
    sales: DataFrame, master: DataFrame, channel: str
) -> DataFrame:
    """Find buyers whose sales lines lack a city that can now be backfilled from the master.

    Each row has the buyer's ``geography``, the number of ``updated_lines`` and their ``months``.
    """
    join_key = BUYER_COLUMN[channel]
    line_count = expr("count(1) AS updated_lines")
    months = collect_set(month_start("invoice_date")).alias("months")
    missing_city = (
        sales.filter(_is_city_missing("city")).groupBy(join_key).agg(line_count, months)
    )
    return missing_city.join(
        get_buyer_geography(master, channel).filter(
            ~_is_city_missing("geography.city")
        ),
        join_key,
    )


def apply_geography_fixes(
    sales: DataFrame, fixes: MaterializedResult, channel: str
) -> DataFrame:
    """Return all ``sales`` with geography backfilled. Lines that have a city bypass the join."""
    missing_city = lookup_join(
        sales.filter(_is_city_missing("city")), fixes, [BUYER_COLUMN[channel]]
    )
    backfilled = missing_city.selectExpr(
        *(
            (
                f"IF(geography IS NULL, {name}, geography.{name}) AS {name}"
                if name in GEOGRAPHY_COLUMNS
                else name
            )
            for name in sales.columns
        )
    )
    return sales.filter(~_is_city_missing("city")).unionByName(backfilled)


def _is_city_missing(city_col: str) -> Column:
    return coalesce(city_col, lit(UNKNOWN_CITY)) == UNKNOWN_CITY
