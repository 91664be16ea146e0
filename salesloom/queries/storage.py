"""Queries that exercise atomic appends, compaction and rollback on copies of the stored tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc, expr, lit

from salesloom.functions.dates import month_start
from salesloom.plans.maintenance import (
    import_history,
    merge_monthly_totals,
    read_monthly_totals,
    compact_and_vacuum_table,
)
from salesloom.plans.rollback import withdraw_run, withdrawal_report
from salesloom.session import map_concurrently
from salesloom.settings import CHANNELS
from salesloom.sources.inputs import union_channels, read_sales, read_table, union_all
from salesloom.sources.scratch import materialize, new_folder
from salesloom.sources.table import Table
from salesloom.sources.upkeep import TARGET_FILE_BYTES
from salesloom.sources.warehouse import Warehouse

_TOTAL_AMOUNT_EXPR = "CAST(coalesce(sum(amount), 0) AS DECIMAL(28, 2)) AS amount"


def atomic_sales_append(spark: SparkSession, folder: str) -> DataFrame:
    """Return the monthly totals visible at each stage of appending the last two sales batches.

    An append of the earlier batch writes its rows but never commits ('crashed'). A retry stages
    them while another writer appends the later batch ('overlapped'), and then commits
    ('finished'). Finally, both batches are resent ('resent'). Each writer and reader opens its
    own table instance, so they share only storage. A reader is opened at each stage but none is
    evaluated until the end, which demonstrates snapshot isolation.
    """
    root = new_folder(spark, "warehouse")

    def simulate_appends(channel: str) -> DataFrame:
        def open_table() -> Table:
            return Warehouse(spark, root).table(f"sales_{channel}")

        source = read_table(spark, folder, f"sales_{channel}")
        batch_col = _batch_name()
        latest_batch_names = [str(day) for (day,) in _batch_dates(source).take(2)]
        batches = [
            (source.filter(col("system_date") == day), day)
            for day in latest_batch_names
        ]
        later_batches = batches[:1]
        earlier_batches = batches[1:]
        open_table().append_batches(
            source.filter(~batch_col.isin(latest_batch_names)), batch_col
        )

        for df, batch_name in earlier_batches:
            open_table().begin_append(df, batch_name)
        snapshots = {"crashed": open_table().read()}
        slow_writer = open_table()
        pending_changes = [
            slow_writer.begin_append(df, batch_name)
            for df, batch_name in earlier_batches
        ]
        for df, batch_name in later_batches:
            open_table().append(df, batch_name)
        snapshots["overlapped"] = open_table().read()
        for change in pending_changes:
            slow_writer.log.commit(change)
        snapshots["finished"] = open_table().read()
        for df, batch_name in batches:
            open_table().append(df, batch_name)
        snapshots["resent"] = open_table().read()
        open_table().verify(open_table().parts(), source)
        return union_all(
            df.withColumn("stage", lit(stage)) for stage, df in snapshots.items()
        )

    all_snapshots = union_channels(
        dict(zip(CHANNELS, map_concurrently(spark, simulate_appends, CHANNELS)))
    )
    return all_snapshots.groupBy(
        "channel", "stage", month_start("invoice_date").alias("month_start")
    ).agg(
        expr("count(1) AS row_count"),
        expr(_TOTAL_AMOUNT_EXPR),
        expr("max(system_date) AS newest_batch"),
    )


def sales_table_compaction(
    spark: SparkSession,
    folder: str,
    target_bytes: int = TARGET_FILE_BYTES,
    grace: dt.timedelta = dt.timedelta(0),
) -> DataFrame:
    """Append sales in batches, compact and vacuum the tables, and return per-month statistics.

    The latest batch is also written a second time without committing, to simulate a crash.
    """
    warehouse = Warehouse.working_copy(spark)

    def run_compaction(channel: str) -> DataFrame:
        table_name = f"sales_{channel}"
        table = warehouse.table(table_name)
        source = read_table(spark, folder, table_name)
        table.append_batches(source, _batch_name())
        for latest_batch in table.batches()[-1:]:
            table.begin_append(
                source.filter(col("system_date") == latest_batch), latest_batch
            )
        files_before = materialize(_count_files_per_month(table, "files_before"))
        compact_and_vacuum_table(warehouse, table_name, target_bytes, grace)
        by_month = table.read().groupBy(
            month_start("invoice_date").alias("month_start")
        )
        monthly_totals = by_month.agg(
            expr("count(1) AS row_count"),
            expr("count(DISTINCT system_date) AS batches"),
            expr(_TOTAL_AMOUNT_EXPR),
        )
        files_after = _count_files_per_month(table, "files_after")
        return monthly_totals.join(files_before, "month_start").join(
            files_after, "month_start"
        )

    monthly_stats = union_channels(
        dict(zip(CHANNELS, map_concurrently(spark, run_compaction, CHANNELS)))
    )
    return monthly_stats.select("channel", *monthly_stats.drop("channel").columns)


def run_rollback(spark: SparkSession, folder: str) -> DataFrame:
    """Roll back the run that loaded the latest sales and report retained and rolled-back counts."""
    warehouse = Warehouse.working_copy(spark, folder)
    import_history(warehouse)
    load_dates = [
        day
        for channel in CHANNELS
        for day in warehouse.table(f"sales_{channel}").spans()
    ]
    if load_dates:
        withdraw_run(warehouse, max(load_dates))
    return withdrawal_report(warehouse)


def monthly_totals_rollback(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate all sales by month, roll back the latest run, and return the resulting totals.

    ``merge_action`` is 'updated' for totals that lost lines. Totals with no lines left are removed.
    """
    warehouse = Warehouse.working_copy(spark)
    merge_monthly_totals(warehouse, read_sales(spark, folder), "history")
    if latest_batch := warehouse.table("monthly_additions").latest_batch():
        withdraw_run(warehouse, latest_batch)
    return read_monthly_totals(warehouse)


def _batch_name() -> Column:
    """Derive the batch name that a run on the sale's ``system_date`` would have used."""
    return col("system_date").cast("string")


def _batch_dates(sales: DataFrame) -> DataFrame:
    return sales.select("system_date").distinct().orderBy(desc("system_date"))


def _count_files_per_month(table: Table, count_column: str) -> DataFrame:
    by_month = table.files(table.parts()).groupBy(
        col("by_invoice_date").alias("month_start")
    )
    return by_month.agg(count("*").alias(count_column))
