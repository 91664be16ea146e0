"""Maintenance jobs that update warehouse tables between pipeline runs."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, lit

from salesloom.operators import history
from salesloom.schemas import MONTHLY_TOTALS
from salesloom.session import map_concurrently
from salesloom.sources import upkeep
from salesloom.sources.inputs import union_all
from salesloom.sources.scratch import materialize_with_stats
from salesloom.sources.table import batch_filter
from salesloom.sources.warehouse import KeyedTable, Warehouse

# Tables that may contain legacy data predating the warehouse.
HISTORY_TABLES = ("customer_master", "sales_direct", "sales_distributor", "chart_doc")

log = logging.getLogger(__name__)


def import_history(warehouse: Warehouse) -> DataFrame:
    """Migrate the legacy tables to the warehouse layout and return their batch register.

    After migration, reading a period only scans its partitions, and the latest dates come from
    the register, which has one row per table, batch date and section. Rerunning writes nothing.
    """

    def import_table(table_name: str) -> DataFrame:
        table = warehouse.table(table_name)
        table.import_history()
        return table.register().withColumn("table_name", lit(table_name))

    register_df = union_all(
        map_concurrently(warehouse.spark, import_table, HISTORY_TABLES)
    )
    return register_df.groupBy("table_name", "batch_date", "section").agg(
        F.sum("row_count").alias("row_count"),
        F.min("first_invoice").alias("first_invoice"),
        F.max("last_invoice").alias("last_invoice"),
        F.sum("amount").cast("decimal(28, 2)").alias("amount"),
    )


def compact_and_vacuum_table(
    warehouse: Warehouse,
    table_name: str,
    target_bytes: int = upkeep.TARGET_FILE_BYTES,
    retention: dt.timedelta = upkeep.RETENTION_PERIOD,
) -> upkeep.VacuumResult:
    """Compact a table's small files, vacuum unused files past retention, and log both results."""
    table = warehouse.table(table_name)
    compaction_result = upkeep.compact(table, target_bytes)
    vacuum_result = upkeep.vacuum(table, retention)
    log.info("%s: merged %d files into %d", table_name, *compaction_result)
    log.info(
        "%s: freed %d files of %d bytes",
        table_name,
        vacuum_result.files,
        vacuum_result.bytes,
    )
    return vacuum_result


def backfill_geography(warehouse: Warehouse, channel: str) -> DataFrame:
    """Backfill geography for sales loaded before their buyer's city was in the customer master.

    Returns the updated buyers with their ``geography`` and ``updated_lines``. Only the affected
    months are rewritten, so rerunning writes nothing.
    """
    table = warehouse.table(f"sales_{channel}")
    master_df = warehouse.table("customer_master").read_latest()
    fixes = materialize_with_stats(
        history.find_geography_fixes(table.read(), master_df, channel)
    )
    if fixes.count:
        months = fixes.rows.select(explode("months")).distinct().collect()
        table.patch(
            [month for (month,) in months],
            lambda sales_df: history.apply_geography_fixes(sales_df, fixes, channel),
        )
    return fixes.rows


def merge_monthly_totals(
    warehouse: Warehouse, new_sales_df: DataFrame, batch_id: str
) -> bool:
    """Incrementally upsert a batch of sales, spanning any months, into the monthly totals.

    Older sales are not rescanned. Each run's additions are first recorded in ``monthly_additions``
    so that they can be rolled back. Returns False if the batch was already merged.
    """
    roll_back_monthly_totals(warehouse)
    totals_table = _monthly_totals_table(warehouse)
    additions_table = warehouse.table("monthly_additions")
    if totals_table.has(batch_id):
        return False
    additions_table.append(history.monthly_additions(new_sales_df), batch_id)
    delta_df = history.compute_monthly_delta(additions_table.read_batches(batch_id))
    return totals_table.upsert(
        history.compute_monthly_upserts(_read_non_empty_totals(totals_table), delta_df),
        batch_id,
    )


def roll_back_monthly_totals(warehouse: Warehouse) -> bool:
    """Subtract the ``monthly_additions`` rolled back since the last call; return False if none.

    No sales are read. A total with no remaining lines is soft-deleted, and a fully rolled-back
    batch can be merged again.
    """
    totals_table = _monthly_totals_table(warehouse)
    additions_table = warehouse.table("monthly_additions")
    log_state = additions_table.log.state()
    merged_batches = set(totals_table.changes.batches())
    # Each rollback's batch ID is a checkpoint: the number of withdrawn parts processed so far.
    checkpoints = [
        f"withdrawal-{count}" for count in range(len(log_state.withdrawn) + 1)
    ]
    offset = max(
        (
            count
            for count, checkpoint in enumerate(checkpoints)
            if checkpoint in merged_batches
        ),
        default=0,
    )
    if not (pending_parts := log_state.withdrawn[offset:]):
        return False
    # Skip batches whose merge failed between its two writes, as they never changed the totals.
    batch_ids = merged_batches.intersection(
        batch_id for part in pending_parts for batch_id in part.batches
    )
    additions_df = (
        additions_table.scan(pending_parts)
        .filter(batch_filter(batch_ids))
        .select(*additions_table.schema)
    )
    upserts_df = history.compute_monthly_upserts(
        totals_table.read(), history.compute_monthly_delta(additions_df, undone=True)
    )
    return totals_table.upsert(
        upserts_df,
        checkpoints[-1],
        undoes=sorted(batch_ids.difference(log_state.batches)),
    )


def read_monthly_totals(warehouse: Warehouse) -> DataFrame:
    """Return the totals per buyer and month, with each row's ``merge_action`` in the latest revision."""
    totals_table = _monthly_totals_table(warehouse)
    merge_action = expr(
        f"IF(revision = {totals_table.revision()}, merge_action, 'kept')"
    )
    return (
        _read_non_empty_totals(totals_table)
        .withColumn("merge_action", merge_action)
        .drop("revision")
    )


def _read_non_empty_totals(totals_table: KeyedTable) -> DataFrame:
    return totals_table.read().filter("line_count > 0")


def _monthly_totals_table(warehouse: Warehouse) -> KeyedTable:
    return warehouse.keyed_table(
        "monthly_totals", MONTHLY_TOTALS, history.BUYER_MONTH_KEYS
    )
