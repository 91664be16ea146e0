"""Queries that load the customer master, geocode its addresses and audit its snapshots."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from salesloom.operators import addresses, master
from salesloom.plans import intake, master_refresh
from salesloom.queries.common import RUN_DATE, uploads_in
from salesloom.schemas import UPLOAD_KEY
from salesloom.sources.inputs import read_table
from salesloom.sources.warehouse import Warehouse


def customer_master_first_load(
    spark: SparkSession, folder: str, run_date: dt.date = RUN_DATE
) -> DataFrame:
    """Build the initial customer master from uploaded workbooks only, geocoding every address."""
    return _refresh_master(Warehouse.working_copy(spark), folder, run_date).drop(
        "carried"
    )


def customer_master_refresh(
    spark: SparkSession, folder: str, run_date: dt.date = RUN_DATE
) -> DataFrame:
    """Append a snapshot from uploaded workbooks, geocoding only customers without coordinates."""
    return _refresh_master(Warehouse.working_copy(spark, folder), folder, run_date)


def csv_master_refresh(
    spark: SparkSession, folder: str, run_date: dt.date = RUN_DATE
) -> DataFrame:
    """Append a snapshot from uploaded workbooks and per-sheet CSV exports.

    For each customer, a row from a CSV export takes precedence over one from the drop folder.
    The result includes the ``source`` and ``upload_id`` of the selected row.
    """
    warehouse = Warehouse.working_copy(spark, folder)
    intake.land_sheets(
        warehouse, read_table(spark, folder, "sheet_exports"), str(run_date)
    )
    uploads = intake.take_uploads(
        warehouse, *intake.waiting_uploads(warehouse, folder), run_date
    )
    geo_reference = read_table(spark, folder, "geo_reference")
    return master_refresh.refresh_master(
        warehouse, uploads, geo_reference, run_date
    ).drop("row_id")


def customer_address_errors(
    spark: SparkSession, folder: str, run_date: dt.date = RUN_DATE
) -> DataFrame:
    """Export uploaded customers with incomplete or unconfirmed addresses to CSV for staff review."""
    geocoded = master.geocode_customers(
        uploads_in(spark, folder).customers(),
        read_table(spark, folder, "customer_master"),
        read_table(spark, folder, "geo_reference"),
    )
    warehouse = Warehouse.working_copy(spark, folder)
    master_refresh.export_address_errors(warehouse, geocoded, run_date)
    return master_refresh.exported_address_errors(warehouse, run_date)


def address_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Geocode each complete uploaded address, falling back to progressively coarser matches."""
    complete_customers = (
        uploads_in(spark, folder).customers().filter(~addresses.is_incomplete())
    )
    full_addresses = complete_customers.select(
        addresses.full_address().alias("full_address")
    )
    return addresses.resolve(full_addresses, read_table(spark, folder, "geo_reference"))


def latest_master_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest customer master snapshot."""
    return master.get_latest_snapshot(
        read_table(spark, folder, "customer_master")
    ).drop("carried", *UPLOAD_KEY)


def master_snapshot_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the customers added, removed or changed between consecutive snapshots."""
    return master.diff_snapshots(read_table(spark, folder, "customer_master"))


def master_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate customer IDs and distribution centre names in the latest snapshot."""
    return master.find_key_conflicts(read_table(spark, folder, "customer_master"))


def _refresh_master(warehouse: Warehouse, folder: str, run_date: dt.date) -> DataFrame:
    uploads = uploads_in(warehouse.spark, folder)
    geo_reference = read_table(warehouse.spark, folder, "geo_reference")
    snapshot = master_refresh.refresh_master(
        warehouse, uploads, geo_reference, run_date
    )
    return snapshot.drop("row_id", *UPLOAD_KEY)
