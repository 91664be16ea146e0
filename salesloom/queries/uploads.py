"""Queries that ingest, parse and validate uploaded spreadsheets."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from salesloom.operators.direct_reports import DirectReports
from salesloom.operators.distributor_reports import DistributorReports
from salesloom.operators.reports import SalesReports
from salesloom.operators.uploads import Uploads, dropped
from salesloom.plans.intake import land_sheets, take_uploads
from salesloom.queries.common import RUN_DATE, uploads_in
from salesloom.schemas import UPLOAD_KEY
from salesloom.session import map_concurrently
from salesloom.settings import CHANNELS, DIRECT, DISTRIBUTOR
from salesloom.sources.inputs import read_table, read_uploads, union_all
from salesloom.sources.warehouse import Warehouse


def drop_folder_intake(
    spark: SparkSession, folder: str, run_date: dt.date = RUN_DATE
) -> DataFrame:
    """Route, archive and record every uploaded spreadsheet, returning one row per ingested file."""
    listing, grid = map(dropped, read_uploads(spark, folder))
    ingested = take_uploads(
        Warehouse.working_copy(spark, folder), listing, grid, run_date
    )
    row_counts = ingested.grid.groupBy("file_id").agg(expr("count(1) AS grid_rows"))
    return (
        ingested.files.drop(*UPLOAD_KEY)
        .join(row_counts, "file_id", "left")
        .fillna({"grid_rows": 0})
    )


def sheet_landing(
    spark: SparkSession, folder: str, run_date: dt.date = RUN_DATE
) -> DataFrame:
    """Land CSV sheet exports as numbered grid rows, the input format for all report parsing."""
    exports = read_table(spark, folder, "sheet_exports")
    return land_sheets(Warehouse.working_copy(spark, folder), exports, str(run_date))


def customer_sheet_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Combine both sheets of every customer workbook into one DataFrame."""
    return uploads_in(spark, folder).customers()


def direct_report_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Unpivot the wide direct reports into one line per buyer row and product sold."""
    return _load_direct_reports(spark, folder).lines.selectExpr(
        "file_id",
        "row_no",
        "col_no",
        "invoice_date",
        "customer_id",
        "customer_name",
        "heading AS sku_type",
        "qty_packs",
        "amount",
    )


def product_classification(spark: SparkSession, folder: str) -> DataFrame:
    """Return the family, series, carton size and volume for each direct report product heading."""
    return _load_direct_reports(spark, folder).product_headings()


def distributor_report_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """List the series blocks in the distributor reports and whether each can be parsed."""
    return _load_distributor_reports(spark, folder).blocks()


def distributor_report_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Unpivot valid distributor report blocks into one line per centre row and product sold."""
    return _load_distributor_reports(spark, folder).lines.selectExpr(
        "file_id",
        "row_no",
        "col_no",
        "invoice_date",
        "customer_name AS distribution_center",
        "heading AS sku",
        "series_num",
        "qty_packs",
        "amount",
    )


def report_layout_check(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each sales report's layout and return its status, size and empty columns."""
    return _check_all_channels(uploads_in(spark, folder), SalesReports.layout_check)


def unreadable_report_cells(
    spark: SparkSession, folder: str, run_date: dt.date = RUN_DATE
) -> DataFrame:
    """Quarantine and return quantity and amount cells that contain non-numeric text."""
    table = Warehouse.working_copy(spark, folder).table("unreadable_cells")
    table.append(
        _check_all_channels(uploads_in(spark, folder), SalesReports.unreadable_cells),
        str(run_date),
    )
    return table.read_batches(str(run_date))


def report_total_check(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each report's stated totals with its parsed lines to detect data loss."""
    return _check_all_channels(uploads_in(spark, folder), SalesReports.total_check)


def _load_direct_reports(spark: SparkSession, folder: str) -> DirectReports:
    return DirectReports(*uploads_in(spark, folder).of_kind(DIRECT))


def _load_distributor_reports(spark: SparkSession, folder: str) -> DistributorReports:
    return DistributorReports(*uploads_in(spark, folder).of_kind(DISTRIBUTOR))


def _check_all_channels(
    uploads: Uploads, check: Callable[[SalesReports], DataFrame]
) -> DataFrame:
    spark = uploads.grid.sparkSession
    return union_all(
        map_concurrently(
            spark, lambda channel: check(uploads.reports(channel)), CHANNELS
        )
    )
