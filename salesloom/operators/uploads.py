"""Classify and route uploaded files by MIME type and file name."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    lit,
    lower,
    max_by,
    substring_index,
    when,
)

from salesloom.operators.customer_sheets import parse_customer_rows
from salesloom.operators.direct_reports import DirectReports
from salesloom.operators.distributor_reports import DistributorReports
from salesloom.operators.joins import lookup_join
from salesloom.operators.ordering import add_row_numbers
from salesloom.operators.reports import SalesReports
from salesloom.schemas import UPLOAD_KEY
from salesloom.settings import DIRECT, DISTRIBUTOR
from salesloom.sources.scratch import materialize_with_stats

MASTER = "master"

# Upload sources. IDs are only unique within a source and may collide across sources.
DROP, CSV = "drop", "csv"

# Pairs of file name keyword and upload kind. The first match takes precedence; a spreadsheet
# that matches neither keyword is a direct sales report.
ROUTING_RULES = (("customer", MASTER), ("distributor", DISTRIBUTOR))

_SPREADSHEET_MIME_PATTERN = "sheet|ms-excel"
_REPORT_READERS = {DIRECT: DirectReports, DISTRIBUTOR: DistributorReports}


def route_files(listing_df: DataFrame) -> DataFrame:
    """Filter a drop folder listing to spreadsheets and add their ``table_name`` and ``kind``."""
    stem = substring_index("file_name", ".", 1)
    matches = (
        when(lower(stem).contains(keyword), kind) for keyword, kind in ROUTING_RULES
    )
    return listing_df.filter(
        col("mime_type").rlike(_SPREADSHEET_MIME_PATTERN)
    ).withColumns({"table_name": stem, "kind": coalesce(*matches, lit(DIRECT))})


def dropped(rows: DataFrame) -> DataFrame:
    """Add ``source`` and ``upload_id`` to rows of the drop folder's listing or grid."""
    return rows.withColumns({"source": lit(DROP), "upload_id": col("file_id")})


def build_csv_uploads(
    exports_df: DataFrame, sheets_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Convert ingested CSV exports to a listing and a grid, keyed by ``source`` and ``upload_id``.

    A sales report is a single export. A customer workbook combines the latest export of each sheet
    with the same file name, and takes their highest ID. The listing includes a ``reason`` if any
    of an upload's exports is malformed.
    """
    routed_df = route_files(exports_df.withColumn("mime_type", lit("sheet")))
    report_key = when(col("kind") != MASTER, col("export_id")).alias("report")
    upload_window = Window.partitionBy("file_name", "report")
    latest_df = routed_df.groupBy("file_name", "mime_type", report_key, "sheet").agg(
        F.max("export_id").alias("export_id"),
        concat("sheet", lit(": "), max_by("reason", "export_id")).alias("reason"),
    )
    key_columns = {
        "source": lit(CSV),
        "upload_id": F.max("export_id").over(upload_window),
    }
    keyed_exports = materialize_with_stats(latest_df.withColumns(key_columns))
    grouped_exports = keyed_exports.rows.groupBy(*UPLOAD_KEY, "file_name", "mime_type")
    upload_lookup = keyed_exports.narrowed(
        keyed_exports.rows.select("export_id", *UPLOAD_KEY)
    )
    grid_df = lookup_join(sheets_df, upload_lookup, ["export_id"], "inner").drop(
        "export_id", "file_name"
    )
    return grouped_exports.agg(F.min("reason").alias("reason")), grid_df


def assign_file_ids(files_df: DataFrame) -> DataFrame:
    """Assign ``file_id`` within a run: drop files keep their IDs and CSV uploads continue the sequence."""
    materialized = materialize_with_stats(
        files_df,
        expr(
            f"coalesce(max(IF(source = '{DROP}', upload_id, NULL)), 0) AS last_dropped"
        ),
        expr(f"count_if(source = '{CSV}') AS landed"),
    )
    drop_files_df = materialized.rows.filter(col("source") == DROP).withColumn(
        "file_id", col("upload_id")
    )
    if not materialized.figures["landed"]:
        return drop_files_df
    numbered_df = add_row_numbers(
        materialized.rows.filter(col("source") == CSV), ["source"], ["upload_id"]
    )
    csv_files_df = numbered_df.withColumn(
        "file_id", col("place") + materialized.figures["last_dropped"]
    )
    return drop_files_df.unionByName(csv_files_df.select(*drop_files_df.columns))


def build_status_rows(
    routed_df: DataFrame, process_date: Column, *extra_columns: str
) -> DataFrame:
    """Build a processing status row per file. The archive name has the date before the first dot."""
    extension = expr("substr(file_name, length(table_name) + 1)")
    archive_name = concat(
        "table_name", lit("_"), process_date.cast("string"), extension
    )
    return routed_df.select(
        "file_id",
        "table_name",
        "kind",
        archive_name.alias("archive_name"),
        process_date.alias("process_date"),
        lit("processed").alias("process_status"),
        *extra_columns,
    )


@dataclass(frozen=True)
class Uploads:
    """Routed files and their grid rows. Archived rows already have a ``kind`` column."""

    files: DataFrame
    grid: DataFrame

    def of_kind(self, kind: str) -> tuple[DataFrame, DataFrame]:
        """Return the grid and the files of one kind. The grid is only filtered if no join is needed."""
        matches_kind = col("kind") == kind
        grid_df = (
            self.grid.filter(matches_kind) if "kind" in self.grid.columns else self.grid
        )
        return grid_df, self.files.filter(matches_kind)

    def reports(self, channel: str) -> SalesReports:
        """Return the sales reports of a channel."""
        return _REPORT_READERS[channel](*self.of_kind(channel))

    def customers(self) -> DataFrame:
        """Return the parsed rows of the customer workbooks."""
        return parse_customer_rows(*self.of_kind(MASTER))
