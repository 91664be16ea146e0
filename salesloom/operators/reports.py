"""Parsing and validation logic shared by the sales reports of both channels.

A report consists of sections: a whole sheet in the direct channel, one block per series in the
distributor channel. A section has a header with a pair of columns (quantity, amount) per product,
body rows, and a row of printed totals. Subclasses detect this layout; all other logic is shared.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, inline, lit, struct, transform

from salesloom.functions.cells import cell_at, is_blank, number, parse_number_or_zero
from salesloom.functions.dates import parse_iso_date
from salesloom.operators.joins import lookup_join
from salesloom.operators.ordering import forward_fill
from salesloom.settings import DEFAULTS, Settings
from salesloom.sources.inputs import union_all
from salesloom.sources.scratch import MaterializedResult, materialize_with_stats

REPORT_SHEET = "Sheet1"

_SECTION_KEYS = ("file_id", "total_row")

# Extracts a row's quantity and amount cells, as raw strings, for every product in its section.
_PAIRS_EXPR = """
    transform(products, product -> struct(
        product.col_no,
        product.heading,
        try_element_at(cells, product.col_no) AS qty_packs,
        try_element_at(cells, product.col_no + 1) AS amount))"""


def product_columns(header: str, column_numbers: Column) -> Column:
    """Return a struct per quantity column with its ``col_no`` and its ``heading`` in the header row."""
    return transform(
        column_numbers,
        lambda col_no: struct(
            col_no.alias("col_no"), cell_at(header, col_no).alias("heading")
        ),
    )


class SalesReports(ABC):
    """Base parser for one channel's reports: the sheets in ``grid_df`` listed in ``files_df``."""

    channel: str

    def __init__(self, grid_df: DataFrame, files_df: DataFrame) -> None:
        sheets_df = grid_df.filter(col("sheet") == REPORT_SHEET)
        self.sheets = sheets_df.select("file_id", "row_no", "cells")
        self.files = files_df.select("file_id")

    @property
    def _rows(self) -> DataFrame:
        """The rows that contain the sections, after any channel-specific cell preprocessing."""
        return self.sheets

    @abstractmethod
    def _find_sections(self) -> DataFrame:
        """Return one row per section with at least ``file_id``, ``start_row``, ``usable``,
        ``total_row``, ``date_col`` and ``products`` (see ``product_columns``)."""

    @abstractmethod
    def _body(self) -> DataFrame:
        """Return the body rows of the usable sections, each joined to its section."""

    @abstractmethod
    def _row_details(self) -> list[Column]:
        """Return the body row columns to select besides the date and measures, such as the buyer."""

    @abstractmethod
    def _sold(self, pairs_df: DataFrame) -> DataFrame:
        """Filter to the pairs that count as sales, parsing ``qty_packs`` and ``amount`` as numbers."""

    @abstractmethod
    def sales(self, settings: Settings = DEFAULTS) -> DataFrame:
        """Return ``lines`` with the ``sku`` and ``series_num`` under which they are stored."""

    @cached_property
    def sections(self) -> MaterializedResult:
        """The layout of every section, materialized once for reuse by the methods below."""
        return materialize_with_stats(self._find_sections())

    @cached_property
    def lines(self) -> DataFrame:
        """One row per sale. Dates are forward-filled because only each day's first row has one."""
        body_df = self._body().select(
            *_SECTION_KEYS,
            "row_no",
            *self._row_details(),
            cell_at("cells", "date_col").alias("date_cell"),
            _non_empty_pairs().alias("pairs"),
        )
        filled_df = forward_fill(
            body_df, _SECTION_KEYS, {"date_above": col("date_cell")}
        ).withColumn(
            "invoice_date",
            parse_iso_date(expr("left(coalesce(date_cell, date_above), 10)")),
        )
        pairs_df = filled_df.selectExpr("*", "inline(pairs)").drop(
            "pairs", "date_cell", "date_above"
        )
        return self._sold(pairs_df)

    def unreadable_cells(self) -> DataFrame:
        """Return the non-blank quantity and amount cells that are not numeric, with their positions."""
        unpivot_expr = "stack(2, 0, 'qty_packs', qty_packs, 1, 'amount', amount)"
        return (
            self._body()
            .select("file_id", "row_no", inline(_non_empty_pairs()))
            .selectExpr("*", f"{unpivot_expr} AS (offset, measure, cell_text)")
            .filter(~is_blank("cell_text") & number("cell_text").isNull())
            .selectExpr(
                "file_id",
                "row_no",
                "col_no + offset AS col_no",
                "measure",
                f"'{self.channel}' AS channel",
                "heading",
                "cell_text",
            )
        )

    def total_check(self) -> DataFrame:
        """Reconcile each product's printed totals against the sums of its parsed lines."""
        product_keys = [*_SECTION_KEYS, "col_no"]
        total_rows_df = self._rows.selectExpr("file_id", "row_no AS total_row", "cells")
        printed_totals_df = (
            lookup_join(total_rows_df, self.sections, _SECTION_KEYS, "inner")
            .filter("usable")
            .select(*_SECTION_KEYS, inline(expr(_PAIRS_EXPR)))
            .select(
                *product_keys,
                parse_number_or_zero("qty_packs").alias("printed_qty"),
                parse_number_or_zero("amount").alias("printed_amount"),
            )
        )
        parsed_totals_df = self.lines.groupBy(*product_keys).agg(
            F.sum("qty_packs").alias("parsed_qty"),
            F.sum("amount").alias("parsed_amount"),
        )
        return (
            printed_totals_df.join(parsed_totals_df, product_keys, "left")
            .fillna(0, ["parsed_qty", "parsed_amount"])
            .selectExpr(
                *product_keys,
                f"'{self.channel}' AS channel",
                "printed_qty",
                "printed_amount",
                "parsed_qty",
                "parsed_amount",
                "printed_qty <=> parsed_qty AND printed_amount <=> parsed_amount AS balanced",
            )
        )

    def layout_check(self) -> DataFrame:
        """Return each file's layout validation status, dimensions and empty columns."""
        shapes_df = (
            lookup_join(self.sheets, self.files, ["file_id"], "left_semi")
            .selectExpr(
                "file_id",
                "size(cells) AS width",
                "posexplode_outer(cells) (index, cell)",
            )
            .groupBy("file_id")
            .agg(
                expr("count_if(coalesce(index, 0) = 0) AS row_count"),
                expr("max(width) AS width"),
                expr("collect_set(IF(cell IS NULL, NULL, index + 1)) AS used"),
            )
        )
        layouts_df = self.sections.rows.groupBy("file_id").agg(
            expr("every(usable) AS usable")
        )
        line_counts_df = self.lines.groupBy("file_id").agg(
            expr("count(1) AS line_count")
        )
        summary_df = self.files
        for stats_df in (shapes_df, layouts_df, line_counts_df):
            summary_df = summary_df.join(stats_df, "file_id", "left")
        return summary_df.fillna(0, ["row_count", "width", "line_count"]).selectExpr(
            "file_id",
            f"'{self.channel}' AS kind",
            """CASE WHEN row_count = 0 THEN 'no_sheet' WHEN usable IS NULL THEN 'no_header'
                    WHEN NOT usable THEN 'bad_block' WHEN line_count = 0 THEN 'no_lines'
                    ELSE 'ok' END AS status""",
            "line_count",
            "row_count",
            "width",
            "IF(width = 0, array(), array_except(sequence(1, width), used)) AS empty_columns",
        )

    def layout_problems(self) -> DataFrame:
        """Return the files without a header and the unusable blocks, which a load must skip."""
        sections_df = self.sections.rows
        missing_header_df = self.files.join(
            sections_df.select("file_id").distinct(), "file_id", "left_anti"
        )
        unusable_df = sections_df.filter("NOT usable")
        error_dfs = [
            missing_header_df.selectExpr("file_id", "'no_header' AS status"),
            unusable_df.selectExpr("file_id", "'bad_block' AS status", "start_row"),
        ]
        return union_all(error_dfs).withColumn("channel", lit(self.channel))


def _non_empty_pairs() -> Column:
    """Return the non-empty quantity/amount pairs. Most are empty, so this reduces shuffle size."""
    return F.filter(
        expr(_PAIRS_EXPR), lambda p: ~(is_blank(p["qty_packs"]) & is_blank(p["amount"]))
    )
