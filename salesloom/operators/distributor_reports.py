"""Parse distributor sales reports: a banner, then one block per series with a two-level header.

Series 2     | rev 9               |
Invoice Date |                     | BOOSTER A |        | STARTER DECK |
             | Distribution Center | Sales Qty | amount | Sales Qty    | amount
2021-03-18   | DC ABC-(G007)       | 60        | 840000 | -            | -
Total        |                     | 60        | 840000 | -            | -
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_position,
    col,
    expr,
    get,
    nullif,
    struct,
    when,
)

from salesloom.functions.cells import (
    cell_at,
    find_column_indices,
    parse_number_or_zero,
    trim_cells,
)
from salesloom.functions.products import first_digit
from salesloom.operators.joins import lookup_join
from salesloom.operators.ordering import forward_fill
from salesloom.operators.reports import SalesReports, product_columns
from salesloom.settings import DEFAULTS, DISTRIBUTOR, Settings
from salesloom.sources.scratch import materialize

START_MARKER = "Invoice Date"
END_MARKER = "Total"
CENTER_MARKER = "Distribution Center"
QUANTITY_MARKER = "Sales Qty"


class DistributorReports(SalesReports):
    """Distributor report parser. Blanks count as 0; a sale needs a nonzero quantity or amount."""

    channel = DISTRIBUTOR

    @cached_property
    def _rows(self) -> DataFrame:
        """Trimmed rows, annotated with the preceding block start and previous-row metadata."""
        rows = (
            lookup_join(self.sheets, self.files, ["file_id"], "left_semi")
            .withColumn("cells", trim_cells("cells"))
            .withColumn(
                "is_start", array_contains("cells", START_MARKER).eqNullSafe(True)
            )
        )
        series_digit = first_digit(get(array_compact("cells"), 0)).alias("digit")
        fill_exprs = {
            "start_row": expr("IF(is_start, row_no, NULL)"),
            "previous": struct("is_start", series_digit),
        }
        return materialize(forward_fill(rows, ["file_id"], fill_exprs))

    def _find_sections(self) -> DataFrame:
        is_end = array_contains("cells", END_MARKER) & ~col("is_start")
        # A start row is its own block's header and may also be the previous block's sub-header.
        block_starts_expr = (
            "explode(array_compact(array(start_row, IF(is_start, row_no, NULL))))"
        )
        blocks = (
            self._rows.withColumn("end_row", when(is_end, col("row_no")))
            .filter("is_start OR previous.is_start OR end_row IS NOT NULL")
            .withColumn("start_row", expr(block_starts_expr))
            .withColumn("later_row", nullif("row_no", "start_row"))
            .groupBy("file_id", "start_row")
            .agg(
                expr("min_by(previous.digit, row_no) AS series_num"),
                expr("min_by(cells, row_no) AS header"),
                expr("min(later_row) AS sub_header_row"),
                expr("coalesce(min_by(cells, later_row), array()) AS sub_header"),
                expr("min(end_row) AS total_row"),
            )
        )
        quantity_indices = find_column_indices(
            "sub_header", lambda cell: cell == QUANTITY_MARKER
        )
        is_complete = "total_row IS NOT NULL AND series_num IS NOT NULL"
        return blocks.select(
            "file_id",
            "start_row",
            "sub_header_row",
            "total_row",
            "series_num",
            array_position("header", START_MARKER).cast("int").alias("date_col"),
            array_position("sub_header", CENTER_MARKER).cast("int").alias("center_col"),
            product_columns("header", quantity_indices).alias("products"),
        ).withColumn(
            "usable", expr(f"{is_complete} AND center_col > 0 AND size(products) > 0")
        )

    def _body(self) -> DataFrame:
        rows = lookup_join(self._rows, self.sections, ["file_id", "start_row"], "inner")
        return rows.filter("usable AND row_no > sub_header_row AND row_no < total_row")

    def _row_details(self) -> list[Column]:
        return [
            cell_at("cells", "center_col").alias("customer_name"),
            col("series_num"),
        ]

    def _sold(self, pairs: DataFrame) -> DataFrame:
        measures = {
            name: parse_number_or_zero(name) for name in ("qty_packs", "amount")
        }
        parsed = pairs.withColumns(measures).dropna(subset=list(measures))
        return parsed.filter("qty_packs <> 0 OR amount <> 0")

    def sales(self, settings: Settings = DEFAULTS) -> DataFrame:
        return self.lines.withColumn("sku", col("heading"))

    def blocks(self) -> DataFrame:
        """Return each block's row range, series and products, and whether it can be parsed."""
        return self.sections.rows.selectExpr(
            "file_id",
            "start_row",
            "total_row AS end_row",
            "series_num",
            "products.heading AS skus",
            "usable",
        )
