"""Parse direct sales reports: a banner, then one wide table with a pair of columns per product.

Date        | Customer No. | Customer Name | Booster A Set 2 |        | Gift Tin 3  |
            |              |               | Qty (packs)     | amount | Qty (packs) | amount
2021-03-12  | 2000037      | Toko Abc      | 30              | 420000 | -           | -
            | Total        |               | 30              | 420000 | -           | -
Grand Total |              |               | 30              | 420000 | -           | -
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_contains, col, count, expr, isnotnull

from salesloom.functions import products
from salesloom.functions.cells import cell_at, find_column_indices, number
from salesloom.functions.numbers import exact_sum, in_millions
from salesloom.operators.joins import lookup_join
from salesloom.operators.reports import SalesReports, product_columns
from salesloom.settings import DEFAULTS, DIRECT, Settings
from salesloom.sources.scratch import materialize

HEADER_MARKER = "Date"
SUBTOTAL_MARKER = "Total"


class DirectReports(SalesReports):
    """Direct report parser. A quantity/amount pair is a sale only if both cells are numeric."""

    channel = DIRECT

    def _find_sections(self) -> DataFrame:
        headers = (
            self.sheets.filter(array_contains("cells", HEADER_MARKER))
            .groupBy("file_id")
            .agg(
                expr("min(row_no) AS start_row"),
                expr("min_by(cells, row_no) AS header"),
            )
            .join(self.files, "file_id", "left_semi")
            .transform(materialize)
        )
        # Row numbers may have gaps, so look up the boundary rows. This scan does not read cells.
        bounds = (
            lookup_join(self.sheets, headers.drop("header"), ["file_id"], "inner")
            .groupBy("file_id")
            .agg(
                expr("min(row_no) FILTER (WHERE row_no > start_row) AS sub_header_row"),
                expr("max(row_no) AS total_row"),
            )
        )
        header_indices = find_column_indices("header", isnotnull)
        sheets = headers.withColumn("named", header_indices).join(bounds, "file_id")
        return sheets.select(
            "file_id",
            "start_row",
            "sub_header_row",
            "total_row",
            expr("true AS usable"),
            expr("get(named, 0) AS date_col"),
            expr("get(named, 1) AS id_col"),
            expr("get(named, 2) AS name_col"),
            product_columns("header", expr("slice(named, 4, size(named))")).alias(
                "products"
            ),
        )

    def _body(self) -> DataFrame:
        return (
            lookup_join(self.sheets, self.sections, ["file_id"], "inner")
            .filter("row_no > sub_header_row AND row_no < total_row")
            .filter(~cell_at("cells", "id_col").eqNullSafe(SUBTOTAL_MARKER))
        )

    def _row_details(self) -> list[Column]:
        return [
            cell_at("cells", "id_col").alias("customer_id"),
            cell_at("cells", "name_col").alias("customer_name"),
        ]

    def _sold(self, pairs: DataFrame) -> DataFrame:
        measures = {name: number(name) for name in ("qty_packs", "amount")}
        return pairs.withColumns(measures).dropna(subset=list(measures))

    def sales(self, settings: Settings = DEFAULTS) -> DataFrame:
        return _classify_products(self.lines, settings)

    def product_headings(self, settings: Settings = DEFAULTS) -> DataFrame:
        """Return each heading's classification and sales totals, to audit product family rules."""
        heading_totals = self.lines.groupBy("heading").agg(
            count("*").alias("line_count"), exact_sum("qty_packs"), exact_sum("amount")
        )
        return (
            _classify_products(heading_totals, settings)
            .withColumn("packs_per_carton", products.packs_per_carton("sku", settings))
            .select(
                col("heading").alias("sku_type"),
                "sku",
                "series_num",
                "packs_per_carton",
                "line_count",
                expr("double(qty_packs) / packs_per_carton AS qty_mc"),
                in_millions("amount").cast("double").alias("amount_million"),
            )
        )


def _classify_products(df: DataFrame, settings: Settings) -> DataFrame:
    return df.withColumns(
        {
            "sku": products.product_family("heading", settings),
            "series_num": products.product_series("heading"),
        }
    )
