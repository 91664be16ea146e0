"""Partition layouts and per-batch statistics for the large tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lower, to_date, when

from salesloom.functions.dates import month_start

# Parquet options for megabyte-sized rows. Spark decodes up to 4,096 rows of a row group at once,
# and row group size is measured in compressed bytes, which Snappy can expand by up to 22x.
PAGE_OPTIONS = {
    "compression": "snappy",
    "parquet.block.size": str(4 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "4",
}


@dataclass(frozen=True)
class TableLayout:
    """The physical layout of a table.

    Attributes:
        folders: Maps each source column to the transform that derives its partition value. The
            original values stay in the data files, so partition path encoding cannot alter them.
        batch_date: The batch date column. Only tables that have one keep a batch registry.
        section: SQL expression for the batch section that a row is counted under in the registry.
        options: Parquet writer options.
    """

    folders: Mapping[str, Callable[[Column], Column]] = field(default_factory=dict)
    batch_date: str | None = None
    section: str = "''"
    options: Mapping[str, str] = field(default_factory=dict)

    def partitions(self) -> dict[str, Column]:
        """Return the expression for each partition column, keyed by name."""
        return {
            f"by_{name}": transform(col(name))
            for name, transform in self.folders.items()
        }

    def register(
        self, df: DataFrame, keys: Sequence[Column | str], *extra_aggs: Column
    ) -> DataFrame:
        """Aggregate by ``keys``, batch date and section, with the registry fields as strings."""
        amount_sql = "coalesce(sum(amount), 0)" if "amount" in df.columns else "NULL"
        return df.groupBy(
            *keys, self._batch_day(), expr(f"{self.section} AS section")
        ).agg(
            expr("string(count(1)) AS row_count"),
            *_invoice_date_bounds(df),
            expr(f"string({amount_sql}) AS amount"),
            *extra_aggs,
        )

    def spans(self, df: DataFrame) -> DataFrame:
        """Return only the registry's date fields, one row per batch date."""
        return df.groupBy(self.batch_date).agg(
            self._batch_day(), *_invoice_date_bounds(df)
        )

    def _batch_day(self) -> Column:
        return expr(f"string({self.batch_date or 'NULL'}) AS batch_date")


def _invoice_date_bounds(df: DataFrame) -> tuple[Column, Column]:
    date_sql = "invoice_date" if "invoice_date" in df.columns else "date(NULL)"
    return expr(f"string(min({date_sql})) first_invoice"), expr(
        f"string(max({date_sql})) last_invoice"
    )


def _safe_folder_name(text: Column) -> Column:
    """Return a folder name that is safe on any file system; all unsafe values map to ``-``."""
    return when(text.rlike(r"\A\w{1,40}\z"), lower(text)).otherwise("-")


_MONTHLY_PARTITIONING = {"invoice_date": month_start}
_SALES_LAYOUT = TableLayout(
    _MONTHLY_PARTITIONING,
    "system_date",
    "substring_index(string(invoice_date), '-', 2)",
)

LAYOUTS: Mapping[str, TableLayout] = {
    "customer_master": TableLayout(
        {"updated_date": to_date}, "updated_date", "channel"
    ),
    "sales_direct": _SALES_LAYOUT,
    "sales_distributor": _SALES_LAYOUT,
    "chart_doc": TableLayout(
        dict.fromkeys(("doc_target", "category", "dt_range"), _safe_folder_name),
        "process_date",
        "concat_ws('/', doc_target, category, dt_range)",
        PAGE_OPTIONS,
    ),
    "error_report": TableLayout(options=PAGE_OPTIONS),
    "distinct_sales": TableLayout(_MONTHLY_PARTITIONING),
    "monthly_additions": TableLayout(batch_date="system_date", section="channel"),
}
