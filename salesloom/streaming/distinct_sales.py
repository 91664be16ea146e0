"""Deduplicate a stream of sales lines in which duplicates can arrive arbitrarily late.

There is one key per sale, too many to keep in streaming state. Instead, each micro-batch appends
partial counts to a table partitioned by invoice month, and these are aggregated on read. Months
that keep receiving lines are compacted periodically; the others are never rewritten.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salesloom.operators.sales_lines import SALE
from salesloom.sources.table import DateRange
from salesloom.sources.warehouse import Warehouse
from salesloom.streaming import runner

TABLE = "distinct_sales"

# Compact a month partition once it has this many parts.
FOLD_AFTER = 32


def start(
    sales: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start or resume counting a stream of sales lines; see ``runner.start`` for ``every``."""
    table = warehouse.table(TABLE)

    def write_batch(batch_df: DataFrame, batch: str) -> None:
        part_counts = Counter(part.partition for part in table.parts())
        if to_compact := [
            month for month, count in part_counts.items() if count >= FOLD_AFTER
        ]:
            table.patch(to_compact, _merge_counts)
        date_exprs = ("system_date AS first_batch", "system_date AS last_batch")
        table.append(
            _merge_counts(batch_df.selectExpr(*SALE, "1L AS copies", *date_exprs)),
            batch,
        )

    return runner.start(sales, warehouse, TABLE, write_batch, every)


def read(warehouse: Warehouse, days: DateRange = DateRange(None, None)) -> DataFrame:
    """Return each sale invoiced within ``days``, with its count and first and last batch dates."""
    return _merge_counts(warehouse.table(TABLE).read(invoice_date=days))


def _merge_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*SALE).agg(
        F.sum("copies").alias("copies"),
        F.min("first_batch").alias("first_batch"),
        F.max("last_batch").alias("last_batch"),
    )
