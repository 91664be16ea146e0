"""Incrementally maintained tables over sales and master snapshots arriving in any order.

Each is a streaming aggregation without a watermark, because invoices can arrive months late and
must still be counted. Spark's state store holds the running aggregates, and only the keys changed
by a micro-batch are upserted, so cost scales with batch size and earlier rows are never reread.
State is never evicted, so large tables need the RocksDB store that ``build_session`` configures.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from salesloom import schemas
from salesloom.charts.lines import MEASURES, exclude_aggregate_account
from salesloom.functions.dates import month_start
from salesloom.functions.labels import province_label
from salesloom.functions.numbers import exact_sum, round_half_even, select_for_chart
from salesloom.operators.master import is_latest_snapshot
from salesloom.segments import rfm
from salesloom.settings import DEFAULTS, Settings
from salesloom.sources.warehouse import KeyedTable, Warehouse
from salesloom.streaming import runner

_PROVINCE_MONTH_KEY = ("channel", "province", "month_start")
_MASTER_CUSTOMER_KEY = ("channel", "customer_id")


@dataclass(frozen=True)
class RunningTable:
    """A keyed table maintained by streaming upserts.

    Attributes:
        name: The name of the table and of its streaming query.
        schema: The schema of the stored table.
        keys: The primary key columns.
        aggregate: Aggregates the input stream into the rows to store.
        finish: Optional read-time transform, for values that depend on the whole table.
    """

    name: str
    schema: schemas.Schema
    keys: tuple[str, ...]
    aggregate: Callable[[DataFrame], DataFrame]
    finish: Callable[[DataFrame], DataFrame] | None = None

    def start(
        self, stream: DataFrame, warehouse: Warehouse, every: str | None = None
    ) -> StreamingQuery:
        """Start or resume the upsert query; see ``runner.start`` for ``every``."""
        table = self._table(warehouse)

        def upsert_batch(updates_df: DataFrame, batch_id: str) -> None:
            if not table.upsert(updates_df, batch_id):
                # The batch is already committed, but state only advances if its rows are consumed.
                updates_df.write.format("noop").mode("append").save()

        return runner.start(
            self.aggregate(stream), warehouse, self.name, upsert_batch, every
        )

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Return the current rows, applying ``finish`` if it is set."""
        df = self._table(warehouse).read().drop("revision")
        return self.finish(df) if self.finish else df

    def _table(self, warehouse: Warehouse) -> KeyedTable:
        return warehouse.keyed_table(self.name, self.schema, self.keys)


def province_months(settings: Settings = DEFAULTS) -> RunningTable:
    """Define chart totals per channel, province and month, from sales lines with a ``channel``."""
    aggregate = partial(_aggregate_province_months, settings=settings)
    return RunningTable(
        "province_months",
        schemas.PROVINCE_MONTHS,
        _PROVINCE_MONTH_KEY,
        aggregate,
        _round_totals,
    )


def customer_features() -> RunningTable:
    """Define the table of recency, frequency and spend per customer, from direct sales lines.

    The stored totals do not depend on the current date, so the recency of inactive customers
    advances without rewriting their rows.
    """
    return RunningTable(
        "customer_totals",
        schemas.CUSTOMER_TOTALS,
        rfm.CUSTOMER_KEY,
        _aggregate_customers,
        rfm.compute_features,
    )


def current_customers() -> RunningTable:
    """Define the table holding the latest record of every customer in any master snapshot."""
    return RunningTable(
        "current_customers",
        schemas.CURRENT_CUSTOMERS,
        _MASTER_CUSTOMER_KEY,
        _newest,
        _add_still_listed_flag,
    )


def _aggregate_province_months(sales: DataFrame, settings: Settings) -> DataFrame:
    key_columns = {
        "province": province_label(),
        "month_start": month_start("invoice_date"),
    }
    grouped = (
        exclude_aggregate_account(sales, settings)
        .withColumns(key_columns)
        .groupBy(*_PROVINCE_MONTH_KEY)
    )
    return grouped.agg(expr("count(1) AS line_count"), *map(exact_sum, MEASURES))


def _round_totals(totals: DataFrame) -> DataFrame:
    return select_for_chart(
        totals.withColumns({name: round_half_even(name) for name in MEASURES}),
        *totals.columns,
    )


def _aggregate_customers(sales: DataFrame) -> DataFrame:
    return (
        sales.withColumns(rfm.cleaned_customer_keys())
        .groupBy(*rfm.CUSTOMER_KEY)
        .agg(*rfm.line_aggregates())
    )


def _newest(master: DataFrame) -> DataFrame:
    fields = [
        name
        for name in schemas.CURRENT_CUSTOMERS
        if name not in (*_MASTER_CUSTOMER_KEY, "first_listed")
    ]
    latest_record_expr = (
        f"max_by(struct({', '.join(fields)}), struct(updated_date, row_id)) AS newest"
    )
    customers = master.groupBy(*_MASTER_CUSTOMER_KEY).agg(
        expr(latest_record_expr), expr("min(updated_date) AS first_listed")
    )
    return customers.select(*_MASTER_CUSTOMER_KEY, "newest.*", "first_listed")


def _add_still_listed_flag(customers: DataFrame) -> DataFrame:
    return customers.withColumn("still_listed", is_latest_snapshot(customers))
