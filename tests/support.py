"""Test helpers for building small inputs, running reference SQL and comparing results."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from decimal import Decimal
from typing import Any

import duckdb
from pyspark.sql import DataFrame, SparkSession

from salesloom.schemas import TABLES
from salesloom.sources.inputs import literal_rows

INPUT_TABLES = (
    "drop_files",
    "report_grid",
    "sheet_exports",
    "customer_master",
    "geo_reference",
    "sales_direct",
    "sales_distributor",
    "chart_doc",
    "chart_requests",
)

# Force the large-data code paths by disabling auto-broadcast and AQE partition coalescing.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

Record = Mapping[str, Any]


@contextmanager
def override_spark_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def make_table_df(spark: SparkSession, name: str, rows: Iterable[Record]) -> DataFrame:
    """Create a DataFrame with the named table's schema, filling missing columns with null."""
    values = [[row.get(column) for column in TABLES[name]] for row in rows]
    return literal_rows(spark, values, TABLES[name])


def make_sheet_rows(
    file_id: int, rows: Iterable[list], name: str = "Sheet1"
) -> list[Record]:
    """Build the grid records for one sheet, numbering rows from 1."""
    numbered = enumerate(rows, start=1)
    return [
        dict(file_id=file_id, sheet=name, row_no=row_no, cells=cells)
        for row_no, cells in numbered
    ]


def make_sale(
    day: str = "2021-03-01", million: str | None = "1", **columns: Any
) -> Record:
    """Build a sales record with the given revenue in millions and defaults for other columns."""
    amount = million and Decimal(million)
    return {
        **dict(
            sku="BOOSTER A", series_num="1", customer_id="1", customer_name="Toko A"
        ),
        **dict(city="KOTA", province="WEST", qty_packs=Decimal(720), qty_mc=Decimal(1)),
        **dict(amount=amount and amount * 1_000_000, amount_million=amount),
        **dict(
            invoice_date=dt.date.fromisoformat(day), system_date=dt.date(2021, 3, 11)
        ),
        **columns,
    }


def make_document(
    day: str = "2021-03-01", date_bounds: tuple[str, str] = ("", ""), **columns: Any
) -> Record:
    """Build a chart document published on ``day`` for a custom date range or, by default, a preset."""
    return {
        **dict(
            doc_target="web",
            category="direct",
            graph_type="top_companies",
            json_file="{}",
        ),
        **dict(dt_range="custom_date" if date_bounds[1] else "6_month"),
        **dict(
            from_date=date_bounds[0],
            to_date=date_bounds[1],
            process_date=dt.date.fromisoformat(day),
        ),
        **columns,
    }


def make_logged_request(
    request_id: int, date_bounds: tuple = (None, None), minute: int = 0, **columns: Any
) -> Record:
    """Build a request log record for a custom date range or, by default, a preset."""
    return {
        **dict(
            request_id=request_id,
            doc_target="web",
            category="direct",
            date_range="6_month",
        ),
        **dict(
            requested_at=dt.datetime(2021, 3, 20, 9, minute, tzinfo=dt.timezone.utc)
        ),
        **dict(from_date=date_bounds[0], to_date=date_bounds[1]),
        **columns,
    }


def duckdb_from_folder(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with the folder's input tables registered as views."""
    connection = duckdb.connect()
    for name in INPUT_TABLES:
        connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
    return connection


def sql_rows(connection: duckdb.DuckDBPyConnection, statement: str) -> list[Record]:
    result = connection.sql(statement)
    return [dict(zip(result.columns, row)) for row in result.fetchall()]


def collect_records(df: DataFrame) -> list[Record]:
    return [row.asDict(recursive=True) for row in df.collect()]


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    rows = (tuple(row) for row in df.select(*(columns or df.columns)).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(actual: Iterable[Record], expected: Iterable[Record]) -> None:
    """Assert that rows and columns match, ignoring row order and allowing for float rounding."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert list(actual_row) == list(
            expected_row
        ), f"columns {list(actual_row)}, not {list(expected_row)}"
        assert _values_match(
            actual_row, expected_row
        ), f"\n got    {actual_row}\n wanted {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


def _sort_key(row: Record) -> tuple[list[str], list[str]]:
    non_floats = [repr(value) for value in row.values() if not isinstance(value, float)]
    return non_floats, [
        f"{value + 0:.6e}" for value in row.values() if isinstance(value, float)
    ]


def _values_match(one: Any, other: Any) -> bool:
    if type(one) is not type(other):
        return False
    if isinstance(one, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-12, abs_tol=1e-12)
    if isinstance(one, dict):
        return one.keys() == other.keys() and all(
            _values_match(one[key], other[key]) for key in one
        )
    if isinstance(one, list):
        return len(one) == len(other) and all(map(_values_match, one, other))
    return one == other
