"""Build, query and audit snapshots of the customer master."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from salesloom.functions.numbers import nan_to_null
from salesloom.operators.addresses import LOCATION, full_address, is_incomplete, resolve
from salesloom.operators.customer_sheets import CUSTOMER_DETAILS
from salesloom.operators.joins import lookup_join
from salesloom.operators.ordering import add_row_numbers
from salesloom.schemas import ADDRESS_ERRORS, CUSTOMER_MASTER
from salesloom.settings import BUYER_COLUMN, DEFAULTS, UNKNOWN_CITY, Settings
from salesloom.sources.scratch import materialize

# Address validation statuses, using the labels that staff are familiar with.
NO_ERROR = "No_Error"
INCOMPLETE_ADDRESS = "missing city or address"
UNCONFIRMED_ADDRESS = "address and api calling require double confirmation"

# Columns of the buyer's master row that are used to enrich a sales line.
GEOGRAPHY_COLUMNS = (
    "city",
    "province",
    "shop_type",
    "customer_address",
    "latitude",
    "longitude",
)

_HAS_ID_AND_NAME = "customer_id IS NOT NULL AND customer_name IS NOT NULL"


def buyer_key() -> Column:
    """Return the buyer's join key, which is an ID or a name depending on the row's channel."""
    keys = (
        when(col("channel") == name, col(key)) for name, key in BUYER_COLUMN.items()
    )
    return coalesce(*keys).alias("buyer")


def is_latest_snapshot(master_df: DataFrame) -> Column:
    """Return a predicate that matches master rows in the latest snapshot."""
    return col("updated_date") == master_df.agg(F.max("updated_date")).scalar()


def get_latest_snapshot(master_df: DataFrame) -> DataFrame:
    """Return the rows of the latest snapshot."""
    return master_df.filter(is_latest_snapshot(master_df))


def get_buyer_geography(master_df: DataFrame, channel: str) -> DataFrame:
    """Return each buyer's last inserted ``geography`` struct in the latest snapshot for a channel."""
    channel_df = get_latest_snapshot(master_df).filter(col("channel") == channel)
    return channel_df.groupBy(BUYER_COLUMN[channel]).agg(
        _last_row_struct(GEOGRAPHY_COLUMNS).alias("geography")
    )


def find_unidentified_rows(uploaded_df: DataFrame) -> DataFrame:
    """Return the uploaded rows that are rejected for a missing customer ID or name."""
    return uploaded_df.filter(f"NOT ({_HAS_ID_AND_NAME})")


def geocode_customers(
    uploaded_df: DataFrame,
    master_df: DataFrame,
    responses_df: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Deduplicate uploaded customers and add their location and address validation status.

    Deduplication keeps the first row of the latest workbook. IDs with coordinates in the latest
    snapshot reuse them (flagged as ``carried``); only the remaining addresses are geocoded.
    """
    key_columns = ("channel", "customer_id", "customer_name")
    details = struct(*(name for name in uploaded_df.columns if name not in key_columns))
    customers_df = (
        uploaded_df.filter(_HAS_ID_AND_NAME)
        .groupBy(*key_columns)
        .agg(max_by(details, expr("struct(file_id, -row_no)")).alias("details"))
        .select(*key_columns, "details.*")
    )
    known_locations_df = (
        get_latest_snapshot(master_df)
        .filter(nan_to_null("longitude").isNotNull())
        .groupBy("customer_id")
        .agg(_last_row_struct(LOCATION).alias("stored"))
    )
    lookup_address = when(isnull("stored") & ~is_incomplete(), full_address(settings))
    customers_df = materialize(
        lookup_join(customers_df, known_locations_df, ["customer_id"]).withColumn(
            "full_address", lookup_address
        )
    )
    geocoded_df = resolve(customers_df.filter("full_address IS NOT NULL"), responses_df)
    status = when(is_incomplete(), INCOMPLETE_ADDRESS).when(
        col("needs_confirmation"), UNCONFIRMED_ADDRESS
    )
    return lookup_join(customers_df, geocoded_df, ["full_address"]).select(
        *uploaded_df.columns,
        *(expr(f"coalesce(stored.{name}, {name}) AS {name}") for name in LOCATION),
        status.otherwise(NO_ERROR).alias("error_type"),
        isnotnull("stored").alias("carried"),
    )


def find_address_errors(geocoded_df: DataFrame) -> DataFrame:
    """Return the geocoded customers whose address staff need to complete or confirm."""
    return geocoded_df.filter(col("error_type") != NO_ERROR).select(*ADDRESS_ERRORS)


def build_next_snapshot(
    geocoded_df: DataFrame, master_df: DataFrame, snapshot_date: dt.date
) -> DataFrame:
    """Convert geocoded customers to master rows, continuing the row ID sequence in upload order."""
    max_row_id = master_df.agg(expr("coalesce(max(row_id), 0)")).scalar()
    snapshot_df = geocoded_df.withColumn("updated_date", lit(snapshot_date)).fillna(
        {"city": UNKNOWN_CITY}
    )
    numbered_df = add_row_numbers(
        snapshot_df, ["updated_date"], ["file_id", "row_no", "channel"]
    )
    return numbered_df.withColumn("row_id", col("place") + max_row_id).select(
        *CUSTOMER_MASTER
    )


def diff_snapshots(master_df: DataFrame) -> DataFrame:
    """Return the customers added, removed or changed between consecutive snapshots."""
    key_columns = ("updated_date", "channel", "customer_id")
    snapshot_dates_df = broadcast(
        master_df.agg(expr("sort_array(collect_set(updated_date)) AS days"))
        .selectExpr("days", "posexplode(days) AS (index, updated_date)")
        .selectExpr(
            "updated_date", "index = 0 AS is_first", "get(days, index + 1) AS next_date"
        )
    )
    # Emit each state twice: as the new value for its own snapshot and the old value for the next.
    stack_expr = "stack(2, IF(is_first, NULL, updated_date), true, next_date, false) AS (day, is_new)"
    comparison_df = (
        master_df.groupBy(*key_columns)
        .agg(_last_row_struct(CUSTOMER_DETAILS).alias("state"))
        .join(snapshot_dates_df, "updated_date")
        .selectExpr("channel", "customer_id", "state", stack_expr)
        .filter("day IS NOT NULL")
        .groupBy(col("day").alias("updated_date"), "channel", "customer_id")
        .agg(
            expr("max(state) FILTER (WHERE NOT is_new) AS old"),
            expr("max(state) FILTER (WHERE is_new) AS new"),
        )
    )
    changed_columns_sql = ", ".join(
        f"IF(old.{n} <=> new.{n}, NULL, '{n}')" for n in CUSTOMER_DETAILS
    )
    return comparison_df.filter("NOT old <=> new").selectExpr(
        *key_columns,
        """CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed'
                ELSE 'changed' END AS change_type""",
        f"""IF(old IS NULL OR new IS NULL, array(), array_compact(array({changed_columns_sql})))
            AS changed_columns""",
        "old.city AS old_city",
        "new.city AS new_city",
    )


def find_key_conflicts(master_df: DataFrame) -> DataFrame:
    """Return duplicate buyer keys in the latest snapshot, each with the row that loads use."""
    return (
        get_latest_snapshot(master_df)
        .withColumn("lookup_key", buyer_key())
        .filter("lookup_key IS NOT NULL")
        .groupBy("channel", "lookup_key", "city", "province")
        .agg(expr("count(1) AS row_count"), expr("max(row_id) AS row_id"))
        .groupBy("channel", "lookup_key")
        .agg(
            expr("sum(row_count) AS row_count"),
            expr("count(1) AS places"),
            expr("max(row_id) AS winning_row_id"),
            expr("max_by(city, row_id) AS city"),
            expr("max_by(province, row_id) AS province"),
        )
        .filter("row_count > 1")
    )


def _last_row_struct(columns: Sequence[str]) -> Column:
    """Return the given columns of the group's last inserted row as a struct."""
    return expr(f"max_by(struct({', '.join(columns)}), row_id)")
