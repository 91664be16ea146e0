"""Exact sums and half-even rounding.

Values stay decimal until they are displayed, so results never depend on the order in which Spark
sums rows. Arguments of type ``str`` are column names or SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, lit, try_element_at


def exact_sum(name: str) -> Column:
    """Sum a column, keeping its name. Ignores nulls and returns 0 if there are no values."""
    return expr(f"coalesce(sum({name}), 0) AS {name}")


def round_half_even(value: str) -> Column:
    """Round a decimal half-even to two places."""
    return expr(f"CAST(bround({value}, 2) AS DECIMAL(18, 2))")


def rounded_sum(name: str) -> Column:
    """Return ``exact_sum`` rounded half-even to two decimal places."""
    return round_half_even(f"coalesce(sum({name}), 0)").alias(name)


def percentage(part: str, total: str) -> Column:
    """Return ``100 * part / total`` rounded half-even to two places, or null if ``total`` is 0.

    Both inputs must already be rounded. Limiting their precision makes Spark keep 20 decimal
    places in the quotient, enough to detect exact ties.
    """
    ratio = (
        f"try_divide(CAST({part} AS DECIMAL(18, 2)), CAST({total} AS DECIMAL(18, 2)))"
    )
    return expr(f"bround({ratio}, 4) * 100")


def rounded_mean(total: str, count: str) -> Column:
    """Return ``total / count`` for integer inputs, rounded half-even to a whole number."""
    return expr(
        f"bround(CAST({total} AS DECIMAL(18, 0)) / CAST({count} AS DECIMAL(18, 0)))"
    )


def in_millions(amount: str) -> Column:
    """Convert an amount with two decimal places to millions without losing precision."""
    return expr(f"CAST({amount} AS DECIMAL(30, 2)) * 0.000001")


def amount_or_zero(amounts: Column | str, key: Column | str) -> Column:
    """Look up a product or period in a sparse revenue map, defaulting to 0."""
    return coalesce(try_element_at(amounts, key), lit(0.0))


def nan_to_null(name: str) -> Column:
    """Replace NaN with null in a floating-point column."""
    return expr(f"nanvl({name}, NULL)")


def bucket_index(value: str, edges: str) -> Column:
    """Return the bucket index (0-3): how many of the three ``edges`` are less than ``value``."""
    return expr(" + ".join(f"CAST({edges}[{i}] < {value} AS INT)" for i in range(3)))


def select_for_chart(df: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns``, casting decimals to the doubles that charts require."""
    decimal_cols = {name for name, dtype in df.dtypes if dtype.startswith("decimal")}
    return df.selectExpr(
        *(f"double({c}) AS {c}" if c in decimal_cols else c for c in columns)
    )
