"""Strict date parsing, and week and month expressions for chart axes."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    date_add,
    datediff,
    expr,
    lit,
    monthname,
    regexp_extract,
    trunc,
    weekofyear,
)

_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_iso_date(text: Column | str) -> Column:
    """Parse ``text`` strictly as yyyy-MM-dd, returning null for any other input."""
    return regexp_extract(text, _ISO_DATE, 0).try_cast("date")


def on_days(column: str, dates: Iterable[dt.date]) -> Column:
    """Build an IN predicate on a date column that can be pushed down to skip other dates."""
    date_literals = ", ".join(f"DATE '{day}'" for day in dates)
    return expr(f"{column} IN ({date_literals})" if date_literals else "false")


def utc_day(timestamp: str) -> Column:
    """Return the UTC date of a timestamp column, regardless of the session time zone."""
    return expr(f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))")


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(day, "month")


def week_start(day: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return trunc(day, "week")


def week_of_month(day: Column | str) -> Column:
    """Return the week of the month (1 to 6). Weeks start on Monday, and week 1 contains the 1st."""
    return (datediff(day, week_start(month_start(day))) / 7).cast("int") + 1


def month_label(day: Column | str) -> Column:
    """Return the abbreviated English month name, such as 'Jan'."""
    return monthname(day)


def week_label(monday: Column | str) -> Column:
    """A week as the axis shows it: '2020-12-28 to 2021-01-03 week 53'."""
    return concat_ws(
        " ", monday, lit("to"), date_add(monday, 6), lit("week"), weekofyear(monday)
    )
