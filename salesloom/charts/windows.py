"""Date windows used to filter and group chart data."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode, expr, lit, when

from salesloom.functions.numbers import exact_sum
from salesloom.settings import DEFAULTS, Settings


@dataclass(frozen=True)
class DateWindow:
    """An inclusive invoice date range for one channel. A bound of None means unbounded."""

    channel: str
    dt_range: str
    first_day: dt.date | None = None
    last_day: dt.date | None = None

    def bounds(self) -> list[str]:
        """Return the bounds as SQL predicates on ``invoice_date``."""
        day_by_op = {">=": self.first_day, "<=": self.last_day}
        return [
            f"invoice_date {op} DATE '{day}'" for op, day in day_by_op.items() if day
        ]

    def covers(self) -> Column:
        """Return a predicate matching this window's ``channel`` and ``invoice_date`` range."""
        return expr(" AND ".join([f"channel = '{self.channel}'", *self.bounds()]))


def latest_dates(sales: DataFrame, date_col: str) -> dict[str, dt.date]:
    """Collect the maximum of ``date_col`` for each channel that has rows.

    Using these dates as literals allows predicate pushdown to the Parquet scan; a join would not.
    """
    return dict(sales.groupBy("channel").agg(F.max(date_col)).collect())


def preset_windows(sales: DataFrame, settings: Settings = DEFAULTS) -> list[DateWindow]:
    """Build the preset lookback windows from the latest invoice of each channel with sales."""
    return presets_up_to(latest_dates(sales, "invoice_date"), settings)


def presets_up_to(
    latest_invoices: Mapping[str, dt.date], settings: Settings = DEFAULTS
) -> list[DateWindow]:
    """Build the preset lookback windows, given each channel's latest invoice date."""
    return [
        DateWindow(channel, name, latest - dt.timedelta(days))
        for channel, latest in sorted(latest_invoices.items())
        for name, days in settings.preset_days
    ]


def in_any_window(windows: Sequence[DateWindow]) -> Column:
    """Return a predicate matching rows in at least one of the windows."""
    return reduce(lambda acc, window: acc | window.covers(), windows, lit(False))


def explode_by_window(df: DataFrame, windows: Sequence[DateWindow]) -> DataFrame:
    """Explode each row into one row per matching window, with the window name in ``dt_range``."""
    names = array(*(when(window.covers(), window.dt_range) for window in windows))
    exploded = df.withColumn("dt_range", explode(names.cast("array<string>")))
    return exploded.filter("dt_range IS NOT NULL")


def window_totals(sales: DataFrame, windows: Sequence[DateWindow]) -> DataFrame:
    """Return the latest invoice date, line count and exact totals for each window."""
    return (
        explode_by_window(sales.filter(in_any_window(windows)), windows)
        .groupBy("channel", "dt_range")
        .agg(
            F.max("invoice_date").alias("latest_date"),
            count("*").alias("line_count"),
            exact_sum("qty_mc"),
            exact_sum("amount_million"),
        )
    )


def window_start_date(
    windows: Sequence[DateWindow], channel_col: str = "channel"
) -> Column:
    """Look up each row's window start date by ``channel_col`` and ``dt_range``."""
    start_dates = (
        when(
            (col(channel_col) == w.channel) & (col("dt_range") == w.dt_range),
            w.first_day,
        )
        for w in windows
    )
    return coalesce(*start_dates, lit(None).cast("date"))
