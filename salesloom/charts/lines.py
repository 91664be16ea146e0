"""Clean and pre-aggregate stored sales into the common input for all charts."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property
from threading import Lock

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, when

from salesloom.charts.palette import product_palette
from salesloom.charts.windows import DateWindow, in_any_window, explode_by_window
from salesloom.functions import labels
from salesloom.functions.dates import month_start, week_start
from salesloom.functions.numbers import (
    exact_sum,
    nan_to_null,
    round_half_even,
    rounded_sum,
)
from salesloom.functions.text import strip
from salesloom.settings import CHANNELS, DEFAULTS, Settings
from salesloom.sources.scratch import (
    MaterializedResult,
    materialize,
    materialize_with_stats,
)

LOCATION_COLUMNS = ("province", "city")
PRODUCT_COLUMNS = ("sku", "series_num")
COORDINATE_COLUMNS = ("longitude", "latitude")
MEASURES = ("qty_mc", "amount_million")
SUM_COLUMNS = ("line_count", *MEASURES)

# Cleaning expression for each dimension that a chart can group by.
_CLEANERS: dict[str, Callable[[], Column]] = {
    "company": lambda: strip("company"),
    "province": labels.province_label,
    "city": labels.city_label,
    "sku": labels.sku_label,
    "series_num": lambda: strip("series_num"),
    "longitude": lambda: nan_to_null("longitude"),
    "latitude": lambda: nan_to_null("latitude"),
}

_PERIODS = {"day": col, "week_start": week_start, "month_start": month_start}


@dataclass(frozen=True)
class ChartData:
    """Cleaned sales and the key columns that identify each chart.

    Attributes:
        lines: Sales lines, possibly pre-aggregated. ``line_count`` is the number of source lines
            in a row, and ``invoice_date`` is their earliest date.
        scope: Key columns of a chart. Every chart is computed for all key values at once, so
            channels and date ranges share one pass over the sales.
        is_small: Whether each scope's lines were measured to fit one task and are in one partition.
        outline: The same sales at another grain, shared by several charts. If set, the palette
            and the axes are derived from it.
        grain: Dimensions that uniquely identify a row within a scope, if known.
    """

    lines: DataFrame
    scope: tuple[str, ...] = ("channel",)
    is_small: bool = False
    outline: ChartData | None = None
    grain: frozenset[str] | None = None
    _lock: Lock = field(default_factory=Lock, init=False, repr=False)

    def totals(self, *details: str) -> DataFrame:
        """Return rounded carton and revenue totals, grouped by scope and ``details``."""
        if self.grain == set(details):
            sums = (round_half_even(name).alias(name) for name in MEASURES)
            return self.lines.select(*self.scope, *details, *sums)
        return self.lines.groupBy(*self.scope, *details).agg(
            *map(rounded_sum, MEASURES)
        )

    def together(self, *labels: str) -> ChartData:
        """Repartition by scope and ``labels`` so that downstream aggregations share one shuffle.

        This is only safe from skew if the keys include company: after pre-aggregation, even the
        largest company is bounded by its location, product and period combinations. A city can be
        large, so other keys skip the repartition and rely on map-side partial aggregation.
        """
        if self.is_small or "company" not in labels:
            return self
        return replace(self, lines=self.lines.repartition(*self.scope, *labels))

    def stored(self) -> ChartData:
        """Materialise the data for charts that read it more than once."""
        return replace(self, lines=materialize(self.lines))

    def gathered(self) -> ChartData:
        """Materialise the data for concurrent chart builds, in one partition if it is small."""
        materialized = materialize_with_stats(self.lines)
        return replace(
            self, lines=materialized.gathered, is_small=materialized.is_small
        )

    def coarser(self, details: Sequence[str]) -> ChartData:
        """Roll up the sales to the dimensions in ``details``."""
        keys = [*self.scope, *with_product_dimension(details)]
        sums = map(exact_sum, SUM_COLUMNS)
        earliest = expr("min(invoice_date) AS invoice_date")
        lines = self.lines.groupBy(*keys).agg(earliest, *sums)
        return replace(self, lines=lines, outline=self, grain=frozenset(details))

    @property
    def palette(self) -> MaterializedResult:
        """The product palette per scope, computed only once even under concurrent access."""
        with self._lock:
            return self._palette

    @cached_property
    def _palette(self) -> MaterializedResult:
        if self.outline:
            return self.outline.palette
        return materialize_with_stats(product_palette(self.lines, self.scope))


def with_product_dimension(details: Sequence[str]) -> list[str]:
    """Return ``details``, plus the derived ``product`` dimension if ``sku`` is present."""
    return [*details, *(["product"] if "sku" in details else [])]


def exclude_aggregate_account(
    sales: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Filter out the aggregate account to avoid double-counting distributor sales."""
    return sales.filter(col("customer_name") != settings.aggregate_account)


def clean_lines(sales: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return one cleaned row per charted line. ``sales`` must have a ``channel`` column."""
    return _clean_dimensions(
        _strip_branch_and_district(exclude_aggregate_account(sales, settings)),
        list(_CLEANERS),
    ).select(
        "channel",
        "invoice_date",
        "company",
        *LOCATION_COLUMNS,
        *PRODUCT_COLUMNS,
        "product",
        *MEASURES,
        *COORDINATE_COLUMNS,
    )


def build_chart_data(
    sales: DataFrame,
    details: Sequence[str],
    windows: Sequence[DateWindow] | None = None,
    settings: Settings = DEFAULTS,
) -> ChartData:
    """Pre-aggregate sales by the dimensions in ``details``, per channel or per date window.

    Valid dimensions are the cleaned columns, 'day', 'week_start' and 'month_start'. Lines are
    grouped by their raw values and cleaned afterwards, so expensive string functions run once per
    group instead of once per line, and a skewed buyer's rows are reduced before the shuffle.
    """
    dimensions = [name for name in details if name not in _PERIODS]
    keys: list[Column | str] = ["channel", *dimensions]
    keys += [
        _PERIODS[name]("invoice_date").alias(name)
        for name in details
        if name in _PERIODS
    ]
    sales = _strip_branch_and_district(exclude_aggregate_account(sales, settings))
    if windows is not None:
        sales = sales.filter(in_any_window(windows))
        keys += _window_boundary_keys(windows)
    aggregated = sales.groupBy(*keys).agg(
        expr("min(invoice_date) AS invoice_date"),
        expr("count(1) AS line_count"),
        *map(exact_sum, MEASURES),
    )
    lines = _clean_dimensions(aggregated, dimensions)
    if windows is None:
        return ChartData(lines)
    return ChartData(explode_by_window(lines, windows), ("channel", "dt_range"))


def _window_boundary_keys(windows: Sequence[DateWindow]) -> list[Column]:
    """Build grouping keys that prevent aggregation across date window boundaries."""
    bounds = sorted({bound for window in windows for bound in window.bounds()})
    return [expr(f"{bound} AS side_{i}") for i, bound in enumerate(bounds)]


def _strip_branch_and_district(sales: DataFrame) -> DataFrame:
    """Strip branches from company names and districts from cities; cheap enough to run per row."""
    names = (
        when(col("channel") == name, labels.strip_branch(name)) for name in CHANNELS
    )
    return sales.withColumns(
        {"company": coalesce(*names), "city": labels.strip_district()}
    )


def _clean_dimensions(df: DataFrame, details: Sequence[str]) -> DataFrame:
    df = df.withColumns({name: _CLEANERS[name]() for name in details})
    return (
        df.withColumn("product", labels.product_label("sku"))
        if "sku" in details
        else df
    )
