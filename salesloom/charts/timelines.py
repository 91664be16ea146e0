"""Gap-filled weekly and monthly revenue time series.

Sales are aggregated in sparse form and zero-filled last. Collected arrays are bounded by the
number of calendar periods, regardless of the input row count.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    datediff,
    expr,
    greatest,
    last_day,
    least,
    month,
    row_number,
    struct,
    transform,
    weekofyear,
    year,
)

from salesloom.charts.lines import PRODUCT_COLUMNS, ChartData
from salesloom.functions import dates
from salesloom.functions.choices import cycle
from salesloom.functions.colors import MONTH_COLORS
from salesloom.functions.labels import product_label, sku_label
from salesloom.functions.numbers import amount_or_zero, exact_sum, rounded_sum
from salesloom.functions.records import aggregate_lists
from salesloom.functions.text import strip
from salesloom.operators.joins import lookup_join

WEEKS_PER_MONTH = 6


@dataclass(frozen=True)
class Axis:
    """A time axis of consecutive weeks or months.

    Attributes:
        unit: 'week' or 'month'.
        periods: SQL for the ordered array of period start dates between ``first`` and ``last``.
        label: Formats a period as a chart label.
        position: Returns a period's zero-based index in ``periods``.
    """

    unit: str
    periods: str
    label: Callable[[Column], Column]
    position: Callable[[Column], Column]

    @property
    def start(self) -> str:
        """The name of the period start date column in the chart data."""
        return f"{self.unit}_start"

    def span(self) -> tuple[Column, Column]:
        """Return aggregate expressions for the ``first`` and ``last`` periods with sales."""
        return F.min(self.start).alias("first"), F.max(self.start).alias("last")

    def amounts(self) -> Column:
        """Aggregate per-period totals into ``amounts``, a map from period to revenue."""
        entries = f"collect_list(({self.start}, double(amount_million)))"
        return expr(f"map_from_entries({entries}) AS amounts")


WEEKS_NEWEST_FIRST = Axis(
    "week",
    "transform(sequence(0, int(datediff(last, first) / 7)), n -> date_sub(last, 7 * n))",
    dates.week_label,
    lambda start: (datediff("last", start) / 7).cast("int"),
)
MONTHS_OLDEST_FIRST = Axis(
    "month",
    "transform(sequence(0, int(months_between(last, first))), n -> add_months(first, n))",
    dates.month_label,
    lambda start: 12 * (year(start) - year("first")) + month(start) - month("first"),
)


def weekly_axis(data: ChartData) -> DataFrame:
    """Return the label and revenue of every week between a scope's first and last sale."""
    axis = WEEKS_NEWEST_FIRST
    weeks = (
        data.totals(axis.start)
        .groupBy(*data.scope)
        .agg(*axis.span(), axis.amounts())
        .selectExpr(
            *data.scope, "amounts", f"posexplode({axis.periods}) AS (n, beg_date)"
        )
    )
    return weeks.select(
        *data.scope,
        "beg_date",
        date_add("beg_date", 6).alias("end_date"),
        weekofyear("beg_date").alias("iso_week"),
        dates.week_label("beg_date").alias("label"),
        expr("n + 1 AS slot"),
        amount_or_zero("amounts", "beg_date").alias("amount_million"),
    )


def scope_axes(data: ChartData, axis: Axis) -> DataFrame:
    """Return one row per scope with ``first``, ``last``, ``periods`` and ``labels``."""
    spans = (data.outline or data).lines.groupBy(*data.scope).agg(*axis.span())
    periods = spans.withColumn("periods", expr(axis.periods))
    return periods.withColumn("labels", transform("periods", axis.label))


def company_products(data: ChartData, axis: Axis) -> DataFrame:
    """Return palette columns and a sparse ``amounts`` map per company and purchased product."""
    series_keys = ("company", *PRODUCT_COLUMNS)
    totals = data.together("company").totals(*series_keys, axis.start)
    sparse_amounts = aggregate_lists(
        totals, [*data.scope, *series_keys], axis.amounts()
    )
    return lookup_join(sparse_amounts, data.palette, [*data.scope, *PRODUCT_COLUMNS])


def product_vectors(data: ChartData, axis: Axis) -> DataFrame:
    """Build ``data``, a dense revenue array over the scope's periods, per company and product."""
    with_axes = lookup_join(
        company_products(data, axis), scope_axes(data, axis), data.scope
    )
    return with_axes.select(
        *data.scope,
        "company",
        "product",
        *(col(bound).alias(f"{bound}_{axis.unit}") for bound in ("first", "last")),
        transform("periods", lambda start: amount_or_zero("amounts", start)).alias(
            "data"
        ),
        "color",
        "stack",
    )


def monthly_country(data: ChartData) -> DataFrame:
    """Return the national revenue, label and colour of each month with sales."""
    color_index = (
        row_number().over(Window.partitionBy(*data.scope).orderBy("month_start")) - 1
    )
    return data.totals("month_start").select(
        *data.scope,
        "month_start",
        dates.month_label("month_start").alias("label"),
        expr("double(amount_million) AS amount_million"),
        cycle(MONTH_COLORS, color_index).alias("color"),
    )


def monthly_amounts(data: ChartData, label: str, home: str | None = None) -> DataFrame:
    """Return one row per scope and ``label`` value, with a month-to-revenue map ``amounts``.

    ``home`` is an optional parent location column, taken from the group's earliest line.
    """
    keys = [*data.scope, label]
    earliest = struct("invoice_date", home) if home else "invoice_date"
    aggregated = (
        data.together(label)
        .lines.groupBy(*keys, "month_start")
        .agg(rounded_sum("amount_million"), F.min(earliest).alias("earliest"))
        .groupBy(*keys)
        .agg(MONTHS_OLDEST_FIRST.amounts(), F.min("earliest").alias("earliest"))
    )
    return aggregated.select(*keys, *([f"earliest.{home}"] if home else []), "amounts")


def monthly_bars(data: ChartData, label: str, home: str | None = None) -> DataFrame:
    """Return zero-filled revenue per ``label`` value for each month with sales in the scope."""
    months = data.lines.select(*data.scope, "month_start").distinct()
    labelled = months.withColumn("label", dates.month_label("month_start"))
    return lookup_join(
        monthly_amounts(data, label, home), labelled, data.scope, "inner"
    ).select(
        *data.scope,
        label,
        "month_start",
        "label",
        *([home] if home else []),
        amount_or_zero("amounts", "month_start").alias("amount_million"),
    )


def week_of_month_bars(sales: DataFrame) -> DataFrame:
    """Aggregate amounts by distribution centre, product and week of month.

    Only weeks in which the centre had sales are returned. Each has a row for every product the
    centre sold that month, zero-filled where needed.
    """
    weekly = sales.groupBy(
        "customer_name",
        *PRODUCT_COLUMNS,
        dates.month_start("invoice_date").alias("month_start"),
        dates.week_of_month("invoice_date").alias("week"),
    ).agg(exact_sum("amount"))
    weeks = range(1, WEEKS_PER_MONTH + 1)
    pivoted = weekly.groupBy(
        strip("customer_name").alias("center"),
        "month_start",
        product_label(sku_label()).alias("product"),
    ).agg(
        *(expr(f"sum(IF(week = {week}, amount, 0)) AS amount_{week}") for week in weeks)
    )
    flagged = pivoted.selectExpr(
        "*",
        *(
            f"any(amount_{week} <> 0) OVER (PARTITION BY center, month_start) AS sold_{week}"
            for week in weeks
        ),
    )
    stack_args = ", ".join(f"{week}, amount_{week}, sold_{week}" for week in weeks)
    monday = date_add(dates.week_start("month_start"), expr("7 * (week_of_month - 1)"))
    return (
        flagged.selectExpr(
            "*", f"stack({len(weeks)}, {stack_args}) AS (week_of_month, amount, sold)"
        )
        .filter("sold")
        .select(
            "center",
            "month_start",
            "week_of_month",
            "product",
            greatest(monday, "month_start").alias("beg_date"),
            least(date_add(monday, 6), last_day("month_start")).alias("end_date"),
            expr("CAST(amount AS DECIMAL(28, 2)) AS amount"),
        )
    )
