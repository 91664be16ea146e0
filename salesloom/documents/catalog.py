"""The sales chart catalog, with functions to render the charts and check stored documents."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from salesloom.charts.lines import (
    LOCATION_COLUMNS,
    COORDINATE_COLUMNS,
    PRODUCT_COLUMNS,
    SUM_COLUMNS,
    ChartData,
    build_chart_data,
)
from salesloom.charts.ranges import by_weight
from salesloom.charts.windows import DateWindow
from salesloom.documents import mobile, web
from salesloom.documents.pages import Pager
from salesloom.documents.titles import SEGMENT_FILTERS
from salesloom.operators.joins import lookup_join
from salesloom.session import run_concurrently, map_concurrently
from salesloom.settings import CHANNELS, DEFAULTS, DIRECT, MOBILE, WEB, Settings
from salesloom.sources.inputs import literal_rows, union_all
from salesloom.sources.scratch import scratch_space

Dimensions = tuple[str, ...]

# Grains at which sales are aggregated. Charts with the same grain share one aggregation.
_LOCATION_DIMS = (*LOCATION_COLUMNS, "company", *COORDINATE_COLUMNS)
_PRODUCT_DIMS = (*LOCATION_COLUMNS, "company", *PRODUCT_COLUMNS)
_CITY_PRODUCT_DIMS = ("city", *PRODUCT_COLUMNS)
_PRODUCT_WEEK_DIMS = ("company", *PRODUCT_COLUMNS, "week_start")
_PRODUCT_MONTH_DIMS = ("company", *PRODUCT_COLUMNS, "month_start")
_MONTH_DIMS = (*LOCATION_COLUMNS, "company", "month_start")

# Dimensions used to derive palettes and time axes.
_AXIS_DIMS = (*PRODUCT_COLUMNS, "week_start", "month_start")

# For each JSON layout, SQL that parses the body into an array of per-record revenue.
_DATASETS_SCHEMA = "datasets array<struct<data array<double>>>"
_OUTPUT_SCHEMA = "output array<struct<amount_million double>>"
_LIST_AMOUNTS_SQL = f"from_json(json_file, '{_OUTPUT_SCHEMA}').output.amount_million"
_SERIES_AMOUNTS_SQL = "from_json(json_file, 'data array<double>').data"
_BAR_AMOUNTS_SQL = f"flatten(from_json(json_file, '{_DATASETS_SCHEMA}').datasets.data)"
_CITY_BAR_AMOUNTS_SQL = f"""flatten(transform(
    map_values(map_filter(from_json(json_file, 'map<string,string>'),
                          (key, value) -> key <> 'graph_description')),
    bars -> flatten(from_json(bars, '{_DATASETS_SCHEMA}').datasets.data)))"""
_SLICE_AMOUNTS_SQL = """flatten(flatten(from_json(json_file,
    'output array<struct<sku_level array<struct<data array<struct<
         series_total_amount_million double>>>>>>'
    ).output.sku_level).data).series_total_amount_million"""


def _vectors(key: str) -> str:
    # Timelines are mostly zeros, which do not affect the sum and are faster to strip than to parse.
    stripped_json_sql = "regexp_replace(json_file, ',(?:0[.]0,)++', ',')"
    companies_sql = f"from_json({stripped_json_sql}, '{key} array<struct<{_DATASETS_SCHEMA}>>').{key}"
    total_sql = "aggregate(vector, 0D, (total, amount) -> total + amount)"
    return f"transform(flatten({companies_sql}.datasets).data, vector -> {total_sql})"


def _segment_sales_sql(clusters_sql: str) -> str:
    return f"flatten(filter(flatten({clusters_sql}.datasets), bars -> bars.desc0 = 'Sales').data)"


_CLUSTERS_SCHEMA = (
    "array<struct<datasets array<struct<desc0 string, data array<double>>>>>"
)
_SEGMENT_AMOUNTS_SQL = {
    **dict.fromkeys(
        SEGMENT_FILTERS,
        _segment_sales_sql(f"from_json(json_file, 'output {_CLUSTERS_SCHEMA}').output"),
    ),
    "segment_city_company": _segment_sales_sql(
        f"flatten(from_json(json_file, 'output array<struct<data {_CLUSTERS_SCHEMA}>>').output.data)"
    ),
}


@dataclass(frozen=True)
class Chart:
    """Definition of a sales chart type.

    Attributes:
        graph_type: The chart's name in ``chart_doc``.
        details: The dimensions by which sales are aggregated for this chart.
        layout: Renders aggregated sales as JSON pages.
        amounts: SQL that parses ``json_file`` into the revenue of each record.
        channels: The channels that have this chart.
    """

    graph_type: str
    details: Dimensions
    layout: Callable[[ChartData, Pager, str], DataFrame]
    amounts: str
    channels: tuple[str, ...] = CHANNELS


def _monthly_chart(label: str, home: str | None = None) -> Chart:
    layout = partial(mobile.monthly_bars, label=label, home=home)
    return Chart(f"monthly_{label}", _MONTH_DIMS, layout, _BAR_AMOUNTS_SQL)


CHARTS = {
    WEB: (
        Chart(
            "top_locations",
            _LOCATION_DIMS,
            partial(web.ranking, labels=LOCATION_COLUMNS),
            _LIST_AMOUNTS_SQL,
            (DIRECT,),
        ),
        Chart(
            "top_companies",
            _LOCATION_DIMS,
            partial(web.ranking, labels=("company",)),
            _LIST_AMOUNTS_SQL,
        ),
        Chart(
            "top_products",
            _CITY_PRODUCT_DIMS,
            partial(web.ranking, labels=("product",)),
            _LIST_AMOUNTS_SQL,
        ),
        Chart("province_map", _LOCATION_DIMS, web.province_map, _LIST_AMOUNTS_SQL),
        Chart("city_map", _LOCATION_DIMS, web.city_map, _LIST_AMOUNTS_SQL),
        Chart("company_map", _LOCATION_DIMS, web.company_map, _LIST_AMOUNTS_SQL),
        Chart(
            "company_doughnut", _PRODUCT_DIMS, web.company_doughnut, _SLICE_AMOUNTS_SQL
        ),
        Chart(
            "city_product_bars",
            _CITY_PRODUCT_DIMS,
            partial(web.product_bars, label="city"),
            _BAR_AMOUNTS_SQL,
        ),
        Chart(
            "company_product_bars",
            _PRODUCT_DIMS,
            partial(web.product_bars, label="company"),
            _BAR_AMOUNTS_SQL,
        ),
        Chart(
            "city_company_bars",
            _PRODUCT_DIMS,
            web.city_company_bars,
            _CITY_BAR_AMOUNTS_SQL,
        ),
        Chart(
            "company_weekly_bars",
            _PRODUCT_WEEK_DIMS,
            web.company_weekly_bars,
            _vectors("data"),
        ),
    ),
    MOBILE: (
        Chart(
            "monthly_country", _MONTH_DIMS, mobile.monthly_country, _SERIES_AMOUNTS_SQL
        ),
        _monthly_chart("province"),
        _monthly_chart("city", home="province"),
        _monthly_chart("company", home="city"),
        Chart(
            "monthly_company_products",
            _PRODUCT_MONTH_DIMS,
            mobile.monthly_company_products,
            _vectors("dataForProducts"),
        ),
    ),
}

DOCUMENT_KEYS = (
    "doc_target",
    "category",
    "dt_range",
    "from_date",
    "to_date",
    "graph_type",
)


def render_charts(
    sales: DataFrame,
    target: str,
    windows: Sequence[DateWindow],
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Render every chart of a target for each date window. Windows with no sales get empty pages."""
    scopes = literal_rows(
        sales.sparkSession,
        [(window.channel, window.dt_range) for window in windows],
        {"channel": "string", "dt_range": "string"},
    )
    aggregate_sales = partial(
        build_chart_data, sales, windows=windows, settings=settings
    )
    axes = aggregate_sales(
        [name for name in _shared_dimensions(target) if name in _AXIS_DIMS]
    )
    # Only timelines need the company, product and period grain. Aggregating them separately
    # leaves all other charts far fewer rows to clean, materialize and shuffle.
    shared_data, axis_values = run_concurrently(
        sales.sparkSession,
        aggregate_sales(_shared_dimensions(target, least_charts=2)).stored,
        replace(axes, lines=axes.lines.drop(*SUM_COLUMNS)).gathered,
    )

    def get_chart_data(dimensions: Dimensions, is_shared: bool) -> ChartData:
        data = (
            shared_data.coarser(dimensions).gathered()
            if is_shared
            else aggregate_sales(dimensions)
        )
        return replace(data, outline=axis_values)

    return _render(get_chart_data, Pager(scopes, settings.page_size), target)


def render_ranges(
    sales: DataFrame,
    target: str,
    ranges: DataFrame,
    write_pages: Callable[[DataFrame], None],
    settings: Settings = DEFAULTS,
) -> None:
    """Render every chart of a target for any number of overlapping date ranges.

    ``ranges`` needs the columns ``channel``, ``dt_range`` (the range name), ``first_day`` and
    ``last_day``. Any extra columns are passed through to the range's pages. Sales are aggregated
    to daily grain once; see ``RangeSales`` for how they are assigned to ranges.

    ``write_pages`` is called once per batch of ranges, and the pages are readable only until it
    returns. This keeps scratch disk usage from growing with the number of ranges.
    """
    spark = sales.sparkSession
    with scratch_space(spark):
        daily_sales = build_chart_data(
            sales, (*_shared_dimensions(target), "day"), settings=settings
        ).stored()
        for load_batch in by_weight(daily_sales.lines, ranges):
            with scratch_space(spark):
                batch = load_batch()
                pager = Pager(batch.scopes, settings.page_size, batch.are_light)
                pages = _render(batch.family, pager, target)
                batch_ranges = batch.ranges.withColumnRenamed("channel", "category")
                write_pages(lookup_join(pages, batch_ranges, ["category", "dt_range"]))


def with_page_totals(pages: DataFrame) -> DataFrame:
    """Parse each rendered page and add its ``record_count`` and revenue (``total_million``).

    Both are null for an unpaginated document, whose layout is unknown.
    """
    amounts_sql = {
        chart.graph_type: chart.amounts
        for charts in CHARTS.values()
        for chart in charts
    }
    when_clauses = " ".join(
        f"WHEN '{name}' THEN {sql}"
        for name, sql in (amounts_sql | _SEGMENT_AMOUNTS_SQL).items()
    )
    parse_sql = (
        f"IF(page_no IS NULL, NULL, CASE graph_type {when_clauses} END) AS amounts"
    )
    return pages.selectExpr("*", parse_sql).selectExpr(
        *pages.columns,
        "array_size(amounts) AS record_count",
        "CAST(aggregate(amounts, 0D, (sum, amount) -> sum + amount) AS DECIMAL(24, 2))"
        " AS total_million",
    )


def summarize_documents(pages: DataFrame) -> DataFrame:
    """Parse stored sales documents and return the record count and total revenue of each."""
    documents = with_page_totals(pages).groupBy(
        *DOCUMENT_KEYS, "process_date", "replaced_date"
    )
    return documents.agg(
        expr("sum(record_count) AS record_count"),
        expr("double(sum(total_million)) AS total_million"),
    )


def _shared_dimensions(target: str, least_charts: int = 1) -> Dimensions:
    """Return the dimensions of all grains used by at least ``least_charts`` charts of a target."""
    grain_counts = Counter(chart.details for chart in CHARTS[target])
    shared_grains = (
        grain for grain, count in grain_counts.items() if count >= least_charts
    )
    return tuple(dict.fromkeys(name for grain in shared_grains for name in grain))


def _render(
    get_chart_data: Callable[[Dimensions, bool], ChartData], pager: Pager, target: str
) -> DataFrame:
    """Render a target's charts concurrently, grouped by grain.

    ``get_chart_data`` returns the sales at a given grain, materialized if several charts share it.
    """
    spark = pager.scopes.sparkSession

    def render_chart(chart: Chart, data: ChartData) -> DataFrame:
        pages = chart.layout(data, pager, chart.graph_type)
        filtered_pages = pages.filter(col("channel").isin(*chart.channels))
        return filtered_pages.withColumn("graph_type", lit(chart.graph_type))

    def render_charts_at_grain(dimensions: Dimensions) -> DataFrame:
        charts = [chart for chart in CHARTS[target] if chart.details == dimensions]
        data = get_chart_data(dimensions, len(charts) > 1)
        return union_all(
            map_concurrently(spark, partial(render_chart, data=data), charts)
        )

    grains = dict.fromkeys(chart.details for chart in CHARTS[target])
    pages = union_all(map_concurrently(spark, render_charts_at_grain, grains))
    return pages.withColumnRenamed("channel", "category").withColumn(
        "doc_target", lit(target)
    )
