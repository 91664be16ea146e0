"""Per-channel queries for each sales chart over the full history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesloom.charts import maps, products, rankings, timelines
from salesloom.charts.lines import (
    LOCATION_COLUMNS,
    COORDINATE_COLUMNS,
    PRODUCT_COLUMNS,
    ChartData,
    build_chart_data,
    clean_lines,
)
from salesloom.charts.palette import product_palette as palette_of
from salesloom.charts.windows import preset_windows
from salesloom.settings import DIRECT
from salesloom.sources.inputs import read_sales, read_table

TOP_COMPANIES_PER_PROVINCE = 10


def chart_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sales lines used in charts, with normalized company, location and product names."""
    return clean_lines(read_sales(spark, folder))


def top_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all cities in the direct channel by revenue."""
    data = build_chart_data(read_sales(spark, folder, [DIRECT]), LOCATION_COLUMNS)
    return rankings.ranking(data, *LOCATION_COLUMNS).drop("channel")


def top_companies(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all companies by revenue, rolling branches up to their parent company."""
    return rankings.ranking(_load_chart_data(spark, folder, "company"), "company")


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all products by revenue."""
    return rankings.ranking(
        _load_chart_data(spark, folder, *PRODUCT_COLUMNS), "product"
    )


def top_companies_by_preset(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten companies per province for each preset date range."""
    sales = read_sales(spark, folder)
    data = build_chart_data(sales, ("province", "company"), preset_windows(sales))
    return rankings.best(
        data, ["company"], TOP_COMPANIES_PER_PROVINCE, within=["province"]
    )


def province_map(spark: SparkSession, folder: str) -> DataFrame:
    """Return each province's totals, share and colour for the country map."""
    return maps.province_map(_load_chart_data(spark, folder, "province"))


def city_map(spark: SparkSession, folder: str) -> DataFrame:
    """Return each city's totals, share, coordinates and marker for the province maps."""
    return maps.city_map(
        _load_chart_data(spark, folder, *LOCATION_COLUMNS, *COORDINATE_COLUMNS)
    )


def company_map(spark: SparkSession, folder: str) -> DataFrame:
    """Return each company's totals, share, coordinates and marker for the city maps."""
    return maps.company_map(
        _load_chart_data(spark, folder, *maps.BRANCH_KEYS, *COORDINATE_COLUMNS).stored()
    )


def geo_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up totals at the country, province, city and company levels for drill-down."""
    return maps.geo_rollup(_load_chart_data(spark, folder, *maps.BRANCH_KEYS))


def company_size_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Compute company marker sizes from approximate quartiles, to scale to many companies."""
    return maps.approximate_company_sizes(
        _load_chart_data(spark, folder, *maps.BRANCH_KEYS)
    )


def product_palette(spark: SparkSession, folder: str) -> DataFrame:
    """Return the colour, stack and display order of each product."""
    data = _load_chart_data(spark, folder, *PRODUCT_COLUMNS)
    return palette_of(data.lines, data.scope)


def company_doughnut(spark: SparkSession, folder: str) -> DataFrame:
    """Return each company's revenue by product family and series as a flat table."""
    return products.doughnut(_load_product_chart_data(spark, folder, *maps.BRANCH_KEYS))


def company_doughnut_nested(spark: SparkSession, folder: str) -> DataFrame:
    """Return one revenue record per company, with series nested within product families."""
    return products.nested_doughnut(
        _load_product_chart_data(spark, folder, *maps.BRANCH_KEYS)
    )


def city_product_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate revenue by city and product, zero-filling missing combinations."""
    return products.stacked_bars(
        _load_product_chart_data(spark, folder, "city"), "city"
    )


def company_product_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate revenue by company and product, zero-filling missing combinations."""
    return products.stacked_bars(
        _load_product_chart_data(spark, folder, "company"), "company"
    )


def city_company_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Return zero-filled revenue by company and product within each city."""
    return products.stacked_bars(
        _load_product_chart_data(spark, folder, "city", "company"), "city", "company"
    )


def company_weekly_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Return a dense vector of weekly revenue per company and product, newest week first."""
    data = _load_product_chart_data(spark, folder, "company", "week_start")
    return timelines.product_vectors(data, timelines.WEEKS_NEWEST_FIRST)


def weekly_axis(spark: SparkSession, folder: str) -> DataFrame:
    """Return the axis labels for the weekly charts, with nationwide revenue per week."""
    return timelines.weekly_axis(_load_chart_data(spark, folder, "week_start"))


def week_of_month_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate product sales by distribution centre and week of month, omitting empty weeks."""
    return timelines.week_of_month_bars(read_table(spark, folder, "sales_distributor"))


def monthly_country(spark: SparkSession, folder: str) -> DataFrame:
    """Return nationwide monthly revenue."""
    return timelines.monthly_country(_load_chart_data(spark, folder, "month_start"))


def monthly_province(spark: SparkSession, folder: str) -> DataFrame:
    """Return zero-filled monthly revenue per province."""
    return _monthly_bars(spark, folder, "province")


def monthly_city(spark: SparkSession, folder: str) -> DataFrame:
    """Return zero-filled monthly revenue per city, labelled with its province."""
    return _monthly_bars(spark, folder, "city", "province")


def monthly_company(spark: SparkSession, folder: str) -> DataFrame:
    """Return zero-filled monthly revenue per company, labelled with its city."""
    return _monthly_bars(spark, folder, "company", "city")


def monthly_company_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return a dense vector of monthly revenue per company and product, oldest month first."""
    data = _load_product_chart_data(spark, folder, "company", "month_start")
    return timelines.product_vectors(data, timelines.MONTHS_OLDEST_FIRST)


def _load_chart_data(spark: SparkSession, folder: str, *dimensions: str) -> ChartData:
    return build_chart_data(read_sales(spark, folder), dimensions)


def _load_product_chart_data(
    spark: SparkSession, folder: str, *dimensions: str
) -> ChartData:
    return _load_chart_data(spark, folder, *dimensions, *PRODUCT_COLUMNS).stored()


def _monthly_bars(spark: SparkSession, folder: str, *labels: str) -> DataFrame:
    return timelines.monthly_bars(
        _load_chart_data(spark, folder, *labels, "month_start").stored(), *labels
    )
