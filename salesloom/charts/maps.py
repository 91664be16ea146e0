"""Map chart data: revenue, shares, markers and colours by province, city and company.

Window functions over a region only run on province- and city-level aggregates. Company-level data
uses joins or counts instead to avoid skew, since one city may hold a large share of the companies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, get, lit, row_number

from salesloom.charts.lines import (
    MEASURES,
    LOCATION_COLUMNS,
    COORDINATE_COLUMNS,
    ChartData,
)
from salesloom.functions.choices import cycle
from salesloom.functions.colors import MAP_COLORS, lighten
from salesloom.functions.numbers import (
    bucket_index,
    exact_sum,
    percentage,
    round_half_even,
    rounded_sum,
    select_for_chart,
)
from salesloom.operators.joins import lookup_join
from salesloom.operators.ordering import approximate_quartiles, compute_quartile_edges
from salesloom.sources.scratch import materialize, materialize_with_stats

BRANCH_KEYS = (*LOCATION_COLUMNS, "company")

# Drill-down levels, indexed by the number of populated key columns.
GEO_LEVELS = ("country", "province", "city", "company")

_EARLIEST_NON_NULL_COORDS_SQL = """
    min(struct(invoice_date, longitude, latitude))
    FILTER (WHERE longitude IS NOT NULL AND latitude IS NOT NULL) AS earliest"""

_EARLIEST_COORDS_SQL = """
    min(struct(invoice_date, isnull(longitude), longitude, isnull(latitude), latitude))
    AS earliest"""


def province_map(data: ChartData) -> DataFrame:
    """Return each province's totals, share of national revenue and colour."""
    country_window = Window.partitionBy(*data.scope)
    color_index = row_number().over(country_window.orderBy("province")) - 1
    provinces = (
        data.totals("province")
        .withColumn("total_revenue", F.sum("amount_million").over(country_window))
        .withColumn("percentage", percentage("amount_million", "total_revenue"))
        .withColumn("province_color", cycle(MAP_COLORS, color_index))
    )
    return select_for_chart(provinces, *provinces.columns)


def city_map(data: ChartData) -> DataFrame:
    """Return each city's totals, share of province revenue, marker size, coordinates and colour.

    Coordinates come from the earliest line with that city name and both coordinates non-null.
    """
    cities = _with_earliest_coordinates(
        _aggregate_cities(data), data.scope, "city"
    ).withColumn("city_percentage", percentage("amount_million", "province_total"))
    return select_for_chart(
        _sized(cities, data.scope),
        *data.scope,
        *LOCATION_COLUMNS,
        *MEASURES,
        "province_total",
        "city_percentage",
        "size_category",
        *COORDINATE_COLUMNS,
        "city_color",
    )


def company_map(data: ChartData) -> DataFrame:
    """Return totals, share of city revenue and marker attributes per company and city.

    Coordinates come from the company's earliest line. Smaller markers use a lighter shade of
    their city's colour.
    """
    branches = data.lines.groupBy(*data.scope, *BRANCH_KEYS).agg(
        *map(rounded_sum, MEASURES), expr(_EARLIEST_COORDS_SQL)
    )
    markers = _sized(
        _with_earliest_coordinates(branches, data.scope, "company"), data.scope
    )
    city_keys = [*data.scope, *LOCATION_COLUMNS]
    cities = _aggregate_cities(data).selectExpr(
        *city_keys, "amount_million AS city_total", "city_color"
    )
    companies = lookup_join(markers, cities, city_keys).withColumns(
        {
            "company_percentage": percentage("amount_million", "city_total"),
            "company_color": lighten("city_color", "20 * (3 - size_category)"),
        }
    )
    return select_for_chart(
        companies,
        *data.scope,
        *BRANCH_KEYS,
        *MEASURES,
        "company_percentage",
        "size_category",
        *COORDINATE_COLUMNS,
        "city_color",
        "company_color",
    )


def approximate_company_sizes(data: ChartData) -> DataFrame:
    """Compute marker sizes from approximate quartiles to avoid sorting all companies."""
    branches = materialize(
        select_for_chart(
            data.totals(*BRANCH_KEYS), *data.scope, *BRANCH_KEYS, "amount_million"
        )
    )
    quartiles = approximate_quartiles("amount_million").alias("edges")
    scope_quartiles = broadcast(branches.groupBy(*data.scope).agg(quartiles))
    return branches.join(scope_quartiles, list(data.scope)).select(
        *branches.columns,
        *(expr(f"edges[{i}] AS q{i + 1}") for i in range(3)),
        bucket_index("amount_million", "edges").alias("size_category"),
    )


def geo_rollup(data: ChartData) -> DataFrame:
    """Return country, province, city and company totals, each with its share of parent revenue."""
    grouping_sets = [
        [*data.scope, *BRANCH_KEYS[:depth]] for depth in range(len(GEO_LEVELS))
    ]
    totals = materialize(
        data.lines.groupingSets(grouping_sets, *data.scope, *BRANCH_KEYS).agg(
            expr(f"{len(BRANCH_KEYS)} - bit_count(grouping_id()) AS depth"),
            exact_sum("line_count"),
            *map(rounded_sum, MEASURES),
        )
    )
    children = totals.selectExpr(
        "*",
        "depth - 1 AS parent_depth",
        "IF(depth > 1, province, NULL) AS parent_province",
        "IF(depth > 2, city, NULL) AS parent_city",
    )
    parents = totals.filter("company IS NULL").selectExpr(
        *data.scope,
        "depth AS parent_depth",
        "province AS parent_province",
        "city AS parent_city",
        "amount_million AS parent_amount",
    )
    parent_keys = [*data.scope, "parent_depth", "parent_province", "parent_city"]
    shares = lookup_join(children, parents, parent_keys).withColumns(
        {
            "geo_level": get(lit(list(GEO_LEVELS)), "depth"),
            "percentage": percentage("amount_million", "parent_amount"),
        }
    )
    return select_for_chart(
        shares,
        *data.scope,
        "geo_level",
        *BRANCH_KEYS,
        "line_count",
        *MEASURES,
        "percentage",
    )


def _aggregate_cities(data: ChartData) -> DataFrame:
    province_window = Window.partitionBy(*data.scope, "province")
    color_index = row_number().over(province_window.orderBy("city")) - 1
    return (
        data.lines.groupBy(*data.scope, *LOCATION_COLUMNS)
        .agg(*map(exact_sum, MEASURES), expr(_EARLIEST_NON_NULL_COORDS_SQL))
        .withColumn("province_total", F.sum("amount_million").over(province_window))
        .withColumn("city_color", cycle(MAP_COLORS, color_index))
        .withColumns(
            {name: round_half_even(name) for name in (*MEASURES, "province_total")}
        )
    )


def _with_earliest_coordinates(
    df: DataFrame, scope: Sequence[str], key_col: str
) -> DataFrame:
    """Add the ``earliest`` coordinates per scope and ``key_col`` to every row of that group."""
    earliest = F.min("earliest").over(Window.partitionBy(*scope, key_col))
    with_earliest = df.withColumn("earliest", earliest)
    return with_earliest.select("*", "earliest.longitude", "earliest.latitude").drop(
        "earliest"
    )


def _sized(df: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Add ``size_category``: the row's revenue quartile (0 to 3) within its scope."""
    materialized = materialize_with_stats(df)
    edges = compute_quartile_edges(materialized, scope, "amount_million")
    with_edges = lookup_join(
        materialized.rows,
        materialized.narrowed(edges) if materialized.is_small else edges,
        scope,
    )
    return with_edges.withColumn(
        "size_category", bucket_index("amount_million", "edges")
    ).drop("edges")
