"""JSON layouts for the web client. Key names, including 'longtitude', follow the client's schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    map_from_entries,
    size,
    struct,
    transform,
)

from salesloom.charts import maps, products, timelines
from salesloom.charts.lines import MEASURES, LOCATION_COLUMNS, ChartData
from salesloom.charts.rankings import best_first
from salesloom.documents.pages import Pager, group_entries
from salesloom.documents.titles import description
from salesloom.functions.numbers import amount_or_zero, select_for_chart
from salesloom.functions.records import (
    aggregate_lists,
    json_object_with_raw,
    json_list,
    json_object,
    to_json_with_nulls,
    json_vector,
    collect_ordered_list,
    merge_json_objects,
    build_struct,
)
from salesloom.operators.joins import lookup_join

# Maps internal column names to client field names, where they differ.
CLIENT_FIELD_NAMES = {
    "company": "customer_name",
    "product": "product_name",
    "longitude": "longtitude",
    "province_total": "province_total_amount_million",
}

_DOUGHNUT_RINGS_SQL = """
    transform(sku_level, family -> named_struct(
        'sku', family.sku,
        'sku_total_amount_million', family.sku_total,
        'sku_percentage', family.sku_percentage,
        'backgroundColor', family.base_color,
        'data', transform(family.data, slice -> named_struct(
            'series_num', slice.series,
            'qty_mc', slice.qty_mc,
            'series_total_amount_million', slice.amount_million,
            'series_percentage', slice.series_percentage))))"""


def ranking(
    data: ChartData, pager: Pager, graph_type: str, labels: tuple[str, ...]
) -> DataFrame:
    """Render sales totals grouped by ``labels``, highest ranked first."""
    totals = data.totals(*labels)
    entry = _entry(*labels, *MEASURES)
    pages = pager.pages(
        select_for_chart(totals, *totals.columns), best_first(labels), entry
    )
    return pager.bodies(pages, _listing(graph_type, "NA"))


def province_map(data: ChartData, pager: Pager, graph_type: str) -> DataFrame:
    """Render sales by province, along with the country's total revenue."""
    province = _entry("province", *MEASURES, "province_color", "percentage")
    entry = build_struct(total="total_revenue", province=province)
    body = json_object(
        total_revenue="coalesce(get(entries, 0).total, 0)",
        output="entries.province",
        graph_description=description(graph_type),
    )
    return pager.bodies(pager.pages(maps.province_map(data), ["province"], entry), body)


def city_map(data: ChartData, pager: Pager, graph_type: str) -> DataFrame:
    """Render city map markers, ordered by province."""
    entry = _entry(
        *LOCATION_COLUMNS,
        *MEASURES,
        "city_color",
        "city_percentage",
        "longitude",
        "latitude",
        "province_total",
        "size_category",
    )
    pages = pager.pages(maps.city_map(data), LOCATION_COLUMNS, entry)
    return pager.bodies(pages, _listing(graph_type, "None"))


def company_map(data: ChartData, pager: Pager, graph_type: str) -> DataFrame:
    """Render company map markers, ordered by province and city."""
    entry = _entry(
        *maps.BRANCH_KEYS,
        *MEASURES,
        "size_category",
        "company_percentage",
        "city_color",
        "company_color",
        "longitude",
        "latitude",
    )
    pages = pager.pages(maps.company_map(data), maps.BRANCH_KEYS, entry)
    return pager.bodies(pages, _listing(graph_type, "None"))


def company_doughnut(data: ChartData, pager: Pager, graph_type: str) -> DataFrame:
    """Render a doughnut per company and city. Each product family's share also gets its own key."""
    header = json_object(
        company_name="company",
        comp_total_value="company_total",
        province="province",
        city="city",
    )
    entry = merge_json_objects(
        header,
        to_json_with_nulls(col("sku_percent")),
        json_object(sku_level=_DOUGHNUT_RINGS_SQL),
    )
    output = expr("""'{"output":[' || array_join(entries, ',') || ']}'""")
    body = merge_json_objects(
        output, json_object(graph_description=description(graph_type))
    )
    return pager.bodies(
        pager.pages(products.nested_doughnut(data), maps.BRANCH_KEYS, entry), body
    )


def product_bars(
    data: ChartData, pager: Pager, graph_type: str, label: str
) -> DataFrame:
    """Render one bar per value of ``label``, with one dataset per product."""
    body = json_object(
        graph_description=description(graph_type),
        **_transpose_bars(col("entries"), label),
    )
    return pager.bodies(_bar_pages(data, pager, [label]), body)


def city_company_bars(data: ChartData, pager: Pager, graph_type: str) -> DataFrame:
    """Render a bar chart of each city's companies, keyed by city name."""
    city_entries = transform(
        group_entries(col("entries"), "city"),
        lambda bars: build_struct(
            key=bars[0]["city"], value=build_struct(**_transpose_bars(bars, "company"))
        ),
    )
    body = merge_json_objects(
        json_object(graph_description=description(graph_type)),
        to_json_with_nulls(map_from_entries(city_entries)),
    )
    return pager.bodies(_bar_pages(data, pager, ["city", "company"]), body)


def company_weekly_bars(data: ChartData, pager: Pager, graph_type: str) -> DataFrame:
    """Render one chart per company, with a bar for every week."""
    pages = company_timelines(data, pager, timelines.WEEKS_NEWEST_FIRST)
    body = json_object_with_raw(
        {"data": json_list("entries")}, graph_description=description(graph_type)
    )
    return pager.bodies(pages, body)


def company_timelines(data: ChartData, pager: Pager, axis: timelines.Axis) -> DataFrame:
    """Build pages of per-company JSON with axis labels and product datasets, Starter Decks first."""
    sort_key = expr("struct(NOT contains(product, 'Starter Deck'), product)")
    purchased_products = collect_ordered_list(
        sort_key, struct("product", "color", "stack", "amounts")
    )
    series = timelines.company_products(data, axis)
    companies = aggregate_lists(
        series, [*data.scope, "company"], purchased_products.alias("bought")
    )
    pages = pager.pages(companies, ["company"], struct("company", "bought"))

    def build_dataset_json(product: Column) -> Column:
        return json_object_with_raw(
            {"data": json_vector(product["amounts"], axis.position, size("periods"))},
            label=product["product"],
            backgroundColor=product["color"],
            stack=product["stack"],
        )

    def build_chart_json(entry: Column) -> Column:
        datasets = json_list(transform(entry["bought"], build_dataset_json))
        raw_fields = {"labels": col("labels"), "datasets": datasets}
        return json_object_with_raw(raw_fields, customer_name=entry["company"])

    axes = timelines.scope_axes(data, axis).withColumn(
        "labels", to_json_with_nulls(col("labels"))
    )
    pages_with_axes = lookup_join(pages, axes, data.scope)
    return pages_with_axes.withColumn("entries", transform("entries", build_chart_json))


def _entry(*columns: str) -> Column:
    return build_struct(
        **{CLIENT_FIELD_NAMES.get(name, name): name for name in columns}
    )


def _listing(graph_type: str, filter_links: str) -> Column:
    return json_object(
        graph_description=description(graph_type),
        filter_links=lit(filter_links),
        output="entries",
    )


def _bar_pages(data: ChartData, pager: Pager, labels: list[str]) -> DataFrame:
    bars = products.product_amounts(data, labels)
    pages = pager.pages(bars, labels, struct(*labels, "amounts"))
    return pager.with_axis(
        pages, data.palette, struct("product_order", "product", "color")
    )


def _transpose_bars(bars: Column, label: str) -> dict[str, Column]:
    """Transpose bars into a labels array and one dataset per product, with a value for each bar."""

    def build_dataset(tick: Column) -> Column:
        values = transform(
            bars, lambda bar: amount_or_zero(bar["amounts"], tick["product"])
        )
        return build_struct(
            label=tick["product"], data=values, backgroundColor=tick["color"]
        )

    return {"labels": bars[label], "datasets": transform("axis", build_dataset)}
