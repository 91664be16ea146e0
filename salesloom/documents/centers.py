"""Chart layout for each distribution centre's weekly sales, grouped by month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, lit

from salesloom.charts.lines import PRODUCT_COLUMNS
from salesloom.charts.palette import product_palette
from salesloom.charts.timelines import week_of_month_bars
from salesloom.documents.pages import Pager
from salesloom.documents.titles import description
from salesloom.functions.choices import lookup_value
from salesloom.functions.dates import month_label
from salesloom.functions.labels import product_label, sku_label
from salesloom.functions.records import json_object, collect_ordered_list, build_struct
from salesloom.functions.text import strip
from salesloom.operators.joins import lookup_join
from salesloom.settings import DEFAULTS, DISTRIBUTOR, Settings
from salesloom.sources.inputs import literal_rows

# This chart overrides the default stacking order of the main product families.
_STACKS = {"Booster A": 1, "Booster B": 2, "Starter Deck": 3}


def render_centers(sales: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Render distributor sales as document pages, nested by centre, month and product."""
    weekly_sales = (
        week_of_month_bars(sales)
        .groupBy("center", "month_start", "product")
        .agg(expr("sort_array(collect_list((week_of_month, amount))) AS weeks"))
        .withColumn(
            "labels", expr("transform(weeks, week -> 'week ' || week.week_of_month)")
        )
    )
    dataset = build_struct(
        data="weeks.amount",
        backgroundColor="color",
        product_name="product",
        stack="stack",
    )
    month_entry = build_struct(
        month=month_label("month_start"),
        dataForGraph=build_struct(label="labels", datasets="datasets"),
    )
    centers = (
        lookup_join(weekly_sales, _product_styles(sales), ["product"])
        .groupBy("center", "month_start", "labels")
        .agg(collect_ordered_list("product", dataset).alias("datasets"))
        .groupBy(lit(DISTRIBUTOR).alias("category"), "center")
        .agg(collect_ordered_list("month_start", month_entry).alias("details"))
    )
    scopes = literal_rows(sales.sparkSession, [[DISTRIBUTOR]], {"category": "string"})
    pager = Pager(scopes, settings.page_size)
    pages = pager.pages(
        centers, ["center"], build_struct(CompanyName="center", details="details")
    )
    body = json_object(
        graph_description=description("week_of_month_bars"), data="entries"
    )
    return pager.bodies(pages, body)


def _product_styles(sales: DataFrame) -> DataFrame:
    normalized_columns = {
        "channel": lit(DISTRIBUTOR),
        "sku": sku_label(),
        "series_num": strip("series_num"),
    }
    products = sales.select(*PRODUCT_COLUMNS).distinct().withColumns(normalized_columns)
    palette = product_palette(
        products.withColumn("product", product_label("sku")), ["channel"]
    )
    stack = coalesce(lookup_value("sku", _STACKS.items()), "stack")
    return palette.select("product", "color", stack.alias("stack"))
