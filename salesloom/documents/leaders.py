"""Compact top-N leaderboard documents, for clients that do not need the full rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, from_json, lit, struct

from salesloom.charts.lines import (
    MEASURES,
    LOCATION_COLUMNS,
    PRODUCT_COLUMNS,
    build_chart_data,
)
from salesloom.charts.rankings import best
from salesloom.functions.records import json_object, collect_ordered_list
from salesloom.settings import CHANNELS, DEFAULTS, DIRECT, Settings
from salesloom.sources.inputs import union_all

DEFAULT_TOP_N = 100

# Each ranking's label columns, the sales dimensions they are derived from, and its channels.
_RANKINGS = {
    "top_locations": (LOCATION_COLUMNS, LOCATION_COLUMNS, (DIRECT,)),
    "top_companies": (("company",), ("company",), CHANNELS),
    "top_products": (("product",), PRODUCT_COLUMNS, CHANNELS),
}

_OUTPUT_SCHEMA = """output array<struct<
    city string, company string, product string, qty_mc double, amount_million double>>"""


def render_leaderboards(
    sales: DataFrame, top_n: int = DEFAULT_TOP_N, settings: Settings = DEFAULTS
) -> DataFrame:
    """Render one ``json_file`` per channel and ranking, with its first ``top_n`` rows in order."""

    def render_ranking(graph_type: str) -> DataFrame:
        labels, dimensions, channels = _RANKINGS[graph_type]
        data = build_chart_data(
            sales.filter(col("channel").isin(*channels)), dimensions, settings=settings
        )
        body = json_object(
            graph_description=lit(graph_type),
            filter_links=lit("NA"),
            output=collect_ordered_list("place", struct(*labels, *MEASURES)),
        )
        top_by_channel = best(data, labels, top_n).groupBy("channel")
        return top_by_channel.agg(
            lit(graph_type).alias("graph_type"), body.alias("json_file")
        )

    return union_all(map(render_ranking, _RANKINGS))


def with_parsed_entries(documents: DataFrame) -> DataFrame:
    """Parse each document's JSON and add ``labels``, ``amounts`` and ``quantities`` arrays."""
    return documents.withColumn(
        "output", from_json("json_file", _OUTPUT_SCHEMA)["output"]
    ).selectExpr(
        *documents.columns,
        "transform(output, entry -> coalesce(entry.city, entry.company, entry.product)) AS labels",
        "output.amount_million AS amounts",
        "output.qty_mc AS quantities",
    )
