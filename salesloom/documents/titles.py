"""Description and filter strings that chart clients use to identify a document."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, when

from salesloom.settings import DISTRIBUTOR

# Each chart's graph_description. Clients match these exactly, including the misspellings.
DESCRIPTIONS = {
    "top_locations": "top_performing_location",
    "top_companies": "top_performing_companies",
    "top_products": "top_performing_product",
    "province_map": "all provinces within city",
    "city_map": "map chart all citie at each province level",
    "company_map": "map chart all companies at each city level",
    "company_doughnut": "doughnut graph company level",
    "city_product_bars": "bar_chart top performing location",
    "company_product_bars": "bar_chart top performing company",
    "city_company_bars": "all companies wihtin one city level",
    "company_weekly_bars": "bar_com_weeks",
    "week_of_month_bars": "bar chart showing each company weekly sales",
    "monthly_country": "mobile bar monthly country data",
    "monthly_province": "mobile bar monthly province data",
    "monthly_city": "mobile bar monthly city data",
    "monthly_company": "mobile bar monthly companies data",
    "monthly_company_products": "bar_com_weeks",
    "segment_city": "insight_location",
    "segment_company": "Insight_Company",
    "segment_product": "insight_series",
    "segment_city_company": "insight_city_filter",
}
DISTRIBUTOR_DESCRIPTIONS = {"province_map": "all proinces within city"}

# The filter that each segmentation document belongs to.
SEGMENT_FILTERS = {
    "segment_city": "location",
    "segment_company": "Company",
    "segment_product": "sku_series",
}


def description(graph_type: str) -> Column:
    """Return a chart's graph_description, applying any override for the distributor channel."""
    default_description = lit(DESCRIPTIONS[graph_type])
    if graph_type not in DISTRIBUTOR_DESCRIPTIONS:
        return default_description
    is_distributor = col("channel") == DISTRIBUTOR
    return when(is_distributor, DISTRIBUTOR_DESCRIPTIONS[graph_type]).otherwise(
        default_description
    )
