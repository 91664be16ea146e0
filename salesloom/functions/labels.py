"""Column expressions that format customer, location and product labels for charts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, lit, lower, when

from salesloom.functions.text import before, strip, title_case
from salesloom.settings import DIRECT, DISTRIBUTOR, UNKNOWN_CITY

# Per-channel delimiter that precedes the branch or centre code at the end of a customer name.
BRANCH_MARKERS = {DIRECT: "(", DISTRIBUTOR: "-("}


def strip_branch(channel: str) -> Column:
    """Remove the branch suffix from ``customer_name`` so branches roll up to their company.

    The result is not trimmed.
    """
    return before("customer_name", BRANCH_MARKERS[channel])


def strip_district() -> Column:
    """Remove the optional comma-separated district from ``city``, without trimming."""
    return before("city", ",")


def city_label() -> Column:
    """Return ``city`` in title case, without its district."""
    return title_case(coalesce(strip_district(), lit(UNKNOWN_CITY)))


def province_label() -> Column:
    """Return ``province`` in title case, or 'Unknown' if it is null or the string 'NaN'."""
    is_known = lower(strip("province")) != "nan"
    return when(is_known, title_case("province")).otherwise("Unknown")


def sku_label() -> Column:
    """Return ``sku`` in title case."""
    return title_case("sku")


def product_label(sku: Column | str) -> Column:
    """Combine a product family with ``series_num``, e.g. 'Booster A; Series 2'."""
    return concat(sku, lit("; Series "), strip("series_num"))
