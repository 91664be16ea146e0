"""Derive product family, series and carton size from a report's product heading."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, regexp_substr, when

from salesloom.functions.choices import lookup_value
from salesloom.settings import Settings


def first_digit(text: Column | str) -> Column:
    """Extract the first digit (0-9) from a string, or null if there is none."""
    return regexp_substr(text, lit("[0-9]"))


def product_family(heading: str, settings: Settings) -> Column:
    """Return the family of the first matching rule, falling back to the heading itself."""
    upper = F.upper(heading)
    matches = (
        when(upper.contains(keyword), family)
        for keyword, family in settings.family_rules
    )
    return coalesce(*matches, heading)


def product_series(heading: str) -> Column:
    """Extract a heading's series number, defaulting to '1' as the first series is unnumbered."""
    return coalesce(first_digit(heading), lit("1"))


def packs_per_carton(sku: str, settings: Settings) -> Column:
    """Return the number of packs per master carton for a product family."""
    return coalesce(
        lookup_value(sku, settings.carton_sizes), lit(settings.default_carton_size)
    )
