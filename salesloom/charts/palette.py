"""Product colours, stacks and display order, shared by all product charts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    count,
    dense_rank,
    expr,
    length,
    row_number,
)

from salesloom.functions.choices import cycle, lookup_value
from salesloom.functions.colors import FAMILY_COLORS, SPARE_COLORS, lighten

# Lightening step between consecutive series in a family. Large families use a smaller step.
SERIES_SHADE = 50
LONG_FAMILY_SHADE = 30
LONG_FAMILY_THRESHOLD = 5


def product_palette(lines: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Assign a stack, colours and a display order to each product in a scope.

    The main families have fixed stacks and colours; other products follow, sorted by SKU.
    """
    scope_window = Window.partitionBy(*scope)
    family_window = Window.partitionBy(*scope, "sku")
    fixed_stacks = ((sku, stack) for stack, sku in enumerate(FAMILY_COLORS, start=1))
    unmapped_first_window = scope_window.orderBy(asc_nulls_first("fixed_stack"), "sku")
    shade_step = f"IF(series_count >= {LONG_FAMILY_THRESHOLD}, {LONG_FAMILY_SHADE}, {SERIES_SHADE})"
    fallback_color = cycle(SPARE_COLORS, expr("other_no - 1"))
    products = (
        lines.select(*scope, "sku", "series_num", "product")
        .distinct()
        .withColumn("fixed_stack", lookup_value("sku", fixed_stacks))
        .withColumn("other_no", dense_rank().over(unmapped_first_window))
        .withColumns(
            {
                "stack": expr(
                    f"coalesce(fixed_stack, {len(FAMILY_COLORS)} + other_no)"
                ),
                "base_color": coalesce(
                    lookup_value("sku", FAMILY_COLORS.items()), fallback_color
                ),
                "step": row_number().over(
                    family_window.orderBy(length("series_num"), "series_num")
                ),
                "series_count": count("*").over(family_window),
            }
        )
    )
    return products.select(
        *scope,
        "sku",
        "series_num",
        "product",
        "stack",
        "base_color",
        lighten("base_color", f"(step - 1) * {shade_step}").alias("color"),
        row_number().over(scope_window.orderBy("stack", "step")).alias("product_order"),
    )
