"""Colour palettes expected by the chart clients, and a shading helper."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Provinces on the country map and cities on a province map, in assignment order.
MAP_COLORS = (
    "#ed5565 #006b72 #ff8000 #142f4b #881e00 #44b5bc #ffbf41 #0669b4 "
    "#cc4d8b #00a37b #a1b746 #693e00 #005700 #76079c #5d9cec #6c6da3"
).split()

# The main product families in stacking order, and fallback colours for other products.
FAMILY_COLORS = {
    "Starter Deck": "#0068bd",
    "Booster A": "#101214",
    "Booster B": "#fa0729",
}
SPARE_COLORS = "#00bd33 #c5704b #bd009c #8b4513 #8b8113".split()

# Month colours for the mobile charts, oldest first.
MONTH_COLORS = "#032762 #064181 #0b5ea3 #367dc6 #609ee9 #7db0f0 #b1d0f6".split()

# Customer segments from best to worst, each with a (base, light) colour pair.
SEGMENT_COLORS = {
    "The Star Performer": ("#5d9cec", "#c5e0ff"),
    "High Spender": ("#ed5565", "#ffcfd5"),
    "Loyal Spender": ("#ff9b21", "#ffdfb6"),
    "Low Spender": ("#14404b", "#cfcfcf"),
}


def lighten(color: str, amount: str) -> Column:
    """Add ``amount`` to each RGB channel of a #rrggbb colour. Both arguments are SQL expressions."""
    red, green, blue = (
        f"least(255, int(conv(substr({color}, {start}, 2), 16, 10)) + ({amount}))"
        for start in (2, 4, 6)
    )
    return expr(f"format_string('#%02x%02x%02x', {red}, {green}, {blue})")
