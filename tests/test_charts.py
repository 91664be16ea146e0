"""Example-based tests for the most error-prone chart rules."""

from __future__ import annotations

import datetime as dt

import pytest
from salesloom.charts import maps
from salesloom.charts.lines import (
    LOCATION_COLUMNS,
    PRODUCT_COLUMNS,
    build_chart_data,
    clean_lines,
)
from salesloom.charts.windows import preset_windows
from salesloom.sources.inputs import union_channels
from tests.support import make_sale, make_table_df, collect_tuples


@pytest.fixture
def sales_of(spark):
    def make_sales_df(*lines: dict, channel: str = "direct"):
        return union_channels(
            {channel: make_table_df(spark, f"sales_{channel}", lines)}
        )

    return make_sales_df


@pytest.mark.parametrize(
    ("channel", "company"), [("direct", "DC"), ("distributor", "DC (N)")]
)
def test_name_normalization_is_channel_specific(sales_of, channel, company):
    sale = make_sale(
        customer_name=" DC (N)-(G1)", city="O'DELU-RAM , KAB.", province="NaN"
    )
    cleaned_df = clean_lines(sales_of(sale, channel=channel))
    assert collect_tuples(cleaned_df, "company", *LOCATION_COLUMNS) == [
        (company, "Unknown", "O'Delu-Ram")
    ]


def test_week_spanning_a_cutoff_is_split_between_presets(sales_of):
    sales_df = sales_of(
        make_sale("2021-02-01", "1"),
        make_sale("2021-02-02", "2"),
        make_sale("2021-03-05", "4"),
    )
    windows = preset_windows(sales_df)
    assert windows[-1].first_day == dt.date(2021, 2, 2)
    totals_df = build_chart_data(sales_df, ["week_start"], windows).totals()
    expected = [("1_month", 6), ("3_month", 7), ("6_month", 7)]
    assert collect_tuples(totals_df, "dt_range", "amount_million") == expected


def test_geo_rollup_aggregates_before_rounding(sales_of):
    sales_df = sales_of(
        *(make_sale(million="0.014", customer_name=name) for name in "AB")
    )
    rollup_df = maps.geo_rollup(build_chart_data(sales_df, maps.BRANCH_KEYS))
    assert collect_tuples(rollup_df, "geo_level", "amount_million", "percentage") == [
        ("city", 0.03, 100),
        ("company", 0.01, 33.33),
        ("company", 0.01, 33.33),
        ("country", 0.03, None),
        ("province", 0.03, 100),
    ]


def test_palette_orders_main_families_first_and_lightens_later_series(sales_of):
    products = [
        ("Album", "1"),
        ("BOOSTER A", "10"),
        ("booster a", "9"),
        ("STARTER DECK", "1"),
    ]
    sales_df = sales_of(
        *(make_sale(sku=sku, series_num=series) for sku, series in products)
    )
    palette_df = build_chart_data(sales_df, PRODUCT_COLUMNS).palette.rows
    assert collect_tuples(palette_df, "product_order", "product", "stack", "color") == [
        (1, "Starter Deck; Series 1", 1, "#0068bd"),
        (2, "Booster A; Series 9", 2, "#101214"),
        (3, "Booster A; Series 10", 2, "#424446"),
        (4, "Album; Series 1", 4, "#00bd33"),
    ]
