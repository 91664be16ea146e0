"""Tests for column expressions using hand-picked values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, expr, lit, transform

from salesloom.documents.pages import group_entries
from salesloom.functions import cells, dates, numbers, products, text
from salesloom.functions.colors import lighten
from salesloom.functions.records import merge_json_objects
from salesloom.settings import DEFAULTS, Settings
from salesloom.sources.inputs import literal_rows
from tests.support import override_spark_conf


@pytest.fixture
def maps(spark):
    """Return a helper asserting that an expression on ``x`` maps inputs to expected values."""

    def assert_mapping(expression, expected: dict, data_type: str = "string") -> None:
        df = literal_rows(spark, [[key] for key in expected], {"x": data_type})
        assert dict(df.select("x", expression).collect()) == expected

    return assert_mapping


def test_title_case_capitalizes_after_any_non_letter(maps):
    texts = ["O'DELU-RAM", "kab. éda  ñum", "3RD (b)", "PLAIN WORDS", "a-- b"]
    texts += ["ΟΔΟΣ", "", " \tx\xa0", "x\n"]
    maps(
        text.title_case("x"),
        {value: value.strip().title() for value in texts} | {None: None},
    )


def test_strip_removes_only_leading_and_trailing_unicode_whitespace(maps):
    zero_width_space = "\N{ZERO WIDTH SPACE}"
    padded = f"{text.WHITE_SPACE}a \xa0b{text.WHITE_SPACE}"
    maps(text.strip("x"), {padded: "a \xa0b", zero_width_space: zero_width_space})


def test_parse_iso_date_accepts_only_complete_valid_dates(maps):
    invalid = [
        "2021-02-29",
        "2021-2-3",
        "2021-02-03\n",
        " 2021-02-03",
        "0000-01-01",
        "2021",
    ]
    invalid += ["", None]
    maps(
        dates.parse_iso_date("x"),
        {"2020-02-29": dt.date(2020, 2, 29)} | dict.fromkeys(invalid),
    )


def test_week_of_month_ranges_from_one_to_six(maps):
    weeks = {
        dt.date(2020, 8, day): week
        for day, week in [(1, 1), (2, 1), (3, 2), (30, 5), (31, 6)]
    }
    maps(dates.week_of_month("x"), weeks, "date")


def test_week_label_is_consistent_across_year_boundary(maps):
    label = "2020-12-28 to 2021-01-03 week 53"
    expected = {dt.date(2020, 12, 28): label, dt.date(2021, 1, 3): label}
    maps(dates.week_label(dates.week_start("x")), expected, "date")


def test_utc_day_ignores_session_time_zone(spark):
    with override_spark_conf(spark, {"spark.sql.session.timeZone": "Asia/Jakarta"}):
        df = spark.sql("SELECT TIMESTAMP '2021-03-12 23:30:00Z' AS x")
        assert df.select(dates.utc_day("x")).first()[0] == dt.date(2021, 3, 12)


def test_ties_round_half_to_even(maps):
    ties = {"0.125": "0.12", "0.135": "0.14", "-0.125": "-0.12", "0.12500001": "0.13"}
    maps(
        numbers.round_half_even("x"),
        {Decimal(k): Decimal(v) for k, v in ties.items()},
        "decimal(18,8)",
    )
    maps(numbers.rounded_mean("x", "2"), {1: 0, 3: 2, 5: 2}, "int")
    maps(
        numbers.percentage("x", "800"), {1: Decimal("0.12"), 3: Decimal("0.38")}, "int"
    )


def test_percentage_of_large_total_keeps_precision_near_tie(maps):
    just_above_tie = {Decimal("1000000000.01"): Decimal("0.13")}
    maps(numbers.percentage("x", "800000000000"), just_above_tie, "decimal(18,2)")


def test_percentage_is_null_for_zero_denominator(maps):
    maps(numbers.percentage("1", "x"), {0: None}, "int")


def test_parses_numeric_cells(maps):
    invalid = dict.fromkeys(["1,250", "NaN", "1e3", "1.234", " 1", "1\n", "", "1" * 14])
    valid = {"-0.5": Decimal("-0.5"), "007": 7}
    maps(cells.number("x"), invalid | valid | {"-": None, None: None})
    maps(cells.parse_number_or_zero("x"), invalid | valid | {"-": 0, None: 0})


def test_product_family_uses_first_matching_rule(maps):
    families = {
        "Starter Box": "BOOSTER B",
        "set a b": "BOOSTER A",
        "starter": "STARTER DECK",
    }
    maps(products.product_family("x", DEFAULTS), families | {"Sleeves": "Sleeves"})
    custom_settings = Settings(family_rules=(("STARTER", "DECK"),))
    maps(products.product_family("x", custom_settings), {"Starter Box": "DECK"})
    maps(products.product_series("x"), {"Set 23": "2", "Sleeves": "1"})


def test_packs_per_carton_uses_configured_sizes(maps):
    maps(
        products.packs_per_carton("x", DEFAULTS),
        {"STARTER DECK": 120, "Tin": 720, None: 720},
    )
    maps(
        products.packs_per_carton("x", Settings(carton_sizes=())), {"STARTER DECK": 720}
    )


def test_lighten_zero_pads_and_clamps_channels(maps):
    maps(lighten("x", "10"), {"#0001fa": "#0a0bff"})


def test_merge_json_objects_skips_empty_objects(maps):
    merged = merge_json_objects(lit('{"a":{}}'), col("x"))
    maps(merged, {"{}": '{"a":{}}', '{"b":"}"}': '{"a":{},"b":"}"}'})


def test_merge_json_objects_preserves_multibyte_characters(maps):
    maps(
        merge_json_objects(col("x"), lit('{"é":1}')), {'{"😀":"ß"}': '{"😀":"ß","é":1}'}
    )


def test_group_entries_groups_consecutive_equal_keys(maps):
    entries = expr(
        "transform(from_json(x, 'array<string>'), (city, at) -> struct(city, at))"
    )
    expected = {
        "[]": [],
        '["a"]': [[0]],
        '["a", "b"]': [[0], [1]],
        '[null, null, "a", "b", "b", "b"]': [[0, 1], [2], [3, 4, 5]],
    }
    maps(transform(group_entries(entries, "city"), lambda group: group["at"]), expected)
