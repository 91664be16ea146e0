"""Tests for the physical plan properties that jobs need to scale to large datasets."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, lit, size, spark_partition_id

from salesloom.charts.lines import PRODUCT_COLUMNS, build_chart_data
from salesloom.charts.windows import DateWindow
from salesloom.documents.assembly import assign_part_numbers
from salesloom.documents.pages import Pager
from salesloom.functions.records import json_object_with_raw, json_object, json_vector
from salesloom.queries import charts, history
from salesloom.sources.inputs import read_sales
from tests.support import override_spark_conf, collect_tuples


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def test_date_window_scans_one_table_with_column_pruning_and_pushdown(
    spark, small_tables, plan_of
):
    january = DateWindow("direct", "january", dt.date(2021, 1, 1), dt.date(2021, 1, 31))
    chart_data = build_chart_data(
        read_sales(spark, small_tables), ["province"], [january]
    )
    plan = plan_of(chart_data.totals("province"))
    (read_schema,) = re.findall(r"ReadSchema: (.*)", plan)
    expected_columns = {
        "customer_name",
        "invoice_date",
        "province",
        "qty_mc",
        "amount_million",
    }
    assert set(re.findall(r"(\w+):", read_schema)) == expected_columns
    assert "GreaterThanOrEqual(invoice_date,2021-01-01)" in plan
    assert "LessThanOrEqual(invoice_date,2021-01-31)" in plan


@pytest.mark.parametrize("query", [charts.chart_lines, history.stored_problem_rows])
def test_row_level_queries_avoid_shuffles_and_python_udfs(
    spark, small_tables, plan_of, query
):
    plan = plan_of(query(spark, small_tables))
    assert count_shuffles(plan) == 0
    assert "Python" not in plan


@pytest.mark.parametrize(
    "query", [charts.company_doughnut_nested, charts.city_company_bars]
)
def test_company_charts_shuffle_preaggregated_sales_once(
    spark, small_tables, plan_of, query
):
    assert count_shuffles(plan_of(query(spark, small_tables))) == 1


def test_totals_at_stored_grain_are_not_reaggregated(spark, odd_tables, plan_of):
    dimensions = ("company", *PRODUCT_COLUMNS)
    daily = build_chart_data(read_sales(spark, odd_tables), (*dimensions, "day"))
    rollup = daily.coarser(dimensions).stored()
    assert "Aggregate" not in plan_of(rollup.totals(*dimensions))
    for grain in (dimensions, ("company",)):
        assert collect_tuples(rollup.totals(*grain)) == collect_tuples(
            daily.totals(*grain)
        )


def test_pager_distributes_small_entries_across_partitions(spark):
    df = spark.range(120_000).selectExpr("'direct' AS channel", "id")
    pages_df = Pager(df.select("channel").limit(1), 1000).pages(df, ["id"], col("id"))
    partition_counts_df = pages_df.groupBy(spark_partition_id()).agg(
        F.sum(size("entries"))
    )
    entry_counts = [count for _, count in partition_counts_df.collect()]
    assert sum(entry_counts) == 120_000 and max(entry_counts) < 25_000


@pytest.mark.parametrize(
    "sold", [{}, {0: 1.5}, {4: -2e7}, {3: 0.01, 0: 10.0, 2: 0.0, 4: 1e15}]
)
def test_sparse_timeline_serializes_to_dense_json_array(spark, sold):
    map_args = (lit(item) for pair in sold.items() for item in pair)
    vector = json_vector(
        create_map(*map_args).cast("map<int,double>"), lambda i: i, lit(5)
    )
    # Synthetic name that mimics the enclosing JSON syntax.
    name = lit('é\\","_end":0}')
    dense = json_object(name=name, data=lit([sold.get(i, 0.0) for i in range(5)]))
    actual, expected = (
        spark.range(1)
        .select(json_object_with_raw({"data": vector}, name=name), dense)
        .first()
    )
    assert actual == expected


def test_assign_part_numbers_does_not_shuffle_fragments(spark, plan_of):
    fragments_df = spark.range(500).selectExpr(
        "id",
        "IF(id < 490, 'a', 'b') AS body",
        "array(id div 7, id) AS place",
        "10L AS bytes",
    )
    with override_spark_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "1KB"}):
        numbered_df = assign_part_numbers(fragments_df, part_bytes=1000)
        assert count_shuffles(plan_of(numbered_df)) == 0
        actual = collect_tuples(numbered_df, "id", "part")
    assert actual == [(n, n // 100 + 1 if n < 490 else 1) for n in range(500)]


def test_top_companies_limit_is_applied_before_shuffle(spark, small_tables, plan_of):
    plan = plan_of(charts.top_companies_by_preset(spark, small_tables))
    assert "row_number(), 10, Partial" in plan
