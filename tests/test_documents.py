"""Tests for client-facing JSON documents, pagination and request serving."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from salesloom import Warehouse
from salesloom.documents.catalog import summarize_documents
from salesloom.plans.serving import BadRequest, ChartRequest, serve_request
from salesloom.queries import sql
from tests.awkward_tables import write_tables
from tests.support import (
    assert_same_rows,
    duckdb_from_folder,
    collect_records,
    make_sale,
    sql_rows,
    collect_tuples,
)

TODAY = dt.date(2021, 3, 26)
BOOSTER = "Booster A; Series 1"
STARTER = "Starter Deck; Series 1"
SALES = [
    make_sale("2021-02-20", "3", longitude=106.5, latitude=-6.5),
    make_sale("2021-03-01", "1", sku="STARTER DECK"),
    make_sale(
        "2021-03-02",
        "4",
        customer_id="2",
        customer_name='É "B"',
        city="DESA",
        province=None,
    ),
]


@pytest.fixture(scope="module")
def tiny_tables(tmp_path_factory) -> str:
    tables = {"sales_direct": SALES, "sales_distributor": SALES}
    return write_tables(tmp_path_factory.mktemp("tiny"), tables)


def test_date_range_without_sales_builds_empty_documents_once(
    spark, tiny_tables, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path), tiny_tables)
    request = ChartRequest.parse(
        "web", "DIRECT", None, "2020-01-01", dt.date(2020, 1, 2)
    )
    first = serve_request(warehouse, request, TODAY)
    assert (
        collect_tuples(
            summarize_documents(first.pages), "record_count", "total_million"
        )
        == [(0, 0)] * 11
    )
    second = serve_request(warehouse, request, TODAY + dt.timedelta(1))
    assert (first.built, second.built) == (True, False)
    assert collect_tuples(second.pages) == collect_tuples(first.pages)


def test_preset_and_segment_requests_return_latest_documents(
    spark, medium_tables, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path), medium_tables)
    connection = duckdb_from_folder(medium_tables)
    preset_filter = (
        "WHERE doc_target = 'mobile' AND category = 'direct' AND dt_range = '3_month'"
    )
    for request, name, where_clause in [
        (
            ChartRequest.parse("mobile", "direct", "3_month", "", ""),
            "preset",
            preset_filter,
        ),
        (
            ChartRequest.parse("web", "RFM", from_date="junk"),
            "segment",
            "WHERE doc_target = 'web'",
        ),
    ]:
        expected = sql_rows(
            connection,
            f"{sql.build_statement(f'latest_{name}_documents')} {where_clause}",
        )
        actual_df = serve_request(warehouse, request, TODAY).pages.select(*expected[0])
        assert_same_rows(collect_records(actual_df), expected)


@pytest.mark.parametrize(
    "sent",
    [
        ("watch", "direct", None, "", ""),
        ("web", "export", None, "", ""),
        ("web", "direct", None, "2021-01-01", ""),
        ("web", "direct", None, "20210101", "20210102"),
        ("web", "direct", None, "2021-02-01", "2021-02-30"),
        ("web", "direct", None, "2021-02-02", "2021-02-01"),
    ],
)
def test_invalid_requests_are_rejected(sent):
    with pytest.raises(BadRequest):
        ChartRequest.parse(*sent)
