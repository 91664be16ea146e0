"""Tests that executors export stored pages as full document bodies, idempotently and atomically."""

from __future__ import annotations

import datetime as dt
import json
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from salesloom import Warehouse, cli
from salesloom.documents.assembly import IncompleteDocumentError
from salesloom.plans import document_export
from salesloom.plans.document_export import export_documents
from salesloom.schemas import CHART_DOC, to_ddl
from salesloom.segments.methods import cluster_by_rule
from salesloom.sources.files import FileStore
from tests.support import make_document, make_table_df

TODAY = dt.date(2021, 3, 26)


def read_exported_bytes(export_record) -> bytes:
    return b"".join(Path(part).read_bytes() for part in export_record["parts"])


def list_body_files(warehouse: Warehouse) -> set[str]:
    return set(map(str, Path(warehouse.root).rglob("part-*.txt")))


def make_listing_pages(
    spark, page_numbers: list[int], page_count: int = 3, entry: str = "é"
) -> DataFrame:
    rows = [
        make_document(
            page_no=n,
            page_count=page_count,
            json_file=json.dumps({"output": [n, entry]}),
        )
        for n in page_numbers
    ]
    return make_table_df(spark, "chart_doc", rows)


def test_skewed_city_is_exported_in_size_bounded_parts(
    spark, warehouse, either_size, monkeypatch
):
    def make_bar_chart(*companies: int) -> dict:
        datasets = [
            {"label": str(n), "data": [n * c or None for c in companies]}
            for n in range(3)
        ]
        return {"labels": [f'"{c}", é😀\n' for c in companies], "datasets": datasets}

    header = {"graph_description": "bars"}
    hot_city = 'Hot "City"'
    pages = [header | {hot_city: make_bar_chart(page)} for page in range(1, 101)]
    pages[0], pages[-1] = header | {"Zeta": make_bar_chart(0)} | pages[0], pages[-1] | {
        "Alpha": make_bar_chart(0)
    }
    rows = [
        make_document(
            graph_type="city_company_bars",
            page_no=n,
            page_count=100,
            json_file=json.dumps(p),
        )
        for n, p in enumerate(pages, start=1)
    ]
    pages_df = spark.createDataFrame(rows[::-1], to_ddl(CHART_DOC))
    with monkeypatch.context() as patch:
        for collect_method in ("collect", "toLocalIterator", "toArrow", "toPandas"):
            patch.setattr(type(pages_df), collect_method, None)
        exported_df = export_documents(warehouse, pages_df, part_bytes=300)
    (row,) = exported_df.collect()
    expected = header | {
        "Zeta": make_bar_chart(0),
        hot_city: make_bar_chart(*range(1, 101)),
        "Alpha": make_bar_chart(0),
    }
    assert list(json.loads(read_exported_bytes(row)).items()) == list(expected.items())
    assert row.group_count == 3 and row.parts == sorted(row.parts)
    assert max(Path(part).stat().st_size for part in row.parts) < 300 + len(
        json.dumps(make_bar_chart(0))
    )


@pytest.mark.parametrize(
    "stored", [[1, 3], [2, 3], [1, 2], [1, 2, 2, 3], [1, 1, 2, 3], [1, 2, 4]]
)
def test_missing_or_duplicate_page_raises_error_with_document_key(
    spark, warehouse, stored
):
    with pytest.raises(
        IncompleteDocumentError, match="web/direct/6_month/top_companies/2021-03-01"
    ):
        export_documents(warehouse, make_listing_pages(spark, stored))
    assert not list_body_files(warehouse)


def test_unpaginated_documents_are_exported_byte_for_byte(spark, warehouse):
    bodies = [
        '{ "a" : 1.50 }',
        '{ "a" : 1.50 }',
        "[1,\r\n2]\n",
        "no JSON 😀",
        "x",
        "",
        None,
    ]
    rows = [make_document(graph_type="odd/ name=", json_file=body) for body in bodies]
    exported = export_documents(
        warehouse, make_table_df(spark, "chart_doc", rows)
    ).collect()
    actual = [
        None if row.byte_count is None else read_exported_bytes(row).decode()
        for row in exported
    ]
    assert sorted(actual, key=repr) == sorted(bodies, key=repr)
    assert sorted(row.copy_no for row in exported) == list(range(1, 8))


def test_rerun_is_a_no_op_unless_pages_change(spark, warehouse):
    (first,) = export_documents(
        warehouse, make_listing_pages(spark, [1, 2, 3])
    ).collect()
    (second,) = export_documents(
        warehouse, make_listing_pages(spark, [2, 3, 1])
    ).collect()
    assert first == second and list_body_files(warehouse) == set(first.parts)
    (changed,) = export_documents(
        warehouse, make_listing_pages(spark, [3, 2, 1], entry="new")
    ).collect()
    assert json.loads(read_exported_bytes(changed)) == {
        "output": [1, "new", 2, "new", 3, "new"]
    }


def test_partial_export_is_never_committed(spark, warehouse, monkeypatch):
    pages_df = make_listing_pages(spark, [1, 2, 3])
    original_write_lines = document_export._write_lines

    def simulate_crash(*_) -> None:
        raise ConnectionError("made-up crash")

    def write_one_part(fragments_df: DataFrame, *args) -> None:
        original_write_lines(fragments_df.where("part = 1"), *args)

    for fault in (
        (document_export, "_write_lines", write_one_part),
        (FileStore, "create", simulate_crash),
    ):
        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="differ in size|crash"
        ):
            patch.setattr(*fault)
            export_documents(warehouse, pages_df, part_bytes=10)
        assert warehouse.table("document_bodies").read().count() == 0
    (row,) = export_documents(warehouse, pages_df, part_bytes=10).collect()
    assert json.loads(read_exported_bytes(row)) == {"output": [1, "é", 2, "é", 3, "é"]}


def test_cli_exports_only_the_requested_documents(spark, warehouse, tmp_path, capsys):
    unrelated_df = make_table_df(
        spark, "chart_doc", [make_document(dt_range="1_month")]
    )
    warehouse.table("chart_doc").append(
        make_listing_pages(spark, [1, 2], 2).union(unrelated_df), "published"
    )
    path_args = ["--input", str(tmp_path), "--warehouse", warehouse.root]
    assert cli.main(["request", "direct", "--whole", *path_args]) == 0
    export_record = json.loads(capsys.readouterr().out)
    assert json.loads(read_exported_bytes(export_record)) == {
        "output": [1, "é", 2, "é"]
    }
    assert list_body_files(warehouse) == set(export_record["parts"])
