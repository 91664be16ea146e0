"""Tests for the output and idempotency of scheduled and maintenance jobs on synthetic uploads."""

from __future__ import annotations

import csv
import datetime as dt
import io
import json
from pathlib import Path

import pytest

from salesloom import Warehouse, cli
from salesloom.plans import maintenance
from salesloom.queries.customers import csv_master_refresh
from tests.awkward_tables import write_tables
from tests.support import make_sale, make_sheet_rows, make_table_df, collect_tuples

FRIDAY = dt.date(2021, 3, 26)
NEXT_FRIDAY = FRIDAY + dt.timedelta(7)
PUBLISH = ("error_reports",)

# All of these uploads are synthetic, including the invalid cells.
CUSTOMERS = [
    ["Customer No.", "Customer Name", "Address 1", "City", "Province"],
    ["1", "Toko A", "Jl. Satu 1", "Kota", "West"],
    ["2", "Toko B", "Jl. Dua 2", "Kota", "West"],
    ["3", "Toko C"],
    [None, "No number"],
]
REPORT = [
    ["Daily sales"],
    ["Date", "Customer No.", "Customer Name", "Booster A Set 2", None, "Starter", None],
    [None, None, None, "Qty", "amount", "Qty", "amount"],
    ["2021-03-12", "1", "Toko A", "360", "5000000", "-", "-"],
    [None, "9", "Stranger", "#REF!", "1", "-60", "-100"],
    [None, "2", None, "1", "1"],
    [None, "Total", None, "361", "5000001", "-60", "-100"],
    ["Grand Total", None, None, "361", "5000001", "-60", "-100"],
]
FILES = {1: "Customers.xlsx", 2: "sales.xlsx", 3: "sales.xlsx", 4: "notes.xlsx"}
GEOCODED_ADDRESSES = ["JL. SATU 1, KOTA, WEST, Indonesia", "KOTA, WEST, Indonesia"]


def make_sheet_export(
    export_id: int, file_name: str, sheet_name: str, content: list[list] | str | None
) -> dict:
    """Build a sheet export record from a list of rows or raw CSV text."""
    buffer = io.StringIO()
    csv.writer(buffer).writerows(content if isinstance(content, list) else [])
    csv_text = buffer.getvalue() or content
    return dict(
        export_id=export_id, file_name=file_name, sheet=sheet_name, csv_text=csv_text
    )


def list_warehouse_paths(warehouse: Warehouse) -> set[Path]:
    return set(Path(warehouse.root).rglob("*"))


@pytest.fixture(scope="module")
def inbox(tmp_path_factory) -> str:
    tables = {
        "drop_files": [
            dict(file_id=i, file_name=n, mime_type="sheet") for i, n in FILES.items()
        ],
        "report_grid": [
            *make_sheet_rows(1, CUSTOMERS, "Direct"),
            *make_sheet_rows(2, REPORT),
            *make_sheet_rows(3, REPORT),
        ],
        "geo_reference": [
            dict(geo_id=geo_id, address_key=key, longitude=float(geo_id), latitude=0.0)
            for geo_id, key in enumerate(GEOCODED_ADDRESSES, start=1)
        ],
    }
    return write_tables(tmp_path_factory.mktemp("inbox"), tables)


def test_geography_backfill_is_idempotent(spark, odd_tables, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), odd_tables)
    assert maintenance.backfill_geography(warehouse, "direct").count() > 0
    paths_before = list_warehouse_paths(warehouse)
    assert maintenance.backfill_geography(warehouse, "direct").count() == 0
    assert list_warehouse_paths(warehouse) == paths_before


def test_merge_monthly_totals_applies_each_batch_once(spark, warehouse):
    batches = {"one": ["2021-01-05", "2021-02-05"], "two": ["2021-01-06", "2021-03-05"]}
    for name in ("one", "two", "two"):
        sales_df = make_table_df(spark, "sales_direct", map(make_sale, batches[name]))
        maintenance.merge_monthly_totals(
            warehouse, sales_df.selectExpr("*", "'x' channel"), name
        )
    totals_df = maintenance.read_monthly_totals(warehouse)
    assert [
        row[1:]
        for row in collect_tuples(
            totals_df, "month_start", "line_count", "merge_action"
        )
    ] == [
        (2, "updated"),
        (1, "kept"),
        (1, "inserted"),
    ]


def test_run_supports_csv_only_input(spark, tmp_path, capsys):
    report_path = tmp_path / "sheets" / "sales.xlsx" / "Sheet1.csv"
    report_path.parent.mkdir(parents=True)
    with report_path.open("w", newline="") as file:
        csv.writer(file).writerows(REPORT)
    path_args = ["--input", f"{tmp_path}/none", "--warehouse", f"{tmp_path}/warehouse"]
    for _ in range(2):
        assert cli.main(["land", f"{tmp_path}/sheets", *path_args]) == 0
    assert capsys.readouterr().out == "8 rows landed\n0 rows landed\n"
    assert cli.main(["run", *path_args, "--load-only"]) == 0
    assert Warehouse(spark, f"{tmp_path}/warehouse").sales().count() == 2


def test_csv_sheets_from_same_workbook_form_one_upload(
    spark, warehouse, tmp_path, monkeypatch
):
    def make_customer_rows(*customers: str) -> list[list]:
        return [
            ["No.", "Name"],
            *([spec[0], "Toko", "Jl. Satu", spec[1:]] for spec in customers),
        ]

    tables = {
        "drop_files": [dict(file_id=4, file_name="customers.xlsx", mime_type="sheet")],
        "report_grid": make_sheet_rows(
            4, make_customer_rows("1dropped", "2dropped"), "Direct"
        ),
        "sheet_exports": [
            make_sheet_export(
                1, "customers.xlsx", "Direct", '"superseded, so no fault'
            ),
            make_sheet_export(
                2,
                "customers.xlsx",
                "Direct",
                make_customer_rows("1first", "1second", "3newer"),
            ),
            make_sheet_export(
                4, "customers.xlsx", "Distributor", make_customer_rows("9centre")
            ),
            make_sheet_export(
                3,
                "Customers.xlsx",
                "Direct",
                make_customer_rows("3older", "4other book"),
            ),
            make_sheet_export(
                5, "customers b.xlsx", "Direct", make_customer_rows("5left out")
            ),
            make_sheet_export(6, "customers b.xlsx", "Notes", '"cut off'),
            make_sheet_export(
                7, "customers c.xlsx", "Direct", make_customer_rows("6emptied")
            ),
            make_sheet_export(8, "customers c.xlsx", "Direct", None),
        ],
    }
    input_dir = write_tables(tmp_path / "inbox", tables)
    monkeypatch.setattr(Warehouse, "working_copy", lambda *_: warehouse)
    for _ in range(2):
        snapshot_df = csv_master_refresh(spark, input_dir)
        assert collect_tuples(
            snapshot_df, "customer_id", "city", "source", "upload_id"
        ) == [
            ("1", "FIRST", "csv", 4),
            ("2", "DROPPED", "drop", 4),
            ("3", "NEWER", "csv", 4),
            ("4", "OTHER BOOK", "csv", 3),
            ("Toko", "CENTRE", "csv", 4),
        ]
    status_rows = collect_tuples(
        warehouse.table("run_status").read(), "source", "upload_id"
    )
    assert status_rows == [("csv", 3), ("csv", 4), ("csv", 8), ("drop", 4)]
    assert collect_tuples(warehouse.table("rejected_uploads").read()) == [
        ("csv", 6, "customers b.xlsx", "Notes: unclosed quote at character 1")
    ]
