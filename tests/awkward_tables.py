"""Generators for small input tables of edge-case values that the jobs must handle.

All names, addresses and corrupted cells are synthetic.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import random
from collections.abc import Iterator, Mapping, Sequence
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from salesloom.schemas import TABLES
from salesloom.settings import DEFAULTS
from tests.support import INPUT_TABLES

NBSP = "\N{NO-BREAK SPACE}"
WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"

IDS = ["1", "1", "1", " 1", "2", "3", "4", "5", "G012", "", None]
NAMES = [
    "Toko A",
    "Toko A",
    "Toko A (Mall)",
    "toko a",
    f"\tToko B{NBSP}",
    "(x)",
    "",
    "DC ONE-(G012)",
    "DC ONE-(G013)",
    "DC TWO (north)",
    "DC THREE",
    'Say "hi", \\ \n twice',
    "Ｚ wide",
    "\N{PLAYING CARD ACE OF SPADES} cards",
    DEFAULTS.aggregate_account,
]
CITIES = [
    "O'DELU-RAM",
    "o'delu-ram , kab.",
    "ÉDA  ÑUM",
    "3RD TOWN",
    f"{WIDE_SPACE}KOTA\n",
    "KOTA",
    ",",
    "CITY NA",
    None,
]
PROVINCES = ["WEST", "west ", "EAST-END", "NaN", " nan", "", None]
ADDRESSES = [
    "JL. A 1",
    "RUKO 2,JL. A 1",
    "X,  Y,, JL. A 1",
    "Große Str.",
    ' "Q"\r\nR ',
    "",
    None,
]
SKUS = [
    "BOOSTER A",
    "BOOSTER A",
    "booster a ",
    "BOOSTER B",
    "STARTER DECK",
    *"uvwxyz",
    "é-kit 2",
]
SERIES = ["1", "1", "2", "3", "4", "10", " 2"]
HEADINGS = [
    "Booster A Set 2",
    "Starter Box",
    "starter 12",
    "STARTER DECK",
    "Sleeves",
    "x a",
]
# Includes rounding ties to exercise the rounding mode.
AMOUNTS = [
    "5000",
    "15000",
    "25000",
    "125000",
    "-5000",
    "-125000",
    "0",
    "999999999.99",
    None,
]
DAYS = [
    dt.date(2020, 12, 28) + dt.timedelta(n)
    for n in (-400, -150, -31, -13, 0, 3, 4, 6, 7, 18)
]
BATCHES = [
    dt.date(2020, 6, 1),
    dt.date(2021, 1, 7),
    dt.date(2021, 1, 14),
    dt.date(2021, 3, 11),
]
COORDINATES = [1.5, 2.5, -3.25, float("nan"), None]
DATE_CELLS = [
    None,
    None,
    None,
    "2020-12-28",
    "2020-12-31 00:00:00",
    "2021-01-01",
    "2021-02-30",
    "2021-1-5",
    " 2021-01-01",
    "soon",
]
NUMBER_CELLS = [
    "5000",
    "5000",
    "15000",
    "0.09",
    "0.27",
    "-5000",
    "0",
    "007",
    "9999999999999.99",
    "-",
    "-",
    None,
    "",
    f"30{NBSP}",
    "30\n",
    "1.234",
    "1e3",
    "#REF!",
    "99999999999999",
    "３",
]
DATE_TEXTS = [
    "",
    "",
    "2020-12-15",
    "2020-12-28",
    "2021-01-03",
    "2021-01-15",
    "0001-01-01",
    "9999-12-31",
    "2021-02-30",
    "2021-1-3",
    "2021-01-03\n",
]

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", tz="UTC"),
    "array<string>": pa.list_(pa.string()),
    **{f"decimal(18,{scale})": pa.decimal128(18, scale) for scale in (2, 6, 8)},
}
_NOON = dt.datetime(2021, 3, 12, 12, tzinfo=dt.timezone.utc)


def write_tables(output_dir: Path, tables: Mapping[str, Sequence[dict]]) -> str:
    """Write every input table as Parquet; omitted tables are empty and omitted columns are null."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name in INPUT_TABLES:
        schema = pa.schema(
            {column: _ARROW_TYPES[dtype] for column, dtype in TABLES[name].items()}
        )
        arrow_table = pa.Table.from_pylist(list(tables.get(name, [])), schema)
        pq.write_table(arrow_table, output_dir / f"{name}.parquet")
    return str(output_dir)


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate a full set of input tables, deterministically for a given seed."""
    draw = random.Random(seed)
    files, grid = _random_uploads(draw)
    return {
        "drop_files": files,
        "report_grid": grid,
        "customer_master": [_random_master_row(draw, row_id) for row_id in range(90)],
        "geo_reference": [_random_geo_row(draw, geo_id) for geo_id in range(60)],
        "sales_direct": [_random_sale(draw) for _ in range(400)] * 2,
        "sales_distributor": [_random_sale(draw) for _ in range(300)],
        "chart_doc": [_random_document(draw) for _ in range(200)],
        "chart_requests": [
            _random_request(draw, request_id) for request_id in range(400)
        ]
        * 2,
        "sheet_exports": [_random_export(draw, export_id) for export_id in range(20)],
    }


def _random_sale(draw: random.Random) -> dict:
    amount, packs = (text and Decimal(text) for text in draw.choices(AMOUNTS, k=2))
    return {
        **_random_customer(draw),
        "sku": draw.choice(SKUS),
        "series_num": draw.choice(SERIES),
        "invoice_date": draw.choice(DAYS),
        "system_date": draw.choice(BATCHES),
        "amount": amount,
        "amount_million": amount and amount / 1_000_000,
        "qty_packs": packs,
        "qty_mc": packs and round(packs / 1_000_000, 6),
    }


def _random_customer(draw: random.Random) -> dict:
    return {
        "customer_id": draw.choice(IDS),
        "customer_name": draw.choice(NAMES),
        "customer_address": draw.choice(ADDRESSES),
        "city": draw.choice(CITIES),
        "province": draw.choice(PROVINCES),
        "shop_type": draw.choice(["KIOSK", None]),
        "longitude": draw.choice(COORDINATES),
        "latitude": draw.choice(COORDINATES),
    }


def _random_master_row(draw: random.Random, row_id: int) -> dict:
    return {
        **_random_customer(draw),
        "row_id": row_id,
        "customer_id": draw.choice(IDS[:-1]),
        "channel": draw.choice(
            ["direct", "direct", "distributor", "distributor", "export"]
        ),
        "formal_address": draw.choice([f"Stored {row_id}", None]),
        "error_type": "No_Error",
        "updated_date": draw.choice(BATCHES),
    }


def _random_geo_row(draw: random.Random, geo_id: int) -> dict:
    address_parts = [
        "JL. A 1",
        draw.choice(["KOTA", "3RD TOWN"]),
        draw.choice(["WEST", "EAST-END"]),
    ]
    return {
        "geo_id": geo_id,
        "address_key": ", ".join(
            [*address_parts[draw.randrange(3) :], DEFAULTS.country]
        ),
        "formatted_address": draw.choice([f"Answer {geo_id}", None]),
        "longitude": draw.choice(COORDINATES),
        "latitude": draw.choice(COORDINATES),
    }


def _random_document(draw: random.Random) -> dict:
    dt_range = draw.choice(["1_month", "6_month", "NA", "custom_date", "custom_date"])
    dates = draw.choices(DATE_TEXTS, k=2) if dt_range == "custom_date" else ["", ""]
    return {
        "doc_target": draw.choice(["web", "mobile"]),
        "graph_type": draw.choice(["top_products", "city_map"]),
        "category": draw.choice(["direct", "distributor", "rfm", "Direct"]),
        "dt_range": dt_range,
        "from_date": min(dates),
        "to_date": max(dates),
        "process_date": draw.choice(BATCHES),
        "json_file": draw.choice(['{"output": []}', None]),
    }


def _random_request(draw: random.Random, request_id: int) -> dict:
    from_date, to_date = draw.choices([*DATE_TEXTS, "", None], k=2)
    return {
        "request_id": request_id,
        "requested_at": _NOON + dt.timedelta(hours=draw.randrange(3)),
        "doc_target": draw.choice(["web", "mobile", "watch"]),
        "category": draw.choice(
            ["direct", "DIRECT", "distributor", "Rfm", "other", None]
        ),
        "date_range": draw.choice(["1_month", "6_month", "custom_date", "", None]),
        "from_date": from_date,
        "to_date": to_date,
    }


def _random_uploads(draw: random.Random) -> tuple[list[dict], list[dict]]:
    layouts = {
        "sales.v2.xlsx": {
            "Sheet1": _random_direct_report,
            "Draft": _random_direct_report,
        },
        "report.customer.xls": {"Sheet1": _random_direct_report},
        "DISTRIBUTOR": {"Sheet1": _random_distributor_report},
        "Distributor Customers.xlsx": {
            "Direct": _random_customer_sheet,
            "Distributor": _random_customer_sheet,
        },
        "misnamed distributor.xlsx": {"Sheet1": _random_direct_report},
        ".xlsx": {},
    }
    files, grid = [], []
    for file_id, file_name in enumerate(
        draw.choices(list(layouts), [5, 1, 6, 3, 1, 1], k=40)
    ):
        mime_type = draw.choice(["x/sheet"] * 6 + ["x/ms-excel", "x/Sheet"])
        uploaded_at = _NOON + dt.timedelta(hours=file_id)
        files.append(dict(file_id=file_id, file_name=file_name, mime_type=mime_type))
        files[-1]["uploaded_at"] = uploaded_at
        for sheet, generate_rows in layouts[file_name].items():
            row_no = 0
            for cells in _corrupt_rows(draw, generate_rows(draw)):
                row_no += draw.choice([1, 1, 1, 3])
                grid.append(
                    dict(file_id=file_id, sheet=sheet, row_no=row_no, cells=cells)
                )
    draw.shuffle(grid)
    return files, grid


def _random_export(draw: random.Random, export_id: int) -> dict:
    file_name, generate_rows = draw.choice(
        [("sales", _random_direct_report), ("distributor", _random_distributor_report)]
    )
    buffer = io.StringIO()
    csv.writer(buffer).writerows(_corrupt_rows(draw, generate_rows(draw)))
    csv_text = draw.choice(
        [buffer.getvalue()] * 6 + [f'{buffer.getvalue()}"cut off', "", None]
    )
    return dict(
        export_id=export_id, file_name=file_name, sheet="Sheet1", csv_text=csv_text
    )


def _corrupt_rows(draw: random.Random, rows: Iterator[list]) -> Iterator[list]:
    """Randomly drop, duplicate or truncate rows, or insert an empty row after them."""
    for cells in rows:
        corruptions = [[], [cells, cells], [cells[: draw.randrange(5)]], [cells, []]]
        yield from draw.choice(corruptions) if draw.random() < 0.12 else [cells]


def _random_direct_report(draw: random.Random) -> Iterator[list]:
    padding = [None] * draw.randrange(2)
    header = [cell for heading in draw.sample(HEADINGS, 3) for cell in (heading, None)]
    yield ["Daily sales"]
    yield [*padding, "Date", "Customer No.", "Customer Name", *header, "Odd", "One out"]
    yield [*padding, draw.choice([None, "2020-01-01"]), None, None, *["1", "2"] * 3]
    for _ in range(draw.randrange(16)):
        customer_cells = [draw.choice([*IDS, "Total"]), draw.choice([*NAMES[:4], None])]
        yield [
            *padding,
            draw.choice(DATE_CELLS),
            *customer_cells,
            *draw.choices(NUMBER_CELLS, k=9),
        ]
    yield [*padding, "Grand Total", None, None, *draw.choices(NUMBER_CELLS, k=6)]


def _random_distributor_report(draw: random.Random) -> Iterator[list]:
    for _ in range(draw.randrange(5)):
        skus = draw.choices(["BOOSTER A", " STARTER DECK", "starter deck", None], k=2)
        yield [
            draw.choice([None, " "]),
            draw.choice(["Series 2", "S 31", "S 4", "None"]),
            "rev 9",
        ]
        yield [
            f"Invoice Date{NBSP}",
            None,
            skus[0],
            None,
            skus[1],
            draw.choice([None, "Total"]),
        ]
        yield [
            None,
            "Distribution Center",
            "Sales Qty",
            "amount",
            " Sales Qty",
            "amount",
        ]
        for _ in range(draw.randrange(10)):
            center = draw.choice([*NAMES[7:11], " ", None])
            yield [draw.choice(DATE_CELLS), center, *draw.choices(NUMBER_CELLS, k=4)]
        yield ["Total", None, *draw.choices(NUMBER_CELLS, k=4)]
        yield ["2021-01-01", "A note between blocks", "1", "1"]


def _random_customer_sheet(draw: random.Random) -> Iterator[list]:
    yield ["List of customers"]
    yield ["Customer Number", "Name"]
    for _ in range(draw.randrange(25)):
        customer_id, name, *other_fields = list(_random_customer(draw).values())[:6]
        new_customer_id = f"9{draw.randrange(9)}"
        yield [
            draw.choice([customer_id, new_customer_id]),
            draw.choice([name] * 9 + [None]),
            *other_fields,
        ]
