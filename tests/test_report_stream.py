"""Tests that reports load in full, in order and in bounded batches, however their rows arrive."""

from __future__ import annotations

import datetime as dt
import os
import re
import time
from pathlib import Path

import pytest

from salesloom import Warehouse
from salesloom.sources import upkeep
from salesloom.streaming import uploads
from salesloom.streaming.admission import UploadQueue
from salesloom.streaming.runner import BYTES_PER_BATCH, read_parquet_stream
from tests.support import make_sale, make_sheet_rows, make_table_df, collect_tuples

LOAD_DATE = dt.date(2021, 3, 26)


def report(file_id: int, *amounts_million: int, day: str = "2021-03-01") -> list[dict]:
    """Build a synthetic report with the date set only on its first sales line."""
    lines = [
        [None, "1", "Toko A", "1", f"{amount}000000"] for amount in amounts_million
    ]
    lines[0][0] = day
    return make_sheet_rows(
        file_id,
        [["Date", "No.", "Name", "Booster A"], ["Qty"], *lines, ["Grand Total"]],
    )


def make_manifest_row(rows: list[dict]) -> dict:
    return dict(file_id=rows[0]["file_id"], row_count=len(rows))


def make_listing_row(file_id: int, name: str = "a.xlsx") -> dict:
    return dict(file_id=file_id, file_name=name, mime_type="sheet")


class Sender:
    """Writes files to the stream's source directories, advancing the mtime one second per file."""

    def __init__(self, warehouse: Warehouse, folder: Path) -> None:
        self._warehouse = warehouse
        self._folder = folder
        self._clock = int(time.time()) - 1000
        for name in ("report_grid", "upload_manifest", "drop_files"):
            (folder / name).mkdir(parents=True)

    def drop(self, table_name: str, rows: list[dict]) -> None:
        self._clock += 1
        staging_dir = self._folder / str(self._clock)
        make_table_df(self._warehouse.spark, table_name, rows).write.parquet(
            str(staging_dir)
        )
        (file,) = staging_dir.glob("*.parquet")
        os.utime(file, (self._clock, self._clock))
        file.rename(self._folder / table_name / file.name)

    def send(self, rows: list[dict]) -> None:
        self.drop("report_grid", rows)
        self.drop("upload_manifest", [make_manifest_row(rows)])

    def enlist(self, *file_ids: int) -> None:
        listing_df = make_table_df(
            self._warehouse.spark, "drop_files", map(make_listing_row, file_ids)
        )
        self._warehouse.table("drop_files").append(listing_df, str(file_ids[0]))

    def start(self, batch_bytes: int = BYTES_PER_BATCH, **options):
        spark = self._warehouse.spark
        grid_df = read_parquet_stream(
            spark, f"{self._folder}/report_grid", "report_grid", batch_bytes
        )
        manifest_df = read_parquet_stream(
            spark, f"{self._folder}/upload_manifest", "upload_manifest"
        )
        return uploads.start_report_load(
            grid_df, manifest_df, self._warehouse, LOAD_DATE, **options
        )

    def loaded(self, **options) -> list[int]:
        self.start(**options).awaitTermination()
        return [
            amount
            for (amount,) in collect_tuples(self._warehouse.sales(), "amount_million")
        ]


@pytest.fixture
def sender(warehouse, tmp_path) -> Sender:
    return Sender(warehouse, tmp_path / "inbox")


@pytest.fixture
def admit(spark, warehouse):
    """Return a helper that runs one queue batch and returns each load's row counts by file ID."""
    queue = UploadQueue(warehouse)
    batch_names = iter("abcdefgh")

    def process_batch(
        incoming_rows: list[dict], load_bytes: int = BYTES_PER_BATCH
    ) -> list[dict]:
        batch_name = next(batch_names)
        queue.receive(make_table_df(spark, "arrived_rows", incoming_rows), batch_name)
        queue.admit(batch_name, load_bytes)
        loads = queue.loads(batch_name, LOAD_DATE)
        return [dict(df.groupBy("file_id").count().collect()) for _, df in loads]

    return process_batch


def test_backlog_loads_in_bounded_batches_without_splitting_sheets(
    warehouse, sender, crash_after_writing
):
    first = report(1, 1, 2, 2)
    second = report(2, 2, 3)
    sender.enlist(1, 2)
    for rows in (second + first[:3], first[3:5], first[5:]):
        sender.drop("report_grid", rows)
    sender.drop(
        "upload_manifest", [make_manifest_row(first), make_manifest_row(second)]
    )
    limits = dict(batch_bytes=1, load_bytes=1)

    crash_after_writing("iso_week", lambda: sender.start(**limits))
    assert sender.loaded(**limits) == [1, 2, 2, 3]
    assert len(warehouse.table("arrived_rows").batches()) == 3
    archive = warehouse.table("grid_archive")
    assert [archive.read_batches(name).count() for name in archive.batches()] == [6, 5]
    assert warehouse.table("arrived_rows").read().count() == 0


def test_loads_respect_byte_limit_and_isolate_oversized_uploads(
    sender, admit, either_size
):
    def make_upload(file_id: int, size_kb: int) -> list[dict]:
        rows = make_sheet_rows(file_id, [["x" * 954]] * size_kb)
        return [*rows, make_manifest_row(rows)]

    sizes_kb = {1: 1, 2: 2, 3: 1, 4: 9, 5: 1, 6: 1, 7: 2}
    sender.enlist(*sizes_kb)
    incoming_rows = [
        row for file_id, size in sizes_kb.items() for row in make_upload(file_id, size)
    ]
    assert admit(incoming_rows, 4000) == [
        {1: 1, 2: 2, 3: 1},
        {4: 9},
        {5: 1, 6: 1},
        {7: 2},
    ]


def test_queue_reports_status_of_each_pending_upload(warehouse, sender, admit):
    first, second, third, fourth = (report(file_id, 1) for file_id in range(1, 5))
    sender.enlist(1, 2, 3)
    assert (
        admit(
            [
                *first,
                *second[:2],
                *third,
                *fourth,
                *map(make_manifest_row, (second, third, fourth)),
            ]
        )
        == []
    )
    assert collect_tuples(UploadQueue(warehouse).waiting(), "file_id", "status") == [
        (1, "unannounced"),
        (2, "incomplete"),
        (3, "behind"),
        (4, "unlisted"),
    ]
    # Retry an interrupted upload: duplicates reach the manifest count, but a row is still missing.
    assert admit([*second[:3], make_manifest_row(first)]) == [{1: 4}]
    assert admit(second[3:]) == [{2: 4, 3: 4}]


def test_queue_recovers_from_duplicate_manifest_and_lost_rows(sender, admit):
    first, second, lost, fourth = (report(file_id, 1) for file_id in range(1, 5))
    sender.enlist(1, 2, 3, 4)
    assert admit([*first, make_manifest_row(first)]) == [{1: 4}]
    assert admit(
        [*second, *fourth, *map(make_manifest_row, (first, second, lost, fourth))]
    ) == [{2: 4}]
    assert admit([dict(file_id=3, row_count=0)]) == [{4: 4}]


def test_load_scans_only_affected_month_partitions(warehouse, sender, monkeypatch):
    sender.enlist(1, 2, 3)
    sender.send(report(1, 1, day="2021-01-05"))
    sender.send(report(2, 2, day="2021-02-05"))
    assert sender.loaded() == [1, 2]
    sales_table = warehouse.table("sales_direct")
    sales_table.append(
        make_table_df(warehouse.spark, "sales_direct", [make_sale("2021-02-05", "3")]),
        "other",
    )
    assert (
        upkeep.compact(sales_table).files_written
        and upkeep.vacuum(sales_table, dt.timedelta(0)).files
    )

    scanned_partitions = set()
    original_load_batch = uploads.load_batch

    def load_batch_spy(*args, already_stored, **options) -> None:
        def already_stored_spy(days):
            scanned_partitions.update(
                re.findall(r"date=([\d-]+)", str(already_stored(days).inputFiles()))
            )
            return already_stored(days)

        original_load_batch(*args, already_stored=already_stored_spy, **options)

    monkeypatch.setattr(uploads, "load_batch", load_batch_spy)
    sender.send(report(3, 2, 3, day="2021-02-05"))
    assert sender.loaded() == [1, 2, 3, 3]
    assert scanned_partitions == {"2021-02-01"}


def test_rows_stay_pending_until_their_file_is_listed(sender, admit):
    first, second, third = (report(file_id, 1) for file_id in range(1, 4))
    assert admit([*first, make_manifest_row(first)]) == []
    sender.enlist(2)
    assert admit([*second, make_manifest_row(second)]) == [{2: 4}]
    sender.enlist(1, 3)
    assert admit([*third, make_manifest_row(third)]) == [{1: 4, 3: 4}]


def test_pending_rows_load_exactly_once_without_new_input(sender, crash_after_writing):
    sender.send(report(1, 1))
    sender.send(report(2, 2))
    assert sender.loaded() == []
    sender.enlist(1)
    crash_after_writing("archive_name", sender.start, ConnectionError)
    sender.enlist(2)
    assert sender.loaded() == sender.loaded() == [1, 2]


def test_active_stream_loads_upload_as_soon_as_it_is_listed(
    spark, warehouse, sender, tmp_path, crash_after_writing
):
    listing_df = read_parquet_stream(
        spark, f"{tmp_path}/inbox/drop_files", "drop_files"
    )
    first, second = report(1, 1), report(2, 2)
    sender.drop("report_grid", first + second)
    sender.drop(
        "upload_manifest", [make_manifest_row(first), make_manifest_row(second)]
    )
    query = sender.start(listing=listing_df, every="100 milliseconds")
    try:
        query.processAllAvailable()
        assert (
            collect_tuples(UploadQueue(warehouse).waiting(), "status")
            == [("unlisted",)] * 2
        )
        sender.drop("drop_files", [make_listing_row(1), make_listing_row(1)])
        # The first call may return based on a directory scan from just before the file arrived.
        query.processAllAvailable()
        query.processAllAvailable()
        assert collect_tuples(warehouse.sales(), "amount_million") == [(1,)]
    finally:
        query.stop()

    sender.drop(
        "drop_files", [make_listing_row(1, "renamed.xlsx"), make_listing_row(2)]
    )
    crash_after_writing("mime_type", lambda: sender.start(listing=listing_df))
    assert sender.loaded(listing=listing_df) == [1, 2]
    files_df = warehouse.table("drop_files").read()
    assert collect_tuples(files_df, "file_id", "file_name") == [
        (1, "a.xlsx"),
        (2, "a.xlsx"),
    ]
