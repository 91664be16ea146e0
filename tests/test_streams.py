"""Tests for stream recovery after a crash between writing and committing a micro-batch."""

from __future__ import annotations

import datetime as dt

from salesloom.streaming import distinct_sales, running, uploads
from salesloom.streaming.runner import read_parquet_stream
from tests.support import make_sale, make_table_df, collect_tuples


def test_running_aggregates_count_replayed_batch_once(
    spark, warehouse, tmp_path, crash_after_writing
):
    table = running.customer_features()

    def write_sales(name: str, *sales: dict) -> None:
        make_table_df(spark, "sales_direct", sales).write.parquet(
            f"{tmp_path}/inbox/{name}"
        )

    def start_query():
        return table.start(
            read_parquet_stream(spark, f"{tmp_path}/inbox", "sales_direct"), warehouse
        )

    write_sales(
        "first", make_sale("2021-03-01"), make_sale("2021-03-01", customer_id="idle")
    )
    crash_after_writing("revision", start_query)
    write_sales(
        "second", make_sale("2021-02-01"), make_sale("2021-03-11", customer_id=None)
    )
    start_query().awaitTermination()
    features_df = table.read(warehouse)
    assert collect_tuples(
        features_df, "customer_id", "frequency", "recency", "mean_age_days"
    ) == [
        ("1", 2, 10, 24),
        ("idle", 1, 10, 10),
    ]


def test_file_intake_deduplicates_relisted_files(spark, warehouse, tmp_path):
    def write_listing(*file_ids: int) -> None:
        files = [
            dict(file_id=file_id, file_name="a.xls", mime_type="sheet")
            for file_id in file_ids
        ]
        make_table_df(spark, "drop_files", files).write.parquet(f"{tmp_path}/listing")
        (tmp_path / "listing").rename(tmp_path / "inbox" / str(len(files)))

    (tmp_path / "inbox").mkdir()
    listing_df = read_parquet_stream(spark, f"{tmp_path}/inbox", "drop_files")
    query = uploads.start_file_intake(listing_df, warehouse, every="100 milliseconds")
    try:
        for listed_ids in ([1], [1, 2, 2]):
            write_listing(*listed_ids)
            query.processAllAvailable()
    finally:
        query.stop()
    uploads.start_file_intake(listing_df, warehouse).awaitTermination()
    assert collect_tuples(warehouse.table("arrival_status").read(), "file_id") == [
        (1,),
        (2,),
    ]


def test_distinct_sales_counts_late_rows_once_without_state_store(
    spark, warehouse, tmp_path, crash_after_writing, monkeypatch
):
    def write_sales(name: str, *days: str) -> None:
        make_table_df(spark, "sales_direct", map(make_sale, days)).write.parquet(
            f"{tmp_path}/inbox/{name}"
        )

    def start_query():
        return distinct_sales.start(
            read_parquet_stream(spark, f"{tmp_path}/inbox", "sales_direct"), warehouse
        )

    monkeypatch.setattr(distinct_sales, "FOLD_AFTER", 2)
    write_sales("first", "2019-07-04", "2021-03-01")
    start_query().awaitTermination()
    write_sales("second", "2021-03-01", "2021-03-01")
    crash_after_writing("copies", start_query)
    write_sales("third", "2019-07-04")
    start_query().awaitTermination()
    assert collect_tuples(distinct_sales.read(warehouse), "invoice_date", "copies") == [
        (dt.date(2019, 7, 4), 2),
        (dt.date(2021, 3, 1), 3),
    ]
    months = sorted(
        part.partition for part in warehouse.table("distinct_sales").parts()
    )
    assert months == ["2019-07-01", "2019-07-01", "2021-03-01"]
    assert not list(tmp_path.rglob("state"))
