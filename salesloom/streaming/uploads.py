"""Streaming ingestion of uploads: record file arrivals and load sales reports."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from salesloom.functions.dates import utc_day
from salesloom.operators.uploads import Uploads, route_files, build_status_rows
from salesloom.plans.sales_load import load_batch
from salesloom.schemas import STREAM_BASELINE
from salesloom.session import map_concurrently
from salesloom.settings import CHANNELS, DEFAULTS, Settings
from salesloom.sources.inputs import literal_rows, union_all
from salesloom.sources.table import DateRange
from salesloom.sources.upkeep import prepare_rollback
from salesloom.sources.warehouse import Warehouse
from salesloom.streaming.admission import UploadQueue
from salesloom.streaming.runner import BYTES_PER_BATCH, start

FILE_INTAKE = "file_intake"
REPORT_LOAD = "report_load"


def start_file_intake(
    listing: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Route each spreadsheet in a stream of file listings and record it in ``arrival_status``.

    Files are deduplicated by ``file_id``, both within and across micro-batches.
    """
    table = warehouse.table("arrival_status")

    def append_new_files(batch_df: DataFrame, batch_id: str) -> None:
        new_files_df = batch_df.dropDuplicates(["file_id"]).join(
            table.read(), "file_id", "left_anti"
        )
        table.append(new_files_df, batch_id)

    status_df = build_status_rows(route_files(listing), utc_day("uploaded_at"))
    return start(status_df, warehouse, FILE_INTAKE, append_new_files, every)


def start_report_load(
    grid: DataFrame,
    manifest: DataFrame,
    warehouse: Warehouse,
    load_date: dt.date,
    every: str | None = None,
    settings: Settings = DEFAULTS,
    load_bytes: int = BYTES_PER_BATCH,
    listing: DataFrame | None = None,
) -> StreamingQuery:
    """Load sales reports from a stream of grid rows, using the same logic as the scheduled run.

    ``manifest`` streams the senders' ``build_completion_manifest`` output, ordered by file id.
    Rows may arrive out of order and split across micro-batches. An upload is loaded as a unit once
    all its rows have arrived and ``drop_files`` lists it. Uploads are loaded in manifest order, in
    batches of at most ``load_bytes``. ``UploadQueue.waiting`` reports why an upload is blocked; to
    unblock one whose rows were lost, resend its manifest entry with a lower row count.

    ``listing`` is an optional stream of additional ``drop_files`` entries. With it, an upload whose
    entry arrives last is loaded immediately; otherwise it waits for more rows or a restart. Spark
    does not allow a query's sources to change, so pass it on every start or never.

    A sales line is skipped as a duplicate if this stream has already stored the sale, or if it is
    in the baseline batch (the latest batch when the stream first started).
    """
    baseline = _get_or_create_baseline(warehouse)
    queue = UploadQueue(warehouse)
    archive = warehouse.table("grid_archive")
    listing_streams = (
        [] if listing is None else [listing.selectExpr("struct(*) AS entry")]
    )

    def load_channel(batch_id: str, channel: str) -> None:
        table = warehouse.table(f"sales_{channel}")

        def read_existing_sales(invoice_dates: frozenset[dt.date]) -> DataFrame:
            baseline_df = table.read(
                system_date=baseline[channel], invoice_date=invoice_dates
            )
            return baseline_df.unionByName(
                read_streamed_sales(warehouse, channel, invoice_date=invoice_dates)
            )

        if not table.has(batch_id):
            grid_df = archive.read_batches(batch_id)
            load_batch(
                warehouse,
                Uploads(grid_df.select("file_id", "kind").distinct(), grid_df),
                channel,
                batch=batch_id,
                already_stored=read_existing_sales,
                load_date=load_date,
                settings=settings,
            )

    def load_admitted(step_id: str) -> None:
        queue.admit(step_id, load_bytes)
        for batch_id, grid_df in queue.loads(step_id, load_date):
            archive.append(grid_df, batch_id)
            map_concurrently(warehouse.spark, partial(load_channel, batch_id), CHANNELS)

    def process_micro_batch(batch_df: DataFrame, step_id: str) -> None:
        if listing_streams:
            queue.enlist(
                batch_df.filter("entry IS NOT NULL").select("entry.*"), step_id
            )
            batch_df = batch_df.filter("entry IS NULL").drop("entry")
        queue.receive(batch_df, step_id)
        load_admitted(step_id)

    _load_pending_uploads(queue, load_admitted)
    return start(
        union_all([grid, manifest, *listing_streams]),
        warehouse,
        REPORT_LOAD,
        process_micro_batch,
        every,
    )


def read_streamed_sales(
    warehouse: Warehouse, channel: str, **filters: Any
) -> DataFrame:
    """Read a channel's sales appended by the report stream, filtered as in ``Table.read``."""
    table = warehouse.table(f"sales_{channel}")
    stream_batch_ids = (
        batch_id for batch_id in table.batches() if batch_id.startswith(REPORT_LOAD)
    )
    return table.read_batches(*stream_batch_ids, **filters)


def roll_back_baseline(warehouse: Warehouse, since: dt.date) -> None:
    """Clear the baseline if its batch was rolled back, so the next start selects a new one."""
    table = warehouse.table("stream_baseline")
    if (
        table.has(REPORT_LOAD)
        and not table.read(system_date=DateRange(since, None)).isEmpty()
    ):
        table.log.commit(
            prepare_rollback(table, since, lambda batch_id: batch_id == REPORT_LOAD)
        )


def _load_pending_uploads(
    queue: UploadQueue, load_admitted: Callable[[str], None]
) -> None:
    """Load pending uploads that are now listed, since no micro-batch runs without new data.

    The catch-up step's id sorts between the last micro-batch and the next. Spark does not replay
    catch-up steps after a crash, so the previous step is completed here first.
    """
    if not (last_step_id := queue.last_step()):
        return
    micro_batch_id, _, catch_up_suffix = last_step_id.partition(".")
    has_newly_listed = queue.has_newly_listed()
    if catch_up_suffix or has_newly_listed:
        load_admitted(last_step_id)
    if has_newly_listed:
        load_admitted(f"{micro_batch_id}.{int(catch_up_suffix or 0) + 1:010d}")


def _get_or_create_baseline(warehouse: Warehouse) -> dict[str, dt.date | None]:
    """Return each channel's latest batch date as of the first start, persisted across restarts."""
    table = warehouse.table("stream_baseline")
    if not table.has(REPORT_LOAD):
        latest_dates = [
            (channel, warehouse.table(f"sales_{channel}").latest_batch())
            for channel in CHANNELS
        ]
        table.append(
            literal_rows(warehouse.spark, latest_dates, STREAM_BASELINE), REPORT_LOAD
        )
    return dict(table.read().collect())
