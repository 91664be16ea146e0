"""Admission control: group complete uploads into ordered, size-limited loads.

A size-limited micro-batch may contain only part of an upload. The sender therefore also delivers a
manifest with each upload's row count, and rows are buffered here until the upload is complete.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, lit, struct, when

from salesloom.operators.joins import lookup_join
from salesloom.operators.ordering import add_exclusive_prefix_sum
from salesloom.operators.uploads import route_files, build_status_rows
from salesloom.schemas import DROP_FILES, GRID_ARCHIVE, UPLOAD_QUEUE
from salesloom.sources.inputs import union_all
from salesloom.sources.scratch import materialize_with_stats
from salesloom.sources.warehouse import Warehouse

ADMITTED = "admitted"

# Pending statuses, in order: missing manifest, missing rows, missing from the drop folder listing,
# or blocked by an earlier incomplete upload.
UNANNOUNCED = "unannounced"
INCOMPLETE = "incomplete"
UNLISTED = "unlisted"
BEHIND = "behind"

_ROW_KEY = ("file_id", "sheet", "row_no")
_ROW_BYTES_SQL = "32 + 8 * size(cells) + octet_length(concat_ws('', sheet, cells))"


def build_completion_manifest(grid_df: DataFrame) -> DataFrame:
    """Build the manifest sent after the rows are written: the distinct ``row_count`` per upload."""
    return (
        grid_df.select(*_ROW_KEY)
        .distinct()
        .groupBy("file_id")
        .agg(expr("count(1) AS row_count"))
    )


class UploadQueue:
    """Tracks incoming uploads and assigns them to loads.

    Rows are written once to ``arrived_rows``, however long they are pending. Each step records its
    decisions in ``upload_queue`` before loading anything, so retrying it after a crash produces
    the same loads. Step names must sort chronologically.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self._listing = warehouse.table("drop_files")
        self._arrivals = warehouse.table("arrived_rows")
        self._decisions = warehouse.table("upload_queue")

    def last_step(self) -> str | None:
        """Return the name of the latest step that recorded decisions, if any."""
        return max(self._decisions.batches(), default=None)

    def waiting(self) -> DataFrame:
        """Return the pending uploads, with the reason in ``status``."""
        latest_df = self._decisions.read_batches(*self._decisions.batches()[-1:])
        return latest_df.filter(col("status") != ADMITTED)

    def has_newly_listed(self) -> bool:
        """Return whether any ``UNLISTED`` upload has since appeared in the listing."""
        unlisted_df = self.waiting().filter(col("status") == UNLISTED)
        return not unlisted_df.join(
            self._listing.read(), "file_id", "left_semi"
        ).isEmpty()

    def enlist(self, entries_df: DataFrame, step: str) -> None:
        """Add entries to the drop folder listing, skipping uploads that are already listed."""
        deduped_df = entries_df.groupBy("file_id").agg(
            F.min(struct(*DROP_FILES)).alias("entry")
        )
        new_entries = materialize_with_stats(
            deduped_df.join(self._listing.read(), "file_id", "left_anti").select(
                "entry.*"
            )
        )
        if new_entries.count:
            self._listing.append(new_entries.gathered, step)

    def receive(self, df: DataFrame, step: str) -> None:
        """Buffer grid rows and manifest rows, each with nulls in the other's columns."""
        self._arrivals.append(df, step)

    def admit(self, step: str, max_bytes: int) -> None:
        """Group ready uploads into loads of at most ``max_bytes``, ordered by file ID.

        An upload that exceeds the limit gets its own load.
        """
        if self._decisions.has(step):
            return
        uploads_df, max_loaded_id = self._uploads_after(step)
        listed_df = (
            self._listing.read().selectExpr("file_id", "true AS listed").distinct()
        )
        status_sql = f"""CASE WHEN row_count IS NULL THEN '{UNANNOUNCED}'
            WHEN arrived_rows < row_count THEN '{INCOMPLETE}'
            WHEN listed IS NULL THEN '{UNLISTED}' END AS status"""
        # A redelivered manifest must not block later uploads.
        is_new = lit(True) if max_loaded_id is None else col("file_id") > max_loaded_id
        blocking_id = when((col("status") == INCOMPLETE) & is_new, col("file_id"))
        status_df = uploads_df.join(listed_df, "file_id", "left").selectExpr(
            "*", status_sql
        )
        queue = materialize_with_stats(status_df, F.min(blocking_id).alias("awaited"))
        if not queue.count:
            return
        is_blocked = col("file_id") > lit(queue.figures["awaited"])
        final_status = coalesce("status", when(is_blocked, BEHIND).otherwise(ADMITTED))
        weight = expr(f"IF(status = '{ADMITTED}', greatest(arrived_bytes, 1), 0)")
        decisions_df = queue.rows.withColumn("status", final_status).withColumn(
            "weight", weight
        )
        offsets_df = add_exclusive_prefix_sum(
            queue.narrowed(decisions_df), [], ["file_id"], "weight"
        )
        # An upload whose byte range crosses a multiple of the limit gets its own load number.
        load_no = f"before div {max_bytes} + (before + weight - 1) div {max_bytes}"
        assigned_df = offsets_df.withColumns(
            {
                "load_no": expr(f"IF(weight > 0, {load_no}, NULL)"),
                "loaded_up_to": lit(max_loaded_id).cast("bigint"),
            }
        )
        self._decisions.append(assigned_df.select(*UPLOAD_QUEUE), step)

    def loads(self, step: str, load_date: dt.date) -> Iterator[tuple[str, DataFrame]]:
        """Yield the name and the spreadsheet rows to archive for each load admitted by a step.

        Once the iterator is exhausted, buffered batches that no pending upload needs are dropped.
        """
        decisions_df = self._decisions.read_batches(step)
        bounds_df = decisions_df.groupBy("load_no").agg(
            F.min("file_id"),
            F.max("file_id"),
            F.min("first_arrival"),
            F.max("last_arrival"),
        )
        bounds_by_load = {load_no: bounds for load_no, *bounds in bounds_df.collect()}
        _, _, oldest_pending, _ = bounds_by_load.pop(None, [None] * 4)
        for load_no, (min_id, max_id, first_step, last_step) in sorted(
            bounds_by_load.items()
        ):
            load_df = decisions_df.filter(col("load_no") == load_no)
            in_range = col("file_id").between(min_id, max_id)
            files_df = route_files(
                self._listing.read()
                .filter(in_range)
                .join(load_df, "file_id", "left_semi")
            )
            names_df = build_status_rows(files_df, lit(load_date)).select(
                "file_id", "kind", "archive_name"
            )
            grid_df = self._grid_rows(first_step or step, last_step or step).filter(
                in_range
            )
            routed_df = lookup_join(
                grid_df, names_df, ["file_id"], "inner"
            ).dropDuplicates(_ROW_KEY)
            yield f"{step}-{load_no:06d}", routed_df.select(*GRID_ARCHIVE)
        processed = (name for name in self._arrivals.batches() if name <= step)
        self._arrivals.drop_batches(
            [n for n in processed if not oldest_pending or n < oldest_pending]
        )

    def _grid_rows(self, first_step: str, last_step: str) -> DataFrame:
        steps = (
            name for name in self._arrivals.batches() if first_step <= name <= last_step
        )
        return self._arrivals.read_batches(*steps).filter("row_no IS NOT NULL")

    def _uploads_after(self, step: str) -> tuple[DataFrame, int | None]:
        """Return the progress of each pending or new upload, and the highest file ID loaded."""
        previous_steps = [name for name in self._decisions.batches() if name < step][
            -1:
        ]
        previous_df = self._decisions.read_batches(*previous_steps)
        is_pending = col("status") != ADMITTED
        rows_by_file = self._grid_rows(step, step).groupBy("file_id")
        sizes_df = rows_by_file.agg(expr(f"sum({_ROW_BYTES_SQL}) AS arrived_bytes"))
        recount_from, max_loaded_id = None, None
        if previous_steps:
            active_df = sizes_df.selectExpr("file_id", "true AS goes_on")
            recount_from, max_loaded_id = (
                previous_df.join(active_df, "file_id", "left")
                .agg(
                    F.min(when(is_pending & col("goes_on"), col("first_arrival"))),
                    F.max(greatest("loaded_up_to", when(~is_pending, col("file_id")))),
                )
                .first()
            )
        # Recount uploads that received more rows, since an interrupted sender may send duplicates.
        counts_df = build_completion_manifest(
            self._grid_rows(recount_from or step, step)
        )
        stats_df = sizes_df.join(
            counts_df.withColumnRenamed("row_count", "arrived_rows"), "file_id"
        )
        updates = (
            stats_df.withColumns(
                dict.fromkeys(("first_arrival", "last_arrival"), lit(step))
            ),
            self._arrivals.read_batches(step).select("file_id", "row_count").dropna(),
        )
        grouped_uploads = union_all([previous_df.filter(is_pending), *updates]).groupBy(
            "file_id"
        )
        progress_df = grouped_uploads.agg(
            expr("min(row_count) AS row_count"),
            expr("coalesce(max(arrived_rows), 0) AS arrived_rows"),
            expr("coalesce(sum(arrived_bytes), 0) AS arrived_bytes"),
            expr("min(first_arrival) AS first_arrival"),
            expr("max(last_arrival) AS last_arrival"),
        )
        return progress_df, max_loaded_id
