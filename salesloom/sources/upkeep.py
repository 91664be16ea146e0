"""Table maintenance: small-file compaction, vacuum and rollback.

Each operation updates the table in a single commit that references only the parts it read. Readers
therefore see every row exactly once even if the job fails, and concurrent appends are preserved.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    floor,
    row_number,
    substring_index,
    when,
)

from salesloom.operators.joins import lookup_join
from salesloom.sources.commit_log import Commit, Part, TableState, get_write_folder
from salesloom.sources.scratch import materialize_with_stats
from salesloom.sources.table import BATCH_COLUMN, LOT_COLUMN, Table, batch_filter

TARGET_FILE_BYTES = 128 << 20

# No reader or writer is expected to take longer than this.
RETENTION_PERIOD = dt.timedelta(days=7)


class CompactionResult(NamedTuple):
    """The number of files a compaction replaced and wrote."""

    files_read: int
    files_written: int


class VacuumResult(NamedTuple):
    """The number of files and bytes deleted, and the unused folders ``left`` to remove."""

    files: int
    bytes: int
    left: list[str]


def compact(table: Table, target_bytes: int = TARGET_FILE_BYTES) -> CompactionResult:
    """Compact each partition's small files across batches, up to ``target_bytes`` per file.

    Only folders whose files average under half the target are read, and only where that reduces
    the file count. Each output file is written by one task. The output is verified against the
    input before committing, and a second call is a no-op.
    """
    parts = table.parts()
    folders_agg = collect_set("folder").alias("folders")
    plan = materialize_with_stats(
        _plan_compaction(table, parts, target_bytes), folders_agg
    )
    if not plan.count:
        return CompactionResult(0, 0)
    replaced_folders = set(plan.figures["folders"])
    source_df = table.scan([part for part in parts if part.folder in replaced_folders])
    partition_cols = list(table.layout.partitions())
    join_keys = ["write", LOT_COLUMN, *partition_cols, "_file"]
    tagged_df = source_df.withColumn("_file", col("_metadata.file_name"))
    bins_df = plan.narrowed(plan.rows.select(*join_keys, "_bin"))
    num_output_files = plan.gathered.select(*partition_cols, "_bin").distinct().count()
    binned_df = lookup_join(tagged_df, bins_df, join_keys, "inner").repartition(
        num_output_files, *partition_cols, "_bin"
    )
    new_parts = table.stage(
        binned_df.select(*table.schema, BATCH_COLUMN, col("_bin").alias(LOT_COLUMN))
    )
    table.verify(new_parts, source_df)
    compacted_parts = [part._replace(merged_to=target_bytes) for part in new_parts]
    table.log.commit(
        Commit("compact", added=compacted_parts, dropped=sorted(replaced_folders))
    )
    return CompactionResult(plan.count, num_output_files)


def vacuum(table: Table, retention: dt.timedelta = RETENTION_PERIOD) -> VacuumResult:
    """Delete folders that were replaced, or left uncommitted, more than ``retention`` ago.

    Uncommitted writes are aborted first, so a slow writer cannot later commit references to
    deleted files. Rolled-back rows are retained.

    Only folders written by this process are deleted. Unused folders from other processes are
    returned in ``left``: no reader or writer needs them, so the storage owner may remove them.
    """
    storage = table.storage
    cutoff = time.time() - retention.total_seconds()
    state = _abort_stale_writes(table, cutoff)
    recent = [
        folder for folder, retired_at in state.retired.items() if retired_at > cutoff
    ]
    retained_writes = set(map(get_write_folder, state.in_use() + recent))
    expired = state.retired.keys() - recent

    def get_delete_path(folder: str) -> str:
        """Return the path to delete: the entire write folder if nothing in it is retained."""
        return f"{table.data_folder}/{folder if get_write_folder(folder) in retained_writes else get_write_folder(folder)}"

    unused = set(
        map(get_delete_path, expired | (set(state.abandoned) - retained_writes))
    )
    usage_by_path = {
        path: storage.usage(path) for path in unused if storage.exists(path)
    }
    deleted = {
        path: usage for path, usage in usage_by_path.items() if storage.remove_own(path)
    }
    remaining = usage_by_path.keys() - deleted
    if cleared := [
        folder for folder in expired if get_delete_path(folder) not in remaining
    ]:
        table.log.commit(Commit("clear", cleared=sorted(cleared)))
    num_files, num_bytes = map(sum, zip((0, 0), *deleted.values()))
    return VacuumResult(num_files, num_bytes, sorted(remaining))


def prepare_rollback(
    table: Table, since: dt.date, batch_predicate: Callable[[str], bool]
) -> Commit:
    """Prepare a commit that rolls back rows with a batch date on or after ``since``.

    For a table without batch dates, roll back the batches matching ``batch_predicate`` instead.
    Matching and rolled-back batch names are released for reuse if none of their rows remain. Only
    folders containing both rolled-back and retained rows are rewritten.
    """
    state = table.log.state()
    matched_batches = set(filter(batch_predicate, state.batches))
    date_col = table.layout.batch_date
    should_roll_back = (
        col(date_col) >= since if date_col else batch_filter(matched_batches)
    )

    def get_rollback_flags(part: Part) -> set[bool]:
        if date_col:
            return {
                (entry["batch_date"] or "") >= str(since) for entry in part.register
            }
        return {name in matched_batches for name in part.batches}

    matched_parts = [part for part in state.parts if get_rollback_flags(part) == {True}]
    mixed_parts = [
        part for part in state.parts if get_rollback_flags(part) == {True, False}
    ]
    split_parts = []
    if mixed_parts:
        df = table.scan(mixed_parts).select(*table.schema, BATCH_COLUMN)
        split_parts = table.stage(
            df.withColumn(
                LOT_COLUMN, when(should_roll_back, "withdrawn").otherwise("kept")
            )
        )
        table.verify(split_parts, df)
    added = [part for part in split_parts if True not in get_rollback_flags(part)]
    rolled_back = matched_parts + [
        part for part in split_parts if True in get_rollback_flags(part)
    ]
    retained = [
        *added,
        *(part for part in state.parts if True not in get_rollback_flags(part)),
    ]
    released = (matched_batches | _get_batch_names(rolled_back)) - _get_batch_names(
        retained
    )
    dropped = [part.folder for part in matched_parts + mixed_parts]
    return Commit("withdraw", added, dropped, rolled_back, released=sorted(released))


def _get_batch_names(parts: Sequence[Part]) -> set[str]:
    return {name for part in parts for name in part.batches}


def _abort_stale_writes(table: Table, cutoff: float) -> TableState:
    """Abort uncommitted writes not modified since ``cutoff`` and return the updated state."""
    folder, storage = table.data_folder, table.storage
    writes = {name for name in storage.names(folder) if name.startswith("write=")}
    state = table.log.state()
    untracked = writes - set(
        map(get_write_folder, (*state.in_use(), *state.retired, *state.abandoned))
    )
    if stale := [
        write
        for write in untracked
        if storage.last_change(f"{folder}/{write}") <= cutoff
    ]:
        table.log.commit(Commit("abandon", abandoned=sorted(stale)))
    return table.log.state()


def _plan_compaction(
    table: Table, parts: Sequence[Part], target_bytes: int
) -> DataFrame:
    """Return the files to compact, each with its part's ``folder`` and its output ``_bin``."""
    dirty_partitions = {
        part.partition for part in parts if part.merged_to < target_bytes
    }
    candidates = [part for part in parts if part.partition in dirty_partitions]
    compacted_writes = {
        get_write_folder(part.folder)
        for part in candidates
        if part.merged_to >= target_bytes
    }

    partition_cols = list(table.layout.partitions())
    segments = (
        f"'{name}=' || {name}" for name in ("write", LOT_COLUMN, *partition_cols[:1])
    )
    files_df = table.files(candidates).selectExpr(
        "*",
        f"concat_ws('/', {', '.join(segments)}) AS folder",
        "substring_index(path, '/', -1) _file",
    )
    avg_size = avg("length").over(Window.partitionBy("folder"))
    eligible_df = files_df.withColumn("mean", avg_size).filter(
        2 * col("mean") < target_bytes
    )

    # Close a bin once the largest small file might not fit; each large file gets its own bin.
    small_size = when(2 * col("length") < target_bytes, col("length"))
    partition_window = Window.partitionBy(*partition_cols)
    ordered_window = partition_window.orderBy("path")
    bin_capacity = target_bytes - F.max(small_size).over(partition_window)
    shared_bin = floor(
        (F.sum(small_size).over(ordered_window) - small_size) / bin_capacity
    )
    binned_df = eligible_df.withColumn(
        "_bin", coalesce(shared_bin, -row_number().over(ordered_window))
    )

    files_per_bin = count("*").over(Window.partitionBy(*partition_cols, "_bin"))
    top_level_window = Window.partitionBy(*partition_cols[:1])
    is_new = ~substring_index("folder", "/", 1).isin(sorted(compacted_writes))
    should_compact = (F.max("bin_files").over(top_level_window) > 1) & bool_or(
        is_new
    ).over(top_level_window)
    flagged_df = binned_df.withColumn("bin_files", files_per_bin).withColumn(
        "pays", should_compact
    )
    return flagged_df.filter("pays").withColumn("_bin", col("_bin").cast("string"))
