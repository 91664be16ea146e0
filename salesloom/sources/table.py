"""An append-oriented Parquet table, written in atomic, named batches.

Rows are stored in ``TABLE/data/write=ID/lot=NAME``, partitioned further by the ``TableLayout``, and
become visible once the ``CommitLog`` in ``TABLE/_log`` references their folder. Appends are
idempotent by batch name, so any job can be retried after a crash. Any number of writers may append
concurrently, and a DataFrame reads the snapshot that was current when it was created.
"""

from __future__ import annotations

import datetime as dt
import re
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Sequence, Set
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, expr, isnull, lit, xxhash64

from salesloom.functions.dates import on_days
from salesloom.schemas import ADDED_COLUMNS, BATCH_REGISTRY, Schema, to_ddl
from salesloom.sources.commit_log import (
    WHOLE_HISTORY,
    Commit,
    CommitLog,
    Part,
    TableState,
)
from salesloom.sources.files import FileStore
from salesloom.sources.inputs import (
    list_files,
    literal_rows,
    rows_from_strings,
    union_all,
)
from salesloom.sources.layouts import TableLayout

# Stores each row's batch name, so batches remain identifiable after compaction.
BATCH_COLUMN = "_batch"

# If staged rows have this column, it partitions them ahead of the layout's partition columns.
LOT_COLUMN = "lot"

_BATCH_NAME_PATTERN = re.compile(r"[A-Za-z0-9][A-Za-z0-9._-]*")
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}


class DateRange(NamedTuple):
    """An inclusive date range from ``first`` to ``last``; None means unbounded."""

    first: dt.date | None
    last: dt.date | None


class ContentMismatchError(RuntimeError):
    """The written data does not match its source."""


class SchemaMismatchError(ValueError):
    """A DataFrame's columns or types do not match the target table's schema."""


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Reorder columns by name to match the schema; raise on missing, extra or mistyped columns."""
    actual = dict(df.dtypes)
    mismatches = [
        f"{name} is {actual.get(name, 'absent')} but should be {schema.get(name, 'absent')}"
        for name in {**schema, **actual}
        if actual.get(name) != schema.get(name)
    ]
    if mismatches:
        raise SchemaMismatchError("; ".join(mismatches))
    return df.selectExpr(*schema)


def batch_filter(names: Iterable[str]) -> Column:
    """Return a predicate that matches stored rows from the given batches."""
    in_list = ", ".join(f"'{_validate_batch_name(name)}'" for name in sorted(names))
    return expr(f"{BATCH_COLUMN} IN ({in_list})" if in_list else "false")


class Table:
    """A Parquet table backed by a commit log, created on first write.

    ``history`` is the path of read-only Parquet data that predates the warehouse. It is treated as
    part of the table until it is imported or the table is rewritten.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        history: str | None = None,
        layout: TableLayout = TableLayout(),
    ) -> None:
        self.spark = spark
        self.schema = schema
        self.layout = layout
        self.data_folder = f"{path}/data"
        self.storage = FileStore(spark, path)
        self.log = CommitLog(self.storage, f"{path}/_log")
        self._path, self._history = path, history
        self._partitions = {f"by_{name}": schema[name] for name in layout.folders}
        self._location = {"write": "string", LOT_COLUMN: "string", **self._partitions}

    def has(self, batch: str) -> bool:
        """Return whether the batch has been committed and not rolled back."""
        return _validate_batch_name(batch) in self.log.state().batches

    def batches(self) -> list[str]:
        """Return the sorted names of all batches that are committed and not rolled back."""
        return sorted(self.log.state().batches)

    def parts(self) -> Sequence[Part]:
        """Return the active parts (data folders), excluding external history."""
        return self.log.state().parts

    def append(self, df: DataFrame, batch: str) -> bool:
        """Append rows as a named batch; do nothing and return False if it already exists."""
        return not self.has(batch) and self.log.commit(self.begin_append(df, batch))

    def begin_append(self, df: DataFrame, batch: str) -> Commit:
        """Stage an append and return its pending commit. The rows are invisible until committed."""
        tagged_df = conform_to_schema(df, self.schema).selectExpr(
            "*", f"'{_validate_batch_name(batch)}' AS {BATCH_COLUMN}"
        )
        return Commit("append", added=self.stage(tagged_df, [batch]), claimed=[batch])

    def append_batches(self, df: DataFrame, batch_expr: Column) -> None:
        """Append multiple batches in one job, each to separate files, skipping existing batches."""
        tagged_df = conform_to_schema(df, self.schema).withColumns(
            dict.fromkeys((BATCH_COLUMN, LOT_COLUMN), batch_expr)
        )
        parts = self.stage(
            tagged_df.filter(~batch_filter(self.batches())), regroup=True
        )
        if names := sorted(
            {_validate_batch_name(name) for part in parts for name in part.batches}
        ):
            self.log.commit(Commit("append", added=parts, claimed=names))

    def drop_batches(self, batches: Collection[str]) -> None:
        """Drop the parts that contain only the given batches. The batch names stay committed."""
        names = set(batches)
        if dropped := [
            p.folder for p in self.parts() if p.batches and names.issuperset(p.batches)
        ]:
            self.log.commit(Commit("drop", dropped=dropped))

    def rewrite(self, transform: Callable[[DataFrame], DataFrame]) -> None:
        """Overwrite all rows with the result of ``transform``, preserving concurrent appends."""
        state = self.log.state()
        df = transform(self._located(state, state.parts).selectExpr(*self.schema))
        self._replace("rewrite", state, state.parts, [WHOLE_HISTORY], self.stage(df))

    def patch(
        self, partitions: Collection, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Overwrite only the given partitions by applying ``transform`` to their rows.

        Rows stay in their batch if ``transform`` preserves ``BATCH_COLUMN``.
        """
        state = self.log.state()
        values = sorted(map(str, partitions))
        old_parts = [part for part in state.parts if part.partition in values]
        df = self._located(state, old_parts).filter(self._partition().isin(values))
        new_parts = self.stage(
            transform(df.selectExpr(*self.schema, BATCH_COLUMN)), regroup=True
        )
        self._replace("patch", state, old_parts, values, new_parts)

    def import_history(self) -> None:
        """Copy the history into the table's layout once, committing only if checksums match."""
        state = self.log.state()
        if self._uses_history(state):
            self._check_history(required=self.schema.keys() - ADDED_COLUMNS)
            source_df = self._located(state, []).selectExpr(*self.schema)
            parts = self.stage(source_df, regroup=True)
            self.verify(parts, source_df)
            self._replace("import", state, [], [WHOLE_HISTORY], parts)

    def read(self, **filters: Any) -> DataFrame:
        """Read the current snapshot, optionally filtered by column.

        Each filter is a value, a ``DateRange`` or a set of dates. Filtering on a layout column
        prunes partitions, and skips file listing entirely for non-matching months.
        """
        state = self.log.state()
        return self._matching(
            self._located(state, self._pruned(state.parts, filters)), filters
        )

    def read_batches(self, *batches: str, **filters: Any) -> DataFrame:
        """Like ``read``, but limited to the given batches. Unknown names are ignored."""
        names = set(batches)
        parts = self._pruned(
            [p for p in self.parts() if not names.isdisjoint(p.batches)], filters
        )
        present = names.intersection(name for part in parts for name in part.batches)
        return self._matching(self.scan(parts).filter(batch_filter(present)), filters)

    def read_latest(self, **filters: Any) -> DataFrame:
        """Like ``read``, but limited to the latest batch date."""
        return self.read(**{self.layout.batch_date: self.latest_batch()}, **filters)

    def read_withdrawn(self) -> DataFrame:
        """Read the rolled-back rows with their original values."""
        return self.scan(self.log.state().withdrawn).selectExpr(*self.schema)

    def latest_batch(self) -> dt.date | None:
        """Return the latest batch date, or None if the table is empty."""
        return max(self.spans(), default=None)

    def spans(self) -> dict[dt.date, DateRange]:
        """Return the invoice date range per batch date. Only unimported history is scanned."""
        state = self.log.state()
        bounds = ("first_invoice", "last_invoice")
        entries = [entry for part in state.parts for entry in part.register]
        if self._uses_history(state):
            entries += self.layout.spans(
                self._read(self.schema, self._history)
            ).collect()
        invoice_dates = defaultdict(list)
        for entry in entries:
            dates = (
                dt.date.fromisoformat(entry[bound]) for bound in bounds if entry[bound]
            )
            invoice_dates[dt.date.fromisoformat(entry["batch_date"])] += dates
        return {
            batch_date: DateRange(min(dates, default=None), max(dates, default=None))
            for batch_date, dates in invoice_dates.items()
        }

    def register(self) -> DataFrame:
        """Return the batch statistics recorded at write time, excluding external history."""
        return rows_from_strings(
            self.spark,
            [e for part in self.parts() for e in part.register],
            BATCH_REGISTRY,
        )

    def scan(self, parts: Sequence[Part]) -> DataFrame:
        """Read the given parts, including ``BATCH_COLUMN`` and the partition columns."""
        schema = {**self.schema, BATCH_COLUMN: "string", **self._location}
        return self._read(schema, *self._folders(parts), basePath=self.data_folder)

    def files(self, parts: Sequence[Part]) -> DataFrame:
        """List the files in the given parts with ``path``, ``length`` and partition columns."""
        return list_files(
            self.spark, self.data_folder, self._folders(parts), self._location
        )

    def stage(
        self, df: DataFrame, batches: Sequence[str] = (), regroup: bool = False
    ) -> list[Part]:
        """Write rows to a new folder and return its parts, which are invisible until committed.

        Set ``regroup`` to rebalance data that spans many partitions; otherwise every task would
        write to every partition.
        """
        if not self.log.state().version and self._uses_history(TableState()):
            self._check_history(required=())
        metadata_cols = {
            name: "string" for name in (BATCH_COLUMN, LOT_COLUMN) if name in df.columns
        }
        partition_cols = [*metadata_cols.keys() & {LOT_COLUMN}, *self._partitions]
        df = conform_to_schema(df, {**self.schema, **metadata_cols})
        if partition_cols:
            df = df.withColumns(self.layout.partitions())
            df = df.hint("rebalance", *partition_cols) if regroup else df
            # Sort so that Parquet statistics let date filters skip most data within a month too.
            df = df.sortWithinPartitions(*partition_cols, *self.layout.folders)
        folder = self.storage.new_folder(f"{self.data_folder}/write=")
        target = folder if LOT_COLUMN in metadata_cols else f"{folder}/{LOT_COLUMN}=0"
        df.write.options(
            **_NO_SUCCESS_MARKER_OPTIONS, **self.layout.options
        ).partitionBy(*partition_cols).parquet(target)
        if self.layout.batch_date or LOT_COLUMN in metadata_cols:
            return self._summed_up(folder.removeprefix(f"{self.data_folder}/"))
        return self._listed(target.removeprefix(f"{self.data_folder}/"), batches)

    def verify(self, parts: Sequence[Part], source_df: DataFrame) -> None:
        """Raise if the parts' row count or checksum differs from the source's."""
        written_df, expected_df = (
            df.selectExpr(*self.schema) for df in (self.scan(parts), source_df)
        )
        if _compute_checksum(written_df) != _compute_checksum(expected_df):
            raise ContentMismatchError(
                f"the rows written to {self._path} differ from their source"
            )

    def _summed_up(self, write_folder: str) -> list[Part]:
        """Build part metadata by reading back and aggregating the rows of a write."""
        keys = LOT_COLUMN, self._partition().alias("partition")
        stats_df = self.layout.register(
            self.scan([Part(write_folder)]), keys, collect_set(BATCH_COLUMN)
        )
        batches = defaultdict(set)
        entries = defaultdict(list)
        for lot, partition, *stats, names in stats_df.collect():
            batches[lot, partition].update(names)
            entries[lot, partition].append(dict(zip(BATCH_REGISTRY, stats)))
        return [
            Part(
                self._folder_of(f"{write_folder}/{LOT_COLUMN}={lot}", value),
                sorted(names),
                value,
                entries[lot, value],
            )
            for (lot, value), names in sorted(batches.items())
        ]

    def _listed(self, lot_folder: str, batches: Sequence[str]) -> list[Part]:
        if not self._partitions:
            return [Part(lot_folder, batches)]
        names = self.storage.names(f"{self.data_folder}/{lot_folder}")
        values = (name.partition("=")[2] for name in names if "=" in name)
        return [
            Part(self._folder_of(lot_folder, value), batches, value) for value in values
        ]

    def _folder_of(self, lot_folder: str, partition: str) -> str:
        return (
            f"{lot_folder}/{next(iter(self._partitions))}={partition}"
            if self._partitions
            else lot_folder
        )

    def _folders(self, parts: Sequence[Part]) -> list[str]:
        return [f"{self.data_folder}/{part.folder}" for part in parts]

    def _partition(self) -> Column:
        """Return an expression that derives ``Part.partition`` from the first partition column."""
        if not self._partitions:
            return lit("")
        return expr(
            f"coalesce(string({next(iter(self._partitions))}), '{_NULL_PARTITION}')"
        )

    def _replace(
        self,
        kind: str,
        snapshot: TableState,
        old_parts: Sequence[Part],
        hidden: list[str],
        new_parts: list[Part],
    ) -> None:
        dropped = [part.folder for part in old_parts]
        hidden = hidden if self._uses_history(snapshot) else []
        self.log.commit(
            Commit(
                kind,
                new_parts,
                dropped,
                hidden=hidden,
                seen_hidden=len(snapshot.hidden),
            )
        )

    def _located(self, state: TableState, parts: Sequence[Part]) -> DataFrame:
        """Read the given parts and any history still visible, including partition columns."""
        if not self._uses_history(state):
            return self.scan(parts)
        metadata_cols = {
            BATCH_COLUMN: lit(None).cast("string"),
            **self.layout.partitions(),
        }
        history_df = self._read(self.schema, self._history).withColumns(metadata_cols)
        if state.hidden:
            history_df = history_df.filter(~self._partition().isin(*state.hidden))
        return union_all([history_df, self.scan(parts)]) if parts else history_df

    def _pruned(self, parts: Sequence[Part], filters: dict[str, Any]) -> list[Part]:
        """Return the parts that may match the filters, based on commit log metadata."""

        def may_match(part: Part, name: str, value: Any) -> bool:
            if name == self.layout.batch_date:
                return any(
                    _overlaps_period(value, entry["batch_date"] or "")
                    for entry in part.register
                )
            is_partition = name == next(iter(self.layout.folders), None)
            return (
                not is_partition
                or isinstance(value, str)
                or _overlaps_period(value, part.partition[:7])
            )

        return [
            part
            for part in parts
            if all(may_match(part, *item) for item in filters.items())
        ]

    def _matching(self, df: DataFrame, filters: dict[str, Any]) -> DataFrame:
        for name, value in filters.items():
            if isinstance(value, Set):
                df = df.filter(on_days(name, sorted(value)))
                continue
            df = df.filter(_build_predicate(col(name), value, lit))
            if partition_transform := self.layout.folders.get(name):
                df = df.filter(
                    _build_predicate(col(f"by_{name}"), value, partition_transform)
                )
        return df.selectExpr(*self.schema)

    def _uses_history(self, state: TableState) -> bool:
        if not self._history or WHOLE_HISTORY in state.hidden:
            return False
        return FileStore(self.spark, self._history).exists(self._history)

    def _check_history(self, required: Collection[str]) -> None:
        """Raise if the history has extra or mistyped columns, or lacks a required one."""
        history_df = self.spark.read.parquet(self._history)
        expected = {*history_df.columns, *required}
        try:
            conform_to_schema(
                history_df,
                {
                    name: dtype
                    for name, dtype in self.schema.items()
                    if name in expected
                },
            )
        except SchemaMismatchError as exc:
            raise SchemaMismatchError(f"{self._history}: {exc}") from None

    def _read(self, schema: Schema, *paths: str, **options: Any) -> DataFrame:
        if not paths:
            return literal_rows(self.spark, [], schema)
        return self.spark.read.schema(to_ddl(schema)).options(**options).parquet(*paths)


def _validate_batch_name(batch: str) -> str:
    if not _BATCH_NAME_PATTERN.fullmatch(batch):
        raise ValueError(f"not a usable batch name: {batch!r}")
    return batch


def _overlaps_period(date_filter: Any, period: str) -> bool:
    """Return whether a date filter overlaps a day (yyyy-MM-dd) or month (yyyy-MM)."""
    if isinstance(date_filter, DateRange):
        first, last = (
            str(bound)[: len(period)] if bound else period for bound in date_filter
        )
        return first <= period <= last
    days = date_filter if isinstance(date_filter, Set) else [date_filter]
    return any(str(day).startswith(period) for day in days)


def _build_predicate(
    column: Column, filter_value: Any, transform: Callable[[Column], Column]
) -> Column:
    def to_literal(value: Any) -> Column:
        # PySpark can only pass dates before the year 1000 to the JVM as strings.
        return transform(
            expr(f"DATE '{value}'") if isinstance(value, dt.date) else lit(value)
        )

    if not isinstance(filter_value, DateRange):
        return column == to_literal(filter_value)
    lower_predicate = (
        column >= to_literal(filter_value.first) if filter_value.first else lit(True)
    )
    return (
        lower_predicate & (column <= to_literal(filter_value.last))
        if filter_value.last
        else lower_predicate
    )


def _compute_checksum(df: DataFrame) -> tuple:
    """Return an order-independent checksum: the row count and the sum of row hashes."""
    row_hash = xxhash64(*df.columns, *map(isnull, df.columns)).cast("decimal(38, 0)")
    return tuple(df.agg(count("*"), F.sum(row_hash)).first())
