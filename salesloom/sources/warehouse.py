"""The warehouse of tables under one root folder, and keyed tables that support upserts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, lit, row_number

from salesloom.schemas import TABLES, Schema
from salesloom.session import map_concurrently
from salesloom.settings import CHANNELS
from salesloom.sources.inputs import union_channels, table_path
from salesloom.sources.layouts import LAYOUTS, TableLayout
from salesloom.sources.scratch import new_folder
from salesloom.sources.table import DateRange, Table


class KeyedTable:
    """A merge-on-read table with one current row per key. Supports one writer at a time.

    An upsert writes only the changed rows, so its cost scales with the change, and reads select
    the latest ``revision`` per key. The ``changes`` table is compacted periodically, which limits
    each key to ``FOLD_AFTER`` stored rows.
    """

    FOLD_AFTER = 32

    def __init__(
        self, spark: SparkSession, path: str, schema: Schema, keys: Sequence[str]
    ) -> None:
        self.changes = Table(spark, path, {**schema, "revision": "bigint"})
        self._keys = keys

    def has(self, batch: str) -> bool:
        """Return whether the batch has been upserted."""
        return self.changes.has(batch)

    def upsert(self, df: DataFrame, batch: str, undoes: Sequence[str] = ()) -> bool:
        """Upsert rows, which must be unique by key. Idempotent by batch name.

        ``undoes`` lists the earlier batches that this upsert reverts; their names can be reused.
        """
        if self.has(batch):
            return False
        if len(self.changes.parts()) >= self.FOLD_AFTER:
            self.changes.rewrite(self._newest)
        versioned_df = df.withColumn(
            "revision", lit(self.revision() + 1).cast("bigint")
        )
        if not undoes:
            return self.changes.append(versioned_df, batch)
        # Keep counting reverted batches under new names so revision numbers are never reused.
        claimed = [batch, *(f"{batch}.{name}" for name in undoes if self.has(name))]
        commit = self.changes.begin_append(versioned_df, batch)
        return self.changes.log.commit(
            replace(commit, claimed=claimed, released=undoes)
        )

    def revision(self) -> int:
        """Return the revision number of the latest upsert."""
        return len(self.changes.batches())

    def read(self) -> DataFrame:
        """Return the latest row per key, with the ``revision`` of the upsert that wrote it."""
        return self._newest(self.changes.read())

    def _newest(self, changes_df: DataFrame) -> DataFrame:
        window = Window.partitionBy(*self._keys).orderBy(desc("revision"))
        ranked_df = changes_df.withColumn("_age", row_number().over(window))
        return ranked_df.filter("_age = 1").drop("_age")


class Warehouse:
    """All tables under one root folder, layered over optional read-only historical data."""

    def __init__(
        self, spark: SparkSession, root: str, history: str | None = None
    ) -> None:
        self.spark = spark
        self.root = root
        self._history = history
        self._tables: dict[str, Table] = {}

    @classmethod
    def working_copy(cls, spark: SparkSession, history: str | None = None) -> Warehouse:
        """Create a warehouse in the shared folder, backed by ``history`` without copying it."""
        return cls(spark, new_folder(spark, "warehouse"), history)

    def table(self, name: str) -> Table:
        """Return the table with the given name in ``schemas.TABLES``."""
        if name not in self._tables:
            history = table_path(self._history, name) if self._history else None
            path = f"{self.root}/{name}"
            layout = LAYOUTS.get(name, TableLayout())
            self._tables[name] = Table(self.spark, path, TABLES[name], history, layout)
        return self._tables[name]

    def keyed_table(self, name: str, schema: Schema, keys: Sequence[str]) -> KeyedTable:
        """Return a table that supports upserts on ``keys``."""
        return KeyedTable(self.spark, f"{self.root}/{name}", schema, keys)

    def sales(
        self,
        channels: Sequence[str] = CHANNELS,
        date_range: DateRange = DateRange(None, None),
    ) -> DataFrame:
        """Union the channels' sales within an invoice date range, adding a ``channel`` column."""
        tables = {name: self.table(f"sales_{name}") for name in channels}
        return union_channels(
            {
                name: table.read(invoice_date=date_range)
                for name, table in tables.items()
            }
        )

    def append(self, dfs: Mapping[str, DataFrame], batch: str) -> None:
        """Append one batch to each of several tables concurrently."""
        map_concurrently(
            self.spark, lambda name: self.table(name).append(dfs[name], batch), dfs
        )
