"""Materialize intermediate results to shared storage so they survive executor loss."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Spark assigns files to tasks by size and count. These tables compress very well, so cap the rows
# per file to keep a task from reading more rows than it can aggregate in memory.
_SCRATCH_WRITE_OPTIONS = {"maxRecordsPerFile": "65536"}

_FIELD_BYTES = 8
_folder_lock = threading.Lock()
_scratch_folder: ContextVar[str | None] = ContextVar("working_folder", default=None)

# Per session: the number of active shuffle cleanup contexts, and the original setting to restore.
_cleanup_users: dict[SparkSession, tuple[int, str]] = {}
_cleanup_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a session on a single machine may go without the setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    with _folder_lock:
        if sc.getCheckpointDir() is None:
            if not checkpoint_dir and not sc.master.startswith("local"):
                raise RuntimeError(
                    f"set {CHECKPOINT_SETTING} to a folder that all executors share"
                )
            sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="salesloom-"))
        return sc.getCheckpointDir()


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a unique path under the shared folder and delete it on exit."""
    folder = new_folder(spark, purpose)
    try:
        yield folder
    finally:
        path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[str]:
    """Yield a scratch folder for intermediate results and keep their disk usage low.

    Results materialized in this context are written to compressed tables that are deleted on exit,
    so DataFrames that read them must not be used afterwards. Shuffle files are deleted as soon as
    their job finishes; by default, Spark keeps them until the driver runs garbage collection.
    """
    with temporary_folder(spark, "work") as folder, _shuffle_cleanup(spark):
        token = _scratch_folder.set(folder)
        try:
            yield folder
        finally:
            _scratch_folder.reset(token)


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle cleanup. Contexts may overlap, so the last to exit restores the setting."""
    with _cleanup_lock:
        current_setting = spark.conf.get(SHUFFLE_CLEANUP_SETTING, "false")
        ref_count, original_setting = _cleanup_users.get(spark, (0, current_setting))
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
        _cleanup_users[spark] = ref_count + 1, original_setting
    try:
        yield
    finally:
        with _cleanup_lock:
            ref_count, original_setting = _cleanup_users.pop(spark)
            if ref_count > 1:
                _cleanup_users[spark] = ref_count - 1, original_setting
            else:
                spark.conf.set(SHUFFLE_CLEANUP_SETTING, original_setting)


def materialize_as_parquet(
    rows: DataFrame, folder: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Write rows as a new Parquet table under ``folder`` and read them back.

    Unlike a checkpoint, this supports column pruning and gives the planner an accurate size.
    """
    path = f"{folder}/{uuid.uuid4().hex}"
    rows.write.options(**{"compression": "zstd", **(options or {})}).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute and store a DataFrame so that plans can reuse it without recomputation.

    Inside a ``scratch_space``, the data is kept until exit; otherwise, as long as it is referenced.
    """
    if folder := _scratch_folder.get():
        return materialize_as_parquet(rows, folder, _SCRATCH_WRITE_OPTIONS)
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


@dataclass(frozen=True)
class MaterializedResult:
    """A materialized DataFrame and the statistics collected while writing it.

    Attributes:
        rows: The materialized DataFrame.
        count: The row count.
        is_small: Whether the data fits within ``spark.sql.autoBroadcastJoinThreshold``. Only
            then is it safe to broadcast it or to process an entire group in one task.
        figures: Additional metrics requested by the caller, keyed by name.
    """

    rows: DataFrame
    count: int
    is_small: bool
    figures: Mapping[str, Any]

    @property
    def gathered(self) -> DataFrame:
        """The DataFrame, coalesced to one partition if small so that grouping avoids a shuffle."""
        return self.rows.coalesce(1) if self.is_small else self.rows

    def narrowed(self, rows: DataFrame) -> MaterializedResult:
        """Reuse these statistics for a derived DataFrame, which must not be much larger."""
        return replace(self, rows=rows)


def materialize_with_stats(
    rows: DataFrame,
    *metric_exprs: Column,
    store: Callable[[DataFrame], DataFrame] = materialize,
) -> MaterializedResult:
    """Materialize a DataFrame, collecting its size and any named metrics in the same pass."""
    row_size_sql = " + ".join(
        _bytes(_quote_identifier(field.name), field.dataType) for field in rows.schema
    )
    size_exprs = (
        F.expr("count(1) AS _count"),
        F.expr(f"coalesce(sum({row_size_sql}), 0) AS _bytes"),
    )
    observation = Observation()
    materialized_df = store(rows.observe(observation, *size_exprs, *metric_exprs))
    metrics = observation.get
    is_small = metrics.pop("_bytes") <= _get_broadcast_threshold(rows.sparkSession)
    return MaterializedResult(materialized_df, metrics.pop("_count"), is_small, metrics)


def _bytes(expr: str, data_type: DataType) -> str:
    """Build a SQL expression that estimates a value's in-memory size in bytes."""
    if isinstance(data_type, StructType):
        return " + ".join(
            _bytes(f"{expr}.{_quote_identifier(field.name)}", field.dataType)
            for field in data_type
        )
    if isinstance(data_type, MapType):
        keys_size_sql = _bytes(f"map_keys({expr})", ArrayType(data_type.keyType))
        return f"{keys_size_sql} + " + _bytes(
            f"map_values({expr})", ArrayType(data_type.valueType)
        )
    if isinstance(data_type, ArrayType):
        item_size_sql = _bytes("item", data_type.elementType)
        if item_size_sql.isdigit():
            total_size_sql = f"{item_size_sql}L * array_size({expr})"
        else:
            total_size_sql = (
                f"aggregate({expr}, 0L, (size, item) -> size + {item_size_sql})"
            )
        return f"coalesce({total_size_sql}, 0L) + {2 * _FIELD_BYTES}"
    if isinstance(data_type, (StringType, BinaryType)):
        return f"coalesce(octet_length({expr}), 0L) + {2 * _FIELD_BYTES}"
    return str(_FIELD_BYTES)


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's broadcast threshold in bytes; negative if broadcasting is disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    digits = setting.rstrip("kmgtpb")
    unit = setting[len(digits) :].removesuffix("b")
    return int(digits) * 1024 ** ("kmgtp".index(unit) + 1 if unit else 0)
