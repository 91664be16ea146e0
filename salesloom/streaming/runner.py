"""Read file streams and write each micro-batch exactly once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from salesloom.schemas import TABLES, to_ddl
from salesloom.sources.warehouse import Warehouse

# Approximate micro-batch size when processing a backlog.
BYTES_PER_BATCH = 64 << 30


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    table_name: str,
    batch_bytes: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files recursively from a folder, using the named table's schema.

    Each micro-batch reads at most ``batch_bytes`` in total, or a single larger file.
    """
    reader = spark.readStream.schema(to_ddl(TABLES[table_name]))
    return reader.options(
        maxBytesPerTrigger=batch_bytes, recursiveFileLookup=True
    ).parquet(folder)


def start(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    write: Callable[[DataFrame, str], object],
    every: str | None = None,
) -> StreamingQuery:
    """Call ``write`` with each micro-batch's new or updated rows and its batch name.

    A micro-batch retried after a crash keeps its name, which lets the warehouse deduplicate it.
    Checkpoints are stored alongside the tables. If ``every`` sets a trigger interval (such as
    '5 minutes'), the query keeps running; otherwise it stops after processing the available data.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        write(batch_df, f"{name}-{batch_id:010d}")

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", f"{warehouse.root}/_streams/{name}")
        .foreachBatch(process_batch)
        .trigger(**trigger)
        .start()
    )
