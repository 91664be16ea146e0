"""Read a folder of Parquet tables, each stored as ``NAME.parquet``."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, from_json, inline, lit, struct

from salesloom.schemas import TABLES, Schema, to_ddl
from salesloom.settings import CHANNELS


def table_path(folder: str, name: str) -> str:
    """Return a table's path, which may be a single file or a folder of files."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with its declared schema to avoid schema inference."""
    return spark.read.schema(to_ddl(TABLES[name])).parquet(table_path(folder, name))


def read_uploads(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Read the drop folder's file listing and the grid rows of its spreadsheets."""
    return read_table(spark, folder, "drop_files"), read_table(
        spark, folder, "report_grid"
    )


def read_sales(
    spark: SparkSession, folder: str, channels: Sequence[str] = CHANNELS
) -> DataFrame:
    """Read the sales of the given channels into one DataFrame with a ``channel`` column."""
    return union_channels(
        {name: read_table(spark, folder, f"sales_{name}") for name in channels}
    )


def list_files(
    spark: SparkSession, root: str, folders: list[str], partition_schema: Schema
) -> DataFrame:
    """List the ``path`` and ``length`` of the files in ``folders`` without opening them.

    ``partition_schema`` declares the partition columns encoded in the paths below ``root``.
    """
    output_schema = {"path": "string", "length": "bigint", **partition_schema}
    if not folders:
        return literal_rows(spark, [], output_schema)
    ddl = f"path string, modificationTime timestamp, length long, content binary, {to_ddl(partition_schema)}"
    return spark.read.load(folders, "binaryFile", ddl, basePath=root).select(
        *output_schema
    )


def union_channels(sales_by_channel: Mapping[str, DataFrame]) -> DataFrame:
    """Union per-channel DataFrames, tagging each row with its ``channel``."""
    return union_all(
        df.withColumn("channel", lit(name)) for name, df in sales_by_channel.items()
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def literal_rows(
    spark: SparkSession, rows: Sequence[Sequence], schema: Schema
) -> DataFrame:
    """Build a small or empty DataFrame from literals in the query plan, avoiding a separate job."""
    single_row_df = spark.range(1, numPartitions=1)
    if not rows:
        null_exprs = (
            f"CAST(NULL AS {data_type}) AS `{name}`"
            for name, data_type in schema.items()
        )
        return single_row_df.selectExpr(*null_exprs).limit(0)
    records = (struct(*map(lit, row)).cast(f"struct<{to_ddl(schema)}>") for row in rows)
    return single_row_df.select(inline(array(*records)))


def rows_from_strings(
    spark: SparkSession, rows: Sequence[Mapping], schema: Schema
) -> DataFrame:
    """Send string-valued rows to the JVM as one JSON literal and cast them to ``schema``."""
    json_schema = f"array<struct<{to_ddl(dict.fromkeys(schema, 'string'))}>>"
    records = from_json(lit(json.dumps(rows)), json_schema).cast(
        f"array<struct<{to_ddl(schema)}>>"
    )
    return spark.range(1, numPartitions=1).select(inline(records))
