"""DataFrame helpers for preserving input columns and materialising intermediate results."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, struct

from salesloom.sources.scratch import (
    MaterializedResult,
    materialize_as_parquet,
    materialize_with_stats,
    temporary_folder,
)

Store = Callable[..., MaterializedResult]

# Parquet options that keep row groups small when individual rows are megabytes in size.
LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": str(32 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}


def wrap_columns(rows: DataFrame, **temp_cols: Column) -> DataFrame:
    """Nest all input columns in a ``row`` struct to avoid name collisions with ``temp_cols``."""
    aliased_cols = (column.alias(name) for name, column in temp_cols.items())
    return rows.select(struct("*").alias("row"), *aliased_cols)


def unwrap_columns(wrapped: DataFrame, **results: Column) -> DataFrame:
    """Flatten the ``row`` struct and append ``results``, replacing columns of the same name."""
    retained_cols = [
        name
        for name in wrapped.schema["row"].dataType.names
        if name.lower() not in results
    ]
    columns = [*(col("row")[name] for name in retained_cols), *results.values()]
    # Apply the final names last: inside a lambda, Spark resolves an alias from the same select
    # in preference to an input column.
    positional_df = wrapped.select(
        *(column.alias(f"_{i}") for i, column in enumerate(columns))
    )
    return positional_df.toDF(*retained_cols, *results)


def evaluate_once(value: Column) -> Column:
    """Prevent the optimiser from inlining an expensive expression into filters that use it."""
    return explode(array(value))


@contextmanager
def temp_tables(spark: SparkSession, purpose: str) -> Iterator[Store]:
    """Yield a function like ``materialize_with_stats`` whose tables are deleted on exit.

    A checkpoint inherits its plan's size estimate, which iterative joins multiply until planning
    stalls. Writing a table resets the estimate. Small tables are read by a single task.
    """
    with temporary_folder(spark, purpose) as folder:

        def store(rows: DataFrame, *metrics: Column) -> MaterializedResult:
            result = materialize_with_stats(
                rows, *metrics, store=lambda df: materialize_as_parquet(df, folder)
            )
            return result.narrowed(result.gathered)

        yield store
