"""Streaming hashes for texts that are stored in parts because they may not fit in one row."""

from __future__ import annotations

import hashlib
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from salesloom.llm.batches import Batches, iter_rows


def sha256_of_parts(
    parts: DataFrame, key: str, sort_key: str, separator: str
) -> DataFrame:
    """Compute the ``sha256`` of each key's non-empty ``text`` values, joined in ``sort_key`` order.

    SHA-256 is sequential, so all parts for a key stream through one task, a batch at a time.
    """

    def hash_partition(batches: Batches) -> Batches:
        for key_value, rows in groupby(
            iter_rows(batches), lambda row: row[key].as_py()
        ):
            hasher, prefix = hashlib.sha256(), b""
            for row in rows:
                hasher.update(prefix)
                hasher.update(row["text"].as_buffer())
                prefix = separator.encode()
                key_type = row[key].type
            yield pa.record_batch(
                {key: pa.array([key_value], key_type), "sha256": [hasher.hexdigest()]}
            )

    sorted_df = (
        parts.filter("text <> ''").repartition(key).sortWithinPartitions(key, sort_key)
    )
    return sorted_df.mapInArrow(
        hash_partition, parts.select(key, col("text").alias("sha256")).schema
    )
