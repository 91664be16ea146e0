"""Pack documents into fixed-length training sequences with little padding.

Documents are split only if they exceed the context length. Spark builds a histogram of chunk
lengths, ``packing_plan`` turns it into layouts, and each chunk is assigned a slot from its rank
among chunks of the same length. No task processes more than its own partition of the chunks.

Null text is treated as empty and still gets an end-of-document token. Every row is a document,
even if its ``doc_id`` is null or duplicated. Other columns are ignored, and empty input produces
no sequences.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    broadcast,
    col,
    collect_list,
    expr,
    lit,
    monotonically_increasing_id,
    raise_error,
    rpad,
    sort_array,
    struct,
    when,
)

from salesloom.llm.batches import lengths_to_offsets, from_binary, to_binary
from salesloom.llm.frames import unwrap_columns, wrap_columns
from salesloom.llm.packing_plan import Layout, plan_layouts
from salesloom.llm.tokenizing import ID_TYPE, Vocabulary, map_token_ids
from salesloom.operators.ordering import add_row_numbers
from salesloom.sources.scratch import materialize_as_parquet, new_folder

CONTEXT_LENGTH = 2048
PACKING_DEPTH = 3

_SLOT_COLUMNS = (
    "length",
    "first_place",
    "first_sequence",
    "sequences",
    "first_offset",
    "repeats",
)


def chunk_documents(
    documents: DataFrame, vocabulary: Vocabulary, context_length: int = CONTEXT_LENGTH
) -> DataFrame:
    """Split each document's token ids into chunks of ``context_length``, plus any remainder.

    Returns ``doc_id``, ``start`` (the chunk's token offset in the document), ``length``,
    ``doc_tokens`` and the chunk's ``ids``.
    """

    def chunk_batch(doc_ids: pa.Array, encoded: pa.Array) -> pa.RecordBatch:
        ids, offsets = from_binary(encoded, ID_TYPE)
        token_counts = np.diff(offsets)
        chunk_counts = -(-token_counts // context_length)
        doc_indices = np.repeat(np.arange(len(token_counts)), chunk_counts)
        start = (
            np.arange(len(doc_indices)) - lengths_to_offsets(chunk_counts)[doc_indices]
        ) * context_length
        length = np.minimum(token_counts[doc_indices] - start, context_length)
        return pa.record_batch(
            [
                doc_ids.take(doc_indices),
                start,
                length,
                token_counts[doc_indices],
                to_binary(ids, lengths_to_offsets(length)),
            ],
            ["doc_id", "start", "length", "doc_tokens", "ids"],
        )

    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return map_token_ids(documents, vocabulary, chunk_batch, schema)


def assign_chunks(
    chunks: DataFrame, context_length: int = CONTEXT_LENGTH, depth: int = PACKING_DEPTH
) -> DataFrame:
    """Add each chunk's ``sequence_id`` and ``offset`` within it; both are 0-based without gaps.

    Chunks of the same ``length`` are assigned in order of ``doc_id`` and ``start``, with ties
    broken arbitrarily. The solver combines up to ``depth`` lengths.
    """
    keys = {name: col(name) for name in ("length", "doc_id", "start")}
    wrapped_df = wrap_columns(chunks, **keys, tie=monotonically_increasing_id())
    ranked_df = add_row_numbers(wrapped_df, ["length"], ["doc_id", "start", "tie"])

    is_valid_length = col("length").between(1, context_length)
    validated_length = when(is_valid_length, col("length")).otherwise(
        raise_error("a piece does not fit")
    )
    histogram = dict(ranked_df.groupBy(validated_length).count().collect())
    slots_df = _build_slots(
        chunks.sparkSession, plan_layouts(histogram, context_length, depth)
    )

    # Safe to broadcast: the context length alone bounds the number of layouts and slots.
    assigned_df = (
        ranked_df.join(broadcast(slots_df), "length")
        .withColumn("nth", expr("place - first_place"))
        .filter("nth >= 0 AND nth < sequences * repeats")
    )
    return unwrap_columns(
        assigned_df,
        sequence_id=expr("first_sequence + nth % sequences"),
        offset=expr("first_offset + nth div sequences * length"),
    )


def pack_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    context_length: int = CONTEXT_LENGTH,
    depth: int = PACKING_DEPTH,
) -> DataFrame:
    """Return the assigned chunks and their token ids, staging the ids in Parquet during assignment."""
    chunks_df = chunk_documents(documents, vocabulary, context_length)
    folder = new_folder(documents.sparkSession, "pieces")
    staged_df = materialize_as_parquet(
        chunks_df.withColumn("piece", monotonically_increasing_id()), folder
    )
    assigned_df = assign_chunks(staged_df.drop("ids"), context_length, depth)
    return assigned_df.join(staged_df.select("piece", "ids"), "piece").drop("piece")


def assemble_sequences(
    assigned_chunks: DataFrame, context_length: int = CONTEXT_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Concatenate chunks into rows of ``sequence_id``, ``n_tokens``, ``segments`` and ``ids``.

    ``ids`` is padded to ``context_length``, unless its length is a power of two and already fits a
    smaller batch shape. ``segments`` records each document's token span, for attention masks.
    """
    segment = struct("offset", "length", "doc_id", "start")
    sequences_df = assigned_chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(segment)).alias("segments"),
        expr("listagg(ids) WITHIN GROUP (ORDER BY `offset`)").alias("ids"),
    )
    pad_bytes = np.array([pad_id], ID_TYPE).tobytes()
    padded_ids = rpad("ids", context_length * len(pad_bytes), lit(pad_bytes))
    is_power_of_two = bit_count("n_tokens") == 1
    return sequences_df.withColumn(
        "ids", when(is_power_of_two, col("ids")).otherwise(padded_ids)
    )


def _build_slots(spark: SparkSession, layouts: Sequence[Layout]) -> DataFrame:
    """Build one row per layout run, mapping ranks of same-length chunks to sequences and offsets."""
    slots = []
    assigned_counts = Counter()
    first_sequence = 0
    for layout in layouts:
        offset = 0
        for length, repeats in layout.runs:
            slots += [
                length,
                assigned_counts[length] + 1,
                first_sequence,
                layout.count,
                offset,
                repeats,
            ]
            assigned_counts[length] += layout.count * repeats
            offset += length * repeats
        first_sequence += layout.count
    columns = np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return spark.createDataFrame(pa.table(dict(zip(_SLOT_COLUMNS, columns))))
