"""Near-duplicate detection and removal using SimHash fingerprints (Charikar, 2002)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    isnull,
    struct,
    when,
    xxhash64,
)

from salesloom.llm.batches import Batches
from salesloom.llm.components import connected_components
from salesloom.llm.frames import temp_tables, unwrap_columns, wrap_columns
from salesloom.llm.hamming_join import build_hamming_edges
from salesloom.llm.text import ascii_lower, bind, map_sliding_windows, words
from salesloom.operators.joins import lookup_join
from salesloom.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

# Lookup table: row v holds the bits of byte value v, least significant first.
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


def fingerprint_documents(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return each row's ``doc_id``, ``text_hash`` and 64-bit SimHash ``fingerprint``.

    After ASCII lowercasing, each shingle of ``shingle_words`` words is joined with spaces and
    hashed with XXH64 (seed 42); a shorter text forms a single shingle. A fingerprint bit is set if
    it is set in more than half of the hashes. Null texts and texts with no words get fingerprint 0.
    """

    def fingerprint_batches(batches: Batches) -> Batches:
        for batch in batches:
            fingerprints = pa.array(_majority_bits(batch["hashes"]))
            yield batch.drop_columns("hashes").append_column(
                "fingerprint", fingerprints
            )

    hashed = documents.select(
        "doc_id",
        xxhash64("text").alias("text_hash"),
        _shingle_hashes(col("text"), shingle_words).alias("hashes"),
    )
    id_type = hashed.schema[0].dataType.simpleString()
    return hashed.mapInArrow(
        fingerprint_batches, f"doc_id {id_type}, text_hash long, fingerprint long"
    )


def group_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group documents into connected components of fingerprints within ``max_distance`` bits.

    Returns the columns of ``fingerprint_documents``, plus ``component`` (a representative
    fingerprint) and ``component_id`` (the group's smallest ``doc_id``). All rows are returned,
    including duplicates. Sharing an id does not link documents, and ``component_id`` is null only
    if every id in the group is null. Texts are fingerprinted in full, regardless of length. Other
    columns are ignored, and empty input produces no groups.
    """
    fingerprinted = materialize(fingerprint_documents(documents, shingle_words))
    with temp_tables(documents.sparkSession, "simhash") as store:
        fingerprints = store(
            fingerprinted.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
        ).rows
        components = connected_components(
            build_hamming_edges(fingerprints, max_distance, store), store
        )
        labelled = store(
            fingerprints.join(
                components.toDF("fingerprint", "label"), "fingerprint", "left"
            ).select(
                "fingerprint",
                "first_id",
                coalesce("label", "fingerprint").alias("component"),
            )
        ).rows
        component_ids = store(
            labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
        )
        groups = lookup_join(labelled.drop("first_id"), component_ids, ["component"])
        return lookup_join(fingerprinted, groups, ["fingerprint"])


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row per group found by ``group_near_duplicates``, preserving all columns.

    The row with the smallest ``doc_id`` is kept (nulls last), with ties broken by text hash.
    Among rows with the same id and text, the choice is arbitrary.
    """
    min_key = F.min(struct(isnull("doc_id"), "doc_id", "text_hash")).alias("first")
    groups = group_near_duplicates(documents, shingle_words, max_distance).groupBy(
        "component"
    )
    canonical_keys = groups.agg(min_key).selectExpr(
        "xxhash64(first.doc_id) AS id_hash", "first.text_hash"
    )
    keyed = wrap_columns(
        documents, id_hash=xxhash64("doc_id"), text_hash=xxhash64("text")
    )
    # Deduplication and the join share one shuffle of the texts, which large groups cannot skew.
    return unwrap_columns(
        keyed.dropDuplicates(canonical_keys.columns).join(
            canonical_keys, canonical_keys.columns
        )
    )


def _shingle_hashes(text: Column, size: int) -> Column:
    def hash_shingles(all_words: Column) -> Column:
        whole_text_hash = array(xxhash64(concat_ws(" ", all_words)))
        hashes = map_sliding_windows(
            all_words, size, lambda shingle, _: xxhash64(concat_ws(" ", *shingle))
        )
        return when(F.size(all_words).between(1, size - 1), whole_text_hash).otherwise(
            hashes
        )

    return bind(words(ascii_lower(text)), hash_shingles)


def _majority_bits(hashes: pa.ListArray) -> np.ndarray:
    """Return the bitwise majority of each hash list, counting by byte (8 passes instead of 64)."""
    sizes = hashes.value_lengths().to_numpy()
    bin_offsets = np.repeat(np.arange(len(sizes)) * 256, sizes)
    hash_bytes = (
        hashes.flatten()
        .to_numpy()
        .astype("<i8", copy=False)
        .view(np.uint8)
        .reshape(-1, 8)
    )
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * len(sizes)).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hash_bytes.T
    ]
    is_majority = 2 * np.hstack(bit_counts) > sizes[:, None]
    return np.packbits(is_majority, axis=1, bitorder="little").view("<i8").ravel()
