"""Build an inverted index of posting lists, one bounded-size shard at a time.

A shard is a group of adjacent documents, numbered from 0 in id order. It has one row per term, so
the shard size bounds the posting list of even the most common term, and no text is shuffled.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
)

from salesloom.llm.batches import (
    Batches,
    lengths_to_offsets,
    split_by_size,
    from_binary,
    to_binary,
)
from salesloom.llm.text import ascii_lower, or_empty

TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Sentinel term for the row that lists all documents in a shard.
DOC_LIST_TERM = ""

# NumPy dtype of the document indices and term frequencies in a posting list.
POSTING_DTYPE = "<u4"

SHARD_BYTES = 8 << 20
SHARD_DOCUMENTS = 8192

_POSTINGS_SCHEMA = "shard long, term string, documents binary, counts binary, ids array<long>, tokens long"

# All term delimiters are ASCII, so UTF-8 can be case-folded byte by byte.
_CASE_FOLD_TABLE = np.array(
    [
        ord(bytes([byte]).lower() if re.match(TERM_PATTERN, chr(byte)) else b" ")
        for byte in range(256)
    ],
    np.uint8,
)


def distinct_terms(text: Column) -> Column:
    """Return the distinct matches of ``TERM_PATTERN`` in a text, with A-Z lowercased."""
    return array_distinct(
        regexp_extract_all(ascii_lower(or_empty(text)), lit(TERM_PATTERN), 0)
    )


def posting_list_length() -> Column:
    """Return the number of documents in a row produced by ``build_posting_lists``."""
    return expr(f"octet_length(documents) div {np.dtype(POSTING_DTYPE).itemsize}")


def build_posting_lists(
    documents: DataFrame, docs_per_shard: int = SHARD_DOCUMENTS
) -> DataFrame:
    """Return the matching ``documents`` and term frequencies (``counts``) per shard and term.

    A shard's ``DOC_LIST_TERM`` row lists the documents with at least one term, their lengths in
    ``counts``, the total length in ``tokens``, and all document ``ids`` in index order. Shards
    depend on the input partitioning, so materialize the result before reading it twice.
    """

    def index_partition(batches: Batches) -> Batches:
        for batch in split_by_size(batches, "text", SHARD_BYTES):
            for start in range(0, batch.num_rows, docs_per_shard):
                yield from _build_inverted_index(
                    batch.slice(start, docs_per_shard).sort_by("doc_id")
                )

    id_columns = (
        monotonically_increasing_id().alias("row_no"),
        col("doc_id").cast("long"),
    )
    texts = documents.select(*id_columns, or_empty(col("text")).alias("text"))
    return texts.mapInArrow(index_partition, _POSTINGS_SCHEMA)


def _build_inverted_index(shard: pa.RecordBatch) -> Batches:
    text_bytes, text_offsets = from_binary(shard["text"], "u1")
    tokens = pc.ascii_split_whitespace(
        to_binary(_CASE_FOLD_TABLE[text_bytes], text_offsets).view(pa.string())
    )
    is_term = pc.not_equal(tokens.flatten(), "")
    terms = tokens.flatten().filter(is_term).dictionary_encode()
    doc_indices = pc.list_parent_indices(tokens).filter(is_term).to_numpy()

    def build_batch(
        vocab: pa.Array, keys: np.ndarray, doc_ids: pa.Array, n_tokens: pa.Array
    ) -> pa.RecordBatch:
        pairs, counts = np.unique(keys, return_counts=True)
        offsets = lengths_to_offsets(np.bincount(pairs >> 32, minlength=len(vocab)))
        postings = (
            to_binary(values.astype(POSTING_DTYPE), offsets)
            for values in (pairs & 0xFFFFFFFF, counts)
        )
        columns = [
            pa.repeat(shard["row_no"][0], len(vocab)),
            vocab,
            *postings,
            doc_ids,
            n_tokens,
        ]
        return pa.record_batch(
            columns, ["shard", "term", "documents", "counts", "ids", "tokens"]
        )

    doc_ids = pa.ListArray.from_arrays([0, shard.num_rows], shard["doc_id"])
    yield build_batch(
        pa.array([DOC_LIST_TERM]), doc_indices, doc_ids, pa.array([len(doc_indices)])
    )
    null_columns = (
        pa.nulls(len(terms.dictionary), dtype) for dtype in (doc_ids.type, pa.int64())
    )
    yield build_batch(
        terms.dictionary,
        terms.indices.to_numpy().astype(np.int64) << 32 | doc_indices,
        *null_columns,
    )
