"""A compressed, checksummed file format for the token ids of a corpus.

A store is a directory of three tables. Parquet is only the container format, which lets Spark
commit the files on any file system and retry the tasks of a lost executor.

- ``frequencies``: the token id frequency table shared by all blocks.
- ``blocks``: one file per shard, in ascending ``doc_id`` order. Each row is a block of whole
  documents with their ids and lengths, the encoded ``stream``, ``checkpoints`` and a ``checksum``.
- ``shards``: the starting token offset of each shard. It is written last, so its presence marks
  the store as complete.

Each block can be decoded independently, starting from any of its checkpoints.
"""

from __future__ import annotations

import zlib
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    monotonically_increasing_id,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from salesloom.llm.batches import (
    Batches,
    lengths_to_offsets,
    split_by_size,
    iter_rows,
    from_binary,
    to_binary,
)
from salesloom.llm.frames import LARGE_ROW_PARQUET_OPTIONS
from salesloom.llm.rans import Checkpoint, RansCodec, CorruptBlockError, scale_counts
from salesloom.llm.tokenizing import Vocabulary, tokenize
from salesloom.sources.scratch import materialize_as_parquet, temporary_folder

BLOCK_IDS = 1 << 21

_CHECKPOINT_TYPE = pa.struct(
    {
        "first_word": pa.int64(),
        "states": pa.binary(),
        "n_ids": pa.int64(),
        "ids_crc32": pa.int64(),
    }
)
_BLOCK_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "start_in_shard": pa.int64(),
        "n_ids": pa.int64(),
        "first_doc_id": pa.int64(),
        "last_doc_id": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "doc_lengths": pa.list_(pa.int64()),
        "checkpoints": pa.list_(_CHECKPOINT_TYPE),
        "stream": pa.binary(),
        "checksum": pa.int64(),
    }
)


def write_token_store(
    documents: DataFrame,
    vocabulary: Vocabulary,
    folder: str,
    block_ids: int = BLOCK_IDS,
) -> None:
    """Tokenize ``text`` and write a new store, in blocks of about ``block_ids`` tokens.

    Null text is treated as empty and still gets an end-of-document token. Documents are never
    split, so a very long one produces an oversized block. All rows are stored, sorted by
    ``doc_id`` (nulls last) with ties broken by a hash of the token ids. Other columns are ignored.
    Empty input produces an empty store.
    """
    spark = documents.sparkSession
    id_type = vocabulary.narrowest_type()
    with temporary_folder(spark, "token-ids") as temp_dir:
        tiebreakers = {"digest": xxhash64("ids"), "copy": monotonically_increasing_id()}
        tokenized = materialize_as_parquet(
            tokenize(documents, vocabulary, id_type).withColumns(tiebreakers), temp_dir
        )
        frequency_table = _build_frequency_table(tokenized, id_type)
        spark.createDataFrame(frequency_table).coalesce(1).write.parquet(
            f"{folder}/frequencies"
        )

        sort_keys = [asc_nulls_last("doc_id"), *tiebreakers]
        sorted_docs = tokenized.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        encode = partial(
            _encode_shard,
            _broadcast_frequency_table(spark, frequency_table),
            id_type,
            block_ids,
        )
        blocks = sorted_docs.select("doc_id", "ids").mapInArrow(
            encode, from_arrow_schema(_BLOCK_SCHEMA)
        )
        blocks.write.options(**LARGE_ROW_PARQUET_OPTIONS).parquet(
            f"{folder}/blocks", compression="none"
        )

    # There is one shard per shuffle partition.
    shards = (
        _read_blocks(spark, folder).groupBy("shard").agg(F.sum("n_ids").alias("n_ids"))
    )
    shard_start = F.sum("n_ids").over(Window.orderBy("shard")) - col("n_ids")
    shards.select("shard", shard_start.alias("shard_start")).write.parquet(
        f"{folder}/shards"
    )


def read_token_store(
    spark: SparkSession, folder: str, doc_range: tuple[int, int] | None = None
) -> DataFrame:
    """Decode all documents, or only those whose ``doc_id`` is in the inclusive ``doc_range``.

    Returns ``doc_id``, ``start`` (the document's token offset in the store), ``n_tokens`` and
    binary ``ids``. A range read decodes only the data between the enclosing checkpoints. Corrupt
    data fails the job.
    """
    blocks = _read_blocks(spark, folder)
    if doc_range:
        low, high = doc_range
        blocks = blocks.where(
            (col("last_doc_id") >= low) & (col("first_doc_id") <= high)
        )
    shards = spark.read.parquet(f"{folder}/shards")
    frequency_table = (
        spark.read.parquet(f"{folder}/frequencies").toArrow().sort_by("id")
    )
    decode = partial(
        _decode_blocks, _broadcast_frequency_table(spark, frequency_table), doc_range
    )
    # The shard table has one small row per file, so it is safe to broadcast.
    with_offsets = blocks.join(broadcast(shards), "shard", "left")
    return with_offsets.mapInArrow(
        decode, "doc_id long, start long, n_tokens long, ids binary"
    )


def _read_blocks(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(_BLOCK_SCHEMA)).parquet(
        f"{folder}/blocks"
    )


def _broadcast_frequency_table(spark: SparkSession, table: pa.Table) -> Broadcast:
    """Broadcast a frequency table, whose size is bounded by the vocabulary size."""
    return spark.sparkContext.broadcast(
        (table["id"].to_numpy(), table["frequency"].to_numpy())
    )


def _build_frequency_table(tokenized: DataFrame, id_type: str) -> pa.Table:
    def count_tokens(batches: Batches) -> Batches:
        counts = np.zeros(0, np.int64)
        for batch in split_by_size(batches, "ids", BLOCK_IDS):
            new_counts = np.bincount(
                from_binary(batch["ids"], id_type)[0], minlength=len(counts)
            )
            new_counts[: len(counts)] += counts
            counts = new_counts
        yield pa.record_batch(
            {"id": np.flatnonzero(counts), "uses": counts[counts > 0]}
        )

    partial_counts = tokenized.select("ids").mapInArrow(
        count_tokens, "id long, uses long"
    )
    totals = (
        partial_counts.groupBy("id")
        .agg(F.sum("uses").alias("uses"))
        .toArrow()
        .sort_by("id")
    )
    return pa.table(
        {"id": totals["id"], "frequency": scale_counts(totals["uses"].to_numpy())}
    )


def _encode_shard(
    table: Broadcast, id_type: str, block_ids: int, batches: Batches
) -> Batches:
    codec, offset = RansCodec(*table.value), 0
    for documents in _rebatch_by_size(batches, block_ids * np.dtype(id_type).itemsize):
        ids, doc_offsets = from_binary(documents["ids"], id_type)
        doc_ids = documents["doc_id"]
        lengths = np.diff(doc_offsets)
        stream, checkpoints = codec.encode(ids)
        block = {
            "shard": TaskContext.get().partitionId(),
            "start_in_shard": offset,
            "n_ids": len(ids),
            "first_doc_id": pc.min(doc_ids).as_py(),
            "last_doc_id": pc.max(doc_ids).as_py(),
            "doc_ids": doc_ids.to_pylist(),
            "doc_lengths": lengths,
            "checkpoints": checkpoints,
            "stream": stream,
            "checksum": _checksum(doc_ids, lengths, stream),
        }
        yield pa.RecordBatch.from_pylist([block], _BLOCK_SCHEMA)
        offset += len(ids)


def _rebatch_by_size(batches: Batches, target_bytes: int) -> Batches:
    """Rebatch rows, flushing each batch as soon as its token ids reach ``target_bytes``."""
    buffered, remaining_bytes = [], target_bytes
    for batch in batches:
        while batch.num_rows:
            cumulative_bytes = np.cumsum(
                pc.binary_length(batch["ids"]).to_numpy(), dtype=np.int64
            )
            n_rows = min(
                batch.num_rows, np.searchsorted(cumulative_bytes, remaining_bytes) + 1
            )
            buffered.append(batch.slice(0, n_rows))
            batch = batch.slice(n_rows)
            remaining_bytes = remaining_bytes - cumulative_bytes[n_rows - 1]
            if remaining_bytes <= 0:
                yield pa.concat_batches(buffered)
                buffered, remaining_bytes = [], target_bytes
    if buffered:
        yield pa.concat_batches(buffered)


def _decode_blocks(
    table: Broadcast, doc_range: tuple[int, int] | None, batches: Batches
) -> Batches:
    codec = RansCodec(*table.value)
    for block in iter_rows(batches):
        doc_ids = block["doc_ids"].values
        lengths = block["doc_lengths"].values.to_numpy()
        if (
            _checksum(doc_ids, lengths, block["stream"].as_buffer())
            != block["checksum"].as_py()
        ):
            raise CorruptBlockError(
                f"a block of shard {block['shard']} does not match its checksum"
            )
        first, stop = 0, len(doc_ids)
        if doc_range:
            non_null_doc_ids = doc_ids.drop_null().to_numpy()
            first = non_null_doc_ids.searchsorted(doc_range[0], "left")
            stop = non_null_doc_ids.searchsorted(doc_range[1], "right")
        if first < stop:
            doc_offsets = lengths_to_offsets(lengths)[first : stop + 1]
            ids = to_binary(
                _decode_span(codec, block, doc_offsets[0], doc_offsets[-1]),
                doc_offsets - doc_offsets[0],
            )
            starts = (
                block["shard_start"].as_py()
                + block["start_in_shard"].as_py()
                + doc_offsets[:-1]
            )
            columns = [doc_ids[first:stop], starts, lengths[first:stop], ids]
            yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])


def _decode_span(
    codec: RansCodec, block: pa.StructScalar, start: int, stop: int
) -> np.ndarray:
    """Decode a block's token ids in ``[start, stop)``, from the nearest preceding checkpoint."""
    checkpoints = [Checkpoint(**fields) for fields in block["checkpoints"].as_py()]
    interval = checkpoints[0].n_ids
    stream = block["stream"].as_buffer()
    span_checkpoints = checkpoints[start // interval : -(-stop // interval)]
    ids = np.concatenate(
        [codec.decode(stream, checkpoint) for checkpoint in span_checkpoints]
    )
    return ids[start % interval :][: stop - start]


def _checksum(doc_ids: pa.Array, lengths: np.ndarray, stream: bytes) -> int:
    index = np.concatenate([doc_ids.drop_null().to_numpy(), lengths]).astype("<i8")
    return zlib.crc32(stream, zlib.crc32(index))
