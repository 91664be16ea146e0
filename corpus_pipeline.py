"""Five-stage pipeline that turns raw documents into packed training data.

Each stage consumes the previous stage's output. All but the last return the ``documents`` schema
and pass extra columns through unchanged, regardless of their names. Every stage processes texts
of any length without truncation, and returns an empty DataFrame for empty input.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, lit

from salesloom.llm import queries
from salesloom.llm.frames import unwrap_columns, wrap_columns
from salesloom.llm.packing import pack_documents
from salesloom.llm.quality import evaluate_quality
from salesloom.llm.secret_scan import BlobLedger, redact_secrets
from salesloom.llm.simhash import drop_near_duplicates
from salesloom.sources.commit_log import Commit, CommitLog, Part
from salesloom.sources.files import FileStore
from salesloom.sources.scratch import new_folder


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip boilerplate lines, and drop documents that are short, repetitive or mostly stripped.

    Null and empty texts count as too short. Null sources are grouped as one host, and duplicate
    rows get the same result.
    """
    return _apply_clean_text(
        evaluate_quality(_wrap_metadata(docs), host="source").filter("kept")
    )


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each cluster linked by a SimHash Hamming distance of at most 3.

    Duplicate rows share a cluster, as do all texts without words. Null ids sort last.
    """
    return drop_near_duplicates(docs)


def blank_out_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a redaction marker, without dropping any documents.

    Null and empty texts pass through unchanged, and duplicate rows are preserved.
    """
    ledger = BlobLedger(spark, new_folder(spark, "ledger"))
    return _apply_clean_text(redact_secrets(_wrap_metadata(docs), ledger))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to match each source's weight, preserving their ids.

    Null sources form one group, null texts count as zero words, and rows are sampled individually.
    """
    wrapped = wrap_columns(
        docs, **{name: col(name) for name in ("doc_id", "text", "source")}
    )
    return unwrap_columns(queries.build_training_mix(wrapped).documents())


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its position in a sequence and its token ``ids``.

    Every row is packed, including duplicates. A null or empty text yields only the EOS token.
    """
    chunks = pack_documents(docs, queries.load_training_vocabulary())
    return chunks.withColumn("ids_crc32", crc32("ids")).select(
        *queries.PIECE_COLUMNS, "ids"
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", remove_near_copies),
    ("secret_scan", blank_out_secrets),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, work_folder: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, checkpointing each to Parquet.

    Output goes to ``work_folder``, which defaults to a new folder in shared scratch storage. A
    rerun with the same folder and input resumes after the last completed stage. Once a stage
    commits, the previous checkpoint is deleted if this process wrote it.
    """
    folder = work_folder or new_folder(spark, "corpus")
    file_store = FileStore(spark, folder)
    commit_log = CommitLog(file_store, f"{folder}/_log")
    path_hash = hashlib.sha256(sf_dir.encode()).hexdigest()[:16]
    batch_ids = [f"{name}-{path_hash}" for name, _ in STAGES]
    completed = commit_log.state().batches
    if completed != batch_ids[: len(completed)]:
        raise ValueError(f"{folder} holds the results of other stages or another input")

    def read_latest() -> DataFrame:
        if parts := commit_log.state().parts:
            return spark.read.parquet(f"{folder}/{parts[0].folder}")
        return queries.read_corpus_table(spark, sf_dir, "documents")

    for (name, stage), batch_id in list(zip(STAGES, batch_ids))[len(completed) :]:
        old_folders = [part.folder for part in commit_log.state().parts]
        output_path = file_store.new_folder(f"{folder}/{name}-")
        stage(spark, read_latest(), sf_dir).write.parquet(
            output_path, compression="zstd"
        )
        new_part = Part(output_path.removeprefix(f"{folder}/"))
        commit_log.commit(
            Commit(name, added=[new_part], dropped=old_folders, claimed=[batch_id])
        )
        for old_folder in old_folders:
            file_store.remove_own(f"{folder}/{old_folder}")
    return read_latest()


def _wrap_metadata(docs: DataFrame) -> DataFrame:
    """Expose ``text`` and ``source``, nesting the rest in ``row`` to avoid name collisions."""
    wrapped = wrap_columns(docs, text=col("text"), source=col("source"))
    return wrapped.withColumn("row", col("row").withField("text", lit("")))


def _apply_clean_text(cleaned: DataFrame) -> DataFrame:
    """Replace ``text`` with ``clean_text``, reduce ``n_chars`` accordingly and unwrap ``row``."""
    removed_chars = length("text") - length("clean_text")
    n_chars = col("row.n_chars") - coalesce(removed_chars, lit(0))
    row = col("row").withField("text", col("clean_text")).withField("n_chars", n_chars)
    return unwrap_columns(cleaned.select(row.alias("row")))
