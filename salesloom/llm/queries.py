"""Run the corpus operators with their production settings over a folder of Parquet tables."""

from __future__ import annotations

import os
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from salesloom.llm import packing
from salesloom.llm.chat_template import ChatTemplate
from salesloom.llm.conversation_repair import RepairResult
from salesloom.llm.digests import sha256_of_parts
from salesloom.llm.edit_lattice import DELETE
from salesloom.llm.html_extraction import extract_main_text
from salesloom.llm.lexical_search import rank_documents
from salesloom.llm.mixing import MixPlan, cycling_weights, plan_mix
from salesloom.llm.quality import evaluate_quality
from salesloom.llm.reply_trees import (
    format_in_chunks,
    concat_in_order,
    turns_to_messages,
)
from salesloom.llm.secret_rules import BASE_RULES
from salesloom.llm.secret_scan import BlobLedger, scan_secrets
from salesloom.llm.simhash import group_near_duplicates
from salesloom.llm.text_statistics import STATISTICS
from salesloom.llm.token_store import read_token_store, write_token_store
from salesloom.llm.tokenizing import Vocabulary
from salesloom.llm.url_filter import filter_urls, extract_page_links, create_rule_table
from salesloom.llm.vector_search import (
    to_fixed_point,
    search_vector_file,
    write_vector_file,
)
from salesloom.sources.inputs import table_path
from salesloom.sources.scratch import new_folder, temporary_folder

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1

URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)

SOURCE_WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3

EMBEDDING_SCALE = 256
QUERY_SAMPLE_INTERVAL = 50
NUM_NEIGHBOURS = 5

MATCHES_PER_ITEM = 50

PIECE_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "ids_crc32",
    "doc_tokens",
    "sequence_id",
    "offset",
)


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``documents``, ``pages``, ``conversations``, ``embeddings`` or ``benchmark``."""
    return spark.read.parquet(table_path(folder, name))


def load_training_vocabulary(tokenizer_folder: str | None = None) -> Vocabulary:
    """Load the training tokenizer from a folder, which defaults to ``$TOKENIZER_DIR``."""
    folder = tokenizer_folder or os.environ["TOKENIZER_DIR"]
    return Vocabulary.from_file(os.path.join(folder, TOKENIZER_FILE), END_ID)


def build_training_mix(documents: DataFrame) -> MixPlan:
    """Plan a data mix the size of the corpus, with source weights cycling through 5, 2 and 1."""
    return plan_mix(documents, cycling_weights(SOURCE_WEIGHTS), max_epochs=MAX_EPOCHS)


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack document chunks into 2,048-token sequences and return each chunk's location."""
    documents = read_corpus_table(spark, folder, "documents")
    chunks = packing.chunk_documents(documents, load_training_vocabulary())
    checksums = chunks.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return packing.assign_chunks(checksums).select(*PIECE_COLUMNS)


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip all documents through a new token store and checksum their token ids."""
    store_path = new_folder(spark, "token-store")
    write_token_store(
        read_corpus_table(spark, folder, "documents"),
        load_training_vocabulary(),
        store_path,
    )
    return (
        read_token_store(spark, store_path)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format each conversation, parse it back, and return its counts and SHA-256 digests.

    Long conversations are parsed chunk by chunk and concatenated only for hashing.
    """
    template = ChatTemplate()
    formatted = col("formatted")
    outline = turns_to_messages(turns.withColumns({"role": lit(""), "text": lit("")}))

    def parse_chunks(chunks: DataFrame) -> DataFrame:
        parsed = chunks.select(
            "*",
            template.read_turns(formatted).alias("turns"),
            template.read_trained_text(formatted, col("loss_spans")).alias("trained"),
        )
        return parsed.selectExpr(
            "tree_id AS conv_id",
            "chunk",
            "trained",
            r"array_join(transform(turns, t -> t.role || '\n' || t.text || '\n'), '') AS spoken",
            "size(turns) AS n_turns",
            "length(trained) AS loss_chars",
            "length(formatted) AS formatted_chars",
        )

    unchunked, chunked = map(
        parse_chunks, format_in_chunks(turns_to_messages(turns), 1, template, outline)
    )
    merged = chunked.groupBy("conv_id").agg(
        *(
            F.sum(name).alias(name)
            for name in ("n_turns", "loss_chars", "formatted_chars")
        ),
        *(
            concat_in_order(col(name), "chunk").alias(name)
            for name in ("spoken", "trained")
        ),
    )
    return (
        unchunked.select(*merged.columns)
        .unionByName(merged)
        .selectExpr(
            "conv_id",
            "n_turns",
            "sha2(spoken, 256) AS turns_sha256",
            "loss_chars",
            "sha2(trained, 256) AS loss_sha256",
            "formatted_chars",
        )
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return whether each page is allowed, based on its matching rule and any blocked aliases."""
    pages = read_corpus_table(spark, folder, "pages")
    rules = create_rule_table(spark, URL_RULES)
    return filter_urls(
        pages.select("page_id", "url"), rules, extract_page_links(pages)
    ).drop("url")


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Scan each document for secrets, starting from an empty ledger."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = transform(
            secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(spans, ",")

    documents = read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    base_kinds = [rule.kind for rule in BASE_RULES]
    return scan_secrets(
        documents, BlobLedger(spark, new_folder(spark, "ledger"))
    ).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's statistics and quality flags, using ``source`` as the host."""
    documents = read_corpus_table(spark, folder, "documents").select(
        "doc_id", "text", "source"
    )
    return evaluate_quality(documents, host="source").select(
        "doc_id",
        *STATISTICS,
        "base_failed",
        "kept",
        "n_removed_lines",
        "n_removed_words",
    )


def near_copy_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex fingerprint and the first document in its near-duplicate group."""
    groups = group_near_duplicates(read_corpus_table(spark, folder, "documents"))
    hex_fingerprint = lpad(lower(F.hex("fingerprint")), 16, "0")
    return groups.select("doc_id", hex_fingerprint.alias("fingerprint"), "component_id")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    return build_training_mix(read_corpus_table(spark, folder, "documents")).report()


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top five neighbours of every fiftieth embedding by integer inner product."""
    vector = to_fixed_point(col("embedding"), EMBEDDING_SCALE).alias("vector")
    vectors = read_corpus_table(spark, folder, "embeddings").select("vec_id", vector)
    queries = vectors.filter(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    with temporary_folder(spark, "vector-file") as index_path:
        write_vector_file(vectors, index_path)
        return search_vector_file(queries, index_path, NUM_NEIGHBOURS)


def repair_digests(repairs: RepairResult, conversations: DataFrame) -> DataFrame:
    """Return the repair report and a digest of the repaired turns for each input ``conv_id``.

    A conversation with no remaining rows reports zero repairs and the empty string's digest.
    """
    retained_steps = f"filter(steps, step -> step.edit <> '{DELETE}')"
    transcript = expr(
        rf"array_join(transform({retained_steps}, step -> step.role || ':' || step.text), '\n')"
    )
    hashed = repairs.whole.withColumn("whole_sha256", sha2(transcript, 256))
    report = replace(repairs, whole=hashed).report()
    segments = repairs.parted.select("conv_id", "segment", transcript.alias("text"))

    result = conversations.selectExpr("conv_id AS listed").distinct()
    for right_df in (
        report,
        sha256_of_parts(segments, "conv_id", "segment", separator="\n"),
    ):
        result = result.join(right_df, expr("listed <=> conv_id"), "left").drop(
            "conv_id"
        )
    count_columns = report.drop("conv_id", "audit", "whole_sha256").columns
    return result.selectExpr(
        "listed AS conv_id",
        *(f"coalesce({name}, 0) AS {name}" for name in count_columns),
        "coalesce(audit, '') AS audit",
        "coalesce(whole_sha256, sha256, sha2('', 256)) AS repaired_sha256",
    )


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page, without the surrounding boilerplate."""
    pages = read_corpus_table(spark, folder, "pages")
    return extract_main_text(pages.select("page_id", "url", "html"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top fifty documents for each benchmark item, ranked by BM25."""
    tables = (
        read_corpus_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return rank_documents(*tables, MATCHES_PER_ITEM)
