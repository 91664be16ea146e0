"""Exact BM25 ranking by pipelined term partitioning (Moffat, Webber, Zobel, Baeza-Yates, 2007).

Each term is assigned to one of a few stages. Bundles of queries (items) pass through the stages in
order with sparse accumulators: the documents matched so far and their partial scores. Each stage
cogroups the bundles with its posting lists and adds their integer score contributions.

Terms are processed from rarest to most frequent. This keeps the shuffled accumulators small, and
the last stage selects the top k from the large ones without shuffling them. Each stage is
partitioned by document shard, so a term that occurs in every document cannot skew a single task.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, PandasCogroupedOps
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    asc_nulls_last,
    col,
    collect_list,
    desc,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from salesloom.llm.batches import lengths_to_offsets, from_binary, to_binary
from salesloom.llm.frames import temp_tables
from salesloom.llm.postings import (
    POSTING_DTYPE,
    DOC_LIST_TERM,
    SHARD_DOCUMENTS,
    distinct_terms,
    posting_list_length,
    build_posting_lists,
)
from salesloom.operators.joins import lookup_join
from salesloom.operators.ordering import leading
from salesloom.sources.scratch import materialize

STAGES = 3

# Each stage handles terms up to this many times more frequent than those of the previous stage.
IDF_STEP = 16

BUNDLE_ITEMS = 256

_COGROUP_KEYS = ("shard", "bundle")
_ACCUMULATOR_SCHEMA = (
    "shard long, bundle long, item long, documents binary, scores binary"
)
_TOP_K_SCHEMA = "item long, doc_id long, score long"


@dataclass(frozen=True)
class Bm25:
    """BM25 parameters. Scoring uses integers so that results do not depend on summation order.

    Let N be the number of documents with terms, L the total token count, n the document length and
    df the document frequency. A term's weight is ``floor(1000 ln((2N + 2) / (2df + 1)))``. With
    term frequency tf, it contributes its weight times ``10^9 tf div (1000 tf + k1_tenths m)``,
    where the length normalization factor m is ``100 - b_percent + b_percent n N div L``.
    """

    k1_tenths: int = 20
    b_percent: int = 50


@dataclass(frozen=True)
class _CorpusStats:
    """BM25 parameters, document count (N) and token count (L), shared by all stages."""

    scoring: Bm25
    documents: int
    tokens: int

    def saturated(
        self, term_freqs: np.ndarray, doc_indices: np.ndarray, doc_list: pa.Table
    ) -> np.ndarray:
        """Return saturated, length-normalized term frequencies for the given shard documents."""
        indices, lengths = (
            _unpack_column(doc_list, name, POSTING_DTYPE)[0]
            for name in ("documents", "counts")
        )
        b = self.scoring.b_percent
        norms = np.zeros(len(doc_list["ids"][0]), np.int64)
        norms[indices] = (
            100 - b + b * self.documents * lengths.astype(object) // self.tokens
        )
        return (
            10**9
            * term_freqs
            // (1000 * term_freqs + self.scoring.k1_tenths * norms[doc_indices])
        )


def rank_documents(
    documents: DataFrame,
    queries: DataFrame,
    k: int,
    scoring: Bm25 = Bm25(),
    num_stages: int = STAGES,
    bundle_size: int = BUNDLE_ITEMS,
    shard_size: int = SHARD_DOCUMENTS,
) -> DataFrame:
    """Return the top k documents per query as ``item_id``, ``rank``, ``doc_id`` and ``score``.

    Documents have a ``doc_id`` and queries an ``item_id``. Both have a ``text``, which is never
    truncated. Query terms are deduplicated, and only positive scores are returned. Ties are broken
    by ascending ``doc_id``, nulls last. The last three arguments only affect partitioning.

    Null or empty text has no terms and never matches. Rows are not deduplicated by id: a duplicate
    document is listed twice, and a duplicate query gets two sets of results. Other columns are
    ignored, and an empty input yields no rows.
    """
    if min(k, num_stages, bundle_size, shard_size) < 1:
        raise ValueError(
            "k and the numbers of stages, items and documents must be at least 1"
        )
    with temp_tables(documents.sparkSession, "lexical-search") as store:
        query_id = monotonically_increasing_id().alias("item")
        tokenized = store(
            queries.select(
                query_id, "item_id", distinct_terms(col("text")).alias("terms")
            )
        )
        query_terms = store(
            _query_terms(tokenized.rows, -(-tokenized.count // bundle_size))
        ).rows
        vocabulary = store(query_terms.select("term").distinct())

        inverted_index = build_posting_lists(documents, shard_size)
        # Materialize before a shuffle join so that retried tasks see the same shard ids.
        inverted_index = (
            inverted_index if vocabulary.is_small else store(inverted_index).rows
        )
        lists = store(
            lookup_join(inverted_index, vocabulary, ["term"], "left_semi").withColumn(
                "df", posting_list_length()
            ),
            expr("sum(IF(tokens IS NULL, 0, df)) AS documents"),
            expr("sum(tokens) AS tokens"),
        )
        corpus = _CorpusStats(
            scoring, lists.figures["documents"] or 1, lists.figures["tokens"] or 1
        )
        term_stages = _assign_term_stages(lists.rows, corpus.documents, num_stages)
        routes = store(lookup_join(query_terms, term_stages, ["term"], "inner"))
        routed_lists = lookup_join(lists.rows, routes, ["term"], "inner")

        def cogroup_stage(bundles: DataFrame, stage: int) -> PandasCogroupedOps:
            stage_lists = routed_lists.where(col("stage") == stage).toDF(
                *routed_lists.columns
            )
            return bundles.groupBy(*_COGROUP_KEYS).cogroup(
                stage_lists.groupBy(*_COGROUP_KEYS)
            )

        accumulators = documents.sparkSession.createDataFrame(
            [], _ACCUMULATOR_SCHEMA
        ).limit(0)
        for stage in range(1, num_stages):
            accumulators = cogroup_stage(accumulators, stage).applyInArrow(
                partial(_emit_accumulators, corpus), _ACCUMULATOR_SCHEMA
            )
        candidates = cogroup_stage(accumulators, num_stages).applyInArrow(
            partial(_select_top_k, corpus, k), _TOP_K_SCHEMA
        )

        top_k = leading(
            candidates, ["item"], [desc("score"), asc_nulls_last("doc_id")], k
        )
        results = top_k.join(tokenized.rows.select("item", "item_id"), "item")
        return materialize(
            results.selectExpr("item_id", "place AS rank", "doc_id", "score")
        )


def _query_terms(queries: DataFrame, num_bundles: int) -> DataFrame:
    """Collect query ids into ``items`` by bundle and term, adding ``DOC_LIST_TERM`` to each query."""
    bundle = pmod(xxhash64("item"), lit(max(num_bundles, 1))).alias("bundle")
    exploded = queries.select(
        "item", bundle, explode(array_append("terms", DOC_LIST_TERM)).alias("term")
    )
    return exploded.groupBy("bundle", "term").agg(collect_list("item").alias("items"))


def _assign_term_stages(lists: DataFrame, num_docs: int, num_stages: int) -> DataFrame:
    """Assign each term an IDF ``weight`` and a ``stage``. Document lists go to every stage."""
    weight_expr = f"floor(1000 * ln({2 * num_docs + 2}D / (2 * df + 1)))"
    stage_expr = f"greatest(1, {num_stages} - floor(log({IDF_STEP}, {num_docs}D / df)))"
    stage_array = f"IF(term = '{DOC_LIST_TERM}', sequence(1L, {num_stages}L), array({stage_expr}))"
    doc_freqs = lists.groupBy("term").agg(F.sum("df").alias("df"))
    return doc_freqs.selectExpr(
        "term", f"{weight_expr} AS weight", f"explode({stage_array}) AS stage"
    )


def _emit_accumulators(
    corpus: _CorpusStats, carried: pa.Table, lists: pa.Table
) -> pa.Table:
    """Return each query's nonzero document scores as sparse accumulators for the next stage."""
    query_ids, scores, _ = _accumulate_scores(corpus, carried, lists)
    rows, doc_indices = np.nonzero(scores)
    matched_rows, lengths = np.unique(rows, return_counts=True)
    sparse = {
        "documents": doc_indices.astype(POSTING_DTYPE),
        "scores": scores[rows, doc_indices],
    }
    return pa.table(
        {name: pa.repeat(lists[name][0], len(matched_rows)) for name in _COGROUP_KEYS}
        | {"item": query_ids[matched_rows]}
        | {
            name: to_binary(values, lengths_to_offsets(lengths))
            for name, values in sparse.items()
        }
    )


def _select_top_k(
    corpus: _CorpusStats, k: int, carried: pa.Table, lists: pa.Table
) -> pa.Table:
    """Return a shard's top k documents per query. Ties break by index, which follows id order."""
    query_ids, scores, doc_ids = _accumulate_scores(corpus, carried, lists)
    limit = min(k, len(doc_ids))
    threshold = np.maximum(np.partition(scores, -limit, axis=1)[:, [-limit]], 1)
    above = scores > threshold
    tied = scores == threshold
    remaining_slots = limit - above.sum(axis=1, keepdims=True)
    rows, doc_indices = np.nonzero(
        above | (tied & (tied.cumsum(axis=1) <= remaining_slots))
    )
    top_k = {
        "item": query_ids[rows],
        "doc_id": doc_ids.take(doc_indices),
        "score": scores[rows, doc_indices],
    }
    return pa.table(top_k)


def _accumulate_scores(
    corpus: _CorpusStats, carried: pa.Table, lists: pa.Table
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Apply one stage to a bundle and shard, returning query ids, score matrix and document ids."""
    is_doc_list = pc.equal(lists["term"], DOC_LIST_TERM)
    doc_list = lists.filter(is_doc_list)
    lists = lists.filter(pc.invert(is_doc_list))
    query_ids = np.sort(doc_list["items"][0].values.to_numpy())
    doc_ids = doc_list["ids"][0].values
    scores = np.zeros((len(query_ids), len(doc_ids)), "<i8")

    doc_indices, offsets = _unpack_column(carried, "documents", POSTING_DTYPE)
    rows = query_ids.searchsorted(carried["item"].to_numpy()).repeat(np.diff(offsets))
    scores[rows, doc_indices] = _unpack_column(carried, "scores", "<i8")[0]

    doc_indices, offsets = _unpack_column(lists, "documents", POSTING_DTYPE)
    term_freqs = _unpack_column(lists, "counts", POSTING_DTYPE)[0].astype(np.int64)
    weights = lists["weight"].to_numpy().repeat(np.diff(offsets))
    term_scores = weights * corpus.saturated(term_freqs, doc_indices, doc_list)
    for term_query_ids, start, stop in zip(
        lists["items"].to_pylist(), offsets, offsets[1:]
    ):
        scores[
            query_ids.searchsorted(term_query_ids)[:, None], doc_indices[start:stop]
        ] += term_scores[start:stop]
    return query_ids, scores, doc_ids


def _unpack_column(
    table: pa.Table, column: str, dtype: str
) -> tuple[np.ndarray, np.ndarray]:
    return from_binary(table[column].combine_chunks(), dtype)
