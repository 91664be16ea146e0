"""Exact top-k inner product search over a vector-approximation file.

The file is a Parquet table of pages, each holding vectors and their compact approximations. For
each page, a query first computes score bounds from the quantization cells. Exact vectors are then
read in order of their bounds, and only while one could still beat the query's kth result.

Pages are never shuffled. Queries are broadcast in batches of bounded size, and each batch scans
the pages in rounds that grow eightfold. A round emits only candidates that beat the kth result
from earlier rounds. Because vectors are randomly assigned to pages, that is about 7 * k rows per
query and round, regardless of the number of pages, tasks or ties.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    desc,
    floor,
    format_string,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    raise_error,
    size,
    transform,
    when,
    xxhash64,
)

from salesloom.llm.batches import Batches, iter_rows
from salesloom.llm.frames import LARGE_ROW_PARQUET_OPTIONS, Store, temp_tables
from salesloom.llm.va_cells import (
    INT64_INFO,
    QuantizationCells,
    quantize_vectors,
    refine_top_k,
)
from salesloom.operators.ordering import leading
from salesloom.schemas import to_ddl
from salesloom.session import map_concurrently
from salesloom.sources.inputs import literal_rows, union_all
from salesloom.sources.scratch import materialize

CELL_BITS = 6

# Vector components per page and per query batch. These affect task sizing, not results.
PAGE_VALUES = 1 << 20
QUERY_BATCH_VALUES = 1 << 21

# Each round extends the range of page numbers by this many bits.
ROUND_BITS = 3

_PAGE_SCHEMA = (
    "page long, dimensions long, ids binary, marks binary, cells binary, vectors binary"
)
_RESULT_SCHEMA = dict.fromkeys(("row_no", "query_id", "vec_id", "score"), "bigint")
_OVERFLOW_MESSAGE = "the score of query %s and vector %s does not fit 64 bits"


class _QueryBatch(NamedTuple):
    """A batch of queries with their current kth scores and ids, valid only where ``is_full``."""

    row_nos: np.ndarray
    ids: np.ndarray
    vectors: np.ndarray
    is_full: np.ndarray
    kth_scores: np.ndarray
    kth_ids: np.ndarray


def to_fixed_point(embedding: Column, scale: int) -> Column:
    """Convert each component x to floor(scale * x), or to null if x is null or not finite.

    Raises an error if a finite component overflows int64, as ``floor`` would silently clamp it.
    """

    def scale_component(value: Column) -> Column:
        scaled = value.cast("double") * scale
        in_range = (scaled >= float(INT64_INFO.min)) & (scaled < -float(INT64_INFO.min))
        overflow_error = raise_error("a scaled component does not fit 64 bits")
        return when(in_range, floor(scaled)).when(
            F.abs(value) < float("inf"), overflow_error
        )

    return transform(embedding, scale_component)


def write_vector_file(
    vectors: DataFrame,
    folder: str,
    bits: int = CELL_BITS,
    page_values: int = PAGE_VALUES,
) -> None:
    """Index rows of ``vec_id`` and integer ``vector``, using ``bits`` (1 to 8) per dimension.

    Rows with a null id, vector or component are skipped. Shorter vectors are zero-padded.
    Duplicate rows are all indexed, other columns are ignored, and empty input produces an empty
    file.
    """
    if not 1 <= bits <= 8:
        raise ValueError("bits must lie between 1 and 8")
    with temp_tables(vectors.sparkSession, "vector-file") as store:
        valid = store(
            _filter_valid_vectors(vectors), F.max(size("vector")).alias("dimensions")
        )
        dimensions = valid.figures["dimensions"] or 1

        def build_page(rows: pa.Table) -> pa.Table:
            matrix = _to_padded_matrix(rows["vector"].combine_chunks(), dimensions)
            marks, cells = quantize_vectors(matrix, bits)
            metadata = dict(page=rows["page"][0].as_py(), dimensions=dimensions)
            ids = rows["vec_id"].to_numpy().astype("<i8").tobytes()
            signed_bound = min(matrix.min(), -1 - matrix.max())
            downcast = matrix.astype(f"<i{np.min_scalar_type(signed_bound).itemsize}")
            payload = dict(
                ids=ids, marks=marks, cells=cells, vectors=downcast.tobytes()
            )
            return pa.Table.from_pylist([metadata | payload])

        page = _balanced_group_id(-(-valid.count * dimensions // page_values))
        pages = (
            valid.rows.withColumn("page", page)
            .groupBy("page")
            .applyInArrow(build_page, _PAGE_SCHEMA)
        )
        with_round = pages.selectExpr(
            "*", f"(length(bin(page)) - 1) div {ROUND_BITS} AS round"
        )
        writer = with_round.write.options(**LARGE_ROW_PARQUET_OPTIONS).partitionBy(
            "round"
        )
        writer.parquet(folder, compression="zstd")


def search_vector_file(
    queries: DataFrame, folder: str, k: int, wave_values: int = QUERY_BATCH_VALUES
) -> DataFrame:
    """Return each query's top k inner products: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Queries follow the same schema and rules as the input to ``write_vector_file``, and duplicates
    each get their own results. A query never matches its own id. Ties go to the smaller
    ``vec_id``, and if there are fewer than k candidates, all are returned. Scores are exact; an
    int64 overflow raises an error only if that score is in a query's top k.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = queries.sparkSession
    pages = spark.read.schema(f"{_PAGE_SCHEMA}, round int").parquet(folder)
    dimensions, rounds = pages.agg(F.max("dimensions"), collect_set("round")).first()
    pages_by_round = [
        pages.filter(col("round") == round_no) for round_no in sorted(rounds)
    ]
    width = dimensions or 1
    with temp_tables(spark, "vector-search") as store:
        valid_queries = store(
            _filter_valid_vectors(queries).withColumn(
                "vector", F.slice("vector", 1, width)
            )
        )
        num_batches = max(
            1,
            -(-valid_queries.count * (width + len(_QueryBatch._fields)) // wave_values),
        )
        batches = (
            valid_queries.rows.filter(_balanced_group_id(num_batches) == i)
            for i in range(num_batches)
        )
        search_batch = partial(_search_query_batch, pages_by_round, width, k, store)
        top_k = union_all(map_concurrently(spark, search_batch, batches))
        overflow_error = raise_error(
            format_string(_OVERFLOW_MESSAGE, "query_id", "vec_id")
        )
        validated = top_k.withColumn("score", coalesce("score", overflow_error))
        return materialize(
            validated.selectExpr("query_id", "place AS rank", "vec_id", "score")
        )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(vector AS array<long>) AS vector"
    )
    valid = typed.filter("vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
    return valid.withColumn("row_no", monotonically_increasing_id())


def _balanced_group_id(num_groups: int) -> Column:
    """Hash ``row_no`` to a group id, distributing rows evenly regardless of ids and vectors."""
    return pmod(xxhash64("row_no"), lit(max(1, num_groups)))


def _search_query_batch(
    rounds: list[DataFrame], width: int, k: int, store: Store, queries: DataFrame
) -> DataFrame:
    """Return the top k results for each query in a batch, with their rank in ``place``."""
    spark = queries.sparkSession
    top_k = literal_rows(spark, [], _RESULT_SCHEMA | {"place": "int"})
    for pages in rounds:
        kth_results = top_k.filter(col("place") == k).selectExpr(
            "row_no", "score", "vec_id AS kth_id"
        )
        with_kth = queries.join(kth_results, "row_no", "left").withColumn(
            "is_full", isnotnull("score")
        )
        query_table = with_kth.fillna(0).toArrow()
        batch = _QueryBatch(
            *(query_table[name].to_numpy() for name in ("row_no", "vec_id")),
            _to_padded_matrix(query_table["vector"].combine_chunks(), width),
            *(query_table[name].to_numpy() for name in ("is_full", "score", "kth_id")),
        )
        # Broadcast a plain tuple, since broadcasts do not serialize class definitions.
        shared = spark.sparkContext.broadcast(tuple(batch))
        new_candidates = pages.mapInArrow(
            partial(_search_pages, shared, k), to_ddl(_RESULT_SCHEMA)
        )
        candidates = new_candidates.unionByName(top_k.drop("place"))
        top_k = store(
            leading(candidates, ["row_no"], [desc("score"), "vec_id"], k)
        ).rows
        shared.destroy()
    return top_k


def _search_pages(shared: Broadcast, k: int, batches: Batches) -> Batches:
    queries = _QueryBatch(*shared.value)
    for page in iter_rows(batches):
        if candidates := list(_find_better_candidates(queries, page, k)):
            query_idx, ids, scores = map(np.concatenate, zip(*candidates))
            # Scores below the int64 range become null and rank last, as other pages may beat them.
            clamped_scores = np.maximum(scores, INT64_INFO.min).astype(np.int64)
            results = [ids, pa.array(clamped_scores, mask=scores < INT64_INFO.min)]
            yield pa.record_batch(
                [queries.row_nos[query_idx], queries.ids[query_idx], *results],
                list(_RESULT_SCHEMA),
            )


def _find_better_candidates(
    batch: _QueryBatch, page: pa.StructScalar, k: int
) -> Iterator[list[np.ndarray]]:
    """Yield each query's index with the ids and scores of up to k vectors beating its kth result."""
    ids = np.frombuffer(page["ids"].as_buffer(), "<i8")
    width = batch.vectors.shape[1]
    cells = QuantizationCells(
        ids, width, page["marks"].as_buffer(), page["cells"].as_buffer()
    )
    vector_bytes = np.frombuffer(page["vectors"].as_buffer(), np.uint8).reshape(
        len(ids), -1
    )
    vectors = vector_bytes.view(f"<i{vector_bytes.shape[1] // width}")
    thresholds = np.where(batch.is_full, batch.kth_scores, -np.inf)
    bounds = (
        pair for chunk in cells.bounds(batch.ids, batch.vectors) for pair in zip(*chunk)
    )
    for i, (lower_bounds, upper_bounds) in enumerate(bounds):
        if upper_bounds.max() < thresholds[i]:
            continue
        kth_lower = np.partition(lower_bounds, -k)[-k] if len(ids) >= k else -np.inf
        indices, scores = refine_top_k(
            batch.vectors[i], upper_bounds, max(thresholds[i], kth_lower), vectors, k
        )
        top_k = np.lexsort((ids[indices], -scores))[:k]
        candidate_ids = ids[indices[top_k]]
        scores = scores[top_k]
        if len(top_k) and scores[0] > INT64_INFO.max:
            raise OverflowError(_OVERFLOW_MESSAGE % (batch.ids[i], candidate_ids[0]))
        wins_tie = (scores == batch.kth_scores[i]) & (candidate_ids < batch.kth_ids[i])
        is_better = ~batch.is_full[i] | (scores > batch.kth_scores[i]) | wins_tie
        yield [np.full(is_better.sum(), i), candidate_ids[is_better], scores[is_better]]


def _to_padded_matrix(vectors: pa.ListArray, dimensions: int) -> np.ndarray:
    """Stack vectors of at most ``dimensions`` components as matrix rows, right-padded with zeros."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), dimensions), "<i8")
    matrix[np.arange(dimensions) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix
