"""Hamming-distance self-join of 64-bit fingerprints using a Gray-order hierarchical index.

Fingerprints are sorted by Gray rank and split into pages. Spark aggregates the pages' common bits
into a tree and self-joins it top-down, pruning node pairs whose common bits already differ by more
than the maximum distance. ``gray_index`` continues the same traversal within each candidate page
pair.

With a single sort order, each of 2**p pages would be compared with about p**3 / 6 others. Instead,
one tree is built for each of ``max_distance + 1`` bit bands, sorted with that band as the prefix.
A matching pair agrees on at least one full band, so only pages that share a prefix are compared.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_and, expr
from pyspark.sql.pandas.types import from_arrow_schema

from salesloom.llm.batches import Batches, iter_rows
from salesloom.llm.frames import Store
from salesloom.llm.gray_index import spanning_edges
from salesloom.operators.ordering import add_row_numbers

PAGE_SIZE = 1 << 16

# Each internal tree node has a fan-out of 2**FAN_BITS.
FAN_BITS = 5

_PAGE_SCHEMA = pa.schema(
    {
        "band": pa.int32(),
        "first_rank": pa.int64(),
        "last_rank": pa.int64(),
        "ones": pa.int64(),
        "zeros": pa.int64(),
        "members": pa.binary(),
    }
)


def build_hamming_edges(
    fingerprints: DataFrame, max_distance: int, store: Store, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return (``one``, ``other``) edges with the same connected components as all matching pairs.

    ``fingerprint`` values must be unique. Pages are split by size rather than by value, so even a
    large cluster of near-duplicates does not end up in a single task.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must lie between 0 and 63")
    width = 64 // (max_distance + 1)
    ranked = _gray_ranks(fingerprints.select("fingerprint"), max_distance + 1, width)
    sorted_df = ranked.repartitionByRange("band", "rank").sortWithinPartitions(
        "band", "rank"
    )
    paged = sorted_df.mapInArrow(
        partial(_split_pages, page_size), from_arrow_schema(_PAGE_SCHEMA)
    )
    pages = store(paged).rows

    def select_members(side: str) -> DataFrame:
        return pages.selectExpr(
            "band", f"first_rank AS {side}", f"members AS {side}_members"
        )

    page_pairs = (
        _candidate_page_pairs(pages.drop("members"), max_distance, width, store)
        .join(select_members("one"), ["band", "one"])
        .join(select_members("other"), ["band", "other"])
    )
    return page_pairs.mapInArrow(
        partial(_compare_pages, max_distance, width), "one long, other long"
    )


def _gray_ranks(fingerprints: DataFrame, num_bands: int, width: int) -> DataFrame:
    """Return each fingerprint's Gray rank per band, with that band rotated to the leading bits."""
    shifted = f"shiftleft(fingerprint, band * {width})"
    wrapped = f"shiftrightunsigned(fingerprint, 64 - band * {width})"
    ranked = fingerprints.withColumn(
        "band", expr(f"explode(sequence(0, {num_bands - 1}))")
    )
    ranked = ranked.withColumn("rank", expr(f"{shifted} | {wrapped}"))
    for shift in (1, 2, 4, 8, 16, 32):
        ranked = ranked.withColumn(
            "rank", expr(f"rank ^ shiftrightunsigned(rank, {shift})")
        )
    return ranked


def _split_pages(page_size: int, batches: Batches) -> Batches:
    def build_page(rows: np.ndarray) -> pa.RecordBatch:
        bands, ranks, members = rows
        common_bits = np.bitwise_and.reduce(members), np.bitwise_and.reduce(~members)
        values = (int(bands[0]), ranks[0], ranks[-1], *common_bits, members.tobytes())
        return pa.record_batch([[value] for value in values], schema=_PAGE_SCHEMA)

    buffer = np.empty((3, 0), np.int64)
    for batch in batches:
        columns = [batch[name].to_numpy() for name in ("band", "rank", "fingerprint")]
        buffer = np.hstack([buffer, columns])
        while (
            buffer.shape[1] > page_size or buffer.size and buffer[0, 0] != buffer[0, -1]
        ):
            size = min(page_size, buffer[0].searchsorted(buffer[0, 0], "right"))
            yield build_page(buffer[:, :size])
            buffer = buffer[:, size:]
    if buffer.size:
        yield build_page(buffer)


def _candidate_page_pairs(
    pages: DataFrame, max_distance: int, width: int, store: Store
) -> DataFrame:
    """Return the page pairs left after tree pruning, identifying each page by its first rank."""
    leaves = add_row_numbers(pages, ["band"], ["first_rank"])
    max_pages = leaves.agg(F.max("scope_size")).first()[0] or 1
    height = max(1, -(-(max_pages - 1).bit_length() // FAN_BITS))
    nodes = store(
        leaves.withColumn("level", expr(f"explode(sequence(0, {height - 1}))"))
        .groupBy(
            "band", "level", expr(f"shiftright(place - 1, level * {FAN_BITS}) AS node")
        )
        .agg(
            F.min("first_rank").alias("first_rank"),
            F.max("last_rank").alias("last_rank"),
            bit_and("ones").alias("ones"),
            bit_and("zeros").alias("zeros"),
        )
    ).rows

    def select_children(level: int, side: str, alias: str) -> DataFrame:
        parent = f"shiftright(node, {FAN_BITS}) AS {side}"
        return nodes.where(f"level = {level}").selectExpr(
            "band", parent, f"struct(*) AS {alias}"
        )

    candidate_filter = (
        "a.node <= b.node"
        f" AND shiftright(a.last_rank, {64 - width}) >= shiftright(b.first_rank, {64 - width})"
        f" AND bit_count(a.ones & b.zeros | a.zeros & b.ones) <= {max_distance}"
    )
    pairs = nodes.where("level = 0 AND node = 0").selectExpr(
        "band", "node AS one", "node AS other"
    )
    for level in reversed(range(height)):
        key_column = "node" if level else "first_rank"
        pairs = (
            pairs.join(select_children(level, "one", "a"), ["band", "one"])
            .join(select_children(level, "other", "b"), ["band", "other"])
            .where(candidate_filter)
            .selectExpr("band", f"a.{key_column} AS one", f"b.{key_column} AS other")
        )
    return pairs


def _compare_pages(max_distance: int, width: int, batches: Batches) -> Batches:
    for pair in iter_rows(batches):
        left = np.frombuffer(pair["one_members"].as_buffer(), np.uint64)
        right = np.frombuffer(pair["other_members"].as_buffer(), np.uint64)
        band_mask = ((1 << width) - 1) << (64 - width * (pair["band"].as_py() + 1))
        other_page = None if pair["one"] == pair["other"] else right
        endpoints = spanning_edges(left, other_page, max_distance, band_mask)
        yield pa.record_batch(
            [side.view(np.int64) for side in endpoints], ["one", "other"]
        )
