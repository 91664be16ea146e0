"""Quantization and search for one vector-approximation file page (Weber, Schek and Blott, 1998).

Each dimension of the page's integer vectors is split into roughly equal-frequency cells, with
boundaries at ``marks``. A vector is approximated by its cell indices, a few bits each. Distance is
the negated inner product, so a lower bound on distance is an *upper bound* on the score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

MAX_BOUNDS_PER_BATCH = 1 << 20

INT64_INFO = np.iinfo(np.int64)


def quantize_vectors(vectors: np.ndarray, bits: int) -> tuple[bytes, bytes]:
    """Return each dimension's cell boundaries and each vector's bit-packed cell indices."""
    sorted_values = np.sort(vectors, axis=0)
    cell_starts = sorted_values[np.arange(1 << bits) * len(vectors) >> bits]
    marks = np.vstack(
        [cell_starts, np.minimum(sorted_values[-1], INT64_INFO.max - 1) + 1]
    )
    cells = [
        starts.searchsorted(values, "right") - 1
        for starts, values in zip(cell_starts.T, vectors.T)
    ]
    codes = np.column_stack(cells).astype(np.uint8).reshape(-1, 1)
    packed = np.packbits(np.unpackbits(codes, axis=1, count=bits, bitorder="little"))
    return marks.astype("<i8").tobytes(), packed.tobytes()


class QuantizationCells:
    """Bounding boxes for the quantized vectors in a page."""

    def __init__(
        self, ids: np.ndarray, dimensions: int, marks: bytes, packed: bytes
    ) -> None:
        edges = np.frombuffer(marks, "<i8").reshape(-1, dimensions).astype(float)
        bits = (len(edges) - 2).bit_length()
        unpacked = np.unpackbits(
            np.frombuffer(packed, np.uint8), count=len(ids) * dimensions * bits
        )
        codes = np.packbits(unpacked.reshape(-1, bits), axis=1, bitorder="little")
        cells = codes.reshape(len(ids), dimensions)
        axes = np.arange(dimensions)
        self.ids = ids
        self._centres = ((edges[1:] - 1 + edges[:-1]) / 2)[cells, axes]
        # Allow for rounding error in components and sums too large to represent exactly as doubles.
        margin = np.abs(edges).max(axis=0) * (dimensions + 4) * np.finfo(float).eps
        self._radii = ((edges[1:] - 1 - edges[:-1]) / 2 + margin)[cells, axes]

    def bounds(
        self, query_ids: np.ndarray, queries: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield lower and upper score bounds per batch of queries; self-matches get ``-inf``."""
        batch_size = max(1, MAX_BOUNDS_PER_BATCH // len(self.ids))
        for start in range(0, len(queries), batch_size):
            batch = queries[start : start + batch_size].astype(float)
            approx_scores = batch @ self._centres.T
            max_error = np.abs(batch) @ self._radii.T
            approx_scores[query_ids[start : start + batch_size, None] == self.ids] = (
                -np.inf
            )
            yield approx_scores - max_error, approx_scores + max_error


def refine_top_k(
    query: np.ndarray,
    upper_bounds: np.ndarray,
    threshold: float,
    vectors: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Score vectors by descending upper bound until none of the rest can enter or tie the top k.

    ``threshold`` is a known lower bound on the kth best score. Returns the indices and exact
    scores of the evaluated vectors; a score may exceed 64 bits.
    """
    candidates = np.flatnonzero((upper_bounds >= threshold) & (upper_bounds > -np.inf))
    order = candidates[np.argsort(-upper_bounds[candidates])]
    scores = np.empty(0, np.int64)
    while len(scores) < len(order) and upper_bounds[order[len(scores)]] >= threshold:
        next_indices = order[len(scores) : 2 * len(scores) + k]
        scores = np.concatenate([scores, _exact_scores(vectors[next_indices], query)])
        if len(scores) >= k:
            threshold = max(threshold, np.partition(scores, -k)[-k])
    return order[: len(scores)], scores


def _exact_scores(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Compute inner products, falling back to Python integers when int64 could overflow."""
    if (
        np.abs(vectors.astype(float)) @ np.abs(query.astype(float))
    ).max() < INT64_INFO.max / 2:
        return vectors @ query
    return vectors.astype(object) @ query.astype(object)
