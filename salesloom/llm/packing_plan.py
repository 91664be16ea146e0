"""Plan how to pack chunks into sequences, using only the histogram of chunk lengths.

This is non-negative least-squares histogram packing (Krell et al., 2021). Running time and plan
size depend on the maximum sequence length, never on the number of chunks.
"""

from __future__ import annotations

import bisect
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from operator import attrgetter

import numpy as np

# The solver rounds lengths up into this many buckets; the final layouts use exact lengths.
LENGTH_CLASSES = 256


@dataclass(frozen=True)
class Layout:
    """A group of ``count`` sequences with the same ``runs`` of (chunk length, repeat count)."""

    count: int
    runs: tuple[tuple[int, int], ...] = ()
    used: int = 0

    def split(self, count: int, length: int, repeats: int = 1) -> tuple[Layout, Layout]:
        """Append a run to ``count`` sequences and return the extended and remaining layouts."""
        extended = Layout(
            count, (*self.runs, (length, repeats)), self.used + length * repeats
        )
        return extended, Layout(self.count - count, self.runs, self.used)


def plan_layouts(
    histogram: Mapping[int, int], max_length: int, max_depth: int
) -> list[Layout]:
    """Pack every chunk in the histogram into layouts of at most ``max_length`` tokens."""
    bucket_width = -(-max_length // LENGTH_CLASSES)
    n_buckets = max_length // bucket_width
    demand = np.zeros(n_buckets + 2)
    for length, count in histogram.items():
        demand[-(-length // bucket_width)] += count
    strategies = np.array(list(integer_partitions(n_buckets, max_depth)))
    repeats = np.rint(solve_repeats(strategies, demand[: n_buckets + 1])).astype(
        np.int64
    )

    remaining = Counter(histogram)
    layouts: list[Layout] = []
    for strategy, count in zip(
        strategies[repeats > 0].tolist(), repeats[repeats > 0].tolist()
    ):
        partial = [Layout(count)]
        for bucket in filter(None, strategy):
            lengths = range(bucket * bucket_width, (bucket - 1) * bucket_width, -1)
            partial = [
                part
                for layout in partial
                for part in _fill_slot(layout, lengths, remaining)
            ]
        layouts += [layout for layout in partial if layout.runs]
    return _best_fit_decreasing(layouts, remaining, max_length)


def integer_partitions(
    total: int, depth: int, max_part: int | None = None
) -> Iterator[tuple[int, ...]]:
    """Yield each partition of ``total`` into at most ``depth`` non-increasing parts, zero-padded."""
    if total == 0:
        yield (0,) * depth
        return
    for first in range(min(total, max_part or total), (total - 1) // depth, -1):
        for rest in integer_partitions(total - first, depth - 1, first):
            yield (first, *rest)


def solve_repeats(strategies: np.ndarray, demand: np.ndarray) -> np.ndarray:
    """Return the repeat count per packing strategy that best fits the slots to ``demand``.

    Uses the Lawson-Hanson active-set method, whose solutions are sparse and so round well.
    Residuals are weighted by length, so leftover chunks tend to be short and easy to place.
    """
    weights = np.arange(len(demand), dtype=float)
    target = weights * demand
    tolerance = 1e-9 * len(demand) * max(1.0, target.max())
    selected = np.empty(0, int)
    coeffs = np.empty(0)
    columns = np.empty((0, len(demand)))
    residual = target
    while True:
        gain = (weights * residual)[strategies].sum(axis=1)
        gain[selected] = 0
        best = gain.argmax()
        if gain[best] <= tolerance:
            break
        column = weights * np.bincount(strategies[best], minlength=len(demand))
        selected = np.append(selected, best)
        columns = np.vstack([columns, column])
        support, coeffs = _refit(columns, np.append(coeffs, 0.0), target)
        selected = selected[support]
        columns = columns[support]
        prev_residual = residual
        residual = target - coeffs @ columns
        if residual @ residual >= prev_residual @ prev_residual:
            break
    repeats = np.zeros(len(strategies))
    repeats[selected] = coeffs
    return repeats


def _refit(
    columns: np.ndarray, coeffs: np.ndarray, target: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Step towards the least-squares solution, dropping columns whose coefficient reaches zero."""
    gram = columns @ columns.T
    moments = columns @ target
    support = np.arange(len(columns))
    while True:
        solution = np.linalg.solve(gram[np.ix_(support, support)], moments[support])
        negative = np.flatnonzero(solution < 0)
        if not len(negative):
            return support, solution
        step_sizes = coeffs[negative] / (coeffs[negative] - solution[negative])
        coeffs = np.maximum(coeffs + step_sizes.min() * (solution - coeffs), 0)
        drop_index = negative[step_sizes.argmin()]
        support = np.delete(support, drop_index)
        coeffs = np.delete(coeffs, drop_index)


def _fill_slot(
    layout: Layout, lengths: range, remaining: Counter[int]
) -> Iterator[Layout]:
    """Assign each sequence one chunk with a length in ``lengths``, until none remain."""
    for length in lengths:
        if n_assigned := min(layout.count, remaining[length]):
            remaining[length] -= n_assigned
            filled, layout = layout.split(n_assigned, length)
            yield filled
    if layout.count:
        yield layout


def _best_fit_decreasing(
    layouts: list[Layout], remaining: Counter[int], max_length: int
) -> list[Layout]:
    """Pack the remaining chunks, longest first, into the fullest sequences that have room."""
    by_used_tokens = attrgetter("used")
    layouts = sorted(layouts, key=by_used_tokens)
    for length, n_pending in sorted(remaining.items(), reverse=True):
        while n_pending:
            n_candidates = bisect.bisect_right(
                layouts, max_length - length, key=by_used_tokens
            )
            layout = (
                layouts.pop(n_candidates - 1) if n_candidates else Layout(n_pending)
            )
            repeats = min(n_pending, (max_length - layout.used) // length)
            count = min(layout.count, n_pending // repeats)
            n_pending -= count * repeats
            for part in layout.split(count, length, repeats):
                if part.count and part.runs:
                    bisect.insort(layouts, part, key=by_used_tokens)
    return layouts[::-1]
