"""Helpers for converting between Arrow batches and NumPy arrays inside a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterable[pa.RecordBatch]


def split_by_size(batches: Batches, column: str, target_bytes: int) -> Batches:
    """Split batches by row into chunks holding about ``target_bytes`` of a non-null column."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).to_numpy()
        chunk_ids = (np.cumsum(lengths, dtype=np.int64) - lengths) // target_bytes
        boundaries = [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)), batch.num_rows]
        for start, stop in pairwise(boundaries):
            yield batch.slice(start, stop - start)


def iter_rows(batches: Batches) -> Iterator[pa.StructScalar]:
    """Yield rows one at a time. Intended for tables where each row holds a whole block of data."""
    for batch in batches:
        yield from batch.to_struct_array()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array by slicing ``values`` at the element ``offsets``."""
    if values.nbytes >= 1 << 31:
        raise OverflowError("one batch cannot hold 2 GiB of binary values")
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_binary(array: pa.Array, dtype: str) -> tuple[np.ndarray, np.ndarray]:
    """Decode a binary array into flat values and element offsets; the inverse of ``to_binary``."""
    array = array.cast(pa.binary())
    _, offset_buf, data_buf = array.buffers()
    offsets = np.frombuffer(
        offset_buf, np.int32, len(array) + 1, 4 * array.offset
    ).astype(np.int64)
    values = np.frombuffer(data_buf or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize
