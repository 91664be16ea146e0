"""A static range asymmetric numeral system (Duda, 2013) with interleaved lanes (Giesen, 2014).

Id ``i`` of a block belongs to lane ``i % n_lanes``. Every lane has a 64-bit state, and all lanes
share one stream of 32-bit words, so advancing all lanes takes only a few vectorized operations.
"""

from __future__ import annotations

import zlib
from typing import NamedTuple

import numpy as np

MAX_LANES = 1024
STEPS_PER_CHECKPOINT = 512

_WORD_BITS = np.uint64(32)
_MIN_STATE = np.uint64(1 << 31)


class CorruptBlockError(ValueError):
    """Raised when stored data is truncated or does not match its checksum."""


class Checkpoint(NamedTuple):
    """The state needed to decode and verify ``n_ids`` ids from an offset within a block."""

    first_word: int
    states: bytes
    n_ids: int
    ids_crc32: int


def scale_counts(counts: np.ndarray) -> np.ndarray:
    """Scale counts proportionally to nonzero frequencies that sum to a power of two."""
    if not len(counts):
        return counts
    total = 1 << max(16, len(counts).bit_length() + 4)
    frequencies = 1 + (counts / counts.sum() * (total - len(counts))).astype(np.int64)
    frequencies[counts.argmax()] += total - frequencies.sum()
    return frequencies


class RansCodec:
    """Encodes and decodes blocks with one table of distinct ``ids`` and their ``frequencies``."""

    def __init__(self, ids: np.ndarray, frequencies: np.ndarray) -> None:
        self._bits = np.uint64(max(int(frequencies.sum()), 1).bit_length() - 1)
        self._frequency = np.zeros(ids.max(initial=0) + 1, np.uint64)
        self._first_slot = np.zeros_like(self._frequency)
        self._frequency[ids] = frequencies
        self._first_slot[ids] = np.cumsum(frequencies) - frequencies
        self._id_of_slot = np.repeat(ids, frequencies).astype(np.int64)

    def encode(self, ids: np.ndarray) -> tuple[bytes, list[Checkpoint]]:
        """Encode a block and return its word stream and one checkpoint per segment, in order."""
        n_lanes = min(MAX_LANES, -(-len(ids) // STEPS_PER_CHECKPOINT))
        segment_size = n_lanes * STEPS_PER_CHECKPOINT
        states = np.full(n_lanes, _MIN_STATE, "<u8")
        # rANS is last in, first out, so encode in reverse order.
        encoded_segments = []
        for start in reversed(range(0, len(ids), segment_size)):
            segment = ids[start : start + segment_size]
            encoded_segments.append(
                (segment, self._push(segment, states), states.tobytes())
            )

        stream, checkpoints = bytearray(), []
        for segment, words, saved_states in reversed(encoded_segments):
            checksum = zlib.crc32(segment.astype("<u4"))
            checkpoints.append(
                Checkpoint(len(stream) // 4, saved_states, len(segment), checksum)
            )
            stream += words.tobytes()
        return bytes(stream), checkpoints

    def decode(self, stream: bytes, checkpoint: Checkpoint) -> np.ndarray:
        """Decode and verify the ids from one checkpoint to the next."""
        words = np.frombuffer(stream, "<u4")
        states = np.frombuffer(checkpoint.states, "<u8").copy()
        ids = np.empty(checkpoint.n_ids, "<u4")
        offset = checkpoint.first_word
        slot_mask = np.uint64(len(self._id_of_slot) - 1)
        for start in range(0, len(ids), len(states)):
            state = states[: len(ids) - start]
            slot = state & slot_mask
            symbols = self._id_of_slot.take(slot.view(np.int64))
            ids[start : start + len(state)] = symbols
            state >>= self._bits
            state *= self._frequency.take(symbols)
            state += slot - self._first_slot.take(symbols)
            (underflow,) = (state < _MIN_STATE).nonzero()
            if offset + len(underflow) > len(words):
                raise CorruptBlockError("a block ends early")
            state[underflow] = (
                state.take(underflow) << _WORD_BITS
                | words[offset : offset + len(underflow)]
            )
            offset += len(underflow)
        if zlib.crc32(ids) != checkpoint.ids_crc32:
            raise CorruptBlockError("decoded ids do not match their checksum")
        return ids

    def _push(self, ids: np.ndarray, states: np.ndarray) -> np.ndarray:
        """Encode ids into ``states`` in reverse and return the emitted words in decoding order."""
        frequencies = self._frequency.take(ids)
        first_slots = self._first_slot.take(ids)
        if not frequencies.all():
            raise ValueError("an id is missing from the frequency table")
        renorm_shift = np.uint64(63) - self._bits
        emitted = []
        for start in reversed(range(0, len(ids), len(states))):
            frequency = frequencies[start : start + len(states)]
            state = states[: len(frequency)]
            (overflow,) = (state >> renorm_shift >= frequency).nonzero()
            emitted.append(state.take(overflow))
            state[overflow] = emitted[-1] >> _WORD_BITS
            quotient = state // frequency
            state += (quotient << self._bits) - quotient * frequency
            state += first_slots[start : start + len(states)]
        return np.concatenate(emitted[::-1]).astype("<u4")
