"""Document tokenization using a vocabulary file from the ``tokenizers`` library."""

from __future__ import annotations

import os
import string
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from salesloom.llm.batches import Batches, split_by_size, from_binary, to_binary
from salesloom.llm.text import or_empty

# Token ids are output as little-endian unsigned 32-bit integers.
ID_TYPE = "<u4"

MAX_BATCH_TEXT_BYTES = 8 << 20
REMEMBERED_BYTES = 64 << 20
WORDS_PER_CALL = 256

# Covers every kind of ASCII whitespace between letters, digits, punctuation and accents.
_PROBE_TEXT = " One two,  3 4\t(five).\n\nsix's e.g.?! \r\n. - \u0301e\x0bsieben;8\x0c\u4e5d ten:x "

_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
_IS_PUNCTUATION = np.isin(np.arange(256), list(b".,;:!?)"))


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's JSON definition and its end-of-document token id."""

    definition: str
    end_id: int

    @classmethod
    def from_file(cls, path: str, end_id: int) -> Vocabulary:
        """Load a tokenizer definition. Only the driver needs access to the file."""
        return cls(Path(path).read_text(encoding="utf-8"), end_id)

    def narrowest_type(self) -> str:
        """Return the smallest NumPy dtype (uint16 or uint32) that can hold every token id."""
        max_id = max(
            self.end_id, *Tokenizer.from_str(self.definition).get_vocab().values()
        )
        return "<u2" if max_id < 1 << 16 else ID_TYPE


class TextEncoder:
    """Encodes texts exactly as the tokenizer does, without adding special tokens or truncating.

    If the tokenizer discards whitespace and never merges across whitespace or between a letter
    and the punctuation after it, a text's ids are the concatenation of its words' ids. Each
    distinct word is then encoded once and stored in a size-bounded cache. Other tokenizers fall
    back to encoding whole texts.
    """

    def __init__(self, vocabulary: Vocabulary, id_type: str = ID_TYPE) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._id_type = id_type
        self._end = np.array([vocabulary.end_id], id_type).tobytes()
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], pa.binary())
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        probe = pa.array([_PROBE_TEXT, *(token.content for token in added_tokens)])
        self._words_stand_alone = self._by_word(probe).equals(self._by_text(probe))

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return one binary value per text: its token ids followed by the end-of-document id."""
        ids = self._by_word(texts) if self._words_stand_alone else self._by_text(texts)
        return pc.binary_join_element_wise(ids, self._end, b"")

    def _by_text(self, texts: pa.Array) -> pa.Array:
        encode = self._tokenizer.encode
        ids = (encode(text, add_special_tokens=False).ids for text in texts.to_pylist())
        return pa.array(
            [np.array(text_ids, self._id_type).tobytes() for text_ids in ids],
            pa.binary(),
        )

    def _by_word(self, texts: pa.Array) -> pa.Array:
        return self._in_parts(
            texts,
            lambda words: self._in_parts(_separate_punctuation(words), self._recall),
        )

    def _in_parts(
        self, texts: pa.Array, encode: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Split texts on whitespace, ``encode`` each distinct part, and concatenate the ids."""
        split = pc.ascii_split_whitespace(texts.cast(pa.string()))
        parts = split.flatten().dictionary_encode()
        ids, offsets = from_binary(
            encode(parts.dictionary).take(parts.indices), self._id_type
        )
        return to_binary(ids, offsets[split.offsets.to_numpy()])

    def _recall(self, words: pa.Array) -> pa.Array:
        """Look up the token ids of distinct words in the cache, encoding and caching any misses."""
        while self._words.nbytes + self._word_ids.nbytes > REMEMBERED_BYTES:
            # Common words tend to be cached first, so evict the newer half.
            half = len(self._words) // 2
            self._words, self._word_ids = self._words[:half], self._word_ids[:half]
        input_indices = pc.index_in(self._words, value_set=words)
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            input_indices.is_valid()
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        new_words = words.take(misses)
        batch_starts = range(0, len(new_words), WORDS_PER_CALL)
        new_ids = [
            self._spell(new_words[start : start + WORDS_PER_CALL])
            for start in batch_starts
        ]
        self._words = pa.concat_arrays([self._words, new_words])
        self._word_ids = pa.concat_arrays([self._word_ids, *new_ids])
        return self._word_ids.take(cache_indices)

    def _spell(self, words: pa.Array) -> pa.Array:
        word_list = words.to_numpy(zero_copy_only=False).tolist()
        encoded = self._tokenizer.encode(
            word_list, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoded.word_ids, np.arange(len(words) + 1))
        return to_binary(np.array(encoded.ids, self._id_type), offsets)


def _separate_punctuation(words: pa.Array) -> pa.Array:
    """Insert a space wherever an ASCII letter is directly followed by punctuation."""
    word_bytes, offsets = from_binary(words, "u1")
    split_points = 1 + np.flatnonzero(
        _IS_LETTER[word_bytes[:-1]] & _IS_PUNCTUATION[word_bytes[1:]]
    )
    return to_binary(
        np.insert(word_bytes, split_points, ord(" ")),
        offsets + split_points.searchsorted(offsets),
    )


def map_token_ids(
    documents: DataFrame,
    vocabulary: Vocabulary,
    build_batch: Callable[[pa.Array, pa.Array], pa.RecordBatch],
    schema: str,
    id_type: str = ID_TYPE,
) -> DataFrame:
    """Tokenize ``text`` and build the output with ``build_batch(doc_ids, ids)`` in the same task."""
    # Workers reuse broadcast values across tasks, which preserves the encoder and its word cache.
    broadcast_state = documents.sparkSession.sparkContext.broadcast(
        {"definition": vocabulary.definition}
    )
    end_id = vocabulary.end_id

    def tokenize_batches(batches: Batches) -> Batches:
        state = broadcast_state.value
        if "encoder" not in state:
            state["encoder"] = TextEncoder(
                Vocabulary(state["definition"], end_id), id_type
            )
        for batch in split_by_size(batches, "text", MAX_BATCH_TEXT_BYTES):
            yield build_batch(batch["doc_id"], state["encoder"].encode(batch["text"]))

    texts = documents.select(
        col("doc_id").cast("long"), or_empty(col("text")).alias("text")
    )
    return texts.mapInArrow(tokenize_batches, schema)


def tokenize(
    documents: DataFrame, vocabulary: Vocabulary, id_type: str = ID_TYPE
) -> DataFrame:
    """Return ``doc_id`` and binary ``ids`` per row. Null text gets only the end-of-document id."""

    def build_batch(doc_ids: pa.Array, ids: pa.Array) -> pa.RecordBatch:
        return pa.record_batch({"doc_id": doc_ids, "ids": ids})

    return map_token_ids(
        documents, vocabulary, build_batch, "doc_id long, ids binary", id_type
    )
