"""Per-row text statistics for quality filtering."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    regexp_count,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from salesloom.llm.text import WORD, bind, or_empty, map_sliding_windows, words

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

SYMBOL = r"[#*$%&|<>]"
REPEAT_WINDOW = 3


def text_statistics(text: Column) -> Column:
    """Return a struct of five counts over the full text, all 0 for null.

    The fields count words, code points in words, symbols, non-blank lines that duplicate an
    earlier line, and words covered by trigrams that occur more than once.
    """
    text = or_empty(text)
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))

    def compute_counts(all_words: Column) -> Column:
        values = (
            size(all_words),
            length(concat_ws("", all_words)),
            regexp_count(text, lit(SYMBOL)),
            bind(
                lines,
                lambda all_lines: size(all_lines) - size(array_distinct(all_lines)),
            ),
            _count_repeated_words(all_words),
        )
        return struct(
            *(n.cast("long").alias(name) for name, n in zip(STATISTICS, values))
        )

    return bind(words(text), compute_counts)


def _count_repeated_words(all_words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Candidates are found by sorting packed (hash, position) keys; only those are compared as text.
    """

    def ngram_positions(start: Column) -> list[Column]:
        return [start + offset for offset in range(REPEAT_WINDOW)]

    def pack_key(ngram_words: list[Column], position: Column) -> Column:
        return shiftleft(xxhash64(*ngram_words), 32).bitwiseOR(position)

    def resolve_ngram(packed_key: Column) -> Column:
        position = packed_key.bitwiseAND(0x7FFFFFFF).cast("int")
        ngram = concat_ws(" ", *(all_words[i] for i in ngram_positions(position)))
        return struct(ngram.alias("window"), position.alias("place"))

    candidates = _find_duplicates(
        map_sliding_windows(all_words, REPEAT_WINDOW, pack_key),
        lambda key: shiftright(key, 32),
    )
    duplicates = _find_duplicates(
        transform(candidates, resolve_ngram), lambda candidate: candidate["window"]
    )
    covered_positions = transform(
        duplicates, lambda duplicate: array(*ngram_positions(duplicate["place"]))
    )
    return size(array_distinct(flatten(covered_positions)))


def _find_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return all items whose key occurs more than once. Items must sort by their key first."""

    def keep_adjacent_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, index: Column) -> Column:
            matches_prev, matches_next = (
                key(get(sorted_items, index + offset)) == key(item)
                for offset in (-1, 1)
            )
            return matches_prev | matches_next

        return F.filter(sorted_items, is_duplicate)

    return bind(sort_array(items), keep_adjacent_duplicates)
