"""Column expressions for text processing, treating null text as the empty string."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    concat,
    decode,
    encode,
    greatest,
    lit,
    regexp_replace,
    split,
    substring,
    transform,
    translate,
)

WORD = r"[^\x20\x09-\x0D]+"

_UTF32_BOM = bytes.fromhex("0000feff")


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once no matter how often it is referenced."""
    return transform(array(value), func)[0]


def or_empty(text: Column) -> Column:
    """Replace null with the empty string."""
    return coalesce(text, lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def words(text: Column) -> Column:
    """Return the ``WORD`` matches. A single-character split is faster than matching each word."""
    normalized = regexp_replace(or_empty(text), r"[\x09-\x0D]", " ")
    return array_remove(split(normalized, " "), "")


def map_sliding_windows(
    items: Column, size: int, func: Callable[[list[Column], Column], Column]
) -> Column:
    """Apply ``func(elements, start_index)`` to each sliding window of ``size`` array elements.

    Pass ``items`` through ``bind`` first so that the array is evaluated only once.
    """
    first_elements = F.slice(items, 1, greatest(F.size(items) - (size - 1), lit(0)))
    return transform(
        first_elements,
        lambda first, i: func(
            [first, *(items[i + offset] for offset in range(1, size))], i
        ),
    )


def extract_spans(text: Column, spans: Column) -> Column:
    """Extract the substring for each span of code points from ``start`` to ``end`` (exclusive).

    Slicing a fixed-width UTF-32 copy keeps the running time linear for long texts with many spans.
    """

    def extract_span(encoded: Column, span: Column) -> Column:
        span_bytes = substring(
            encoded, 4 * span["start"] + 1, 4 * (span["end"] - span["start"])
        )
        return decode(concat(lit(_UTF32_BOM), span_bytes), "UTF-32")

    utf32_text = encode(or_empty(text), "UTF-32")
    return bind(
        utf32_text,
        lambda encoded: transform(spans, lambda span: extract_span(encoded, span)),
    )
