"""Unicode-aware text cleaning functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    col,
    initcap,
    lit,
    regexp_replace,
    rlike,
    substring,
    substring_index,
    when,
)

# The code points with the Unicode property White_Space.
_WHITE_SPACE_CODES = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITE_SPACE = "".join(map(chr, _WHITE_SPACE_CODES))

_PLAIN_WORDS = r"\A[A-Za-z]++(?: [A-Za-z]++)*+\z"


def strip(text: Column | str) -> Column:
    """Trim Unicode whitespace, since spreadsheets also pad with tabs and non-breaking spaces.

    Trimming by character set is slow, so strings with visible ASCII at both ends skip it.
    """
    text = col(text) if isinstance(text, str) else text
    is_trimmed = text.between("!", "~") & substring(text, -1, 1).between("!", "~")
    return when(is_trimmed, text).otherwise(btrim(text, lit(WHITE_SPACE)))


def before(text: Column | str, delimiter: str) -> Column:
    """Return the substring before the first ``delimiter``, or the whole string if it is absent."""
    return substring_index(text, delimiter, 1)


def title_case(text: Column | str) -> Column:
    """Trim and convert to title case, e.g. O'DELU-RAM becomes O'Delu-Ram.

    Any non-letter is a word boundary. ``initcap`` only splits on spaces, so a temporary space is
    inserted at each boundary. Most values are plain words and use a fast path that skips this
    step and takes a third of the time.
    """
    spaced = regexp_replace(strip(text), r"(\P{L})(?=\p{L})", "$1 ")
    titled = regexp_replace(initcap(spaced), r"(\P{L}) (?=\p{L})", "$1")
    return when(rlike(text, lit(_PLAIN_WORDS)), initcap(text)).otherwise(titled)
