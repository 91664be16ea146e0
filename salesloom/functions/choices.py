"""Lookups in small literal maps and arrays."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import create_map, get, lit, pmod, try_element_at


def lookup_value(key: Column | str, pairs: Iterable[tuple[object, object]]) -> Column:
    """Return the value for ``key`` in ``pairs``, or null if there is no match."""
    literals = [lit(item) for pair in pairs for item in pair]
    return try_element_at(create_map(*literals), key) if literals else lit(None)


def cycle(values: Sequence[str], index: Column) -> Column:
    """Return the value at a 0-based index, wrapping around at the end of ``values``."""
    return get(lit(list(values)), pmod(index, len(values)))
