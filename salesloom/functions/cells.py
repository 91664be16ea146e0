"""Helpers for parsing the cells of a spreadsheet row. Column indices are 1-based."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    lit,
    transform,
    try_element_at,
    when,
)

from salesloom.functions.text import strip

# A quantity or amount that fits the stored decimal types, and the reports' "no sale" marker.
NUMBER_PATTERN = r"\A-?[0-9]{1,13}(\.[0-9]{1,2})?\z"
NO_SALE = "-"


def cell_at(cells: Column | str, column_index: Column | str) -> Column:
    """Return the cell at ``column_index``, or null if the row is too short."""
    return try_element_at(cells, column_index)


def find_column_indices(
    cells: Column | str, predicate: Callable[[Column], Column]
) -> Column:
    """Return the indices of the cells that match ``predicate``, in ascending order."""
    return array_compact(
        transform(cells, lambda cell, index: when(predicate(cell), index + 1))
    )


def trim_cells(cells: Column | str) -> Column:
    """Trim whitespace from every cell and replace empty strings with null."""
    return transform(transform(cells, strip), lambda cell: when(cell != "", cell))


def is_blank(cell: Column | str) -> Column:
    """Return whether a numeric cell is null or holds the ``NO_SALE`` marker."""
    return coalesce(cell, lit(NO_SALE)) == NO_SALE


def number(cell: str) -> Column:
    """Parse a cell as a decimal, returning null for blank or invalid values."""
    return when(col(cell).rlike(NUMBER_PATTERN), col(cell).cast("decimal(18,2)"))


def parse_number_or_zero(cell: str) -> Column:
    """Like ``number``, but return 0 for a blank cell."""
    return when(is_blank(cell), 0).otherwise(number(cell))
