"""Paginate charts so that JSON body size does not grow with the number of customers.

Every page is a valid document in the client's layout, and together the pages hold the whole chart
in order. A chart that fits on one page is identical to the unpaginated document clients expect.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    collect_set,
    expr,
    get,
    sort_array,
    transform,
    when,
    zip_with,
)

from salesloom.operators.joins import lookup_join
from salesloom.operators.ordering import (
    add_row_numbers,
    add_row_numbers_by_window,
    paginate,
)
from salesloom.sources.scratch import MaterializedResult, materialize_with_stats

# Number of entries rendered per task. Stored size is a poor estimate of rendering cost, because
# zeros and labels make a rendered page many times larger.
ENTRIES_PER_TASK = 12_000


@dataclass(frozen=True)
class Pager:
    """Builds one paginated document per row of ``scopes``, including scopes with no data.

    ``are_light`` indicates that each scope was measured as small enough for a single task.
    """

    scopes: DataFrame
    size: int
    are_light: bool = False

    def pages(
        self, df: DataFrame, order_by: Sequence[Column | str], entry: Column
    ) -> DataFrame:
        """Return pages whose ``entries`` array holds one ``entry`` per row, sorted by ``order_by``."""
        scope_keys = self.scopes.columns
        if self.are_light:
            return paginate(
                add_row_numbers_by_window(df, scope_keys, order_by),
                entry,
                self.scopes,
                self.size,
            )
        materialized = materialize_with_stats(df)
        num_tasks = (
            materialized.count // ENTRIES_PER_TASK + 1
            if materialized.count > ENTRIES_PER_TASK
            else None
        )
        return paginate(
            add_row_numbers(materialized, scope_keys, order_by),
            entry,
            self.scopes,
            self.size,
            num_tasks,
        )

    def with_axis(
        self,
        pages: DataFrame,
        ticks: DataFrame | MaterializedResult,
        tick: Column | str,
    ) -> DataFrame:
        """Add a sorted ``axis`` array of the distinct ``tick`` values in each page's scope."""
        scope_keys = self.scopes.columns
        axis = sort_array(collect_set(tick)).alias("axis")
        if isinstance(ticks, MaterializedResult):
            axes = ticks.narrowed(ticks.gathered.groupBy(*scope_keys).agg(axis))
        else:
            axes = ticks.groupBy(*scope_keys).agg(axis)
        return lookup_join(pages, axes, scope_keys).withColumn(
            "axis", expr("coalesce(axis, array())")
        )

    def bodies(self, pages: DataFrame, body: Column) -> DataFrame:
        """Select the final page columns, with ``body`` as ``json_file``."""
        pagination_columns = (
            "page_no",
            "page_count",
            expr("bigint(size(entries)) AS entry_count"),
        )
        return pages.select(
            *self.scopes.columns, *pagination_columns, body.alias("json_file")
        )


def group_entries(entries: Column, field: str) -> Column:
    """Split a page's entries, already sorted by ``field``, into one array per field value."""

    def get_start_index(entry: Column, index: Column) -> Column:
        is_new_group = ~entry[field].eqNullSafe(get(entries, index - 1)[field])
        return when((index == 0) | is_new_group, index)

    def slice_group(start: Column, stop: Column) -> Column:
        return F.slice(entries, start + 1, coalesce(stop, F.size(entries)) - start)

    start_indices = array_compact(transform(entries, get_start_index))
    return zip_with(
        start_indices, F.slice(start_indices, 2, F.size(entries)), slice_group
    )
