"""Helpers for building structs, ordered lists and JSON from columns."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    array_sort,
    coalesce,
    collect_list,
    concat,
    concat_ws,
    expr,
    isnotnull,
    lit,
    map_entries,
    octet_length,
    repeat,
    sort_array,
    struct,
    substr,
    substring,
    substring_index,
    to_json,
    transform,
    when,
    xxhash64,
)


def build_struct(**fields: Column | str) -> Column:
    """Build a struct from named fields. String values are column names or SQL expressions."""
    return struct(
        *(
            (
                expr(f"{value} AS `{name}`")
                if isinstance(value, str)
                else value.alias(name)
            )
            for name, value in fields.items()
        )
    )


def collect_ordered_list(sort_key: Column | str, value: Column) -> Column:
    """Collect a group's values into a list ordered by ``sort_key``, skipping null sort keys.

    The group must be of bounded size.
    """

    def compare(left: Column, right: Column) -> Column:
        return when(left["order"] < right["order"], -1).otherwise(
            (left["order"] > right["order"]).cast("int")
        )

    items = collect_list(
        when(isnotnull(sort_key), build_struct(order=sort_key, value=value))
    )
    return array_sort(items, compare)["value"]


def aggregate_lists(
    df: DataFrame, keys: Sequence[str], *agg_exprs: Column, inner: Sequence[str] = ()
) -> DataFrame:
    """Group by ``keys`` and then ``inner``, and apply list-building aggregations.

    Spark sorts rows for these aggregations, and the sort is only fast on the first key. Our keys
    start with a low-cardinality scope, so a hash of all ``keys`` is prepended. The ``inner`` keys
    are excluded from the hash so that every level of a nested list can reuse the sort order.
    """
    grouped = df.groupBy(xxhash64(*keys).alias("_hash"), *keys, *inner)
    return grouped.agg(*agg_exprs).drop("_hash")


def to_json_with_nulls(value: Column) -> Column:
    """Serialise a struct, array or map to JSON, keeping nulls because clients expect every key."""
    return to_json(value, {"ignoreNullFields": "false"})


def json_object(**fields: Column | str) -> Column:
    """Build a struct with ``build_struct`` and serialise it to JSON."""
    return to_json_with_nulls(build_struct(**fields))


def json_object_with_raw(
    raw_fields: Mapping[str, Column], **fields: Column | str
) -> Column:
    """Build a JSON object from ``fields``, followed by the already serialised ``raw_fields``."""
    # The sentinel cannot occur inside a string value, where its quotes would be escaped.
    prefix = substring_index(json_object(**fields, _end="0"), ',"_end":', 1)
    members = (
        part for key, raw in raw_fields.items() for part in (lit(f',"{key}":'), raw)
    )
    return concat(prefix, *members, lit("}"))


def json_list(json_strings: Column | str) -> Column:
    """Combine an array of serialised JSON values into a single JSON array."""
    return concat(lit("["), concat_ws(",", json_strings), lit("]"))


def json_vector(
    values: Column, index_of: Callable[[Column], Column], size: Column
) -> Column:
    """Serialise a sparse map as a dense, zero-filled JSON array of ``size`` doubles.

    ``index_of`` maps each key to its zero-based index. Each run of zeros is written in one step,
    so the work scales with the number of entries rather than with ``size``.
    """

    def index_entry(entry: Column) -> Column:
        return build_struct(
            at=index_of(entry["key"]), value=coalesce(entry["value"], lit(0.0))
        )

    def pad_zeros(acc: Column, stop: Column) -> Column:
        return concat(acc["text"], repeat(lit(",0.0"), stop - acc["next"]))

    def append_item(acc: Column, item: Column) -> Column:
        text = concat(
            pad_zeros(acc, item["at"]), lit(","), item["value"].cast("string")
        )
        return build_struct(text=text, next=item["at"] + 1)

    def finish_array(acc: Column) -> Column:
        items = substr(pad_zeros(acc, size).cast("binary"), lit(2)).cast("string")
        return concat(lit("["), items, lit("]"))

    items = sort_array(transform(map_entries(values), index_entry))
    return aggregate(
        items, build_struct(text="''", next="0"), append_item, finish_array
    )


def merge_json_objects(*objects: Column) -> Column:
    """Concatenate the members of several JSON objects, for layouts that use data values as keys."""

    def strip_braces(text: Column) -> Column:
        # Slice by bytes to avoid counting the characters of a long string.
        return substring(text.cast("binary"), 2, octet_length(text) - 2).cast("string")

    members = transform(array(*objects), strip_braces)
    return concat(lit("{"), array_join(array_remove(members, ""), ","), lit("}"))
