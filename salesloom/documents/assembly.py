"""Assemble stored pages into complete documents, for clients that read one body per chart.

Assembly runs on the executors, one page at a time. Spark finds the cities and segments that span
pages, ``fragments`` uses those spans to split each page, and a running total of the fragment
sizes divides each body into parts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    md5,
    sha2,
    struct,
    to_json,
    when,
)

from salesloom.documents import fragments
from salesloom.documents.catalog import DOCUMENT_KEYS
from salesloom.documents.titles import SEGMENT_FILTERS
from salesloom.operators.joins import lookup_join
from salesloom.operators.ordering import add_exclusive_prefix_sum
from salesloom.sources.inputs import union_all
from salesloom.sources.scratch import MaterializedResult, materialize_with_stats

# Serialize this module with the tasks, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(fragments)

# Key columns shared by all pages of one document version.
VERSION_KEYS = (*DOCUMENT_KEYS, "process_date", "replaced_date")

_CLUSTERS_SCHEMA = "array<struct<cluster string>>"

# For each grouped chart type, SQL that extracts the path of every group on a page.
_GROUP_PATHS = {
    "city_company_bars": """transform(
        array_remove(json_object_keys(json_file), 'graph_description'), city -> array(city))""",
    **dict.fromkeys(
        SEGMENT_FILTERS,
        f"transform(from_json(json_file, 'output {_CLUSTERS_SCHEMA}').output, g -> array(g.cluster))",
    ),
    "segment_city_company": f"""flatten(transform(
        from_json(json_file, 'output array<struct<Filter string, data {_CLUSTERS_SCHEMA}>>').output,
        city -> array_prepend(
            transform(city.data, g -> array(city.Filter, g.cluster)), array(city.Filter))))""",
}


class IncompleteDocumentError(LookupError):
    """Raised when a document has a missing or duplicate page."""


def with_document_keys(pages: DataFrame) -> DataFrame:
    """Add a ``document`` hash key to ``chart_doc`` rows.

    An unpaginated row is a complete document and shares its key only with its duplicates.
    """
    content_hash = when(
        isnull("page_no"), struct(sha2("json_file", 256).alias("digest"))
    )
    return pages.withColumn(
        "document", md5(to_json(struct(*VERSION_KEYS, content_hash.alias("own"))))
    )


def validate_documents(pages: DataFrame) -> MaterializedResult:
    """Return one row per ``document`` key, raising if a document's pages are not exactly 1 to n.

    Each row has the ``VERSION_KEYS``, ``page_count``, ``entry_count``, the number of ``copies``,
    the ``is_paged`` and ``has_body`` flags, and a ``body`` name derived from the content hash.
    """
    document_stats = pages.groupBy("document", *VERSION_KEYS).agg(
        expr("count(1) AS stored"),
        expr("count(DISTINCT page_no) AS numbers"),
        expr(
            "count_if(page_no BETWEEN 1 AND page_count AND json_file IS NOT NULL) AS sound"
        ),
        expr("min(page_count) AS fewest"),
        expr("coalesce(max(page_count), 1) AS page_count"),
        expr("sum(entry_count) AS entry_count"),
        expr("any(json_file IS NOT NULL) AS has_body"),
        expr("bit_xor(IF(page_no IS NULL, 0, xxhash64(page_no, json_file))) AS digest"),
    )
    is_complete_sql = (
        "array(stored, numbers, sound, fewest) <=> array_repeat(page_count, 4)"
    )
    keys_sql = ", ".join(f"nullif(string({name}), '')" for name in VERSION_KEYS)
    error_sql = f"""IF(numbers = 0 OR {is_complete_sql}, NULL, format_string(
        '%s does not have each of its %d pages once', concat_ws('/', {keys_sql}), page_count))"""
    prefix_sql = r"left(regexp_replace(concat_ws('_', doc_target, category, graph_type), '\\W', ''), 99)"
    documents = document_stats.selectExpr(
        "document",
        *VERSION_KEYS,
        "page_count",
        "entry_count",
        "has_body",
        f"{error_sql} AS fault",
        "numbers > 0 AS is_paged",
        "IF(numbers > 0, 1, stored) AS copies",
        f"{prefix_sql} || '-' || md5(document || digest) AS body",
    )
    result = materialize_with_stats(documents, F.min("fault").alias("fault"))
    if result.figures["fault"]:
        raise IncompleteDocumentError(result.figures["fault"])
    return result


def group_spans(pages: DataFrame) -> DataFrame:
    """Return the ``first`` and ``last`` page of each city or segment, by ``body`` and ``path``."""
    when_clauses = " ".join(
        f"WHEN '{name}' THEN {paths_sql}" for name, paths_sql in _GROUP_PATHS.items()
    )
    pages_with_groups = pages.filter(
        isnotnull("page_no") & col("graph_type").isin(*_GROUP_PATHS)
    )
    return (
        pages_with_groups.selectExpr(
            "body", "page_no", f"explode(CASE graph_type {when_clauses} END) AS path"
        )
        .groupBy("body", "path")
        .agg(expr("min(page_no) AS first"), expr("max(page_no) AS last"))
    )


def with_group_counts(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """Add ``group_count``, the number of top-level groups, or null for an ungrouped layout."""
    counts = (
        spans.filter("size(path) = 1")
        .groupBy("body")
        .agg(expr("count(1) AS group_count"))
    )
    has_groups = col("is_paged") & col("graph_type").isin(*_GROUP_PATHS)
    group_count = when(has_groups, coalesce("group_count", lit(0)))
    return documents.join(counts, "body", "left").withColumn("group_count", group_count)


def body_fragments(pages: DataFrame, spans: DataFrame) -> DataFrame:
    """Return each fragment's ``text`` and last character (``ending``), by ``body`` and ``place``.

    A single-row document becomes one fragment, exactly as stored. Other fragments end in a newline.
    """
    is_single_page = expr("page_no IS NULL OR page_count = 1")
    single_page_df = pages.filter(is_single_page & (col("json_file") != "")).select(
        "body", "json_file"
    )
    single_page_fragments = single_page_df.dropDuplicates(["body"]).selectExpr(
        "body",
        "array(0L) AS place",
        "left(json_file, length(json_file) - 1) AS text",
        "right(json_file, 1) AS ending",
    )

    def split_pages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_struct_array():
                body, graph_type, json_file, page, page_count, shared_spans = (
                    row.as_py().values()
                )
                spans_by_path = {
                    tuple(s["path"]): (s["first"], s["last"])
                    for s in shared_spans or ()
                }
                spans_by_path[()] = 1, page_count
                positions, texts = zip(
                    *fragments.split_page(graph_type, json_file, page, spans_by_path)
                )
                yield pa.record_batch(
                    {"body": [body] * len(texts), "place": positions, "text": texts}
                )

    # Only a page's first and last groups can span other pages, so the collected lists stay small.
    shared_groups = (
        spans.filter("first < last")
        .selectExpr("*", "explode(sequence(first, last)) AS page_no")
        .groupBy("body", "page_no")
        .agg(expr("collect_list(struct(path, first, last)) AS shared"))
    )
    # The largest pages have no groups, so they bypass the join to avoid a possible shuffle.
    multi_page_df = pages.filter(~is_single_page)
    has_groups = col("graph_type").isin(*_GROUP_PATHS)
    joined_df = lookup_join(
        multi_page_df.filter(has_groups), shared_groups, ["body", "page_no"]
    )
    enriched_df = union_all([joined_df, multi_page_df.filter(~has_groups)])
    input_df = enriched_df.select(
        "body", "graph_type", "json_file", "page_no", "page_count", "shared"
    )
    multi_page_fragments = input_df.mapInArrow(
        split_pages, "body string, place array<long>, text string"
    )
    return single_page_fragments.unionByName(
        multi_page_fragments.withColumn("ending", lit("\n"))
    )


def assign_part_numbers(fragments_df: DataFrame, part_bytes: int) -> DataFrame:
    """Add a ``part`` number to materialized fragments, based on their ``bytes`` column.

    A part exceeds ``part_bytes`` by at most one fragment. Only the sizes are sorted. To avoid
    shuffling the text, fragments are joined to a small lookup of each body's part boundaries.
    """
    sizes = materialize_with_stats(fragments_df.select("body", "place", "bytes"))
    offsets = add_exclusive_prefix_sum(sizes, ["body"], ["place"], "bytes")
    part_boundaries = (
        offsets.selectExpr("body", "place", f"before div {part_bytes} + 1 AS part")
        .filter("part > 1")
        .groupBy("body", "part")
        .agg(expr("min(place) AS first"))
        .groupBy("body")
        .agg(expr("collect_list((first, part)) AS starts"))
    )
    part_sql = "coalesce(array_max(filter(starts, start -> start.first <= place).part), 1) AS part"
    return lookup_join(
        fragments_df, part_boundaries, ["body"], row_keys=sizes.rows
    ).selectExpr(*fragments_df.columns, part_sql)
