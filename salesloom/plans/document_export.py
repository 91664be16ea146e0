"""Export each chart document to storage as a single JSON body for clients to read."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_set,
    concat,
    expr,
    format_string,
    lit,
    row_number,
    transform,
)

from salesloom.documents import assembly
from salesloom.documents.catalog import DOCUMENT_KEYS
from salesloom.operators.joins import lookup_join
from salesloom.schemas import DOCUMENT_BODIES
from salesloom.sources.files import FileStore
from salesloom.sources.inputs import list_files
from salesloom.sources.scratch import materialize, materialize_with_stats
from salesloom.sources.table import ContentMismatchError
from salesloom.sources.warehouse import Warehouse

PART_BYTES = 128 << 20

# Target bytes of uncompressed text per task, so that a task can sort its parts in memory. Spark
# would otherwise size tasks by shuffle bytes, which are several times smaller due to compression.
_TASK_BYTES = 64 << 20

_PARTITION_COLUMNS = {"body": "string", "part": "bigint"}


def export_documents(
    warehouse: Warehouse, pages_df: DataFrame, part_bytes: int = PART_BYTES
) -> DataFrame:
    """Write the full body of every document in the given rows of ``chart_doc``.

    Returns one row per document, with its ``copy_no``, ``page_count``, ``entry_count`` and
    ``group_count``. Concatenating the files in ``parts`` in order gives the body, ``byte_count``
    bytes of UTF-8. Each part is written by one task, so a body may be of any size. A document
    stored in a single row is exported byte for byte; an empty one has no parts, and a null one
    has a null byte count.

    A body is committed once it is recorded in ``document_bodies``, after all its parts are written,
    and is never rewritten. Nothing is written if a document has a missing or duplicate page.
    """
    manifest = warehouse.table("document_bodies")
    file_store = FileStore(warehouse.spark, warehouse.root)
    keyed_df = assembly.with_document_keys(pages_df)
    documents = assembly.validate_documents(keyed_df).rows
    unexported_df = documents.join(manifest.read(), "body", "left_anti")
    pending = materialize_with_stats(
        unexported_df, expr("hex(bit_xor(xxhash64(body))) AS name")
    )
    if not pending.count:
        return _join_exported_bodies(warehouse, documents)

    body_lookup = pending.narrowed(pending.rows.select("document", "body"))
    pending_pages_df = lookup_join(keyed_df, body_lookup, ["document"], "inner")
    spans_df = materialize(assembly.group_spans(pending_pages_df))
    folder = file_store.new_folder(f"{_export_root(warehouse)}/")
    file_store.make_folder(folder)
    try:
        written_df = _write_fragments(
            assembly.body_fragments(pending_pages_df, spans_df), folder, part_bytes
        )
    except Exception:
        file_store.remove_own(folder)
        raise
    bodies_df = assembly.with_group_counts(pending.rows, spans_df).join(
        written_df, "body", "left"
    )
    fill_exprs = {
        "parts": expr("coalesce(parts, array())"),
        "byte_count": expr("coalesce(byte_count, IF(has_body, 0, NULL))"),
    }
    if not manifest.append(
        bodies_df.withColumns(fill_exprs).select(*DOCUMENT_BODIES),
        pending.figures["name"],
    ):
        file_store.remove_own(folder)
    return _join_exported_bodies(warehouse, documents)


def _write_fragments(fragments: DataFrame, folder: str, part_bytes: int) -> DataFrame:
    """Write fragments to an empty folder and return each body's ``parts`` and ``byte_count``."""
    materialized = materialize_with_stats(
        fragments.withColumn(
            "bytes", expr("0L + octet_length(text) + octet_length(ending)")
        ),
        collect_set("ending").alias("endings"),
        expr("coalesce(sum(bytes), 0) AS bytes"),
        expr(r"sum(IF(ending = '\n', bytes, 0)) AS line_bytes"),
        expr(r"sum(IF(ending = '\n', 0, bytes)) AS other_bytes"),
    )
    parts_df = assembly.assign_part_numbers(materialized.rows, part_bytes)
    parallelism = fragments.sparkSession.sparkContext.defaultParallelism
    for ending in materialized.figures["endings"]:
        num_bytes = materialized.figures[
            "line_bytes" if ending == "\n" else "other_bytes"
        ]
        tasks = max(num_bytes // _TASK_BYTES, parallelism)
        _write_lines(parts_df.filter(col("ending") == ending), ending, folder, tasks)
    files_df = list_files(fragments.sparkSession, folder, [folder], _PARTITION_COLUMNS)
    sorted_paths_expr = (
        "sort_array(collect_list((part, substring_index(path, '/', -4) AS file))).file"
    )
    bodies_df = files_df.groupBy("body").agg(
        expr(f"{sorted_paths_expr} AS parts"), expr("sum(length) AS byte_count")
    )
    written = materialize_with_stats(
        bodies_df, expr("coalesce(sum(byte_count), 0) AS bytes")
    )
    if written.figures["bytes"] != materialized.figures["bytes"]:
        raise ContentMismatchError(
            f"the bodies in {folder} differ in size from their pages"
        )
    return written.rows


def _write_lines(fragments: DataFrame, ending: str, folder: str, tasks: int) -> None:
    """Write fragments as text, using their last character as the line separator Spark always appends."""
    padded_df = fragments.withColumn("part", format_string("%06d", "part"))
    sorted_df = padded_df.repartition(tasks, *_PARTITION_COLUMNS).sortWithinPartitions(
        *_PARTITION_COLUMNS, "place"
    )
    writer = sorted_df.select(*_PARTITION_COLUMNS, "text").write.mode("append")
    writer.partitionBy(*_PARTITION_COLUMNS).text(
        folder, compression="none", lineSep=ending
    )


def _join_exported_bodies(warehouse: Warehouse, documents: DataFrame) -> DataFrame:
    """Join each document copy to its exported body, deduplicating overlapping exports."""
    exported_df = (
        warehouse.table("document_bodies").read().join(documents, "body", "left_semi")
    )
    deduplicated_df = exported_df.groupBy("body").agg(
        expr("min((parts, byte_count, group_count)) AS own")
    )
    copies_df = documents.join(deduplicated_df, "body").selectExpr(
        "*", "explode(sequence(1L, copies)) AS copy"
    )
    document_window = Window.partitionBy(*DOCUMENT_KEYS).orderBy(
        "process_date", "body", "copy"
    )
    root = lit(f"{_export_root(warehouse)}/")
    return copies_df.select(
        *assembly.VERSION_KEYS,
        row_number().over(document_window).alias("copy_no"),
        "page_count",
        "entry_count",
        "own.group_count",
        "own.byte_count",
        transform("own.parts", lambda path: concat(root, path)).alias("parts"),
    )


def _export_root(warehouse: Warehouse) -> str:
    return f"{warehouse.root}/bodies"
