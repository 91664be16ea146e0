"""Incremental secret scanning across all file versions, deduplicated by content hash.

A blob is a text identified by its SHA-256. The ledger records which rule versions have been run
on each blob and the offsets of their matches; it never stores the text or the secrets. Later
scans process only the (blob, rule version) pairs that are missing from the ledger.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    array_except,
    array_join,
    array_position,
    array_prepend,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    element_at,
    expr,
    first,
    flatten,
    inline,
    inline_outer,
    lit,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from salesloom.llm.frames import unwrap_columns, wrap_columns
from salesloom.llm.secret_rules import DEFAULT_RULES, SecretRule
from salesloom.llm.text import extract_spans, or_empty
from salesloom.operators.joins import lookup_join
from salesloom.sources.scratch import materialize, materialize_with_stats
from salesloom.sources.table import Table

REDACTED = "[REDACTED]"

# Number and size of the Spark bitmaps used to prefilter blobs with findings (8 MB in total).
BITMAPS, BITMAP_BITS = 2048, 32768

_LEDGER_SCHEMA = {
    "blob_id": "string",
    "rule_versions": "array<string>",
    "spans": "array<struct<rule_version:string,start:bigint,end:bigint>>",
}
_SECRETS_TYPE = "array<struct<kind: string, start: long, end: long>>"


def blob_id(text: Column) -> Column:
    """Return the SHA-256 content hash of a text, treating null as the empty string."""
    return sha2(or_empty(text), 256)


class BlobLedger:
    """An append-only table of scan results. Each scan is committed atomically."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._scans = Table(spark, folder, _LEDGER_SCHEMA)

    def entries(self) -> DataFrame:
        """Return one row per blob and scan, with the ``rule_versions`` run and ``spans`` found."""
        return self._scans.read()

    def update(
        self, versions: DataFrame, blobs: DataFrame, rules: Sequence[SecretRule]
    ) -> None:
        """Run pending rules on the texts in ``versions``, whose blob ids are in ``blobs``."""
        requested_versions = _rule_versions(rules)
        applied_versions = flatten(collect_list("rule_versions")).alias("ran")
        scanned = self.entries().groupBy("blob_id").agg(applied_versions)
        missing_versions = coalesce(
            array_except(requested_versions, "ran"), requested_versions
        ).alias("rule_versions")
        scan_status = (
            blobs.select("blob_id").distinct().join(scanned, "blob_id", "left")
        )
        pending = materialize_with_stats(
            scan_status.select("blob_id", missing_versions).filter(
                "size(rule_versions) > 0"
            )
        )
        if not pending.count:
            return

        text = col("text")
        texts = versions.select(
            blob_id(text).alias("blob_id"), or_empty(text).alias("text")
        )
        # Both branches deduplicate blobs map-side and shuffle the texts only once.
        if pending.is_small:
            to_scan = texts.join(broadcast(pending.rows), "blob_id").dropDuplicates(
                ["blob_id"]
            )
        else:
            to_scan = texts.dropDuplicates(["blob_id"]).join(pending.rows, "blob_id")
        self._scans.append(_scan_blobs(to_scan, rules), uuid.uuid4().hex)

    def findings(self, rules: Sequence[SecretRule]) -> DataFrame:
        """Return the ``secrets`` of each blob matched by ``rules``, sorted by start, then rule."""
        spans = self.entries().select("blob_id", inline("spans"))
        rule_no = array_position(_rule_versions(rules), col("rule_version")).cast("int")
        current_spans = spans.withColumn("rule_no", rule_no).filter("rule_no > 0")
        kinds = lit([rule.kind for rule in rules]).cast("array<string>")
        secrets = transform(
            sort_array(collect_set(struct("start", "rule_no", "end"))),
            lambda span: struct(
                element_at(kinds, span["rule_no"]), span["start"], span["end"]
            ),
        )
        return current_spans.groupBy("blob_id").agg(
            secrets.cast(_SECRETS_TYPE).alias("secrets")
        )


def scan_secrets(
    versions: DataFrame, ledger: BlobLedger, rules: Sequence[SecretRule] = DEFAULT_RULES
) -> DataFrame:
    """Update the ledger and replace each row's ``text`` with ``blob_id`` and ``secrets``.

    Each secret has a ``kind`` and code point offsets ``start`` and ``end`` (exclusive).
    All rows are returned, including duplicates. Other columns, such as path and revision, are
    preserved unless an added column has the same name. Null text is treated as empty and has no
    secrets. Texts are scanned in full, regardless of length.
    """
    keyed = wrap_columns(versions, blob_id=blob_id(col("text")))
    blob_refs = materialize(unwrap_columns(keyed, blob_id=col("blob_id")).drop("text"))
    ledger.update(versions, blob_refs, rules)
    joined = lookup_join(
        wrap_columns(blob_refs, blob_id=col("blob_id")),
        ledger.findings(rules),
        ["blob_id"],
    )
    return unwrap_columns(
        joined, secrets=coalesce("secrets", array().cast(_SECRETS_TYPE))
    )


def redact_secrets(
    versions: DataFrame, ledger: BlobLedger, rules: Sequence[SecretRule] = DEFAULT_RULES
) -> DataFrame:
    """Scan as in ``scan_secrets`` and add a ``clean_text`` column with the secrets redacted.

    Adjacent or overlapping secrets are replaced by a single placeholder. Null texts and texts
    without secrets are unchanged. Texts are shuffled once for the scan; only those that may have
    findings are shuffled again.
    """
    keyed = wrap_columns(versions, blob_id=blob_id(col("text")))
    blobs = materialize(keyed.select("blob_id"))
    ledger.update(versions, blobs, rules)
    joined = _join_findings(keyed, ledger.findings(rules), blobs)
    text = col("row.text")
    secrets = col("secrets")
    redacted = array_join(
        extract_spans(text, _complement_spans(secrets, F.length(text))), REDACTED
    )
    return unwrap_columns(
        joined, clean_text=when(secrets.isNull(), text).otherwise(redacted)
    )


def _join_findings(df: DataFrame, findings: DataFrame, blobs: DataFrame) -> DataFrame:
    """Left join the findings, using a fixed-size bitmap filter to avoid shuffling clean rows."""
    lookup = materialize_with_stats(findings)
    if lookup.is_small:
        return lookup_join(df, lookup, ["blob_id"])
    bitmap_no = expr(f"pmod(xxhash64(blob_id), {BITMAPS})")
    bit = f"pmod(shiftright(xxhash64(blob_id), 32), {BITMAP_BITS})"
    buckets = lookup.rows.groupBy(bitmap_no.alias("bitmap_no"))
    bitmaps = broadcast(
        materialize(buckets.agg(expr(f"bitmap_construct_agg({bit}) AS bitmap")))
    )
    byte = f"int(conv(hex(substring(bitmap, {bit} div 8 + 1, 1)), 16, 10))"
    is_candidate = expr(f"getbit({byte}, {bit} % 8) <=> 1")

    def filter_by_bitmap(input_df: DataFrame, condition: Column) -> DataFrame:
        with_bitmap = input_df.withColumn("bitmap_no", bitmap_no).join(
            bitmaps, "bitmap_no", "left"
        )
        return with_bitmap.filter(condition).select(*input_df.columns)

    candidates = lookup_join(
        filter_by_bitmap(df, is_candidate),
        lookup,
        ["blob_id"],
        row_keys=filter_by_bitmap(blobs, is_candidate),
    )
    return candidates.unionByName(
        filter_by_bitmap(df, ~is_candidate), allowMissingColumns=True
    )


def _rule_versions(rules: Sequence[SecretRule]) -> Column:
    return lit([rule.version for rule in rules]).cast("array<string>")


def _scan_blobs(blobs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Build ledger entries from rows of ``blob_id``, ``text`` and the ``rule_versions`` to run."""
    all_matches = flatten(
        array_compact(array(*map(_find_matches, dict.fromkeys(rules))))
    )
    matches = blobs.select("blob_id", "rule_versions", inline_outer(all_matches))
    match_window = Window.partitionBy("blob_id", "rule_version").orderBy("nth")
    with_offsets = matches.withColumn(
        "end", F.sum(col("gap") + col("length")).over(match_window)
    )
    span = struct("rule_version", (col("end") - col("length")).alias("start"), "end")
    return with_offsets.groupBy("blob_id").agg(
        first("rule_versions").alias("rule_versions"),
        collect_list(when(col("counts"), span)).alias("spans"),
    )


def _find_matches(rule: SecretRule) -> Column:
    """Return each match's length and preceding gap, whose running sum gives the span offsets."""
    text, pattern = col("text"), lit(rule.pattern)

    def build_match_struct(match: Column, index: Column) -> Column:
        return struct(
            lit(rule.version).alias("rule_version"),
            index.alias("nth"),
            F.length(match["gap"]).alias("gap"),
            F.length(match["whole"]).alias("length"),
            (F.length(match["secret"]) >= rule.min_length).alias("counts"),
        )

    zipped = arrays_zip(
        split(text, rule.pattern).alias("gap"),
        regexp_extract_all(text, pattern, 0).alias("whole"),
        regexp_extract_all(text, pattern, rule.group).alias("secret"),
    )
    is_pending = array_contains("rule_versions", rule.version)
    return when(
        is_pending & text.rlike(rule.pattern), transform(zipped, build_match_struct)
    )


def _complement_spans(spans: Column, length: Column) -> Column:
    """Return the gaps before, between and after the given spans, which may overlap."""
    starts = array_prepend(sort_array(spans["end"]), lit(0).cast("long"))
    ends = array_append(sort_array(spans["start"]), length.cast("long"))
    return F.filter(
        arrays_zip(starts.alias("start"), ends.alias("end")),
        lambda gap, i: (gap["start"] < gap["end"]) | (i == 0) | (i == size(spans)),
    )
