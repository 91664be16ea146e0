"""Detect each file's licence from its own notice, or inherit it from the nearest ancestor folder."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    explode,
    isnotnull,
    lit,
    max_by,
    regexp_extract_all,
    sort_array,
    struct,
    when,
)

from salesloom.llm.batches import split_by_size
from salesloom.llm.frames import unwrap_columns, wrap_columns
from salesloom.llm.license_match import TemplateIndex
from salesloom.llm.license_templates import TEMPLATES
from salesloom.llm.license_verdict import RIGHTS_RESERVED, UNRECOGNISED
from salesloom.llm.text import or_empty
from salesloom.operators.joins import lookup_join
from salesloom.sources.scratch import materialize

THRESHOLD = 0.8

TEXT_BATCH_BYTES = 2 << 20

# Matches e.g. LICENSE, Licence.md, LICENSE-MIT.txt and COPYING.LESSER, but not license.py.
LICENSE_FILE_PATTERN = (
    r"(?i)(^|/)((un)?licen[sc]e|copying)([-_][\w-]+(\.\d+){0,3})?"
    r"(\.(apache|bsd|lesser|lib|mit))?(\.(md|rst|txt))?\z"
)


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Replace ``text`` with licence columns for each file, identified by ``repository`` and ``path``.

    Headers may appear anywhere in a text, and match a template at a TF-IDF cosine similarity of
    at least ``threshold``. A file without one inherits from the licence file in its own folder or
    the nearest ancestor. If there are several, the best match is used, with ties broken by path.
    An unrecognised licence file, notice or SPDX tag is 'NOASSERTION' and overrides ancestor
    licences. 'All rights reserved' applies only if nothing else is declared or inherited.

    Adds ``license``, ``similarity``, ``license_origin`` ('header', 'license_file' or
    'inherited'), ``license_path`` (the declaring file) and ``all_licenses``, all null if no
    licence is found. ``all_licenses`` lists every licence declared by the file or, when inherited,
    by any licence file in that folder, so that a bundled licence is not masked by a longer one.

    All rows are preserved, including duplicates. Other columns pass through unless an added column
    has the same name. Null text is treated as empty, a null path belongs to the root folder, and
    null repositories are grouped together. Texts are never truncated.
    """
    # Read the texts once; materialize and shuffle only the match results.
    matched_df = wrap_columns(files, match=_best_match(templates, threshold))
    materialized_df = materialize(
        unwrap_columns(matched_df, license=col("match")).drop("text")
    )
    keyed_df = wrap_columns(
        materialized_df, repository=col("repository"), folder=_folder_of(col("path"))
    )

    path = col("row.path")
    match = col("row.license")
    is_license_file = _is_license_file(path)
    has_header = match["license"].isNotNull()
    licenses = when(has_header, match["licenses"]).otherwise(lit([UNRECOGNISED]))
    is_known = match["license"] != UNRECOGNISED
    file_license = struct(
        when(is_known, 1 - match["similarity"]).otherwise(1.0).alias("doubt"),
        path.alias("path"),
        coalesce(match["license"], lit(UNRECOGNISED)).alias("license"),
        match["similarity"].alias("similarity"),
        licenses.alias("licenses"),
    )
    folder_license = (
        F.min(file_license)
        .withField("licenses", sort_array(collect_set("named")))
        .alias("stated")
    )
    license_files_df = keyed_df.filter(is_license_file).withColumn(
        "named", explode(licenses)
    )
    inherited_df = _nearest_ancestor_license(
        keyed_df, license_files_df.groupBy("repository", "folder").agg(folder_license)
    )
    joined_df = lookup_join(keyed_df, inherited_df, ["repository", "folder"])

    prefer_inherited = (match["license"] == RIGHTS_RESERVED) & isnotnull("stated")
    use_header = has_header & ~prefer_inherited
    effective_license = when(is_license_file | use_header, file_license).otherwise(
        col("stated")
    )
    origin = (
        when(is_license_file, "license_file")
        .when(use_header, "header")
        .when(col("stated").isNotNull(), "inherited")
    )
    return unwrap_columns(
        joined_df,
        license=effective_license["license"],
        similarity=effective_license["similarity"],
        license_origin=origin,
        license_path=effective_license["path"],
        all_licenses=effective_license["licenses"],
    )


def _is_license_file(path: Column) -> Column:
    return or_empty(path).rlike(LICENSE_FILE_PATTERN)


def _best_match(templates: Sequence[tuple[str, str]], threshold: float) -> Column:
    if not templates or not 0 < threshold <= 1:
        raise ValueError(
            "a scan needs templates, and a threshold above 0 and at most 1"
        )
    index = TemplateIndex(templates)

    def match(texts: pa.Array, license_file_mask: pa.Array) -> pa.Array:
        files = pa.record_batch({"text": texts, "is_license": license_file_mask})
        batches = split_by_size([files], "text", TEXT_BATCH_BYTES)
        matches = (
            index.best_matches(batch["text"], threshold, batch["is_license"])
            for batch in batches
        )
        names = ["license", "similarity", "licenses"]
        return pa.concat_arrays(
            [pa.StructArray.from_arrays(arrays, names) for arrays in matches]
        )

    schema = "license string, similarity double, licenses array<string>"
    return arrow_udf(match, schema)(
        or_empty(col("text")), _is_license_file(col("path"))
    )


def _folder_of(path: Column) -> Column:
    """Return the parent folder as 'a/b', dropping empty and '.' segments; the root is ''."""
    segments = regexp_extract_all(or_empty(path), lit(r"\G([^/]*)/"), 1)
    return array_join(F.filter(segments, lambda segment: ~segment.isin("", ".")), "/")


def _nearest_ancestor_license(
    files: DataFrame, folder_licenses: DataFrame
) -> DataFrame:
    """Find the nearest ``stated`` licence for each folder with files by joining on path prefixes."""
    depth_expr = "explode(sequence(0, size(split(folder, '/')))) AS depth"
    ancestors_df = (
        files.select("repository", "folder")
        .distinct()
        .selectExpr("*", depth_expr)
        .selectExpr("*", "substring_index(folder, '/', depth) AS ancestor")
    )
    licenses_df = folder_licenses.withColumnRenamed("folder", "ancestor")
    joined_df = lookup_join(
        ancestors_df, licenses_df, ["repository", "ancestor"], "inner"
    )
    return joined_df.groupBy("repository", "folder").agg(
        max_by("stated", "depth").alias("stated")
    )
