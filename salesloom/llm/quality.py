"""Quality filtering based on text statistics and per-host boilerplate line detection."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    bool_and,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    inline,
    lit,
    lower,
    md5,
    octet_length,
    regexp_replace,
    replace,
    sequence,
    size,
    split,
    struct,
    transform,
    trim,
    unhex,
    when,
    xxhash64,
)

from salesloom.llm.frames import (
    evaluate_once,
    temp_tables,
    unwrap_columns,
    wrap_columns,
)
from salesloom.llm.text import bind, or_empty
from salesloom.llm.text_statistics import STATISTICS, text_statistics
from salesloom.operators.joins import lookup_join
from salesloom.sources.scratch import MaterializedResult, materialize_with_stats


@dataclass(frozen=True)
class QualityRules:
    """Thresholds applied by ``evaluate_quality``.

    Attributes:
        min_words: A text with fewer words fails; one with fewer after cleaning is over-trimmed.
        max_repeat_percent: A text with a larger share of its words in repeated trigrams fails.
        line_limit: A line in more than this many of a host's documents is boilerplate. The same
            limit applies to every host.
        max_removed_percent: A document that loses a larger share of its words is also over-trimmed.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    line_limit: int = 5
    max_removed_percent: int = 50


def evaluate_quality(
    documents: DataFrame, host: str = "host", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add ``text_statistics``, quality flags and a boilerplate-free copy of each ``text``.

    Line comparison ignores case, spacing and digit values, and blank lines are never removed. A
    line is counted once per distinct text within a host, so exact duplicates do not inflate line
    frequencies. The added columns are the statistics, ``base_failed`` (too short or repetitive),
    ``n_removed_lines``, ``n_removed_words``, ``kept`` (neither failed nor over-trimmed) and
    ``clean_text``. Texts are shuffled only if ``text`` or ``clean_text`` is used downstream.

    Near-duplicates share most of their lines and would all be over-trimmed. To avoid that, a
    frequent line found only in over-trimmed texts is preserved in the longest of them, with ties
    broken by the highest MD5.

    All rows are returned, including duplicates, and other columns pass through unless an added
    column has the same name. A null text has no words, fails and stays null. Null hosts are
    treated as one host. Texts are never truncated; time is roughly linear in words and lines.
    """
    text, host_col = col("text"), col(host)
    content_key = concat(unhex(md5(or_empty(text))), unhex(F.hex(xxhash64(host_col))))
    line_stats = documents.select(
        host_col.alias("host"),
        content_key.alias("content"),
        _line_stats(text).alias("lines"),
    )
    with_stats = wrap_columns(
        documents, content=content_key, stats=evaluate_once(text_statistics(text))
    )
    joined = lookup_join(
        with_stats,
        _find_boilerplate_lines(line_stats, rules),
        ["content"],
        row_keys=line_stats,
    )

    stats = col("stats")
    removed_words = coalesce("removed_words", lit(0))
    n_words = stats["n_words"]
    is_repetitive = 100 * stats["n_repeat_words"] > rules.max_repeat_percent * n_words
    failed = (n_words < rules.min_words) | is_repetitive
    return unwrap_columns(
        joined,
        **{name: stats[name] for name in STATISTICS},
        base_failed=failed,
        n_removed_lines=coalesce(array_size("removed"), lit(0)).cast("long"),
        n_removed_words=removed_words,
        kept=~failed & ~_is_over_trimmed(removed_words, n_words, rules),
        clean_text=_remove_lines(col("row.text"), col("removed")),
    )


def _is_over_trimmed(
    removed_words: Column, n_words: Column, rules: QualityRules
) -> Column:
    too_short = n_words - removed_words < rules.min_words
    return too_short | (100 * removed_words > rules.max_removed_percent * n_words)


def _line_stats(text: Column) -> Column:
    """Return the hash and word count of each normalised line."""

    def summarize_line(line: Column) -> Column:
        n_spaces = octet_length(line) - octet_length(replace(line, lit(" ")))
        n_words = when(line != "", n_spaces + 1).otherwise(0)
        return struct(xxhash64(line).alias("line"), n_words.alias("n_words"))

    single_spaced = regexp_replace(
        or_empty(text), r"[\x20\x09\x0B-\x0D]{2,}|[\x09\x0B-\x0D]", " "
    )
    lines = split(regexp_replace(lower(single_spaced), "[1-9]", "0"), "\n")
    return transform(transform(lines, lambda line: trim(line)), summarize_line)


def _find_boilerplate_lines(
    line_stats: DataFrame, rules: QualityRules
) -> MaterializedResult:
    """Return the line positions to remove and their total word count, per text with boilerplate."""
    with temp_tables(line_stats.sparkSession, "line-counts") as store:
        word_count = expr("aggregate(lines, 0L, (total, seen) -> total + seen.n_words)")
        texts = store(
            line_stats.dropDuplicates(["content"]).withColumn("words", word_count)
        ).rows
        # array_distinct uses a hash set for numbers, but would compare structs pairwise.
        distinct_lines = "array_distinct(filter(lines, seen -> seen.n_words > 0).line)"
        by_line = texts.selectExpr(
            "host", f"explode({distinct_lines}) AS line"
        ).groupBy("host", "line")
        frequent = store(
            by_line.count().filter(col("count") > rules.line_limit).drop("count")
        )

        lines = texts.selectExpr(
            "host", "content", "words", "posexplode(lines) AS (place, seen)"
        )
        matches = lookup_join(
            lines.select("*", "seen.*"), frequent, ["host", "line"], "left_semi"
        )
        matched_texts = store(
            matches.groupBy("host", "content", "words").agg(
                _is_over_trimmed(F.sum("n_words"), col("words"), rules).alias(
                    "depleted"
                ),
                collect_list(struct("place", "line", "n_words")).alias("lines"),
            )
        )
        candidates = matched_texts.rows.select(
            "host", "content", "words", "depleted", inline("lines")
        )
        to_remove = lookup_join(
            candidates,
            store(_find_lines_to_preserve(candidates)),
            ["content", "line"],
            "left_anti",
        )
        return materialize_with_stats(
            to_remove.groupBy("content").agg(
                collect_list("place").alias("removed"),
                F.sum("n_words").alias("removed_words"),
            )
        )


def _find_lines_to_preserve(candidates: DataFrame) -> DataFrame:
    """Return each frequent line found only in over-trimmed texts, and the text that retains it."""
    lines = candidates.groupBy("host", "line").agg(
        bool_and("depleted").alias("all_depleted"),
        F.max(struct("words", "content")).alias("keeper"),
    )
    return lines.filter("all_depleted").select("keeper.content", "line")


def _remove_lines(text: Column, positions: Column) -> Column:
    """Remove the lines at the given zero-based positions from a text."""

    def join_remaining(lines: Column) -> Column:
        remaining = array_except(sequence(lit(0), size(lines) - 1), positions)
        return array_join(transform(remaining, lambda position: lines[position]), "\n")

    return when(positions.isNull(), text).otherwise(
        bind(split(text, "\n"), join_remaining)
    )
