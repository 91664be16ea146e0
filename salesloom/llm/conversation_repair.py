"""Repair conversations into an optional system turn followed by user/assistant pairs.

Spark sorts the rows, detects faults and encodes each row as one symbol. Only these encoded shapes
are sent to Python, where ``edit_lattice`` finds the minimum-cost edits for Spark to apply.

Long conversations are split into segments so that no task has to process one in full. Each segment
is summarised by its cost between every pair of role states. A search over the summaries selects
the boundary states, and each segment is then repaired independently. The result is identical to a
single search over all rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat_ws,
    expr,
    get,
    lit,
    min_by,
    right,
    row_number,
    rtrim,
    sort_array,
    struct,
    substring,
    transform,
    upper,
    when,
)

from salesloom.llm.edit_lattice import (
    DELETE,
    END,
    INSERT,
    SILENT,
    UNUSABLE,
    EditCosts,
    EditLattice,
    Move,
    find_boundary_states,
)
from salesloom.llm.long_groups import split_by_group_size
from salesloom.llm.text import or_empty
from salesloom.operators.joins import lookup_join
from salesloom.sources.scratch import materialize

SEGMENT_ROWS = 4096

FAULTS = ("blank", "duplicate", "truncated")

_WHITE_SPACE = " \t\n\x0b\x0c\r"
_SEGMENT_KEYS = ("conv_id", "segment", "segments")
_ORDER_COLUMNS = ("turn", "role", "text")

_EDITS_SCHEMA = "array<struct<letter: string, row: long, role: string, cost: long>>"
_MOVES_SCHEMA = (
    "array<struct<label: long, cost: long, before: long, after: long, rows: long>>"
)


@dataclass(frozen=True)
class RepairResult:
    """Repaired conversations, with views for edits, turns and a summary report.

    Both DataFrames have one row per ``conv_id`` and ``segment``, with its ordered ``steps``.
    Materialise them first if you need more than one view.

    Attributes:
        whole: Conversations that fit in a single segment.
        parted: Segments of longer conversations, numbered from 0.
    """

    whole: DataFrame
    parted: DataFrame

    @property
    def segments(self) -> DataFrame:
        """The segments of all conversations."""
        return self.whole.unionByName(self.parted, allowMissingColumns=True)

    def edits(self) -> DataFrame:
        """Return all original and inserted rows; ``segment`` and ``step`` define their order.

        Each row has its ``edit`` (K, R, D or I), ``cost``, ``fault``, ``turn``, ``given_role``,
        and the repaired ``role`` and ``text``.
        """
        steps_df = self.segments.selectExpr(
            "conv_id", "segment", "posexplode(steps) AS (step, done)"
        )
        return steps_df.select("conv_id", "segment", "step", "done.*")

    def turns(self) -> DataFrame:
        """Return the repaired ``conv_id``, ``turn``, ``role`` and ``text``.

        Turn numbers are increasing but not necessarily consecutive.
        """
        retained_df = self.edits().filter(col("edit") != DELETE)
        return retained_df.selectExpr(
            "conv_id", "shiftleft(segment, 32) + step AS turn", "role", "text"
        )

    def report(self) -> DataFrame:
        """Return each conversation's fault counts, repair ``cost`` and ``audit`` string.

        ``gaps`` counts missing turn numbers, and ``illegal`` counts invalid role transitions
        between adjacent rows. Each of ``FAULTS`` counts the rows for which it is the first matching
        fault. The audit has one letter per edit. Extra columns take the first segment's value.
        """
        extra_cols = self.segments.drop(*_SEGMENT_KEYS, "steps").columns
        original_steps = f"filter(steps, step -> step.edit <> '{INSERT}')"
        segments_df = self.segments.selectExpr(
            "*",
            f"transform({original_steps}, step -> left(step.given_role, 1)) AS initials",
            "array_distinct(array_compact(steps.turn)) AS turns",
        )
        role_pairs = (
            "transform(initials, (initial, at) -> get(initials, at - 1) || initial)"
        )
        stats_df = segments_df.selectExpr(
            "conv_id",
            "segment",
            *extra_cols,
            *(
                f"size(filter(steps.fault, fault -> fault = '{name}')) AS {name}"
                for name in FAULTS
            ),
            f"size(filter({role_pairs}, pair -> {_is_invalid_transition('pair')})) AS illegal",
            "aggregate(steps.cost, 0L, (total, cost) -> total + cost) AS cost",
            "array_join(steps.edit, '') AS audit",
            "size(turns) AS turns",
            "array_min(turns) AS low",
            "array_max(turns) AS high",
            "initials[0] AS opener",
            "element_at(initials, -1) AS closer",
        )
        window_clause = "OVER (PARTITION BY conv_id ORDER BY segment)"
        with_boundaries_df = stats_df.selectExpr(
            "*",
            f"lag(high) {window_clause} = low AS shares_turn",
            f"lag(closer) {window_clause} || opener AS border",
        )
        gap_count = "max(high) - min(low) + 1 - sum(turns) + count_if(shares_turn)"
        return with_boundaries_df.groupBy("conv_id").agg(
            expr(f"coalesce({gap_count}, 0) AS gaps"),
            *(F.sum(name).alias(name) for name in FAULTS),
            expr(
                f"sum(illegal) + count_if({_is_invalid_transition('border')}) AS illegal"
            ),
            expr("sum(cost) AS cost"),
            expr(
                "array_join(sort_array(collect_list((segment, audit))).audit, '') AS audit"
            ),
            *(min_by(name, "segment").alias(name) for name in extra_cols),
        )


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), segment_rows: int = SEGMENT_ROWS
) -> RepairResult:
    """Repair rows of ``conv_id``, ``turn``, ``role`` and ``text`` at minimum edit cost.

    A row may be kept, assigned the other role or deleted, and an empty user or assistant turn may
    be inserted anywhere. Blank rows and duplicates of an earlier role and text must be deleted. A
    row that does not end in '.', '!' or '?' is considered truncated. Roles are matched by their
    first letter. Cost ties are broken by the ASCII order of the edit codes.

    Rows are sorted by turn (nulls first), then role and text. Null roles and texts are treated as
    empty, null IDs form one conversation, and repeated rows count as duplicates. Texts and
    conversations of any length are processed in full; ``segment_rows`` only affects task size.
    Other columns are ignored, and empty input produces an empty result.
    """
    lattice = EditLattice(costs)
    message_cols = (or_empty(col(name)).alias(name) for name in ("role", "text"))
    df = turns.select("conv_id", col("turn").cast("long"), *message_cols)
    short_df, long_df = split_by_group_size(df, "conv_id", _ORDER_COLUMNS, segment_rows)
    segment_defaults = ("0L AS segment", "1L AS segments", "false AS seen")
    short_segments_df = _collect_segments(
        short_df.repartition("conv_id").selectExpr("*", *segment_defaults)
    )
    repaired_short_df = _repair_segments(
        short_segments_df.withColumns({"before": lit(SILENT), "after": lit(SILENT)}),
        lattice,
    )
    if long_df is None:
        return RepairResult(repaired_short_df, repaired_short_df.limit(0))
    partitioned_df = _assign_segments(long_df, segment_rows).repartition(
        "conv_id", "segment"
    )
    long_segments_df = materialize(_collect_segments(partitioned_df))
    with_states_df = lookup_join(
        long_segments_df,
        _boundary_states(long_segments_df, lattice),
        ["conv_id", "segment"],
    )
    return RepairResult(repaired_short_df, _repair_segments(with_states_df, lattice))


def _is_invalid_transition(role_pair: str) -> str:
    return f"{role_pair} NOT IN ('su', 'ua', 'au')"


def _assign_segments(df: DataFrame, segment_rows: int) -> DataFrame:
    """Assign numbered rows to segments; ``seen`` flags duplicates of rows in earlier segments."""
    segmented_df = df.selectExpr(
        "conv_id",
        *_ORDER_COLUMNS,
        f"(place - 1) div {segment_rows} AS segment",
        f"(scope_size - 1) div {segment_rows} + 1 AS segments",
        "unhex(sha2(text, 256)) AS digest",
    )
    dedup_keys = ["conv_id", "role", "digest"]
    ranges_df = segmented_df.groupBy(*dedup_keys).agg(
        expr("min(segment) AS low"), expr("max(segment) AS high")
    )
    joined_df = lookup_join(segmented_df, ranges_df.filter("low < high"), dedup_keys)
    return joined_df.withColumn("seen", expr("coalesce(segment > low, false)"))


def _collect_segments(df: DataFrame) -> DataFrame:
    """Aggregate to one row per segment, with its sorted ``rows`` and their encoded ``shape``."""
    copy_no = row_number().over(
        Window.partitionBy(*_SEGMENT_KEYS, "role", "text").orderBy("turn")
    )
    trimmed = rtrim("text", lit(_WHITE_SPACE))
    fault = (
        when(trimmed == "", "blank")
        .when(expr("seen OR copy_no > 1"), "duplicate")
        .when(~right(trimmed, lit(1)).isin(*".!?"), "truncated")
    )
    flagged_df = df.withColumn("copy_no", copy_no).withColumn("fault", fault)
    sorted_rows = sort_array(
        collect_list(struct(*_ORDER_COLUMNS, "copy_no", "fault"))
    ).alias("rows")
    end_marker = when(expr("segment = segments - 1"), END)
    shape = concat_ws("", transform("rows", _encode_row), end_marker)
    return (
        flagged_df.groupBy(*_SEGMENT_KEYS).agg(sorted_rows).withColumn("shape", shape)
    )


def _encode_row(row: Column) -> Column:
    initial = substring(row["role"], 1, 1)
    role_symbol = when(initial.isin(*"sua"), initial).otherwise("x")
    fault_symbol = when(row["fault"] == "truncated", upper(role_symbol)).otherwise(
        UNUSABLE
    )
    return when(row["fault"].isNull(), role_symbol).otherwise(fault_symbol)


def _boundary_states(segments: DataFrame, lattice: EditLattice) -> DataFrame:
    """Find the states ``before`` and ``after`` each segment in the optimal conversation repair."""

    @arrow_udf(_MOVES_SCHEMA)
    def compute_moves(shapes: pa.Array) -> pa.Array:
        segment_moves = map(lattice.passages, shapes.to_pylist())
        return pa.array([[move._asdict() for move in moves] for moves in segment_moves])

    @arrow_udf("array<long>")
    def find_states(conversations: pa.Array) -> pa.Array:
        batch = conversations.to_pylist()
        return pa.array(
            [
                find_boundary_states([Move(**m) for m in moves] for moves in conv)
                for conv in batch
            ]
        )

    summaries_df = segments.select(
        "conv_id", "segment", compute_moves("shape").alias("moves")
    )
    sorted_moves = expr("sort_array(collect_list((segment, moves))).moves AS moves")
    states_df = (
        summaries_df.groupBy("conv_id")
        .agg(sorted_moves)
        .withColumn("states", find_states("moves"))
    )
    boundaries = """transform(slice(states, 2, size(states)), (state, at) ->
        struct(bigint(at) AS segment, states[at] AS before, state AS after))"""
    return states_df.selectExpr("conv_id", f"inline({boundaries})")


def _repair_segments(segments: DataFrame, lattice: EditLattice) -> DataFrame:
    """Compute the repair steps for each segment.

    Most segments share a few shapes, so each distinct search runs only once per batch.
    """
    fields = {
        "letter": pa.string(),
        "row": pa.int64(),
        "role": pa.string(),
        "cost": pa.int64(),
    }

    @arrow_udf(_EDITS_SCHEMA)
    def find_edits(search_keys: pa.Array) -> pa.Array:
        encoded = search_keys.dictionary_encode()
        distinct = (key.split() for key in encoded.dictionary.to_pylist())
        edits = [
            lattice.edits(shape, int(before), int(after))
            for shape, before, after in distinct
        ]
        return pa.array(edits, pa.list_(pa.struct(fields))).take(encoded.indices)

    edits_df = segments.withColumn(
        "edits", find_edits(concat_ws(" ", "shape", "before", "after"))
    )
    return edits_df.select(
        "conv_id", "segment", transform("edits", _apply_edit).alias("steps")
    )


def _apply_edit(edit: Column) -> Column:
    row = when(edit["letter"] != INSERT, get("rows", edit["row"].cast("int")))
    return struct(
        edit["letter"].alias("edit"),
        edit["cost"].alias("cost"),
        row["fault"].alias("fault"),
        row["turn"].alias("turn"),
        row["role"].alias("given_role"),
        coalesce(edit["role"], row["role"]).alias("role"),
        or_empty(row["text"]).alias("text"),
    )
