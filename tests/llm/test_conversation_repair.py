"""Test that conversation repair is minimum-cost under any segmentation. All turns are synthetic."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict
from itertools import pairwise, product

import pytest

from salesloom.llm import queries
from salesloom.llm.conversation_repair import repair_conversations
from salesloom.llm.edit_lattice import EditCosts, EditLattice, find_boundary_states
from tests.llm.support import make_df, get_query_plan, prose, with_colliding_columns
from tests.support import collect_tuples

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
VALID_ROLES_PATTERN = re.compile("(s?(ua)+)?")
VALID_PREFIX_PATTERN = re.compile("s?(ua)*u?")
LATTICE = EditLattice(EditCosts())


def enumerate_repairs(shape: str, roles: str = "", consecutive_inserts: int = 0):
    """Yield the cost and audit string of each valid edit script with at most two inserts in a row."""
    if not VALID_PREFIX_PATTERN.fullmatch(roles):
        return
    if not shape and VALID_ROLES_PATTERN.fullmatch(roles):
        yield 0, ""
    edits = [("I", 3, role) for role in "ua" if consecutive_inserts < 2]
    if shape:
        edits.append(("D", 4, ""))
    if shape and shape[0] != "-":
        penalty = 3 * shape[0].isupper()
        edits += [
            ("K", penalty, shape[0].lower()),
            ("R", 3 + penalty, "u"),
            ("R", 3 + penalty, "a"),
        ]
    for op, cost, role in edits:
        is_insert = op == "I"
        suffixes = enumerate_repairs(
            shape[not is_insert :], roles + role, (consecutive_inserts + 1) * is_insert
        )
        yield from ((cost + suffix_cost, op + audit) for suffix_cost, audit in suffixes)


def reference_repair(rows: list[tuple]) -> tuple:
    """Compute the expected repair by dynamic programming, keeping the best script per last role."""
    sorted_turns = sorted(
        (turn is not None, turn, role or "", text or "") for _, turn, role, text in rows
    )
    best, seen, faults = {"": (0, "", ())}, set(), []

    def extend_scripts(scripts: dict, edits: list[tuple]) -> dict:
        candidates = defaultdict(list)
        for (last_role, (cost, audit, output)), (op, edit_cost, turn) in product(
            scripts.items(), edits
        ):
            if turn is None:
                candidates[last_role].append((cost + edit_cost, audit + op, output))
            elif turn[0] and last_role + turn[0][0] in ("s", "u", "su", "ua", "au"):
                candidates[turn[0][0]].append(
                    (cost + edit_cost, audit + op, (*output, ":".join(turn)))
                )
        return {last_role: min(scripts) for last_role, scripts in candidates.items()}

    inserts = [("", 0, None), ("I", 3, ("user", "")), ("I", 3, ("assistant", ""))]
    for *_, role, text in sorted_turns:
        last_char = text.rstrip(" \t\n\x0b\x0c\r")[-1:]
        checks = {
            "blank": not last_char,
            "duplicate": (role, text) in seen,
            "cut": last_char not in ".!?",
        }
        faults.append(
            next((name for name, detected in checks.items() if detected), None)
        )
        seen.add((role, text))
        edits, penalty = [("D", 4, None)], 3 * (faults[-1] == "cut")
        if faults[-1] in (None, "cut"):
            edits.append(("K", penalty, (role, text)))
            edits += [
                ("R", 3 + penalty, (new_role, text))
                for new_role in ("user", "assistant")
            ]
        best = extend_scripts(
            extend_scripts(extend_scripts(best, inserts), inserts), edits
        )
    best = extend_scripts(extend_scripts(best, inserts), inserts)
    cost, audit, output = min(best[""], best["a"])
    turn_numbers = {turn for has_turn, turn, *_ in sorted_turns if has_turn}
    transitions = (prev[2][:1] + curr[2][:1] for prev, curr in pairwise(sorted_turns))
    return (
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *map(faults.count, ("blank", "duplicate", "cut")),
        sum(transition not in ("su", "ua", "au") for transition in transitions),
        cost,
        audit,
        hashlib.sha256("\n".join(output).encode()).hexdigest(),
    )


def assert_repaired(turns_df, conv_ids_df, **options) -> None:
    turns_by_id = {
        conv_id: [] for (conv_id,) in conv_ids_df.select("conv_id").collect()
    }
    for row in turns_df.select("conv_id", "turn", "role", "text").collect():
        turns_by_id[row.conv_id].append(row)
    actual = queries.repair_digests(
        repair_conversations(turns_df, **options), conv_ids_df
    ).collect()
    assert len(actual) == len(turns_by_id)
    assert {row[0]: row[1:] for row in actual} == {
        conv_id: reference_repair(rows) for conv_id, rows in turns_by_id.items()
    }


def summarize_edits(edits) -> tuple[int, str]:
    return sum(edit.cost for edit in edits), "".join(edit.letter for edit in edits)


def test_search_finds_minimum_cost_edit_script():
    rng = random.Random(1)
    shapes = [
        "".join(symbols)
        for size in range(4)
        for symbols in product("suaxSUA-", repeat=size)
    ]
    for shape in shapes + ["".join(rng.choices("suuaaxUA-", k=5)) for _ in range(30)]:
        assert summarize_edits(LATTICE.edits(f"{shape}$")) == min(
            enumerate_repairs(shape)
        ), shape


def test_segmented_search_matches_full_search():
    rng = random.Random(2)
    for size in (1, 2, 7) * 30:
        shape = "".join(rng.choices(rng.choice(["suuaaxUA-", "UA", "s-", "a"]), k=21))
        segments = re.findall(rf".{{{size}}}\$?", f"{shape}$")
        boundaries = pairwise(find_boundary_states(map(LATTICE.passages, segments)))
        edits = [
            edit
            for segment, states in zip(segments, boundaries)
            for edit in LATTICE.edits(segment, *states)
        ]
        assert summarize_edits(edits) == summarize_edits(LATTICE.edits(f"{shape}$"))


def test_custom_edit_costs_are_applied_and_validated():
    assert summarize_edits(LATTICE.edits("uau$")) == (3, "KKKI")
    assert summarize_edits(EditLattice(EditCosts(insert=9)).edits("uau$")) == (4, "KKD")
    with pytest.raises(ValueError, match="at least 1"):
        EditCosts(insert=0)


def test_repair_matches_hand_computed_example(spark):
    input_rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Hello?"),
        (1, 1, "user", "Hello?"),
        (1, 2, "user", "Hi! \n"),
        (1, 5, "user", "Bye."),
        (1, 6, "assistant", None),
    ]
    repairs = repair_conversations(make_df(spark, input_rows, TURN_SCHEMA))
    # KKDRKDI has the same cost but loses the lexicographic tie-break.
    assert collect_tuples(repairs.report()) == [(1, 2, 1, 1, 0, 3, 14, "KKDIKRD")]
    assert [
        row[1:] for row in collect_tuples(repairs.turns(), "turn", "role", "text")
    ] == [
        ("system", "Be brief."),
        ("user", "Hello?"),
        ("assistant", ""),
        ("user", "Hi! \n"),
        ("assistant", "Bye."),
    ]


@pytest.mark.parametrize("segment_rows", [4, 4096])
def test_handles_edge_case_rows_and_skewed_conversations(
    spark, either_size, segment_rows
):
    rng = random.Random(3)
    roles = ["user", "assistant"] * 4 + ["system", "tool", "User", "", None]
    texts = [None, "", " \t\x0b", "\xa0", "Same.", "cut", "é😀?\r\n"]

    def random_turn(conv_id: int | None, turn_limit: int) -> tuple:
        text = rng.choice(texts) if rng.random() < 0.4 else f"{rng.random()}."
        return (
            conv_id,
            rng.choice([None, *range(-2, turn_limit)]),
            rng.choice(roles),
            text,
        )

    input_rows = [random_turn(rng.choice([None, *range(80)]), 8) for _ in range(400)]
    input_rows += [random_turn(100, 150) for _ in range(200)] + [
        (101, None, "user", "Again.")
    ] * 9
    input_rows += [(102, 0, "user", prose(1, 300_000)), *[(103, 0, "user", None)] * 9]
    input_rows += [
        (104, 0, "user", "Why?"),
        *[(104, 1, "assistant", "cut and repeated")] * 2,
    ]
    turns_df = with_colliding_columns(
        make_df(spark, input_rows, TURN_SCHEMA), "segment", "fault", "seen", "count"
    )
    conv_ids_df = turns_df.select("conv_id").union(spark.range(999, 1000))
    assert_repaired(turns_df, conv_ids_df, segment_rows=segment_rows)


def test_long_conversation_is_split_into_bounded_segments(spark):
    turn_exprs = (
        "IF(id % 2 = 0 OR id = 9001, 'user', 'assistant') AS role",
        "id || '.' AS text",
    )
    repairs = repair_conversations(
        spark.range(20_000).selectExpr("7 conv_id", "id turn", *turn_exprs)
    )
    assert collect_tuples(
        repairs.segments.selectExpr("count(1) AS n", "max(size(steps)) m")
    ) == [(5, 4096)]
    assert collect_tuples(repairs.report(), "illegal", "cost") == [(2, 3)]


def test_short_conversation_text_is_shuffled_once(spark, small_tables, capsys):
    turns_df = queries.read_corpus_table(spark, small_tables, "conversations")
    plan = get_query_plan(
        queries.repair_digests(repair_conversations(turns_df), turns_df), capsys
    )
    shuffle_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    assert (
        sum(
            bool(re.search("text#|rows#|buf#|steps#", columns))
            for columns in shuffle_inputs
        )
        == 1
    )


def test_empty_input_produces_no_repairs(spark):
    repairs = repair_conversations(make_df(spark, [], TURN_SCHEMA))
    assert repairs.report().count() == repairs.turns().count() == 0


def test_full_table_matches_reference_implementation(spark, medium_tables):
    turns_df = queries.read_corpus_table(spark, medium_tables, "conversations")
    assert_repaired(turns_df, turns_df)
