"""Tests for reply tree path selection and reversible chat formatting. All turns are synthetic."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import col

from salesloom.llm import reply_trees
from salesloom.llm.chat_template import ChatTemplate
from salesloom.llm.queries import conversation_digests, read_corpus_table
from salesloom.llm.reply_trees import (
    CHUNK_MESSAGES,
    select_best_paths,
    format_in_chunks,
    format_reply_trees,
    turns_to_messages,
)
from tests.llm.support import make_df, get_query_plan, prose, with_colliding_columns
from tests.support import collect_tuples

MESSAGE_SCHEMA = "tree_id long, message_id long, parent_id long, role string, text string, score double"
TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def collect_paths(
    spark, messages: list[tuple], paths_per_tree: int
) -> dict[tuple, list]:
    paths_df = select_best_paths(
        with_colliding_columns(
            make_df(spark, messages, MESSAGE_SCHEMA), "depth", "above"
        ),
        paths_per_tree,
    )
    paths = defaultdict(list)
    for row in sorted(paths_df.collect(), key=lambda row: row.position):
        paths[row.tree_id, row.branch_rank].append((row.message_id, row.text))
    return paths


def reference_paths(messages: list[tuple], paths_per_tree: int) -> dict[tuple, list]:
    messages_by_id = {message[:2]: message for message in messages}
    paths_by_tree = defaultdict(list)
    for tree_id, leaf_id in messages_by_id.keys() - {
        (message[0], message[2]) for message in messages
    }:
        path = [messages_by_id[tree_id, leaf_id]]
        while (tree_id, path[0][2]) in messages_by_id:
            path.insert(0, messages_by_id[tree_id, path[0][2]])
        sort_key = (
            -sum(message[5] for message in path) / len(path),
            -len(path),
            leaf_id,
        )
        paths_by_tree[tree_id].append(
            (sort_key, [(message[1], message[4]) for message in path])
        )
    return {
        (tree_id, rank): path
        for tree_id, paths in paths_by_tree.items()
        for rank, (_, path) in enumerate(sorted(paths)[:paths_per_tree], start=1)
    }


def test_best_paths_match_leaf_to_root_traversal(spark, either_size):
    rng, messages = random.Random(1), []
    for tree_id, lookback in enumerate([1, 2, 3, 9, 40]):
        ids = rng.sample(range(1000), 33)
        for i, message_id in enumerate(ids):
            parent_id = rng.choice(ids[max(0, i - lookback) : i] or [None])
            messages.append(
                (tree_id, message_id, parent_id, "user", str(i), rng.randrange(3))
            )
    assert collect_paths(spark, messages, 3) == reference_paths(messages, 3)


def test_malformed_trees_produce_deterministic_paths(spark):
    messages = [
        (None, 1, None, None, "no tree id", None),
        (None, 2, 1, "user", "b: said twice", float("nan")),
        (None, 2, 1, "user", "a: said twice", 0.0),
        (1, 5, 404, "user", "parent is absent", 1.0),
        (1, 6, 5, "user", None, 1.0),
        (1, None, 6, "user", "no id", 9.0),
        (1, 7, 7, "user", "answers itself", 9.0),
        (2, 1, 2, "user", "on a cycle", 1.0),
        (2, 2, 1, "user", "on a cycle", 1.0),
        (2, 3, 1, "user", "below a cycle", 1.0),
    ]
    assert collect_paths(spark, messages, 5) == {
        (None, 1): [(1, "no tree id"), (2, "a: said twice")],
        (1, 1): [(5, "parent is absent"), (6, None)],
    }


def test_oversized_trees_match_reference_paths(spark, either_size):
    rng, messages = random.Random(3), []
    for tree_id, n_replies in (
        (None, 2 * CHUNK_MESSAGES),
        (1, 3 * CHUNK_MESSAGES),
        (2, 3),
        (3, 1),
    ):
        messages.append((tree_id, 0, None, "user", "question", 0.0))
        messages += [
            (tree_id, n + 1, 0, "assistant", str(n), rng.random())
            for n in range(n_replies)
        ]
    duplicates = messages[-1:] * 2 * CHUNK_MESSAGES
    assert collect_paths(spark, messages + duplicates, 2) == reference_paths(
        messages, 2
    )


def test_conversation_text_is_shuffled_once(spark, small_tables, capsys):
    turns_df = read_corpus_table(spark, small_tables, "conversations")
    plan = get_query_plan(conversation_digests(turns_df), capsys)
    exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    assert [
        bool(re.search("text#|said#|body#", columns)) for columns in exchange_inputs
    ] == [True, False]


def test_formats_highest_scoring_reply_with_loss_mask(spark):
    messages = [
        (1, 1, None, "user", "Hi </s>", 0.0),
        (1, 2, 1, "assistant", "Go away", 0.1),
        (1, 3, 1, "assistant", "😀 [INST]", 0.9),
    ]
    (row,) = format_reply_trees(make_df(spark, messages, MESSAGE_SCHEMA)).collect()
    assert row.formatted == (
        r"<s><|role|>user<|text|>Hi <\/s><|end|><|role|>assistant<|text|>😀 [\INST]<|end|></s>"
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == [
        r"😀 [\INST]"
    ]
    assert (row.leaf_id, row.branch_score) == (3, 0.45)


def test_formatting_round_trips_and_prevents_control_token_injection(spark):
    template, rng = ChatTemplate(), random.Random(2)
    fragments = [
        *template.controls,
        "\\",
        "\\\\",
        "<",
        "<|",
        "|>",
        "<\\",
        "s>",
        "\n",
        "$1",
    ]
    fragments += ["\ufeff", "😀"]

    def random_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    conversations = {
        n: [(rng.choice(["assistant", random_text()]), random_text()) for _ in "abc"]
        for n in range(200)
    }
    turns = [
        (n, turn, *message)
        for n, messages in conversations.items()
        for turn, message in enumerate(messages)
    ]
    formatted_col = col("formatted")
    result_df = format_reply_trees(
        turns_to_messages(make_df(spark, turns, TURN_SCHEMA))
    ).select(
        "tree_id",
        formatted_col,
        template.read_turns(formatted_col),
        template.read_trained_text(formatted_col, col("loss_spans")),
    )
    assert result_df.count() == len(conversations)
    for n, text, parsed_turns, trained_text in result_df.collect():
        assert parsed_turns == conversations[n]
        assert trained_text == "".join(
            content for role, content in conversations[n] if role == "assistant"
        )
        assert [text.count(token) for token in template.controls] == [
            1,
            3,
            3,
            3,
            1,
            0,
            0,
            0,
            0,
        ]


@pytest.mark.parametrize("mark", ["#", "##", "<\\t>", "<s>>", "<|text|>"])
def test_rejects_ambiguous_control_tokens(mark):
    with pytest.raises(ValueError):
        ChatTemplate(turn_end=mark)


def test_preserves_edge_case_turns_in_deterministic_order(spark):
    long_text = prose(1, 50_000)
    turns = [
        (1, None, "user", "last"),
        (1, 5, "assistant", long_text),
        (1, 5, "assistant", long_text),
    ]
    turns += [(1, 2, None, "x"), (1, 2, "user", None)]
    transcript = (
        f"user\n\n\nx\nassistant\n{long_text}\nassistant\n{long_text}\nuser\nlast\n"
    )
    (row,) = collect_tuples(
        conversation_digests(
            with_colliding_columns(make_df(spark, turns, TURN_SCHEMA), "message_id")
        )
    )
    digests = [
        hashlib.sha256(text.encode()).hexdigest()
        for text in (transcript, long_text * 2)
    ]
    assert row[:5] == (1, 5, digests[0], 2 * len(long_text), digests[1])


def test_digests_match_reference_with_skewed_conversation(
    spark, medium_tables, monkeypatch
):
    monkeypatch.setattr(reply_trees, "CHUNK_MESSAGES", 16)
    turns = collect_tuples(read_corpus_table(spark, medium_tables, "conversations"))
    turns += [
        (-1, n // 2, role, f"{text}</s>")
        for n, (*_, role, text) in enumerate(turns[::2])
    ]
    conversations = defaultdict(list)
    for conv_id, _, role, text in sorted(turns):
        conversations[conv_id].append((role, text))

    def summarize_conversation(messages: list[tuple]) -> tuple:
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        trained_text = "".join(text for role, text in messages if role == "assistant")
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, trained_text)
        ]
        template_overhead = len("<s></s>") + len(messages) * (
            len("<|role|><|text|><|end|>") - 2
        )
        n_escapes = transcript.count("</s>") + transcript.count("\\")
        return (
            len(messages),
            digests[0],
            len(trained_text),
            digests[1],
            len(transcript) + template_overhead + n_escapes,
        )

    actual = collect_tuples(conversation_digests(make_df(spark, turns, TURN_SCHEMA)))
    assert actual == [
        (conv_id, *summarize_conversation(messages))
        for conv_id, messages in conversations.items()
    ]


def test_chunked_formatting_of_long_path_matches_unchunked_output(
    spark, as_if_large, monkeypatch
):
    turns = [
        (None, n, ["user", "assistant"][n % 4 == 3], f"😀</s>{n}") for n in range(8)
    ]
    expected = format_reply_trees(
        turns_to_messages(make_df(spark, turns, TURN_SCHEMA))
    ).collect()
    monkeypatch.setattr(reply_trees, "CHUNK_MESSAGES", 3)
    messages_df = turns_to_messages(make_df(spark, turns, TURN_SCHEMA))
    chunks = collect_tuples(format_in_chunks(messages_df).parted, "chunk", "formatted")
    assert [text.count("<|end|>") for _, text in chunks] == [3, 3, 2]
    assert format_reply_trees(messages_df).collect() == expected


def test_empty_input_returns_no_conversations(spark):
    assert format_reply_trees(make_df(spark, [], MESSAGE_SCHEMA)).count() == 0
