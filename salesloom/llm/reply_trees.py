"""Convert reply trees into training conversations.

Messages have a ``tree_id``, a ``message_id`` within it, a ``parent_id``, a ``role``, a ``text``
and a ``score``. Pointer-doubling self-joins compute the length and score of every root-to-leaf
path, then expand the top-ranked paths. A tree of depth d takes about 2 log d joins, each over only
the ids of unfinished paths. The texts of small trees are shuffled once, by tree, at the end. A
large tree is joined to its paths across many tasks, and those paths are formatted in chunks.

A message whose parent is null or missing is a root. Messages without a ``message_id``, or in or
below a cycle, are excluded. Rows with a null ``tree_id`` form one tree. Messages with the same ids
are deduplicated to the minimum by parent, score, role and text. A null or NaN score is treated as
0, and a null role or text as empty. Other columns are ignored, and empty input gives empty output.
Texts and paths may be any length, but a conversation over the 2 GB string limit is available only
in chunks.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    desc,
    expr,
    inline,
    lit,
    sort_array,
    struct,
    when,
)

from salesloom.llm.chat_template import ChatTemplate
from salesloom.llm.frames import Store, temp_tables
from salesloom.llm.long_groups import split_by_group_size
from salesloom.operators.joins import lookup_join
from salesloom.operators.ordering import leading
from salesloom.sources.inputs import union_all
from salesloom.sources.scratch import (
    MaterializedResult,
    materialize,
    materialize_with_stats,
)

# Maximum number of messages from one tree that a task numbers, joins or formats.
CHUNK_MESSAGES = 1024

_MESSAGE_KEYS = ["tree_id", "message_id"]
_BRANCH_COLUMNS = ["tree_id", "branch_rank", "leaf_id", "branch_score"]


class ConversationChunks(NamedTuple):
    """Single-chunk paths of small trees (``whole``) and chunks of large trees (``parted``)."""

    whole: DataFrame
    parted: DataFrame


def turns_to_messages(turns: DataFrame) -> DataFrame:
    """Convert ``conv_id``, ``turn``, ``role`` and ``text`` rows into linear reply chains.

    Every row is a turn, including duplicates. Null turns sort last; role and text break ties.
    """
    order = [asc_nulls_last(name) for name in ("turn", "role", "text")]
    rows = turns.select("conv_id", "turn", "role", "text")
    small_groups, large_groups = split_by_group_size(
        rows, "conv_id", order, CHUNK_MESSAGES
    )
    row_number = F.row_number().over(Window.partitionBy("conv_id").orderBy(*order))
    numbered = small_groups.withColumn("place", row_number)
    if large_groups is not None:
        numbered = numbered.unionByName(large_groups.drop("scope_size"))
    return numbered.selectExpr(
        "conv_id AS tree_id",
        "place AS message_id",
        "nullif(place - 1, 0) AS parent_id",
        "role",
        "text",
        "0D AS score",
    )


def select_best_paths(
    messages: DataFrame, paths_per_tree: int = 1, outline: DataFrame | None = None
) -> DataFrame:
    """Return the messages on each tree's top ``paths_per_tree`` root-to-leaf paths.

    Paths are ranked by highest mean message score, then longest path, then smallest leaf id.
    Returns ``tree_id``, ``branch_rank``, ``leaf_id``, ``branch_score``, and each message's
    one-based ``position``, ``message_id``, ``role`` and ``text``.

    If ``messages`` is expensive to read, pass ``outline``, a cheaper DataFrame with the same ids,
    parents and scores.
    """
    return union_all(_select_path_messages(messages, paths_per_tree, outline))


def format_in_chunks(
    messages: DataFrame,
    paths_per_tree: int = 1,
    template: ChatTemplate = ChatTemplate(),
    outline: DataFrame | None = None,
) -> ConversationChunks:
    """Format each path from ``select_best_paths`` in chunks of at most ``CHUNK_MESSAGES`` turns.

    Each row has the path's key columns, a zero-based ``chunk`` index, and the chunk's text in
    ``formatted``. ``loss_spans`` holds the ``start`` and exclusive ``end``, as code point offsets
    within the chunk, of each escaped text that contributes to the training loss.
    """

    def format_chunks(path_messages: DataFrame) -> DataFrame:
        turn_parts = path_messages.select(
            *_BRANCH_COLUMNS,
            "position",
            expr(f"(position - 1) div {CHUNK_MESSAGES} AS chunk"),
            col("role").isin(*template.trained_roles).alias("trained"),
            when(col("position") == 1, template.begin).otherwise("").alias("begin"),
            template.turn_head(col("role")).alias("head"),
            template.escape(col("text")).alias("body"),
            when(expr("message_id = leaf_id"), template.end)
            .otherwise("")
            .alias("ending"),
        )
        turn = concat("begin", "head", "body", lit(template.turn_end), "ending")
        chunk_window = Window.partitionBy("tree_id", "branch_rank", "chunk").orderBy(
            "position"
        )
        running_length = F.sum(F.length(turn)).over(chunk_window)
        with_offsets = turn_parts.withColumn(
            "end", running_length - len(template.turn_end) - F.length("ending")
        )
        span = struct((col("end") - F.length("body")).alias("start"), "end")
        return with_offsets.groupBy(*_BRANCH_COLUMNS, "chunk").agg(
            concat_in_order(turn, "position").alias("formatted"),
            sort_array(collect_list(when(col("trained"), span))).alias("loss_spans"),
        )

    return ConversationChunks(
        *map(format_chunks, _select_path_messages(messages, paths_per_tree, outline))
    )


def format_reply_trees(
    messages: DataFrame,
    paths_per_tree: int = 1,
    template: ChatTemplate = ChatTemplate(),
    outline: DataFrame | None = None,
) -> DataFrame:
    """Merge ``format_in_chunks`` output into one row per path, with full text and ``loss_spans``."""
    unchunked, chunked = format_in_chunks(messages, paths_per_tree, template, outline)
    length = F.length("formatted")
    offset = (
        F.sum(length).over(Window.partitionBy(*_BRANCH_COLUMNS).orderBy("chunk"))
        - length
    )
    shifted_spans = (
        "transform(loss_spans, s -> (s.start + before AS start, s.end + before AS end))"
    )
    merged = (
        chunked.withColumn("before", offset)
        .groupBy(*_BRANCH_COLUMNS)
        .agg(
            concat_in_order(col("formatted"), "chunk").alias("formatted"),
            expr(f"flatten(sort_array(collect_list({shifted_spans}))) AS loss_spans"),
        )
    )
    return unchunked.select(*merged.columns).unionByName(merged)


def concat_in_order(text: Column, order: str) -> Column:
    """Aggregate a group's texts into one string, sorted by ``order`` and with no separator."""
    return concat_ws(
        "", sort_array(collect_list(struct(order, text.alias("it"))))["it"]
    )


def _select_path_messages(
    messages: DataFrame, paths_per_tree: int, outline: DataFrame | None
) -> tuple[DataFrame, DataFrame]:
    """Return the ``select_best_paths`` rows separately for small trees and large trees."""
    outline = _select_scored_messages(messages if outline is None else outline)
    with temp_tables(messages.sparkSession, "reply-trees") as store:
        edges = _deduplicate_messages(outline).selectExpr(
            *_MESSAGE_KEYS, "parent_id AS above", "1L AS depth", "score"
        )
        ancestor_tables = _build_ancestor_tables(edges, store)
        leaves = store(_select_best_leaves(ancestor_tables, paths_per_tree)).rows
        paths = materialize(_expand_paths(leaves, ancestor_tables, store))
    contents = _select_scored_messages(messages, "role", "text")
    tree_sizes = outline.groupBy("tree_id").count()
    large_trees = materialize_with_stats(
        tree_sizes.filter(col("count") > CHUNK_MESSAGES).select("tree_id")
    )
    if not large_trees.count:
        joined = _join_by_tree(paths, contents)
        return joined, joined.limit(0)

    def filter_inputs(how: str) -> tuple[DataFrame, DataFrame]:
        filtered_paths = lookup_join(paths, large_trees, ["tree_id"], how)
        return filtered_paths, lookup_join(
            contents, large_trees, ["tree_id"], how, row_keys=outline
        )

    return _join_by_tree(*filter_inputs("left_anti")), _join_by_message(
        *filter_inputs("left_semi")
    )


def _select_scored_messages(messages: DataFrame, *extra_columns: str) -> DataFrame:
    score = "coalesce(nanvl(double(score), 0D), 0D) AS score"
    valid_messages = messages.filter("message_id IS NOT NULL")
    return valid_messages.selectExpr(*_MESSAGE_KEYS, "parent_id", score, *extra_columns)


def _deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate by message key, keeping the row that sorts first by the remaining columns."""
    min_row = F.min(struct(*messages.drop(*_MESSAGE_KEYS).columns)).alias("chosen")
    return (
        messages.groupBy(*_MESSAGE_KEYS).agg(min_row).select(*_MESSAGE_KEYS, "chosen.*")
    )


def _build_ancestor_tables(edges: DataFrame, store: Store) -> list[MaterializedResult]:
    """Build tables in which ``above`` is the ancestor 1, 2, 4... levels up, or null past the root.

    ``depth`` and ``score`` accumulate over the levels traversed. A message that has passed the
    root is carried into the next table only while another message still points to it.
    """
    pending_count = count("above").alias("climbing")
    jump_expr = (
        "struct(message_id, next.above, depth + coalesce(next.depth, 0) AS depth,"
        " score + coalesce(next.score, 0) AS score)"
    )
    tables = [store(edges, pending_count)]
    while tables[-1].figures["climbing"]:
        previous = tables[-1]
        ancestors = previous.rows.selectExpr(
            "tree_id",
            "message_id AS above",
            "struct(message_id, above, depth, score) AS next",
        )
        pending = previous.rows.filter("above IS NOT NULL")
        joined = lookup_join(
            pending, previous.narrowed(ancestors), ["tree_id", "above"]
        )
        next_rows_expr = (
            f"inline(array({jump_expr}, IF(next.above IS NULL, next, NULL)))"
        )
        next_rows = joined.selectExpr("tree_id", next_rows_expr).filter(
            "message_id IS NOT NULL"
        )
        tables.append(store(next_rows.distinct(), pending_count))
        only_cycles_remain = (
            tables[-1].figures["climbing"] == previous.figures["climbing"]
        )
        if only_cycles_remain:
            break
    return tables


def _select_best_leaves(
    ancestor_tables: list[MaterializedResult], paths_per_tree: int
) -> DataFrame:
    rooted = union_all(table.rows.filter("above IS NULL") for table in ancestor_tables)
    parents = (
        ancestor_tables[0]
        .rows.selectExpr("tree_id AS parent_tree", "above AS parent")
        .distinct()
    )
    has_child = expr("tree_id <=> parent_tree AND message_id = parent")
    leaves = rooted.join(parents, has_child, "left_anti").selectExpr(
        "*", "score / depth AS mean"
    )
    order = [desc("mean"), desc("depth"), "message_id"]
    return leading(leaves, ["tree_id"], order, paths_per_tree).selectExpr(
        "tree_id",
        "place AS branch_rank",
        "message_id AS leaf_id",
        "mean AS branch_score",
        "depth AS position",
        "message_id",
    )


def _expand_paths(
    leaves: DataFrame, ancestor_tables: list[MaterializedResult], store: Store
) -> DataFrame:
    """Expand paths from leaf to root, doubling the resolved length with each ancestor table."""
    paths = leaves
    for step, table in enumerate(ancestor_tables[:-1]):
        jumps = table.narrowed(
            table.rows.filter("above IS NOT NULL").select(*_MESSAGE_KEYS, "above")
        )
        joined = lookup_join(
            paths.filter(f"position > {2**step}"), jumps, _MESSAGE_KEYS, "inner"
        )
        ancestor_exprs = (f"position - {2**step} AS position", "above AS message_id")
        paths = paths.unionByName(
            store(joined.selectExpr(*_BRANCH_COLUMNS, *ancestor_exprs)).rows
        )
    return paths


def _join_by_message(paths: DataFrame, messages: DataFrame) -> DataFrame:
    """Join paths to their messages on the full message key.

    A message is on at most ``paths_per_tree`` paths, so this join has no hot key.
    """
    contents = _deduplicate_messages(messages).selectExpr(
        "tree_id AS tree", "message_id AS message", "role", "text"
    )
    joined = paths.join(contents, expr("tree_id <=> tree AND message_id = message"))
    return joined.drop("tree", "message")


def _join_by_tree(paths: DataFrame, messages: DataFrame) -> DataFrame:
    """Match paths to their messages with a union and an aggregation.

    Unlike a join on both ids, this leaves the rows partitioned by tree for downstream steps.
    """
    contents = messages.selectExpr(
        *_MESSAGE_KEYS, "struct(parent_id, score, role, text) AS said"
    )
    positions = paths.selectExpr(
        *_MESSAGE_KEYS, "struct(branch_rank, leaf_id, branch_score, position) AS place"
    )
    combined = contents.repartition("tree_id").unionByName(
        positions.repartition("tree_id"), allowMissingColumns=True
    )
    grouped = combined.groupBy(*_MESSAGE_KEYS).agg(
        F.min("said").alias("said"), collect_list("place").alias("places")
    )
    return grouped.select(
        "tree_id", inline("places"), "message_id", "said.role", "said.text"
    )
