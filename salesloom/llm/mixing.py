"""Mix sources according to target weights, capping the number of epochs per source."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    col,
    count_if,
    create_map,
    expr,
    isnull,
    least,
    lit,
    posexplode,
    shiftright,
    try_element_at,
    when,
    xxhash64,
)

from salesloom.llm.frames import Store, temp_tables, unwrap_columns, wrap_columns
from salesloom.llm.long_groups import split_by_group_size
from salesloom.llm.text import words
from salesloom.operators.joins import lookup_join
from salesloom.operators.ordering import add_row_numbers
from salesloom.sources.scratch import (
    MaterializedResult,
    materialize,
    materialize_with_stats,
)

# Adds a ``weight`` column to a DataFrame of ``source`` and ``source_size``.
WeightFunction = Callable[[DataFrame], DataFrame]

# Bits of ``draw`` resolved per pass when finding the cutoff of a source's final, partial epoch.
RADIX_BITS = 8

_COPY_COUNT_SQL = "epochs + IF(draw < cut OR draw = cut AND takes_cut, 1, 0)"


def named_weights(weights: Mapping[str | None, float]) -> WeightFunction:
    """Assign weights by source name; unlisted sources are excluded from the mix."""
    entries = [
        (name, float(weight)) for name, weight in weights.items() if name is not None
    ]

    def add_weights(sources: DataFrame) -> DataFrame:
        weight_map = create_map(*(lit(item) for entry in entries for item in entry))
        mapped_weight = try_element_at(weight_map.cast("map<string, double>"), "source")
        weight = when(isnull("source"), weights.get(None)).otherwise(mapped_weight)
        return sources.withColumn("weight", weight)

    return add_weights


def cycling_weights(weights: Sequence[float]) -> WeightFunction:
    """Assign weights round-robin to sources sorted by code point, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        single_group_df = sources.withColumn("scope", lit(0))
        ranked_df = add_row_numbers(
            single_group_df, ["scope"], [asc_nulls_last("source")]
        )
        index = ((col("place") - 1) % len(weights)).cast("int")
        return ranked_df.withColumn(
            "weight", lit([float(weight) for weight in weights])[index]
        )

    return add_weights


def plan_mix(
    documents: DataFrame,
    weight_fn: WeightFunction,
    budget_fraction: float = 1.0,
    max_epochs: float = 3.0,
    seed: int = 0,
) -> MixPlan:
    """Plan how many copies of each document the mix contains, measuring size in words.

    A budget of ``budget_fraction`` times the total word count is allocated by weight, with each
    source capped at ``max_epochs`` times its own size. A source meets its target, to within half a
    document, with full epochs and then whole documents sampled in an order determined by ``seed``.

    Null text has size 0, null sources are grouped together, and null, negative or non-finite
    weights are treated as 0. Each row is sampled individually, including exact duplicates and rows
    with a repeated or null ``doc_id``, and the result does not depend on partitioning. Texts are
    never truncated. If the caps make the budget unreachable, every weighted source stops at its
    cap. Empty input produces an empty mix.
    """
    size = F.size(words(col("text"))).cast("long").alias("size")
    hashed_df = materialize(documents.select("doc_id", "source", size, _row_hash()))
    sizes_df = _with_draws(hashed_df, seed, hashed_df)
    with temp_tables(documents.sparkSession, "mix") as store:
        weighted_df = weight_fn(
            sizes_df.groupBy("source").agg(F.sum("size").alias("source_size"))
        )
        valid_weight_expr = (
            "IF(weight > 0 AND weight < double('inf'), double(weight), 0D) AS weight"
        )
        sources = store(
            weighted_df.selectExpr("source", "source_size", valid_weight_expr),
            expr("coalesce(sum(source_size), 0) AS total"),
        )
        targets_df = water_fill(
            sources.rows, budget_fraction * sources.figures["total"], max_epochs
        )
        epochs_df = targets_df.selectExpr(
            "source",
            "source_size",
            "target",
            "bigint(round(target)) div greatest(source_size, 1) AS epochs",
            "bigint(round(target)) % greatest(source_size, 1) AS rest",
        )
        partial_epochs = sources.narrowed(
            epochs_df.filter("rest > 0").select("source", "rest")
        )
        draws_df = sizes_df.select("source", "size", "draw")
        cutoffs = _find_draw_cutoffs(
            lookup_join(draws_df, partial_epochs, ["source"], "inner"), store
        )
        return MixPlan(
            documents,
            sizes_df,
            materialize_with_stats(
                lookup_join(epochs_df.drop("rest"), cutoffs, ["source"])
            ),
            seed,
        )


def water_fill(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add each source's ``target``: its share of the budget by ``weight``, up to its epoch cap.

    Each pass clamps the sources that reach their cap and redistributes the excess among the
    others. Only aggregates are collected to the driver, so this scales to any number of sources.
    """
    weight = col("weight")
    cap = col("source_size") * float(max_epochs)
    level, prev_clamped_count = 0.0, -1
    while True:
        is_clamped = (weight > 0) & (cap <= weight * level)
        clamped_count, allocated, unclamped_weight = sources.agg(
            count_if(is_clamped),
            F.sum(when(is_clamped, cap)),
            F.sum(when(~is_clamped, weight)),
        ).first()
        remaining = budget - (allocated or 0.0)
        if clamped_count == prev_clamped_count or not unclamped_weight:
            share = least(weight * remaining / (unclamped_weight or 1.0), cap)
            return sources.withColumn("target", when(is_clamped, cap).otherwise(share))
        level = max(level, remaining / unclamped_weight)
        prev_clamped_count = clamped_count


class MixPlan:
    """A sampling plan that can produce either a report or the mixed documents."""

    def __init__(
        self,
        documents: DataFrame,
        sizes: DataFrame,
        plan: MaterializedResult,
        seed: int,
    ) -> None:
        self._documents = documents
        self._sized = sizes
        self._plan = plan
        self._seed = seed

    def report(self) -> DataFrame:
        """Return each document's size, source, source target, and sampled copy and word counts."""
        planned_df = lookup_join(self._sized, self._plan, ["source"])
        return planned_df.withColumn("copies", expr(_COPY_COUNT_SQL)).selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "copies * size AS taken",
            "source",
            "copies",
        )

    def documents(self) -> DataFrame:
        """Return one row per document copy, adding or overwriting a 0-based ``epoch`` column."""
        wrapped_df = wrap_columns(
            self._documents, identity=_row_hash(), source=col("source")
        )
        draws_df = _with_draws(
            wrapped_df, self._seed, self._sized, expr("xxhash64(string(row))")
        )
        planned_df = lookup_join(draws_df, self._plan, ["source"], row_keys=self._sized)
        copies = posexplode(array_repeat(lit(True), expr(_COPY_COUNT_SQL).cast("int")))
        return unwrap_columns(
            planned_df.select("row", copies.alias("epoch", "copy")), epoch=col("epoch")
        )


def _row_hash() -> Column:
    columns = ("doc_id", "source", "text")
    return xxhash64(*columns, *map(isnull, columns)).alias("identity")


def _with_draws(
    df: DataFrame, seed: int, row_keys: DataFrame, *order_by: Column
) -> DataFrame:
    """Add ``draw``, a seeded hash of ``identity`` and the row number within that identity."""
    unique_df, duplicates_df = split_by_group_size(
        df, "identity", order_by, 1, row_keys
    )
    numbered_df = unique_df.selectExpr("*", "1L AS place")
    if duplicates_df is not None:
        numbered_df = numbered_df.unionByName(duplicates_df.drop("scope_size"))
    return numbered_df.withColumn(
        "draw", expr(f"xxhash64({int(seed)}L, identity, place)")
    )


def _find_draw_cutoffs(draws: DataFrame, store: Store) -> MaterializedResult:
    """Find, per source, the draw at which the cumulative size in draw order reaches ``rest``.

    Uses radix selection: sum sizes by the draw's leading bits, keep the bucket containing the
    cutoff, and repeat within it. This avoids sorting a source or loading it into a single task.
    """
    source_window = Window.partitionBy("source").orderBy("low")
    for shift in range(64 - RADIX_BITS, -1, -RADIX_BITS):
        buckets_df = draws.groupBy("source", "rest", shiftright("draw", shift)).agg(
            F.sum("size").alias("held"),
            F.min("draw").alias("low"),
            F.max("draw").alias("high"),
        )
        remaining = col("rest") - F.sum("held").over(source_window) + col("held")
        remaining_df = buckets_df.select(
            "source", "low", "high", "held", remaining.alias("rest")
        )
        unresolved_count = expr("count_if(low < high) AS unsettled")
        cutoff_buckets = store(
            remaining_df.filter("rest >= 0 AND rest < held"), unresolved_count
        )
        if not cutoff_buckets.figures["unsettled"]:
            break
        joined_df = lookup_join(draws.drop("rest"), cutoff_buckets, ["source"], "inner")
        candidates_df = joined_df.filter("draw BETWEEN low AND high")
        draws = store(candidates_df.select("source", "size", "draw", "rest")).rows
    cutoffs_df = cutoff_buckets.rows.selectExpr(
        "source", "low AS cut", "2 * rest > held AS takes_cut"
    )
    return cutoff_buckets.narrowed(cutoffs_df)
