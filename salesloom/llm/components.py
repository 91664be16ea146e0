"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from salesloom.llm.frames import Store
from salesloom.operators.joins import lookup_join
from salesloom.sources.scratch import MaterializedResult

# Number of iterations that share one node ordering. A star graph of any size contracts in two.
STEPS_PER_SEED = 4


def connected_components(edges: DataFrame, store: Store) -> DataFrame:
    """Label each non-isolated ``node`` with a representative node of its ``component``.

    ``edges`` has columns ``one`` and ``other``. Duplicates, self-loops and edges with a null
    endpoint are ignored. Each iteration merges every node into its leader: the node with the
    lowest hash among itself and its neighbours. The graph shrinks by a constant fraction each
    time, so even a long chain converges in a logarithmic number of iterations. Edges of
    high-degree nodes are pre-aggregated before shuffles and salted in joins.
    """
    graph = store(_normalize_edges(edges))
    leader_maps = []
    while graph.count:
        leader_maps.append(
            store(_select_leaders(graph.rows, seed=len(leader_maps) // STEPS_PER_SEED))
        )
        graph = store(_normalize_edges(_contract_edges(graph.rows, leader_maps[-1])))
    if not leader_maps:
        return graph.rows.toDF("node", "component")

    labels = leader_maps.pop()
    while leader_maps:
        leaders_df = leader_maps.pop().rows
        labels = store(_replace_with_leaders(leaders_df, "leader", labels, leaders_df))
    return labels.rows.selectExpr("node", "leader AS component")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = ("least(one, other) AS one", "greatest(one, other) AS other")
    return edges.filter("one != other").selectExpr(*endpoints).distinct()


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def rank_key(node_col: str) -> str:
        return f"struct(xxhash64({seed}, {node_col}) AS priority, {node_col} AS node)"

    candidates_df = edges.selectExpr(
        "explode(array(one, other)) AS node",
        f"least({rank_key('one')}, {rank_key('other')}) AS offer",
    )
    return candidates_df.groupBy("node").agg(F.min("offer")["node"].alias("leader"))


def _contract_edges(edges: DataFrame, leaders: MaterializedResult) -> DataFrame:
    return _replace_with_leaders(
        _replace_with_leaders(edges, "one", leaders, edges), "other", leaders, edges
    )


def _replace_with_leaders(
    df: DataFrame, node_col: str, leaders: MaterializedResult, keys_df: DataFrame
) -> DataFrame:
    """Replace each node in ``node_col`` with its leader, leaving unmatched nodes unchanged."""
    lookup = leaders.narrowed(
        leaders.rows.selectExpr(f"node AS {node_col}", "leader AS successor")
    )
    joined_df = lookup_join(df, lookup, [node_col], row_keys=keys_df)
    return joined_df.withColumn(node_col, coalesce("successor", node_col)).drop(
        "successor"
    )
