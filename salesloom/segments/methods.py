"""Clustering methods that assign customers to four named segments.

Each method returns the scored customers with ``cluster_no``, ``segment`` and ``segment_score``.
Results are deterministic, and customers with identical features always share a segment.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from salesloom.segments import hierarchy, kmeans, mixture
from salesloom.segments.naming import NUM_CLUSTERS, name_clusters
from salesloom.segments.rfm import FEATURES, SCALED_FEATURES, Customers

KMEANS_SEED = 50
MIXTURE_SEED = 42

_CLUSTER_RULE_SQL = """
    CASE WHEN r_score >= 3 AND m_score >= 3 THEN 1
         WHEN m_score >= 3 THEN 2
         WHEN r_score >= 3 THEN 3
         ELSE 4 END"""


def cluster_by_rule(customers: Customers) -> DataFrame:
    """Cluster by a median split on recency and spend, without fitting a model."""
    return name_clusters(
        customers.scored().withColumn("cluster_no", expr(_CLUSTER_RULE_SQL))
    )


def cluster_by_refined_rule(customers: Customers) -> DataFrame:
    """Initialize k-means from the rule-based ``start_cluster`` and iterate until convergence."""
    initial_df = customers.scored().withColumn("start_cluster", expr(_CLUSTER_RULE_SQL))
    if not customers.count:
        return _empty_result(initial_df, "distance")
    centers = np.full((NUM_CLUSTERS, len(SCALED_FEATURES)), np.inf)
    for cluster_no, *mean in (
        initial_df.groupBy("start_cluster").avg(*SCALED_FEATURES).collect()
    ):
        centers[cluster_no - 1] = mean
    return name_clusters(kmeans.settle(initial_df, centers))


def cluster_hierarchically(customers: Customers) -> DataFrame:
    """Split customers into four clusters using Ward's criterion on the scaled features."""
    if not customers.count:
        return _empty_result(customers.scored())
    return name_clusters(hierarchy.split_into(customers.scored(), NUM_CLUSTERS))


def cluster_by_kmeans(customers: Customers, seed: int = KMEANS_SEED) -> DataFrame:
    """Run k-means on the scaled features and add the ``distance`` to the cluster center."""
    scored_df = customers.scored()
    if not customers.count:
        return _empty_result(scored_df, "distance")
    centers = kmeans.best_start(customers.rows, SCALED_FEATURES, NUM_CLUSTERS, seed)
    return name_clusters(kmeans.settle(scored_df, centers))


def cluster_by_gaussian_mixture(
    customers: Customers, seed: int = MIXTURE_SEED
) -> DataFrame:
    """Fit a Gaussian mixture to the unscaled features; add ``probability`` and ``log_density``."""
    scored_df = customers.scored()
    if not customers.count:
        return _empty_result(scored_df, "probability", "log_density")
    centers = kmeans.best_start(customers.rows, FEATURES, NUM_CLUSTERS, seed)
    return name_clusters(mixture.fit(scored_df, centers))


LEARNED_METHODS: dict[str, Callable[[Customers], DataFrame]] = {
    "hierarchical": cluster_hierarchically,
    "kmeans": cluster_by_kmeans,
    "mixture": cluster_by_gaussian_mixture,
}


def _empty_result(scored_df: DataFrame, *metric_names: str) -> DataFrame:
    """Return an empty DataFrame with the full output schema, for input with no customers."""
    null_exprs = (f"double(NULL) AS {name}" for name in metric_names)
    return name_clusters(scored_df.selectExpr("*", "1 AS cluster_no", *null_exprs))
