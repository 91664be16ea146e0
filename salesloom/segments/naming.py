"""Map customer clusters to business segment names."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from salesloom.functions.choices import lookup_value
from salesloom.functions.colors import SEGMENT_COLORS
from salesloom.sources.scratch import materialize_with_stats

SEGMENT_NAMES = tuple(SEGMENT_COLORS)
NUM_CLUSTERS = len(SEGMENT_NAMES)


def name_clusters(clustered_df: DataFrame) -> DataFrame:
    """Add ``segment`` and ``segment_score`` to scored customers with a 1-based ``cluster_no``.

    Names are assigned in descending order of mean score, compared exactly, with ties going to the
    lower cluster number. With fewer than four clusters, the last names are unused.
    """
    cluster_ids = range(1, NUM_CLUSTERS + 1)
    score_sql = "r_score + f_score + m_score"
    materialized = materialize_with_stats(
        clustered_df,
        *(expr(f"count_if(cluster_no = {i}) AS size_{i}") for i in cluster_ids),
        *(
            expr(f"sum(IF(cluster_no = {i}, {score_sql}, 0)) AS points_{i}")
            for i in cluster_ids
        ),
    )
    mean_scores = {
        i: Fraction(
            materialized.figures[f"points_{i}"] or 0,
            3 * (materialized.figures[f"size_{i}"] or 1),
        )
        for i in cluster_ids
    }
    ranked_ids = sorted(cluster_ids, key=lambda i: -mean_scores[i])
    return materialized.rows.withColumns(
        {
            "segment": lookup_value("cluster_no", zip(ranked_ids, SEGMENT_NAMES)),
            "segment_score": lookup_value(
                "cluster_no", ((i, float(mean_scores[i])) for i in cluster_ids)
            ),
        }
    )
