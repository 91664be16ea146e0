"""RFM scoring and segmentation queries for direct customers.

The descriptive queries use the rule-based segments, which are deterministic and need no model
fitting. The same functions describe learned segments in the published documents.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from salesloom.plans.chart_publish import publish_segments
from salesloom.queries.common import RUN_DATE
from salesloom.segments import insights, methods, quality, rfm
from salesloom.segments.rfm import CUSTOMER_KEY, Customers
from salesloom.session import map_concurrently
from salesloom.settings import DEFAULTS
from salesloom.sources.inputs import read_table, union_all
from salesloom.sources.warehouse import Warehouse


def rfm_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute frequency, monetary value, mean order age and recency for each customer."""
    return rfm.compute_features(
        rfm.aggregate_customer_totals(_read_direct_sales(spark, folder))
    ).select(*CUSTOMER_KEY, *rfm.FEATURES)


def rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each customer's recency, frequency and monetary scores (1 to 4) and their mean."""
    scored = _load_customers(spark, folder).scored()
    return scored.select(*CUSTOMER_KEY, "r_score", "f_score", "m_score", "rfm_score")


def rfm_scores_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Compute RFM scores from approximate quartiles, for customer bases too large to sort."""
    scored = _load_customers(spark, folder).scored(approximate=True)
    return scored.select(
        *CUSTOMER_KEY,
        "recency",
        "monetary",
        "f_score",
        "recency_edges",
        "monetary_edges",
        "r_score",
        "m_score",
        "rfm_score",
    )


def rfm_scaled_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's four clustering features, scaled to [0, 1]."""
    return _load_customers(spark, folder).rows.select(
        *CUSTOMER_KEY, *rfm.SCALED_FEATURES
    )


def rule_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Assign customers to four named segments based on their recency and monetary scores."""
    return _segment_by_rule(spark, folder).select(
        *CUSTOMER_KEY, "rfm_score", "cluster_no", "segment"
    )


def segments_refined(spark: SparkSession, folder: str) -> DataFrame:
    """Run k-means to convergence from the rule-based segments, avoiding random initialization."""
    refined = methods.cluster_by_refined_rule(_load_customers(spark, folder))
    return refined.select(
        *CUSTOMER_KEY, "start_cluster", "cluster_no", "distance", "segment"
    )


def segments_kmeans(
    spark: SparkSession, folder: str, seed: int = methods.KMEANS_SEED
) -> DataFrame:
    """Segment customers with k-means on scaled features and log the silhouette score."""
    segmented = methods.cluster_by_kmeans(_load_customers(spark, folder), seed)
    quality.report_quality(segmented, "kmeans")
    return segmented.select(*CUSTOMER_KEY, "rfm_score", "segment", "distance")


def segments_mixture(
    spark: SparkSession, folder: str, seed: int = methods.MIXTURE_SEED
) -> DataFrame:
    """Segment customers with a Gaussian mixture on unscaled features and log the silhouette score."""
    segmented = methods.cluster_by_gaussian_mixture(
        _load_customers(spark, folder), seed
    )
    quality.report_quality(segmented, "mixture")
    return segmented.select(
        *CUSTOMER_KEY, "rfm_score", "segment", "probability", "log_density"
    )


def segmentation_run(
    spark: SparkSession, folder: str, run_date: dt.date = RUN_DATE
) -> DataFrame:
    """Segment customers with hierarchical clustering and publish the segmentation documents."""
    segmented = publish_segments(Warehouse.working_copy(spark, folder), run_date)
    return segmented.select(*CUSTOMER_KEY, "rfm_score", "segment", "segment_score")


def segment_method_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare clustering methods by segment size, within-cluster sum of squares and silhouette."""
    customers = _load_customers(spark, folder)

    def evaluate_method(method: str) -> DataFrame:
        return quality.report_quality(
            methods.LEARNED_METHODS[method](customers), method
        )

    metrics = union_all(
        map_concurrently(spark, evaluate_method, methods.LEARNED_METHODS)
    )
    return metrics.filter(col("segment") != quality.EVERYONE).select(
        "method", "segment", "customers", "mean_rfm_score", "within_ss", "silhouette"
    )


def segment_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return each segment's size, mean scores and revenue."""
    return insights.profiles(_segment_by_rule(spark, folder))


def segment_silhouette(spark: SparkSession, folder: str) -> DataFrame:
    """Measure cluster separation with the Euclidean silhouette score, per segment and overall."""
    metrics = quality.segment_quality(_segment_by_rule(spark, folder))
    return metrics.select("segment", "customers", "silhouette")


def segment_city(spark: SparkSession, folder: str) -> DataFrame:
    """Return the four chart measures per segment and city."""
    return insights.as_bars(insights.by_city(_segment_by_rule(spark, folder)))


def segment_company(spark: SparkSession, folder: str) -> DataFrame:
    """Return the four chart measures and the segment for each customer."""
    bars = insights.as_bars(insights.by_company(_segment_by_rule(spark, folder)))
    return bars.select(*CUSTOMER_KEY, "measure", "segment", "measure_value", "color")


def segment_product(spark: SparkSession, folder: str) -> DataFrame:
    """Return the four chart measures per segment and product."""
    return insights.as_bars(
        insights.by_product(
            _segment_by_rule(spark, folder), _read_direct_sales(spark, folder)
        )
    )


def segment_city_company(spark: SparkSession, folder: str) -> DataFrame:
    """Return unpaginated parallel arrays of companies and values per city, segment and measure."""
    return insights.company_lists(_segment_by_rule(spark, folder))


def segment_city_company_pages(
    spark: SparkSession, folder: str, page_size: int = DEFAULTS.page_size
) -> DataFrame:
    """Paginate the company and value arrays to bound their size in cities with many customers."""
    return insights.company_pages(_segment_by_rule(spark, folder), page_size)


def _read_direct_sales(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sales_direct")


def _load_customers(spark: SparkSession, folder: str) -> Customers:
    return Customers.of(_read_direct_sales(spark, folder))


def _segment_by_rule(spark: SparkSession, folder: str) -> DataFrame:
    return methods.cluster_by_rule(_load_customers(spark, folder))
