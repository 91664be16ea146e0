"""Tests comparing clustering and approximate results with local brute-force implementations."""

from __future__ import annotations

import logging
import math

import numpy as np
import pandas as pd
import pytest

from salesloom.queries import charts, segments
from salesloom.segments import methods
from salesloom.segments.naming import SEGMENT_NAMES
from salesloom.segments.rfm import CUSTOMER_KEY, FEATURES, SCALED_FEATURES, Customers
from salesloom.sources.inputs import read_table
from tests.support import collect_records, make_sale, make_table_df


def to_points(pdf: pd.DataFrame, columns=SCALED_FEATURES) -> np.ndarray:
    return pdf[list(columns)].to_numpy(float)


def pairwise_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    return np.array([np.linalg.norm(points - other, axis=1) for other in others]).T


def compute_centroids(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )


def distances_to_own_centroid(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    centroid_indices = np.unique(labels, return_inverse=True)[1]
    return np.linalg.norm(
        points - compute_centroids(points, labels)[centroid_indices], axis=1
    )


def sum_of_squares(points: np.ndarray, labels: np.ndarray) -> float:
    return np.square(distances_to_own_centroid(points, labels)).sum()


def reference_kmeans(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    while True:
        new_labels = np.unique(labels)[
            pairwise_distances(points, compute_centroids(points, labels)).argmin(axis=1)
        ]
        if (new_labels == labels).all():
            return labels
        labels = new_labels


def reference_ward_clustering(points: np.ndarray) -> np.ndarray:
    """Build the Ward dendrogram with a nearest-neighbour chain and cut it into four clusters."""
    centroids = points.copy()
    sizes = np.ones(len(points))
    merges = []
    chain = []
    while len(merges) < len(points) - 1:
        current = (chain := chain or [sizes.argmax()])[-1]
        weights = sizes * sizes[current] / (sizes + sizes[current])
        costs = weights * np.square(centroids - centroids[current]).sum(axis=1)
        costs[sizes == 0] = costs[current] = np.inf
        if len(chain) == 1 or costs[chain[-2]] > costs.min() * (1 + 1e-12):
            chain.append(costs.argmin())
            continue
        *chain, target, _ = chain
        merges.append((costs[target], target, current))
        centroids[target] = np.average(
            centroids[[target, current]], axis=0, weights=sizes[[target, current]]
        )
        sizes[[target, current]] = sizes[target] + sizes[current], 0
    labels = np.arange(len(points))
    for _, target, source in sorted(merges)[:-3]:
        labels[labels == labels[source]] = labels[target]
    return labels


def make_skewed_customers(spark, distribution: str) -> Customers:
    """Build synthetic customers: a dense group with one sale each, plus scattered outliers."""
    amount_exprs = {
        "two_crowds": "IF(id < 51000, 4e5 * (1 + id % 40), IF(id % 20 = 0, 12e7, 17e6))",
        "thin_layers": "1e6 * (1 + id % 3) + 100 * (id % 500)",
        "long_tail": "1e3 * pow(1.02, id % 700)",
    }
    dense_df = spark.range(100_000).selectExpr(
        "id", f"{amount_exprs[distribution]} AS amount", "0 AS age"
    )
    outliers_df = (
        spark.range(-1500, 0)
        .selectExpr("id", "explode(sequence(0, 1 + pmod(hash(id), 30))) AS line")
        .selectExpr(
            "id",
            "IF(line = 0, 2e7 + 1e6 * pmod(hash(id, 1), 980), 0)",
            "IF(line = 0, 0, pmod(hash(id, 2), 600))",
        )
    )
    sales_df = dense_df.union(outliers_df).selectExpr(
        "string(id) AS customer_id",
        "'Toko' AS customer_name",
        "'KOTA' AS city",
        "1 AS qty_packs",
        "CAST(amount AS DECIMAL(18, 2)) AS amount",
        "date_sub('2021-03-10', age) AS invoice_date",
    )
    return Customers.of(sales_df)


def assert_named_by_score(pdf: pd.DataFrame) -> None:
    scores = pdf.groupby("segment").rfm_score.mean()
    assert scores[list(SEGMENT_NAMES[: len(scores)])].round(9).is_monotonic_decreasing


def assert_near_quartiles(values: pd.Series, estimates) -> None:
    sorted_values = sorted(values)
    last_index = len(values) - 1
    for quantile, estimate in zip((0.25, 0.5, 0.75), estimates, strict=True):
        low = math.floor((quantile - 0.01) * last_index)
        high = math.ceil((quantile + 0.01) * last_index)
        assert sorted_values[low] <= estimate <= sorted_values[high]


def query_with_scaled_features(spark, input_dir: str, query) -> pd.DataFrame:
    scaled_pdf = segments.rfm_scaled_features(spark, input_dir).toPandas()
    result_pdf = query(spark, input_dir).toPandas()
    assert len(result_pdf) == len(scaled_pdf)
    return result_pdf.merge(scaled_pdf, on=list(CUSTOMER_KEY), validate="one_to_one")


def test_segmentation_inertia_is_comparable_to_ward_clustering(spark, medium_tables):
    pdf = query_with_scaled_features(spark, medium_tables, segments.segmentation_run)
    points = to_points(pdf)
    assert pdf.segment.nunique() == 4
    assert sum_of_squares(points, pdf.segment) <= 1.25 * sum_of_squares(
        points, reference_ward_clustering(points)
    )
    assert np.allclose(
        pdf.segment_score, pdf.groupby("segment").rfm_score.transform("mean")
    )
    assert_named_by_score(pdf)


def test_log_density_matches_component_gaussian_for_separated_clusters(spark):
    rng = np.random.default_rng(1)
    days = pd.date_range("2019-01-01", periods=1000).strftime("%Y-%m-%d")
    sales = [
        make_sale(days[250 * (customer_id % 4) + rng.integers(9)], str(rng.integers(9)))
        | {"customer_id": str(customer_id)}
        for customer_id in range(60)
        for _ in range(rng.integers(1, 4))
    ]
    pdf = methods.cluster_by_gaussian_mixture(
        Customers.of(make_table_df(spark, "sales_direct", sales))
    ).toPandas()
    for _, group in pdf.groupby("segment"):
        centered = to_points(group, FEATURES) - to_points(group, FEATURES).mean(axis=0)
        covariance = np.cov(centered.T, bias=True) + 1e-6 * np.eye(4)
        mahalanobis_sq = (centered @ np.linalg.inv(covariance) * centered).sum(axis=1)
        expected = np.log(0.25) - 0.5 * (
            np.linalg.slogdet(2 * np.pi * covariance)[1] + mahalanobis_sq
        )
        assert np.allclose(group.log_density, expected)


@pytest.mark.parametrize("tables", ["odd_tables", "medium_tables"])
def test_refined_segments_match_lloyds_algorithm(spark, request, tables):
    pdf = query_with_scaled_features(
        spark, request.getfixturevalue(tables), segments.segments_refined
    )
    expected_labels = reference_kmeans(to_points(pdf), pdf.start_cluster.to_numpy())
    assert (pdf.cluster_no == expected_labels).all()
    assert np.allclose(
        pdf.distance, distances_to_own_centroid(to_points(pdf), expected_labels)
    )


@pytest.mark.parametrize("tables", ["odd_tables", "large_tables"])
def test_approximate_rfm_scores_match_quartile_bins(spark, request, tables):
    pdf = segments.rfm_scores_approx(spark, request.getfixturevalue(tables)).toPandas()
    bin_indices = {}
    for feature in ("recency", "monetary"):
        (edges,) = set(map(tuple, pdf[f"{feature}_edges"]))
        assert_near_quartiles(pdf[feature], edges)
        bin_indices[feature] = np.searchsorted(edges, pdf[feature])
    assert (pdf.r_score == 4 - bin_indices["recency"]).all()
    assert (pdf.m_score == 1 + bin_indices["monetary"]).all()
    assert np.allclose(
        pdf.rfm_score, pdf[["r_score", "f_score", "m_score"]].mean(axis=1)
    )


@pytest.mark.parametrize("tables", ["odd_tables", "large_tables"])
def test_approximate_marker_sizes_match_quartile_bins(spark, request, tables):
    pdf = charts.company_size_approx(spark, request.getfixturevalue(tables)).toPandas()
    for _, group in pdf.groupby("channel"):
        (edges,) = set(zip(group.q1, group.q2, group.q3))
        assert_near_quartiles(group.amount_million, edges)
        assert (
            group.size_category == np.searchsorted(edges, group.amount_million)
        ).all()


def test_concatenated_company_pages_match_unpaginated_lists(spark, odd_tables):
    combined_by_key: dict[tuple, dict] = {}
    pages_df = segments.segment_city_company_pages(spark, odd_tables, page_size=3)
    for page in collect_records(pages_df.orderBy("page_no")):
        page_no = page.pop("page_no")
        page_count = page.pop("page_count")
        assert len(page["labels"]) == 3 or (
            page_no == page_count and len(page["labels"]) < 3
        )
        key = (page["city"], page["segment"], page["measure"])
        combined = combined_by_key.setdefault(key, {**page, "labels": [], "data": []})
        assert len(combined["labels"]) == 3 * (page_no - 1)
        combined["labels"] += page["labels"]
        combined["data"] += page["data"]
    expected = collect_records(segments.segment_city_company(spark, odd_tables))
    assert combined_by_key == {
        (row["city"], row["segment"], row["measure"]): row for row in expected
    }
