"""Recency, frequency and monetary (RFM) features, scoring and scaling for direct customers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, isnotnull, lit, when

from salesloom.functions.labels import city_label, strip_branch, strip_district
from salesloom.functions.numbers import (
    bucket_index,
    exact_sum,
    in_millions,
    rounded_mean,
)
from salesloom.functions.text import strip
from salesloom.operators.ordering import approximate_quartiles, compute_quartile_edges
from salesloom.settings import DIRECT
from salesloom.sources.scratch import MaterializedResult, materialize_with_stats

CUSTOMER_KEY = ("customer_id", "company", "city")

# Clustering feature columns, and their names after min-max scaling to [0, 1].
FEATURES = ("frequency", "monetary", "mean_age_days", "recency")
SCALED_FEATURES = (
    "frequency_scaled",
    "monetary_scaled",
    "age_scaled",
    "recency_scaled",
)

_QUARTILE_FEATURES = ("recency", "monetary")


def raw_customer_keys() -> list[Column | str]:
    """Return cheap grouping keys for pre-aggregating lines before cleaning; merges branches."""
    name = strip_branch(DIRECT).alias("customer_name")
    city = strip_district().alias("city")
    return ["customer_id", name, city]


def cleaned_customer_keys() -> dict[str, Column]:
    """Return the cleaned customer key columns, all null for a line without a customer ID."""
    has_id = isnotnull("customer_id")
    return {
        "customer_id": strip("customer_id"),
        "company": when(has_id, strip(strip_branch(DIRECT))),
        "city": when(has_id, city_label()),
    }


def line_aggregates() -> list[Column]:
    """Return the sales line aggregates needed to derive all features for any reference date."""
    return [
        expr("count(1) AS line_count"),
        expr("count(qty_packs) AS frequency"),
        expr("coalesce(sum(amount), 0) AS spend"),
        expr("sum(unix_date(invoice_date)) AS day_sum"),
        expr("max(invoice_date) AS last_invoice"),
    ]


def aggregate_customer_totals(sales_df: DataFrame) -> DataFrame:
    """Compute ``line_aggregates`` per customer, plus one row for lines without a customer ID."""
    raw_totals_df = sales_df.groupBy(*raw_customer_keys()).agg(*line_aggregates())
    sums = map(exact_sum, ("line_count", "frequency", "spend", "day_sum"))
    by_customer = raw_totals_df.withColumns(cleaned_customer_keys()).groupBy(
        *CUSTOMER_KEY
    )
    return by_customer.agg(*sums, expr("max(last_invoice) AS last_invoice"))


def compute_features(totals: DataFrame) -> DataFrame:
    """Compute each customer's ``FEATURES`` from the output of ``aggregate_customer_totals``.

    Ages are relative to the latest invoice date of all lines, including those without a customer.
    """
    materialized = materialize_with_stats(
        totals, expr("coalesce(max(unix_date(last_invoice)), 0) AS latest")
    )
    latest_day = materialized.figures["latest"]
    mean_age = rounded_mean(f"line_count * {latest_day} - day_sum", "line_count")
    return materialized.rows.filter("customer_id IS NOT NULL").select(
        *CUSTOMER_KEY,
        "last_invoice",
        "spend",
        "frequency",
        in_millions("spend").cast("double").alias("monetary"),
        mean_age.cast("int").alias("mean_age_days"),
        expr(f"{latest_day} - unix_date(last_invoice) AS recency"),
    )


@dataclass(frozen=True)
class Customers:
    """All customers with ``FEATURES`` and ``SCALED_FEATURES``, plus each feature's min and max."""

    rows: DataFrame
    stored: MaterializedResult
    bounds: Mapping[str, tuple[float, float]]

    @property
    def count(self) -> int:
        """The number of customers."""
        return self.stored.count

    @classmethod
    def of(cls, sales_df: DataFrame) -> Customers:
        """Build customer features from a direct sales table, including the aggregate account."""
        min_max_exprs = (
            expr(f"coalesce(double({agg_func}({name})), 0) AS {agg_func}_{name}")
            for name in FEATURES
            for agg_func in ("min", "max")
        )
        materialized = materialize_with_stats(
            compute_features(aggregate_customer_totals(sales_df)), *min_max_exprs
        )
        bounds = {
            n: (materialized.figures[f"min_{n}"], materialized.figures[f"max_{n}"])
            for n in FEATURES
        }
        scaled_exprs = (
            f"({name} - {low!r}D) / {(high - low) or 1.0!r}D AS {alias}"
            for (name, (low, high)), alias in zip(bounds.items(), SCALED_FEATURES)
        )
        return cls(
            materialized.rows.selectExpr("*", *scaled_exprs), materialized, bounds
        )

    def scored(self, approximate: bool = False) -> DataFrame:
        """Return the customers with RFM scores from 1 to 4 and the bin edges used for scoring.

        Recency and spend are scored by quartile, frequency by four equal-width bins.
        ``approximate`` estimates the quartiles with a quantile sketch instead of sorting.
        """
        edges = self._sketched_edges() if approximate else self._exact_edges()
        low, high = self.bounds["frequency"]
        edges["frequency"] = [low + step * (high - low) / 4 for step in (1, 2, 3)]
        edge_columns = {
            f"{name}_edges": lit(edges.get(name) or [0.0] * 3)
            for name in (*_QUARTILE_FEATURES, "frequency")
        }
        scores = {
            "r_score": 4 - bucket_index("recency", "recency_edges"),
            "f_score": 1 + bucket_index("frequency", "frequency_edges"),
            "m_score": 1 + bucket_index("monetary", "monetary_edges"),
        }
        scored_df = self.rows.withColumns(edge_columns).withColumns(scores)
        return scored_df.selectExpr(
            "*", "(r_score + f_score + m_score) / 3 AS rfm_score"
        )

    def _exact_edges(self) -> dict[str, Sequence[float]]:
        stack_args = ", ".join(
            f"'{name}', double({name})" for name in _QUARTILE_FEATURES
        )
        unpivoted_df = self.rows.selectExpr(
            f"stack({len(_QUARTILE_FEATURES)}, {stack_args}) AS (feature, value)"
        )
        return dict(
            compute_quartile_edges(
                self.stored.narrowed(unpivoted_df), ["feature"], "value"
            ).collect()
        )

    def _sketched_edges(self) -> dict[str, Sequence[float]]:
        quartile_exprs = (
            approximate_quartiles(name).alias(name) for name in _QUARTILE_FEATURES
        )
        return self.rows.agg(*quartile_exprs).first().asDict()
