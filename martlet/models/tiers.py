"""Spend tier clustering: k-means on log spend, with centroids initialized from quantiles."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame

from martlet.functions.expressions import sql_literals, named_exprs
from martlet.operators.quantiles import quantile, rank_values
from martlet.sources.scratch import stage


def spend_tiers(
    features: DataFrame, num_tiers: int = 4, max_iterations: int = 20
) -> DataFrame:
    """Return the size, spend range and typical spend of each non-empty tier.

    Initialization is deterministic, so results are reproducible. Each iteration reads the distinct amounts
    and their counts rather than individual customers. Training stops early once the centroids converge.
    """
    paying_customers = features.filter("user_id IS NOT NULL AND total_order_costs > 0")
    spend_counts = stage(
        paying_customers.groupBy(*named_exprs(value="total_order_costs")).agg(
            *named_exprs(customers="count(*)")
        )
    )
    init_exprs = (
        f"ln({quantile(Fraction(2 * tier + 1, 2 * num_tiers))})"
        for tier in range(num_tiers)
    )
    centroids = [
        centroid or 0.0
        for centroid in rank_values(spend_counts, [], weight="customers")
        .selectExpr(*init_exprs)
        .first()
    ]

    for _ in range(max_iterations - 1):
        updated = {
            row.tier: row.centre
            for row in _assign_tiers(spend_counts, centroids)
            .select("tier", "centre")
            .collect()
        }
        previous, centroids = centroids, [
            updated.get(tier, centroid)
            for tier, centroid in enumerate(centroids, start=1)
        ]
        if centroids == previous:
            break
    return (
        _assign_tiers(spend_counts, centroids)
        .select("*", *named_exprs(typical_spend="exp(centre)"))
        .drop("centre")
    )


def _assign_tiers(spend_counts: DataFrame, centroids: list[float]) -> DataFrame:
    """Assign each amount to its nearest centroid and aggregate by tier. Ties go to the lower tier."""
    distances = f"transform(array({sql_literals(centroids)}), (centre, place) -> struct(abs(ln(value) - centre), place))"
    weighted_mean = "sum(ln(value) * customers) / sum(customers)"
    return spend_counts.groupBy(
        *named_exprs(tier=f"array_min({distances}).place + 1")
    ).agg(
        *named_exprs(
            mart_rows="sum(customers)",
            min_spend="min(value)",
            max_spend="max(value)",
            # Use the exact value for a tier with one distinct amount; floating-point error could flip ties.
            centre=f"if(count(*) = 1, max(ln(value)), {weighted_mean})",
        )
    )
