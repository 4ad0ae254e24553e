"""Customer value reports: top customers, ABC analysis and RFM scores."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from martlet.functions.clock import day_of
from martlet.functions.decimals import fraction, cast_money
from martlet.functions.expressions import literal, named_exprs
from martlet.operators.quantiles import quantile_boundaries_expr, rank_values
from martlet.operators.running import with_window_measures, group_sum, sum_preceding
from martlet.sources.scratch import stage

# The expression each RFM score ranks by. Higher is better, so recency is negated.
_RFM_RANKING_EXPRS = {
    "r_score": "-recency_days",
    "f_score": "total_orders",
    "m_score": "spend",
}


def top_customers_by_region(
    features: DataFrame, min_orders: int = 3, limit: int = 15
) -> DataFrame:
    """Return each region's top repeat customers by average order cost, with the ratio to the regional average.

    Filtering on the rank lets Spark keep only ``limit`` rows per region in each task before the shuffle,
    so a large region is never shuffled in full to a single task.
    """
    rank = (
        "row_number() OVER (PARTITION BY region ORDER BY avg_order_cost DESC, user_id)"
    )
    top_customers = (
        features.filter(
            f"total_orders >= {min_orders} AND user_id IS NOT NULL AND avg_order_cost IS NOT NULL"
        )
        .select(
            "region",
            *named_exprs(region_rank=rank),
            "user_id",
            "total_orders",
            "avg_order_cost",
        )
        .filter(f"region_rank <= {limit}")
    )
    region_averages = features.groupBy("region").agg(
        *named_exprs(usual_cost=fraction("sum(total_order_costs)", "sum(total_orders)"))
    )
    cost_ratio = named_exprs(times_region_cost=fraction("avg_order_cost", "usual_cost"))
    return top_customers.join(region_averages, "region").select(
        *top_customers.columns, *cost_ratio
    )


def spend_concentration(
    features: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank paying customers by spend, and add their cumulative share of spend and ABC class.

    A customer is class A if higher-ranked customers account for less than ``a_percent`` of total spend,
    class B if they account for less than ``b_percent``, and class C otherwise.
    """
    customers = features.filter("user_id IS NOT NULL").groupBy("user_id")
    paying_customers = customers.agg(
        *named_exprs(spend=cast_money("sum(total_order_costs)"))
    ).filter("spend > 0")
    ranked = with_window_measures(
        paying_customers,
        group_by=[],
        order_by=["spend DESC", "user_id"],
        customers_above=sum_preceding("1"),
        spend_above=sum_preceding("spend"),
        total_spend=group_sum("spend"),
    )
    abc_class = f"""CASE
        WHEN spend_above * 100 < total_spend * {a_percent} THEN 'A'
        WHEN spend_above * 100 < total_spend * {b_percent} THEN 'B'
        ELSE 'C' END"""
    share = fraction("spend_above + spend", "total_spend")
    return ranked.select(
        "user_id",
        "spend",
        *named_exprs(
            spend_rank="customers_above + 1",
            cumulative_share=share,
            abc_class=abc_class,
        ),
    )


def rfm_scores(features: DataFrame, as_of: date, levels: int = 5) -> DataFrame:
    """Score customers from 1 to ``levels`` on recency, frequency and spend within their region.

    A score is 1 + floor(levels * w / n), where w of the region's n rows are strictly worse. This equals
    one plus the number of the region's quantile boundaries below the value, so customers are compared
    with a few boundaries instead of being sorted. ``features`` is read twice; pass a stored or staged mart.
    """
    customers = features.filter(
        "user_id IS NOT NULL AND last_order_ts IS NOT NULL"
    ).select(
        "user_id",
        "region",
        *named_exprs(
            recency_days=f"datediff({literal(as_of)}, {day_of('last_order_ts')})",
            total_orders="total_orders",
            spend=cast_money("coalesce(total_order_costs, 0)"),
        ),
    )
    rfm_values = customers.select("region", *named_exprs(**_RFM_RANKING_EXPRS)).unpivot(
        "region", list(_RFM_RANKING_EXPRS), "score", "value"
    )
    boundaries = (
        rank_values(rfm_values, ["region", "score"])
        .groupBy("region", "score")
        .agg(*named_exprs(cuts=quantile_boundaries_expr(levels)))
        .groupBy("region")
        .agg(
            *named_exprs(
                **{
                    f"{score}_cuts": f"max(cuts) FILTER (WHERE score = '{score}')"
                    for score in _RFM_RANKING_EXPRS
                }
            )
        )
    )
    score_exprs = {
        score: " + ".join(
            [
                "1",
                *(
                    f"if({score}_cuts[{index}] < {ranking_expr}, 1, 0)"
                    for index in range(levels - 1)
                ),
            ]
        )
        for score, ranking_expr in _RFM_RANKING_EXPRS.items()
    }
    # Stage the boundaries so that Spark knows their size and broadcasts them instead of shuffling by region.
    return customers.join(stage(boundaries), "region").select(
        *customers.columns, *named_exprs(**score_exprs)
    )
