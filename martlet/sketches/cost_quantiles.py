"""Approximate order cost percentiles per region, using mergeable quantile sketches."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from martlet.config import DEFAULT_CONFIG, MartConfig
from martlet.functions.decimals import MONEY_TYPE, cast_money
from martlet.functions.expressions import sql_literals, named_exprs
from martlet.functions.rules import is_delivered
from martlet.mart.orders import order_costs, get_weighted_orders
from martlet.operators.joins import prefilter_by_keys
from martlet.operators.quantiles import quantile, rank_values
from martlet.operators.routing import repartition_by_key, estimate_task_count
from martlet.sources.marketplace import Marketplace
from martlet.sources.scratch import stage

PERCENTILES = (50, 90, 99)

# An estimate's rank error is at most 1 / ACCURACY of the region's order count.
ACCURACY = 10_000

# Below this amount, a double retains cent precision.
_MAX_EXACT_DOUBLE_AMOUNT = 10**13


def get_delivered_costs(
    market: Marketplace, config: MartConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each region's distinct delivered orders with their cost as ``value``, excluding null costs."""
    delivered = get_weighted_orders(
        market, config, where=is_delivered(config), keeping=()
    ).select("region", "order_id")
    num_partitions = estimate_task_count(market.orders)
    orders = repartition_by_key(
        delivered.dropna(), "order_id", market.hot.known_orders, num_partitions
    ).distinct()
    return orders.join(
        order_costs(market.items).toDF("order_id", "value").dropna(), "order_id"
    )


def order_cost_quantiles(
    market: Marketplace, config: MartConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the count and approximate cost ``PERCENTILES`` of each region's delivered orders that have a cost.

    Each estimate is an actual cost in the region. The sketch stores doubles, which keep 15 significant digits,
    so a region with an estimate that needs more falls back to exact quantiles.
    """
    costs = get_delivered_costs(market, config)
    probabilities = sql_literals(percent / 100 for percent in PERCENTILES)
    measures = named_exprs(
        order_count="count(*)",
        costs=f"percentile_approx(double(value), array({probabilities}), {ACCURACY})",
    )
    estimates = stage(costs.groupBy("region").agg(*measures))

    exceeds_precision = (
        f"exists(costs, cost -> abs(cost) >= {_MAX_EXACT_DOUBLE_AMOUNT})"
    )
    regions = estimates.filter(f"NOT {exceeds_precision}").withColumn(
        "costs", col("costs").cast(f"array<{MONEY_TYPE}>")
    )
    if not estimates.filter(exceeds_precision).isEmpty():
        ranked = rank_values(
            prefilter_by_keys(costs, estimates.filter(exceeds_precision), ["region"]),
            ["region"],
        )
        exact_sql = ", ".join(
            cast_money(quantile(Fraction(percent, 100))) for percent in PERCENTILES
        )
        exact_quantiles = ranked.groupBy("region").agg(
            *named_exprs(order_count="max(present_rows)", costs=f"array({exact_sql})")
        )
        regions = regions.union(exact_quantiles.join(regions, "region", "left_anti"))
    percentiles = {
        f"p{percent}_cost": f"costs[{index}]"
        for index, percent in enumerate(PERCENTILES)
    }
    return regions.select("region", "order_count", *named_exprs(**percentiles))
