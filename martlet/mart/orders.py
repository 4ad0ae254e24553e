"""Build denormalized order facts from raw orders, items, payments and reviews.

The sources have no uniqueness constraints, and nothing here deduplicates silently: duplicate order and
account rows are preserved, either as rows or as a ``copies`` weight.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, broadcast, desc

from martlet.config import DEFAULT_CONFIG, MartConfig
from martlet.functions.expressions import named_exprs
from martlet.functions.rules import (
    ITEM_COST,
    is_eligible,
    payment_flag_conditions,
    rescaled_score,
)
from martlet.operators.joins import join_lookups
from martlet.operators.routing import (
    get_grouping_columns,
    repartition_by_key,
    with_shuffle_reuse,
    estimate_task_count,
)
from martlet.sources.marketplace import Marketplace
from martlet.sources.schemas import ORDER_COLUMNS

ELIGIBLE_COLUMNS = (
    "order_id",
    "user_id",
    "region",
    "order_status",
    "order_purchase_ts",
)

REGION_SORT_ORDER = "order_count DESC, region ASC NULLS LAST"


def get_eligible_orders(
    market: Marketplace, config: MartConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return delivered and canceled orders with their customer and region.

    Orders are inner-joined to accounts, so orders with unknown buyers are dropped and duplicates on
    either side fan out.
    """
    orders = market.orders.filter(is_eligible(config)).select(*ORDER_COLUMNS)
    return market.join_on_buyer(orders, market.users).select(*ELIGIBLE_COLUMNS)


def get_weighted_orders(
    market: Marketplace,
    config: MartConfig = DEFAULT_CONFIG,
    fold_orders: bool = False,
    where: str = "true",
    keeping: Sequence[str] = ("order_status", "order_purchase_ts"),
) -> DataFrame:
    """Return eligible orders with duplicates collapsed into a ``copies`` weight, for use in aggregations.

    Duplicate accounts are always collapsed to prevent join fan-out on a reseller's orders. Collapsing
    duplicate orders costs a shuffle, so it is done only if ``fold_orders`` is set or an order id is a hot key.

    Spark does not push filters or projections below the salting step, so use ``where`` to filter orders
    and ``keeping`` to prune the status and timestamp columns before the join.
    """
    accounts = market.users.groupBy("buyer_id", "user_id", "region").agg(
        *named_exprs(account_copies="count(*)")
    )
    orders = (
        market.orders.filter(is_eligible(config))
        .filter(where)
        .select("order_id", "buyer_id", *keeping)
    )
    if fold_orders or market.hot.known_orders:
        orders = orders.groupBy(*orders.columns).agg(
            *named_exprs(order_copies="count(*)")
        )
    else:
        orders = orders.selectExpr("*", "1 AS order_copies")
    joined = market.join_on_buyer(orders, accounts)
    return joined.selectExpr(
        "order_id",
        "user_id",
        "region",
        *keeping,
        "order_copies * account_copies AS copies",
    )


def count_orders_by_region(eligible_orders: DataFrame) -> DataFrame:
    """Count distinct orders per region, including the null region. An order in two regions counts in both."""
    distinct_orders = eligible_orders.select(
        "region", *get_grouping_columns(eligible_orders, "order_id")
    ).distinct()
    return distinct_orders.groupBy("region").agg(
        *named_exprs(order_count="count(order_id)")
    )


def rank_regions(counts: DataFrame, limit: int) -> DataFrame:
    """Rank the top ``limit`` regions by ``order_count``, breaking ties by name with nulls last."""
    top_regions = counts.orderBy(desc("order_count"), asc_nulls_last("region")).limit(
        limit
    )
    return top_regions.selectExpr(
        "region",
        "order_count",
        f"row_number() OVER (ORDER BY {REGION_SORT_ORDER}) AS rank",
    )


def get_top_regions(
    eligible_orders: DataFrame, limit: int = DEFAULT_CONFIG.region_count
) -> DataFrame:
    """Return the top regions by order count, with columns ``region, order_count, rank``."""
    return rank_regions(count_orders_by_region(eligible_orders), limit)


def filter_to_top_regions(
    eligible_orders: DataFrame, limit: int = DEFAULT_CONFIG.region_count
) -> DataFrame:
    """Filter eligible orders to the top regions. A null region can occupy a rank, but its rows are dropped."""
    eligible_orders = with_shuffle_reuse(eligible_orders)
    # Safe to broadcast: at most ``limit`` rows.
    top_regions = broadcast(get_top_regions(eligible_orders, limit).select("region"))
    return eligible_orders.join(top_regions, "region").selectExpr(
        *eligible_orders.columns
    )


def repartition_by_order(
    orders: DataFrame, market: Marketplace, weight: float = 1
) -> DataFrame:
    """Repartition ``orders`` by order id so the region ranking, joins and distinct counts share one shuffle.

    Partition size is bounded. ``weight`` is the relative memory cost per order; higher values give smaller partitions.
    """
    return repartition_by_key(
        orders,
        "order_id",
        market.hot.orders,
        estimate_task_count(market.orders, weight),
    )


def get_mart_orders(
    market: Marketplace, config: MartConfig = DEFAULT_CONFIG, **options
) -> DataFrame:
    """Return the weighted orders in the top regions, forwarding ``options`` to ``get_weighted_orders``."""
    return filter_to_top_regions(
        repartition_by_order(get_weighted_orders(market, config, **options), market),
        config.region_count,
    )


def cost_sum_expr(df: DataFrame, cost_expr: str) -> str:
    """Return a SQL expression that sums ``cost_expr`` over ``df``, preserving its decimal scale (minimum 2)."""
    scale = max(2, df.selectExpr(cost_expr).schema[0].dataType.scale)
    return f"CAST(sum({cost_expr}) AS decimal({18 + scale},{scale}))"


def order_costs(items: DataFrame) -> DataFrame:
    """Sum price and delivery charges per order id, unrounded. The total is null if no item has both amounts."""
    return items.groupBy("order_id").agg(
        *named_exprs(order_total_cost=cost_sum_expr(items, ITEM_COST))
    )


def normalize_reviews(
    reviews: DataFrame, config: MartConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Normalize review scores to the five-point scale. Scores still out of range are kept."""
    return reviews.select(
        "order_id", *named_exprs(review_score=rescaled_score(reviews, config))
    )


def compute_mean_scores(
    reviews: DataFrame, config: MartConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute the unrounded mean of the normalized scores for each reviewed order id."""
    return (
        normalize_reviews(reviews, config)
        .groupBy("order_id")
        .agg(*named_exprs(review_score="avg(review_score)"))
    )


def order_ratings(
    orders: DataFrame, reviews: DataFrame, config: MartConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the mean score for each distinct order id in ``orders``, or null if it is unrated."""
    return (
        orders.select("order_id")
        .distinct()
        .join(compute_mean_scores(reviews, config), "order_id", "left")
    )


def payment_flag_exprs(config: MartConfig) -> dict[str, str]:
    """Return an aggregate expression per payment flag: 1 if any of an order's payments matches, else 0."""
    return {
        flag: f"max(if({condition}, 1, 0))"
        for flag, condition in payment_flag_conditions(config).items()
    }


def payment_flags(
    payments: DataFrame, config: MartConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Flag each order id for money transfer (payment number 1 only), installments and promo code use (any payment)."""
    return payments.groupBy("order_id").agg(*named_exprs(**payment_flag_exprs(config)))


def build_order_details(
    market: Marketplace, config: MartConfig = DEFAULT_CONFIG
) -> list[DataFrame]:
    """Build the rating, cost and payment flag lookups. Each has one row per order id, so joins cannot fan out."""
    return [
        compute_mean_scores(market.reviews, config),
        order_costs(market.items),
        payment_flags(market.payments, config),
    ]


def order_facts(
    orders: DataFrame, details: Sequence[DataFrame], hot_orders: Sequence = ()
) -> DataFrame:
    """Left-join ``orders`` to each lookup in ``details`` on ``order_id``."""
    return join_lookups(orders, *details, on="order_id", hot=hot_orders)
