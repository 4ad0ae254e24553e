"""Aggregate order facts into the mart: one row of 17 columns per customer and region."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from martlet.config import DEFAULT_CONFIG, MartConfig
from martlet.functions.clock import seconds_between
from martlet.functions.decimals import fraction, cast_money, rounded_ratio
from martlet.functions.expressions import named_exprs
from martlet.functions.rules import is_canceled, is_delivered
from martlet.mart.orders import (
    cost_sum_expr,
    get_mart_orders,
    build_order_details,
    order_facts,
)
from martlet.operators.routing import get_grouping_columns
from martlet.sources.marketplace import Marketplace

MART_KEY = ("user_id", "region")

# Sentinel for customers with no ratings, so that models get a number rather than a null.
UNRATED = -1

_ORDER_DETAILS = (
    "review_score",
    "order_total_cost",
    "used_money_transfer",
    "used_installments",
    "used_promocode",
)
_LIFETIME_SECONDS = seconds_between("first_order_ts", "last_order_ts")
_MEAN_RATING = fraction("rating_sum", "rated_rows")

# Order ratings such as 10/3 are repeating decimals, but their mean can fall exactly on a rounding tie.
# Rounding to 11 decimal places first removes the floating-point error that could round it the wrong way.
_ROUNDED_RATING = f"round(CAST({_MEAN_RATING} AS decimal(24,11)), 2)"

_FEATURE_EXPRS = {
    "first_order_ts": "first_order_ts",
    "last_order_ts": "last_order_ts",
    "lifetime_seconds": _LIFETIME_SECONDS,
    "total_orders": "total_orders",
    "avg_order_rating": cast_money(f"coalesce({_ROUNDED_RATING}, {UNRATED})"),
    "num_orders_with_rating": "num_orders_with_rating",
    "num_canceled_orders": "num_canceled_orders",
    "canceled_orders_ratio": rounded_ratio("num_canceled_orders", "total_orders"),
    "total_order_costs": cast_money("total_order_costs"),
    "avg_order_cost": rounded_ratio("total_order_costs", "total_orders"),
    "num_installment_orders": "num_installment_orders",
    "num_orders_with_promo": "num_orders_with_promo",
    "used_money_transfer": "coalesce(used_money_transfer, 0)",
    "used_installments": "coalesce(used_installments, 0)",
    "used_cancel": "used_cancel",
}

FEATURE_COLUMNS = tuple(_FEATURE_EXPRS)
NUMERIC_FEATURES = tuple(
    column for column in FEATURE_COLUMNS if not column.endswith("_ts")
)

_SPEND_FEATURES = (
    "first_order_ts",
    "last_order_ts",
    "lifetime_seconds",
    "total_orders",
    "num_canceled_orders",
    "canceled_orders_ratio",
    "total_order_costs",
    "avg_order_cost",
    "used_cancel",
)


def compute_customer_totals(
    facts: DataFrame,
    config: MartConfig = DEFAULT_CONFIG,
    key_columns: Sequence[str] = MART_KEY,
) -> DataFrame:
    """Aggregate order facts by ``key_columns`` into the base metrics from which all features are derived.

    Order counts use distinct order ids, while duplicate rows (or a ``copies`` weight) contribute to
    sums and means. Pre-aggregating to one row per order gives all five distinct counts without
    expanding the rows, and reuses the partitioning of the joins on ``order_id``.
    """
    weight_expr = "copies" if "copies" in facts.columns else "1"
    orders = facts.groupBy(
        *get_grouping_columns(facts, "order_id"), *key_columns, *_ORDER_DETAILS
    ).agg(
        *named_exprs(
            first_ts="min(order_purchase_ts)",
            last_ts="max(order_purchase_ts)",
            order_rows=f"sum({weight_expr})",
            delivered_rows=f"sum(if({is_delivered(config)}, {weight_expr}, 0))",
            canceled=f"bool_or({is_canceled(config)})",
        )
    )
    # A canceled row contributes 0 even if the order's cost is null.
    cost_expr = (
        "if(canceled, coalesce(order_total_cost, 0), order_total_cost) * delivered_rows"
    )
    return orders.groupBy(*key_columns).agg(
        *named_exprs(
            first_order_ts="min(first_ts)",
            last_order_ts="max(last_ts)",
            total_orders="count(order_id)",
            rating_sum="sum(double(review_score) * order_rows)",
            rated_rows="sum(if(review_score IS NULL, 0, order_rows))",
            num_orders_with_rating="count(order_id) FILTER (WHERE review_score IS NOT NULL)",
            num_canceled_orders="count(order_id) FILTER (WHERE canceled)",
            total_order_costs=cost_sum_expr(orders, cost_expr),
            num_installment_orders="count(order_id) FILTER (WHERE used_installments = 1)",
            num_orders_with_promo="count(order_id) FILTER (WHERE used_promocode = 1)",
            used_money_transfer="max(used_money_transfer)",
            used_installments="max(used_installments)",
            used_cancel="max(int(canceled))",
        )
    )


def customer_stats(facts: DataFrame, config: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """Return unrounded aggregates per customer and region, preserving nulls to distinguish missing values from zero."""
    return compute_customer_totals(facts, config).selectExpr(
        *MART_KEY,
        "first_order_ts",
        "last_order_ts",
        f"{_LIFETIME_SECONDS} AS lifetime_seconds",
        "total_orders",
        f"{_MEAN_RATING} AS avg_order_rating",
        "num_orders_with_rating",
        "num_canceled_orders",
        "total_order_costs",
        "num_installment_orders",
        "num_orders_with_promo",
        "used_money_transfer",
        "used_installments",
        "used_cancel",
    )


def derive_features(
    totals: DataFrame, key_columns: Sequence[str] = MART_KEY
) -> DataFrame:
    """Convert ``compute_customer_totals`` output to mart rows: derive ratios, round, and fill null ratings and flags.

    Only delivered orders add cost, but ``avg_order_cost`` divides by all orders, so cancellations
    lower it. Both cost columns stay null if no delivered order has a cost and no order is canceled.
    """
    return totals.select(*key_columns, *named_exprs(**_FEATURE_EXPRS))


def build_mart_facts(
    market: Marketplace, config: MartConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Build the weighted order facts for the top regions by order count."""
    return order_facts(
        get_mart_orders(market, config),
        build_order_details(market, config),
        market.hot.orders,
    )


def customer_features(
    market: Marketplace, config: MartConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Build the mart for the top regions, with one row per ``user_id`` (including null) and region."""
    return derive_features(
        compute_customer_totals(build_mart_facts(market, config), config)
    )


def build_customer_spend(
    market: Marketplace, config: MartConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Build only the mart columns that do not depend on payments or reviews, without reading either table."""
    return customer_features(market.without("payments", "reviews"), config).selectExpr(
        *MART_KEY, *_SPEND_FEATURES
    )
