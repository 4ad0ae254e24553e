"""Point-in-time customer features as of each purchase, for decisions made at checkout.

Every event that affects a feature becomes a timestamped *delta* to the customer's totals: a purchase, its expiry
from the lookback window, a payment or a review. One running sum per customer then gives the totals strictly before
each purchase, which avoids a self-join against earlier purchases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from martlet.config import DEFAULT_CONFIG, MartConfig
from martlet.functions.decimals import fraction, cast_money
from martlet.functions.expressions import named_exprs
from martlet.functions.rules import payment_flag_conditions, rescaled_score
from martlet.lifecycle.purchases import get_purchases_with_spend
from martlet.operators.joins import salted_join, union_by_name
from martlet.operators.running import with_window_measures_by_key, sum_preceding
from martlet.operators.skew import find_hot_keys
from martlet.sources.marketplace import Marketplace
from martlet.sources.scratch import stage

_PAYMENT_FLAG_FEATURES = {
    "prior_installment_orders": "used_installments",
    "prior_promo_orders": "used_promocode",
}

# An order's mean score is added and retracted as reviews arrive. Decimals cancel exactly, with no floating-point drift.
_MEAN_TYPE = "decimal(26,14)"


def build_point_in_time_features(
    market: Marketplace, recent_days: int = 90, config: MartConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each purchase with aggregates of the customer's strictly earlier purchases, as known at purchase time."""
    purchases = stage(get_purchases_with_spend(market, config))
    lookback = {f"orders_{recent_days}d": "1L", f"spend_{recent_days}d": "spend"}
    purchase_deltas = {
        "prior_orders": "1L",
        "prior_canceled_orders": "bigint(canceled)",
        "prior_spend": "spend",
    } | lookback
    expiry_deltas = {name: f"-{delta}" for name, delta in lookback.items()}

    order_events = union_by_name(
        [_get_payment_flag_events(market, config), _get_rating_deltas(market, config)]
    )
    hot_review_keys = find_hot_keys(market.reviews, "order_id")
    customer_events = salted_join(
        purchases, order_events, "order_id", market.hot.known_orders, hot_review_keys
    )
    timeline = [
        purchases.selectExpr("user_id", "purchase_ts AS moment", "order_id"),
        purchases.select(
            "user_id", *named_exprs(moment="purchase_ts", **purchase_deltas)
        ),
        purchases.select(
            "user_id",
            *named_exprs(
                moment=f"purchase_ts + INTERVAL {recent_days} DAYS", **expiry_deltas
            ),
        ),
        customer_events.selectExpr(
            "user_id",
            "greatest(purchase_ts, known_ts) AS moment",
            *order_events.columns[2:],
        ),
    ]
    # Only the feature lookup rows have an order id. They sort first, so deltas with the same timestamp are excluded.
    sum_exprs = {
        f"{name}_so_far": sum_preceding(name)
        for name in (*purchase_deltas, *order_events.columns[2:])
    }
    totals = with_window_measures_by_key(
        union_by_name(timeline), "user_id", ["moment", "order_id DESC"], **sum_exprs
    )

    features = {
        name: f"{name}_so_far"
        for name in (*purchase_deltas, *_PAYMENT_FLAG_FEATURES, "prior_rated_orders")
    }
    features |= {
        name: cast_money(features[name])
        for name, delta in purchase_deltas.items()
        if delta == "spend"
    }
    features["prior_avg_rating"] = fraction(
        "rating_sum_so_far", "prior_rated_orders_so_far"
    )
    return totals.filter("order_id IS NOT NULL").select(
        "user_id", "order_id", *named_exprs(purchase_ts="moment", **features)
    )


def _get_payment_flag_events(market: Marketplace, config: MartConfig) -> DataFrame:
    """Return one event per order and payment flag, at the time of the earliest matching payment."""
    payments = market.table("payments", needing="payment_ts")
    conditions = payment_flag_conditions(config)
    return union_by_name(
        payments.filter(f"({conditions[flag]}) AND payment_ts IS NOT NULL")
        .groupBy("order_id")
        .agg(*named_exprs(known_ts="min(payment_ts)", **{feature: "1L"}))
        for feature, flag in _PAYMENT_FLAG_FEATURES.items()
    )


def _get_rating_deltas(market: Marketplace, config: MartConfig) -> DataFrame:
    """Return the change in mean score per order and review timestamp, flagging each order's first rating."""
    reviews = market.table("reviews", needing="review_ts").dropna(
        subset=["order_id", "review_score", "review_ts"]
    )
    agg_exprs = named_exprs(
        points=f"sum({rescaled_score(reviews, config)})", scores="count(*)"
    )
    totals = reviews.groupBy("order_id", *named_exprs(known_ts="review_ts")).agg(
        *agg_exprs
    )
    prior_sums = {
        "old_points": sum_preceding("points"),
        "old_scores": sum_preceding("scores"),
    }
    new_mean = f"CAST({fraction('old_points + points', 'old_scores + scores')} AS {_MEAN_TYPE})"
    old_mean = (
        f"CAST(coalesce({fraction('old_points', 'old_scores')}, 0) AS {_MEAN_TYPE})"
    )
    deltas = named_exprs(
        prior_rated_orders="bigint(old_scores = 0)",
        rating_sum=f"{new_mean} - {old_mean}",
    )
    return with_window_measures_by_key(
        totals, "order_id", ["known_ts"], **prior_sums
    ).select("order_id", "known_ts", *deltas)
