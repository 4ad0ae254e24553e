"""Loyalty prediction for new customers, using only features of their first order."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from martlet.config import DEFAULT_CONFIG, MartConfig
from martlet.functions.clock import day_start
from martlet.functions.expressions import named_exprs
from martlet.functions.rules import rescaled_score
from martlet.lifecycle.purchases import get_first_purchases, get_purchases
from martlet.mart.orders import order_facts, payment_flags
from martlet.models.linear import MAX_ITERATIONS, LinearModel, fit_logistic
from martlet.sources.marketplace import Marketplace

LOYAL_ORDERS = 3
LOYAL_WITHIN_DAYS = 365
REVIEW_WAIT_DAYS = 14

# Loyalty peaks at mid-range prices, so log price also gets a quadratic term. Centering it on a
# typical value reduces collinearity between the two terms.
_LOG_PRICE = "if(mean_price > 0, log1p(mean_price) - 7, 0)"

INPUTS = {
    "was_canceled": "canceled",
    "log_items": "log1p(least(coalesce(items, 0), 10))",
    "has_price": "coalesce(mean_price > 0, false)",
    "log_price": _LOG_PRICE,
    "log_price_squared": f"pow({_LOG_PRICE}, 2)",
    "free_delivery": "delivery_total <=> 0",
    "has_payment": "used_promocode IS NOT NULL",
    "paid_by_transfer": "used_money_transfer <=> 1",
    "paid_in_installments": "used_installments <=> 1",
    "paid_with_promo": "used_promocode <=> 1",
    "has_early_review": "early_score IS NOT NULL",
    "early_rating": "least(greatest(coalesce(early_score, 4), 1), 5)",
}


def build_loyalty_examples(
    market: Marketplace, known_before: date, config: MartConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Build one row of first-purchase features per customer.

    ``loyal`` indicates whether they reached ``LOYAL_ORDERS`` purchases within ``LOYAL_WITHIN_DAYS``. It is null for
    first purchases on or after ``known_before``, whose observation window is incomplete. ``early_score`` is the score
    of the order's first review, if written within ``REVIEW_WAIT_DAYS``; later reviews would cause target leakage.
    """
    baskets = market.items.groupBy("order_id").agg(
        *named_exprs(
            items="count(*)",
            mean_price="avg(double(price))",
            delivery_total="sum(double(delivery_cost))",
        )
    )
    reviews = market.table("reviews", needing="review_ts")
    first_reviews = (
        reviews.filter("review_score IS NOT NULL AND review_ts IS NOT NULL")
        .groupBy("order_id")
        .agg(
            *named_exprs(
                review=f"min(struct(review_ts, {rescaled_score(reviews, config)} AS score))"
            )
        )
    )
    first_purchases = get_first_purchases(
        get_purchases(market, config), milestone=LOYAL_ORDERS
    )
    order_details = [baskets, payment_flags(market.payments, config), first_reviews]
    facts = order_facts(first_purchases, order_details, market.hot.known_orders)
    within_window = f"milestone_ts - purchase_ts <= INTERVAL {LOYAL_WITHIN_DAYS} DAYS"
    derived_cols = named_exprs(
        early_score=f"if(review.review_ts - purchase_ts <= INTERVAL {REVIEW_WAIT_DAYS} DAYS, review.score, NULL)",
        loyal=f"if(purchase_ts < {day_start(known_before)}, if({within_window}, 1, 0), NULL)",
    )
    return facts.select("*", *derived_cols).drop("review", "milestone_ts")


def fit_loyalty(
    examples: DataFrame, max_iterations: int = MAX_ITERATIONS
) -> LinearModel:
    """Fit a logistic regression for ``loyal`` on the labeled examples."""
    return fit_logistic(
        examples.filter("loyal IS NOT NULL"), INPUTS, "loyal", max_iterations
    )


def score_loyalty(examples: DataFrame, model: LinearModel) -> DataFrame:
    """Add a ``loyal_probability`` column to ``examples``."""
    return examples.select("*", *named_exprs(loyal_probability=model.probability()))
