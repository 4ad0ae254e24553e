"""Repeat purchase rates and survival analysis of the time to a second order."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr, product

from martlet.config import DEFAULT_CONFIG, MartConfig
from martlet.functions.clock import day_start, seconds_between, whole_days
from martlet.functions.decimals import fraction
from martlet.functions.expressions import named_exprs
from martlet.lifecycle.purchases import get_first_purchases, get_purchases
from martlet.mart.orders import compute_mean_scores, order_facts, payment_flags
from martlet.sources.marketplace import Marketplace

_RATING_BAND = """CASE
    WHEN review_score < 3 THEN 'low'
    WHEN review_score < 4 THEN 'middle'
    WHEN review_score >= 4 THEN 'high'
    ELSE 'unrated' END"""


def compute_first_order_repeat_rates(
    market: Marketplace,
    before: date,
    within_days: int = 180,
    config: MartConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Compute the share of customers who reorder within ``within_days``, grouped by first-order attributes.

    Only customers whose first purchase precedes ``before`` are included, so that all have the same observation window.
    """
    first_orders = get_first_purchases(
        get_purchases(market, config), milestone=2
    ).filter(f"purchase_ts < {day_start(before)}")
    details = [
        payment_flags(market.payments, config),
        compute_mean_scores(market.reviews, config),
    ]
    dimensions = named_exprs(
        promo="used_promocode <=> 1",
        installments="used_installments <=> 1",
        rating_band=_RATING_BAND,
    )
    repeat_count = (
        f"count_if(milestone_ts - purchase_ts <= INTERVAL {within_days} DAYS)"
    )
    return (
        order_facts(first_orders, details, market.hot.known_orders)
        .groupBy("canceled", *dimensions)
        .agg(
            *named_exprs(
                customers="count(*)",
                repeat_customers=repeat_count,
                repeat_rate=fraction(repeat_count, "count(*)"),
            )
        )
    )


def second_order_survival(purchases: DataFrame, as_of: date) -> DataFrame:
    """Compute Kaplan-Meier curves of the days until the second purchase, one per first-purchase year.

    Customers without a second purchase by ``as_of`` are right-censored at that date rather than excluded.
    """
    first_orders = get_first_purchases(
        purchases.filter(f"purchase_ts < {day_start(as_of)}"), milestone=2
    )
    duration = seconds_between(
        "purchase_ts", f"coalesce(milestone_ts, {day_start(as_of)})"
    )
    counts = first_orders.groupBy(
        *named_exprs(
            cohort_year="year(purchase_ts)",
            duration_days=f"int({whole_days(duration)})",
        )
    ).agg(
        *named_exprs(
            reordered="count(milestone_ts)", censored="count_if(milestone_ts IS NULL)"
        )
    )
    at_risk = "sum(reordered + censored) OVER (PARTITION BY cohort_year ORDER BY duration_days DESC)"
    risk_table = counts.select(
        "cohort_year",
        "duration_days",
        *named_exprs(at_risk=at_risk),
        "reordered",
        "censored",
    )
    window = Window.partitionBy("cohort_year").orderBy("duration_days")
    return risk_table.withColumn(
        "survival",
        product(expr(fraction("at_risk - reordered", "at_risk"))).over(window),
    )
