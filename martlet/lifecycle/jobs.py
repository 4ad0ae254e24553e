"""Customer lifecycle jobs over the tables in a ``source`` folder."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from martlet.config import DEFAULT_CONFIG, MartConfig
from martlet.functions.rules import is_delivered
from martlet.lifecycle import activity, point_in_time, purchases, second_order, segments
from martlet.mart.orders import get_mart_orders, get_weighted_orders
from martlet.sources.marketplace import Marketplace


def _load_purchases(spark: SparkSession, source: str, config: MartConfig) -> DataFrame:
    return purchases.get_purchases(Marketplace.at(spark, source), config)


def _load_purchases_with_spend(
    spark: SparkSession, source: str, config: MartConfig
) -> DataFrame:
    return purchases.get_purchases_with_spend(Marketplace.at(spark, source), config)


def purchase_history(
    spark: SparkSession, source: str, *, config: MartConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Build each customer's purchase history with sequence numbers, time between orders and running spend."""
    return purchases.purchase_history(_load_purchases_with_spend(spark, source, config))


def reorder_after_cancel(
    spark: SparkSession,
    source: str,
    *,
    within_hours: int = 168,
    config: MartConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Match each canceled order to the customer's next delivered order within the time limit, if any."""
    return purchases.find_reorders_after_cancel(
        _load_purchases_with_spend(spark, source, config), within_hours
    )


def cohort_retention(
    spark: SparkSession, source: str, *, config: MartConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute retention and spend for each monthly first-order cohort."""
    return activity.compute_cohort_retention(
        _load_purchases_with_spend(spark, source, config)
    )


def customer_growth_accounting(
    spark: SparkSession, source: str, *, config: MartConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Count new, retained, returned and lapsed customers per month."""
    return activity.compute_growth_accounting(_load_purchases(spark, source, config))


def rolling_active_customers(
    spark: SparkSession, source: str, *, config: MartConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Count active customers over the trailing 1, 7, 30 and 90 days for each date."""
    return activity.count_rolling_active_customers(
        _load_purchases(spark, source, config)
    )


def loyal_customers(
    spark: SparkSession,
    source: str,
    *,
    min_months: int = 3,
    config: MartConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Find customers with delivered orders in several consecutive months."""
    delivered_orders = get_weighted_orders(
        Marketplace.at(spark, source), config, where=is_delivered(config)
    )
    return activity.loyal_customers(delivered_orders, min_months, config)


def first_order_repeat_rates(
    spark: SparkSession,
    source: str,
    *,
    before: date = date(2024, 7, 1),
    within_days: int = 180,
    config: MartConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Compute repeat purchase rates by first-order attributes."""
    return second_order.compute_first_order_repeat_rates(
        Marketplace.at(spark, source), before, within_days, config
    )


def second_order_survival(
    spark: SparkSession,
    source: str,
    *,
    as_of: date = date(2025, 1, 1),
    config: MartConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Estimate the time to a second order, right-censoring customers who have not reordered yet."""
    return second_order.second_order_survival(
        _load_purchases(spark, source, config), as_of
    )


def segment_history(
    spark: SparkSession, source: str, *, config: MartConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Build each customer's order-frequency segment history with validity intervals."""
    return segments.segment_history(
        get_mart_orders(Marketplace.at(spark, source), config), config
    )


def segment_migration(
    spark: SparkSession,
    source: str,
    *,
    first_year: int = 2022,
    last_year: int = 2024,
    config: MartConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Count year-over-year customer transitions between segments."""
    return segments.segment_migration(
        _load_purchases(spark, source, config), range(first_year, last_year), config
    )


def point_in_time_features(
    spark: SparkSession,
    source: str,
    *,
    recent_days: int = 90,
    config: MartConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Build customer features for each purchase, using only the data known at purchase time."""
    return point_in_time.build_point_in_time_features(
        Marketplace.at(spark, source), recent_days, config
    )
