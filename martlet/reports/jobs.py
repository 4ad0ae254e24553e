"""Report jobs over the tables in a ``source`` folder.

The four standard reports read the mart stored in ``output``, building it first if it does not exist.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from martlet.config import DEFAULT_CONFIG, MartConfig
from martlet.mart.features import customer_features, build_customer_spend
from martlet.mart.orders import get_weighted_orders
from martlet.mart.store import ensure_mart
from martlet.reports import regional, standard, value
from martlet.sources.marketplace import Marketplace
from martlet.sources.scratch import resolve_output_folder, stage


def _load_or_build_mart(
    spark: SparkSession, source: str, output: str | None, config: MartConfig
) -> DataFrame:
    return ensure_mart(
        Marketplace.at(spark, source), resolve_output_folder(spark, output), config
    ).read()


def _build_spend_mart(
    spark: SparkSession, source: str, config: MartConfig
) -> DataFrame:
    return build_customer_spend(Marketplace.at(spark, source), config)


def segment_summary(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    config: MartConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Summarise the order-frequency segments: customers, orders and cost per order."""
    return standard.segment_summary(
        _load_or_build_mart(spark, source, output, config), config
    )


def top_customers(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    min_orders: int = 3,
    limit: int = 15,
    config: MartConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """List the repeat customers with the highest average order cost."""
    return standard.top_customers(
        _load_or_build_mart(spark, source, output, config), min_orders, limit
    )


def region_stats(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    config: MartConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Summarise each mart region's volume, cost, installments, promo codes and cancellations."""
    return standard.region_stats(_load_or_build_mart(spark, source, output, config))


def first_order_cohorts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    year: int = 2023,
    exclude_unrated: bool = False,
    config: MartConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Summarise the monthly first-order cohorts of one year."""
    return standard.first_order_cohorts(
        _load_or_build_mart(spark, source, output, config),
        year,
        exclude_unrated,
        config,
    )


def assign_segments(
    spark: SparkSession, source: str, *, config: MartConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Assign an order-frequency segment to each mart row."""
    return standard.assign_segments(_build_spend_mart(spark, source, config), config)


def cohorts_all_years(
    spark: SparkSession, source: str, *, config: MartConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Summarise the first-order cohorts of every month and mart region."""
    return standard.cohorts_all_years(
        customer_features(Marketplace.at(spark, source), config)
    )


def region_versus_rest(
    spark: SparkSession, source: str, *, config: MartConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compare every region, regardless of size, with the rest of the marketplace."""
    return regional.region_versus_rest(Marketplace.at(spark, source), config)


def region_segment_totals(
    spark: SparkSession, source: str, *, config: MartConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Aggregate by region and segment, with subtotals and a grand total."""
    return regional.region_segment_totals(
        _build_spend_mart(spark, source, config), config
    )


def region_overlap(
    spark: SparkSession, source: str, *, config: MartConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Count the customers shared by each pair of regions."""
    return regional.region_overlap(Marketplace.at(spark, source), config)


def monthly_region_trends(
    spark: SparkSession, source: str, *, config: MartConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Report each mart region's orders, customers, revenue and growth by month."""
    return regional.monthly_region_trends(Marketplace.at(spark, source), config)


def top_region_history(
    spark: SparkSession, source: str, *, config: MartConfig = DEFAULT_CONFIG
) -> DataFrame:
    """List the regions the mart would have covered at the end of each month."""
    eligible = get_weighted_orders(Marketplace.at(spark, source), config)
    return regional.top_region_history(eligible, config.region_count)


def payment_mix(
    spark: SparkSession, source: str, *, config: MartConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Break down each mart region's orders by first payment type."""
    return regional.payment_mix(Marketplace.at(spark, source), config)


def top_customers_by_region(
    spark: SparkSession,
    source: str,
    *,
    min_orders: int = 3,
    limit: int = 15,
    config: MartConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """List each mart region's repeat customers with the highest average order cost."""
    return value.top_customers_by_region(
        stage(_build_spend_mart(spark, source, config)), min_orders, limit
    )


def spend_concentration(
    spark: SparkSession, source: str, *, config: MartConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Rank customers by spend and assign ABC classes."""
    return value.spend_concentration(_build_spend_mart(spark, source, config))


def rfm_scores(
    spark: SparkSession,
    source: str,
    *,
    as_of: date = date(2025, 1, 1),
    config: MartConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Score customers from 1 to 5 on recency, frequency and spend within their region."""
    return value.rfm_scores(stage(_build_spend_mart(spark, source, config)), as_of)
