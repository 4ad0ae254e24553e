"""Data quality jobs for the tables in a ``source`` folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martlet.config import DEFAULT_CONFIG, MartConfig
from martlet.mart.store import ensure_mart
from martlet.quality import assumptions, keys, mart_checks, values
from martlet.quality.profile import profile_tables
from martlet.sources.marketplace import Marketplace
from martlet.sources.schemas import MART_SOURCES, SCHEMAS
from martlet.sources.scratch import resolve_output_folder


def source_quality(
    spark: SparkSession, source: str, *, config: MartConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Count the source rows that violate each of the mart's assumptions."""
    return assumptions.source_quality(Marketplace.at(spark, source), config)


def source_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile the nulls, distinct values and range of every raw source column, including those not in the schema."""
    market = Marketplace.at(spark, source)
    return profile_tables(
        {SCHEMAS[role].name: market.as_stored(role) for role in MART_SOURCES}
    )


def repeated_keys(spark: SparkSession, source: str) -> DataFrame:
    """List duplicate buyer and order ids, distinguishing exact duplicates from conflicting records."""
    return keys.repeated_keys(Marketplace.at(spark, source))


def orphan_order_rows(spark: SparkSession, source: str) -> DataFrame:
    """Find items, payments and reviews with no matching order."""
    return keys.orphan_order_rows(Marketplace.at(spark, source))


def duplicate_cost_inflation(
    spark: SparkSession, source: str, *, config: MartConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Measure how much duplicate rows distort each customer's spend in the mart."""
    return keys.duplicate_cost_inflation(Marketplace.at(spark, source), config)


def linked_customer_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group customer ids that are linked by shared buyer accounts."""
    return keys.linked_customer_groups(Marketplace.at(spark, source).users)


def label_variants(spark: SparkSession, source: str) -> DataFrame:
    """Find misspelled regions, statuses and payment types that exact comparisons miss."""
    return values.label_variants(Marketplace.at(spark, source))


def payment_sequence_audit(spark: SparkSession, source: str) -> DataFrame:
    """Find orders with missing, duplicate or invalid payment sequence numbers."""
    return values.payment_sequence_audit(Marketplace.at(spark, source).payments)


def review_scale_audit(
    spark: SparkSession, source: str, *, config: MartConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Report monthly usage of the 10x review score scale."""
    return values.review_scale_audit(
        Marketplace.at(spark, source).table("reviews", needing="review_ts"), config
    )


def late_order_report(spark: SparkSession, source: str) -> DataFrame:
    """Measure the ingestion lag of each day's orders, to determine when daily metrics are final."""
    return values.late_order_report(
        Marketplace.at(spark, source).table("orders", needing="loaded_ts")
    )


def mart_integrity(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    config: MartConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Validate the stored mart's invariants and reconcile it with the sources, building it first if missing."""
    market = Marketplace.at(spark, source)
    return mart_checks.mart_integrity(
        ensure_mart(market, resolve_output_folder(spark, output), config).read(),
        market,
        config,
    )


def mart_coverage(
    spark: SparkSession, source: str, *, config: MartConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Report the number and value of orders excluded by each of the mart's filters."""
    return mart_checks.mart_coverage(Marketplace.at(spark, source), config)
