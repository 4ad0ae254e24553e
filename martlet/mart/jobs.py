"""Jobs that build, store and maintain the customer mart from the tables in a ``source`` folder."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from martlet.config import DEFAULT_CONFIG, MartConfig
from martlet.loading.updates import OrderStore
from martlet.mart import features, orders, refresh, snapshots, store
from martlet.operators.routing import routing_column_name
from martlet.sources.marketplace import Marketplace
from martlet.sources.scratch import resolve_output_folder


def eligible_orders(
    spark: SparkSession, source: str, *, config: MartConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Join every delivered or canceled order to its customer and region."""
    return orders.get_eligible_orders(Marketplace.at(spark, source), config)


def top_regions(
    spark: SparkSession, source: str, *, config: MartConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the top regions, ranked by their number of delivered and canceled orders."""
    weighted_orders = orders.get_weighted_orders(
        Marketplace.at(spark, source), config, keeping=()
    )
    return orders.get_top_regions(weighted_orders, config.region_count)


def scoped_orders(
    spark: SparkSession, source: str, *, config: MartConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Select the order rows that feed the mart."""
    return orders.filter_to_top_regions(
        eligible_orders(spark, source, config=config), config.region_count
    )


def order_costs(spark: SparkSession, source: str) -> DataFrame:
    """Sum price and delivery charges per order."""
    return orders.order_costs(Marketplace.at(spark, source).items)


def normalize_reviews(
    spark: SparkSession, source: str, *, config: MartConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Normalize review scores to the five-point scale."""
    return orders.normalize_reviews(Marketplace.at(spark, source).reviews, config)


def order_ratings(
    spark: SparkSession, source: str, *, config: MartConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute the mean review score for each order in the mart."""
    market = Marketplace.at(spark, source)
    return orders.order_ratings(
        orders.get_mart_orders(market, config, keeping=()), market.reviews, config
    )


def payment_flags(
    spark: SparkSession, source: str, *, config: MartConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Flag orders paid by transfer, in installments or with a promo code."""
    return orders.payment_flags(Marketplace.at(spark, source).payments, config)


def order_facts(
    spark: SparkSession, source: str, *, config: MartConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Enrich each order row in the mart with its rating, cost and payment flags."""
    market = Marketplace.at(spark, source)
    mart_orders = orders.filter_to_top_regions(
        orders.repartition_by_order(orders.get_eligible_orders(market, config), market),
        config.region_count,
    )
    facts = orders.order_facts(
        mart_orders, orders.build_order_details(market, config), market.hot.orders
    )
    return facts.drop(routing_column_name("order_id"))


def customer_stats(
    spark: SparkSession, source: str, *, config: MartConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Aggregate orders per customer and region, without rounding values or filling nulls."""
    return features.customer_stats(
        features.build_mart_facts(Marketplace.at(spark, source), config), config
    )


def customer_features(
    spark: SparkSession, source: str, *, config: MartConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Build the customer feature mart."""
    return features.customer_features(Marketplace.at(spark, source), config)


def materialize_features(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    replace: bool = False,
    catalog_name: str | None = None,
    config: MartConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Build the mart, store it as ``product_user_features`` and return the stored copy."""
    mart = customer_features(spark, source, config=config)
    return store.materialize_features(
        mart, resolve_output_folder(spark, output), replace, catalog_name, config
    )


def refresh_customer_features(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    config: MartConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Apply the order change feed to the stored mart, recomputing only the affected customers.

    The first run also writes the initial orders and mart before applying any changes.
    """
    market = Marketplace.at(spark, source)
    folder = resolve_output_folder(spark, output)
    order_store = OrderStore(spark, folder)
    order_store.create_if_absent(market.orders)
    refresher = refresh.MartRefresher(market, order_store, folder, config)
    if not refresher.mart.table.exists():
        refresher.refresh()
    order_store.merge(market.table("updates"))
    refresher.refresh()
    return refresher.mart.read()


def mart_changes(
    spark: SparkSession, source: str, *, config: MartConfig = DEFAULT_CONFIG
) -> DataFrame:
    """List the mart rows that the order change feed adds, removes or updates."""
    market = Marketplace.at(spark, source)
    return refresh.compute_changes_from_updates(market, market.table("updates"), config)


def backfill_feature_snapshots(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    first: date = date(2023, 1, 1),
    last: date = date(2025, 1, 1),
    replace: bool = False,
    config: MartConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Backfill quarterly mart snapshots from ``first`` to ``last``, skipping stored dates unless ``replace`` is set."""
    dates = snapshots.quarter_starts(first, last)
    snapshot_store = snapshots.SnapshotStore(
        spark, f"{resolve_output_folder(spark, output)}/feature_snapshots"
    )
    snapshots.backfill(
        Marketplace.at(spark, source), snapshot_store, dates, config, replace
    )
    return snapshot_store.read(dates)
