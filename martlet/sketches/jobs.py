"""Approximate aggregation jobs over the tables in a ``source`` folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martlet.config import DEFAULT_CONFIG, MartConfig
from martlet.mart.orders import get_weighted_orders
from martlet.sketches.active_customers import (
    build_customer_sketches,
    estimate_active_customers,
)
from martlet.sketches.cost_quantiles import order_cost_quantiles
from martlet.sketches.heavy_keys import find_heavy_keys
from martlet.sources.marketplace import Marketplace
from martlet.sources.scratch import resolve_output_folder
from martlet.sources.table import publish


def approx_active_customers(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    config: MartConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Store a customer sketch per region and month, and estimate distinct customers at every grain from them."""
    sketches = build_customer_sketches(
        get_weighted_orders(Marketplace.at(spark, source), config)
    )
    return estimate_active_customers(
        publish(sketches, f"{resolve_output_folder(spark, output)}/customer_sketches")
    )


def approx_order_cost_quantiles(
    spark: SparkSession, source: str, *, config: MartConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of delivered order cost in each region."""
    return order_cost_quantiles(Marketplace.at(spark, source), config)


def approx_heavy_keys(
    spark: SparkSession, source: str, *, one_in: int = 100
) -> DataFrame:
    """Find the buyers, orders and regions that account for at least ``1 / one_in`` of their column's non-null rows."""
    return find_heavy_keys(Marketplace.at(spark, source), one_in)
