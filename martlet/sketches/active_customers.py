"""Approximate distinct customer counts using HyperLogLog sketches, mergeable across regions and months."""

from __future__ import annotations

from pyspark.sql import DataFrame

from martlet.functions.clock import month_start
from martlet.functions.expressions import named_exprs

# 2^14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
SKETCH_BITS = 14


def build_customer_sketches(eligible: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch of active customers per region and purchase month."""
    valid_orders = eligible.filter(
        "user_id IS NOT NULL AND region IS NOT NULL AND order_purchase_ts IS NOT NULL"
    )
    grouped = valid_orders.groupBy(
        "region", *named_exprs(order_month=month_start("order_purchase_ts"))
    )
    return grouped.agg(*named_exprs(sketch=f"hll_sketch_agg(user_id, {SKETCH_BITS})"))


def estimate_active_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers over a cube of region and month, using only ``build_customer_sketches`` output."""
    measures = named_exprs(
        grain="array('region_month', 'region', 'month', 'total')[CAST(grouping_id() AS int)]",
        approx_users="hll_sketch_estimate(hll_union_agg(sketch))",
    )
    estimates = sketches.cube("region", "order_month").agg(*measures)
    return estimates.select("grain", "region", "order_month", "approx_users")
