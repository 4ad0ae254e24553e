"""Customer history and migration across order-frequency segments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from martlet.config import DEFAULT_CONFIG, MartConfig
from martlet.functions.decimals import fraction
from martlet.functions.expressions import literal, named_exprs
from martlet.functions.rules import segment_label
from martlet.lifecycle.purchases import IS_ATTRIBUTABLE
from martlet.operators.routing import get_grouping_columns

NO_ORDERS = "none"


def segment_history(
    mart_orders: DataFrame, config: MartConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Build an SCD Type 2 segment history per customer and mart region; ``valid_to`` is null for the current row.

    Orders with the same timestamp count together, so a segment may be skipped. Each timestamp adds at
    least one order, so a top segment requiring N orders is reached within N timestamps. Later timestamps
    cannot change the segment, and Spark drops them in each task before the shuffle by customer.
    """
    customer_window = "OVER (PARTITION BY user_id, region ORDER BY valid_from)"
    top_segment_orders = max(config.segments[-1][0], 1)
    order_counts = (
        mart_orders.filter(IS_ATTRIBUTABLE)
        .groupBy("user_id", "region", *get_grouping_columns(mart_orders, "order_id"))
        .agg(*named_exprs(valid_from="min(order_purchase_ts)"))
        .groupBy("user_id", "region", "valid_from")
        .agg(*named_exprs(new_orders="count(*)"))
        .select("*", *named_exprs(instant=f"row_number() {customer_window}"))
        .filter(f"instant <= {top_segment_orders}")
    )
    segment_changes = (
        order_counts.select(
            "*", *named_exprs(orders_at_entry=f"sum(new_orders) {customer_window}")
        )
        .select("*", *named_exprs(segment=segment_label("orders_at_entry", config)))
        .filter(
            f"instant = 1 OR segment != {segment_label('orders_at_entry - new_orders', config)}"
        )
    )
    valid_to = named_exprs(valid_to=f"lead(valid_from) {customer_window}")
    return segment_changes.select(
        "user_id", "region", "segment", "valid_from", *valid_to, "orders_at_entry"
    )


def segment_migration(
    purchases: DataFrame, from_years: Sequence[int], config: MartConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Count customers for each year-over-year segment transition.

    A customer's segment for a year is based only on that year's purchases.
    """
    if not from_years:
        raise ValueError("segment migration needs at least one year to start from")
    years = sorted({*from_years, *(year + 1 for year in from_years)})
    segment_exprs = {
        f"segment_{year}": segment_label(
            f"count_if(year(purchase_ts) = {year})", config, NO_ORDERS
        )
        for year in years
    }
    transitions = ", ".join(
        f"{year}, segment_{year}, segment_{year + 1}" for year in from_years
    )
    from_segment_total = "sum(count(*)) OVER (PARTITION BY from_year, from_segment)"
    return (
        purchases.groupBy("user_id")
        .agg(*named_exprs(**segment_exprs))
        .selectExpr(
            f"stack({len(from_years)}, {transitions}) AS (from_year, from_segment, to_segment)"
        )
        .filter(
            f"from_segment != {literal(NO_ORDERS)} OR to_segment != {literal(NO_ORDERS)}"
        )
        .groupBy("from_year", "from_segment", "to_segment")
        .agg(
            *named_exprs(
                customers="count(*)",
                from_share=fraction("count(*)", from_segment_total),
            )
        )
    )
