"""Purchases: each customer's distinct orders, in all regions and free of repeated rows.

A reseller can hold a third of all purchases, so no step here puts a customer's history in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from martlet.config import DEFAULT_CONFIG, MartConfig
from martlet.functions.clock import seconds_between
from martlet.functions.decimals import cast_money
from martlet.functions.expressions import named_exprs
from martlet.functions.rules import is_canceled
from martlet.mart.orders import order_costs, order_facts, get_weighted_orders
from martlet.operators.routing import repartition_by_key, estimate_task_count
from martlet.operators.running import (
    with_window_measures_by_key,
    max_preceding,
    min_preceding,
    sum_preceding,
)
from martlet.sources.marketplace import Marketplace

IS_ATTRIBUTABLE = (
    "user_id IS NOT NULL AND order_id IS NOT NULL AND order_purchase_ts IS NOT NULL"
)


def get_purchases(
    market: Marketplace, config: MartConfig = DEFAULT_CONFIG
) -> DataFrame:
    """One row per customer and eligible order, at its earliest time; canceled if any of its rows is."""
    rows = get_weighted_orders(market, config).filter(IS_ATTRIBUTABLE)
    outcome = named_exprs(
        purchase_ts="min(order_purchase_ts)", canceled=f"bool_or({is_canceled(config)})"
    )
    rows = repartition_by_key(
        rows, "order_id", market.hot.known_orders, estimate_task_count(market.orders)
    )
    return rows.groupBy("user_id", "order_id").agg(*outcome)


def get_purchases_with_spend(
    market: Marketplace, config: MartConfig = DEFAULT_CONFIG
) -> DataFrame:
    """``purchases`` with their ``spend``: the order's cost, or 0 if it is canceled or has none."""
    facts = order_facts(
        get_purchases(market, config),
        [order_costs(market.items)],
        market.hot.known_orders,
    )
    spend = named_exprs(
        spend=cast_money("if(canceled, 0, coalesce(order_total_cost, 0))")
    )
    return facts.select("user_id", "order_id", "purchase_ts", "canceled", *spend)


def get_first_n_purchases(bought: DataFrame, count: int) -> DataFrame:
    """Each customer's first ``count`` purchases, with their ``order_number``.

    Because the number is filtered, every task passes on at most ``count`` rows per customer.
    """
    number = "row_number() OVER (PARTITION BY user_id ORDER BY purchase_ts, order_id)"
    return bought.select("*", *named_exprs(order_number=number)).filter(
        f"order_number <= {count}"
    )


def get_first_purchases(bought: DataFrame, milestone: int) -> DataFrame:
    """Each customer's first purchase, with ``milestone_ts``, the time of purchase number ``milestone`` if any."""
    later = f"lead(purchase_ts, {milestone - 1}) OVER (PARTITION BY user_id ORDER BY order_number)"
    opening = get_first_n_purchases(bought, milestone).select(
        "*", *named_exprs(milestone_ts=later)
    )
    return opening.filter("order_number = 1").drop("order_number")


def purchase_history(costed: DataFrame) -> DataFrame:
    """Costed purchases numbered per customer, with the gap since the one before and the spend so far."""
    history = with_window_measures_by_key(
        costed,
        key="user_id",
        order_by=["purchase_ts", "order_id"],
        earlier_orders=sum_preceding("1"),
        earlier_spend=sum_preceding("spend"),
        previous_ts=max_preceding("purchase_ts"),
    )
    return history.select(
        *costed.columns,
        *named_exprs(
            order_number="earlier_orders + 1",
            gap_seconds=seconds_between("previous_ts", "purchase_ts"),
            running_spend=cast_money("earlier_spend + spend"),
        ),
    )


def find_reorders_after_cancel(costed: DataFrame, within_hours: int = 168) -> DataFrame:
    """Each canceled purchase with the customer's next delivered one, if that came ``within_hours``.

    Walking a customer's purchases from the latest back, the next delivered one is the earliest met
    so far. Canceled purchases go first within an instant, so that only strictly later ones count.
    """
    walked = with_window_measures_by_key(
        costed,
        key="user_id",
        order_by=["purchase_ts DESC", "canceled DESC", "order_id"],
        next_delivered=min_preceding(
            "if(canceled, NULL, struct(purchase_ts, order_id, spend))"
        ),
    )
    in_time = f"if(next_delivered.purchase_ts - purchase_ts <= INTERVAL {within_hours} HOURS, next_delivered, NULL)"
    return (
        walked.filter("canceled")
        .select("*", *named_exprs(replacement=in_time))
        .select(
            "user_id",
            "order_id",
            "purchase_ts",
            *named_exprs(
                next_order_id="replacement.order_id",
                next_spend="replacement.spend",
                wait_seconds=seconds_between("purchase_ts", "replacement.purchase_ts"),
            ),
        )
    )
