"""Validate orders and quarantine missing values, unknown buyers, conflicting versions and duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame

from martlet.functions.expressions import named_exprs
from martlet.operators.joins import join_lookups, salted_join
from martlet.operators.skew import repeat_rows
from martlet.sources.marketplace import Marketplace
from martlet.sources.schemas import ORDER_COLUMNS
from martlet.sources.scratch import Scratch
from martlet.sources.table import publish

_ROW_COLUMNS = (*ORDER_COLUMNS, "loaded_ts")

_ROW_ERROR_EXPR = f"""CASE
    WHEN {" OR ".join(f"{column} IS NULL" for column in ORDER_COLUMNS)} THEN 'missing_value'
    WHEN known_buyer IS NULL THEN 'unknown_buyer' END"""


def split_orders(market: Marketplace, folder: str) -> DataFrame:
    """Write ``clean_orders`` and ``order_quarantine`` to ``folder``; return their union with a ``verdict``.

    Every input row goes to exactly one table. Row-level checks flag ``missing_value`` and ``unknown_buyer``.
    Among the remaining rows, an order with differing versions is marked entirely as ``conflict``; otherwise
    its earliest loaded row is ``ok`` and the others are ``copy``. Exact duplicates are collapsed into one row
    with a count, which avoids ranking the rows of a heavily duplicated order.
    """
    distinct_rows = market.orders.groupBy(*_ROW_COLUMNS).agg(
        *named_exprs(copies="count(*)")
    )
    buyers = (
        market.users.select("buyer_id")
        .distinct()
        .selectExpr("*", "true AS known_buyer")
    )
    checked_rows = join_lookups(
        distinct_rows, buyers, on="buyer_id", hot=market.hot.buyers
    )
    with Scratch(market.spark) as scratch:
        checked_rows = scratch.stage(
            checked_rows.select(
                *_ROW_COLUMNS, "copies", *named_exprs(verdict=_ROW_ERROR_EXPR)
            )
        )
        valid_rows = checked_rows.filter("verdict IS NULL").drop("verdict")
        summaries = scratch.stage(_summarize_orders(valid_rows))
        clean_orders = (
            summaries.filter("versions = 1")
            .select("order_id", "earliest.*")
            .select(*_ROW_COLUMNS)
        )

        duplicated_orders = salted_join(
            valid_rows,
            summaries.filter("order_rows > 1"),
            "order_id",
            hot_left=market.hot.orders,
        )
        duplicates_and_conflicts = duplicated_orders.select(
            *_ROW_COLUMNS,
            *named_exprs(
                copies="copies - if(versions = 1 AND loaded_ts <=> earliest.loaded_ts, 1, 0)",
                verdict="if(versions = 1, 'copy', 'conflict')",
            ),
        )
        rejected_rows = repeat_rows(
            checked_rows.filter("verdict IS NOT NULL").unionByName(
                duplicates_and_conflicts
            ),
            "copies",
        )
        published_orders = publish(clean_orders, f"{folder}/clean_orders").selectExpr(
            "*", "'ok' AS verdict"
        )
        return published_orders.unionByName(
            publish(rejected_rows, f"{folder}/order_quarantine")
        )


def _summarize_orders(orders: DataFrame) -> DataFrame:
    """Return the row count, number of distinct ``versions`` and ``earliest`` loaded row for each order id."""
    versions = orders.groupBy(*ORDER_COLUMNS).agg(
        *named_exprs(copies="sum(copies)", loaded_ts="min(loaded_ts)")
    )
    earliest_expr = "min(struct(loaded_ts, buyer_id, order_status, order_purchase_ts))"
    return versions.groupBy("order_id").agg(
        *named_exprs(
            order_rows="sum(copies)", versions="count(*)", earliest=earliest_expr
        )
    )
