"""Data quality checks that count the source rows violating the mart's assumptions."""

from __future__ import annotations

from pyspark.sql import DataFrame

from martlet.config import DEFAULT_CONFIG, MartConfig
from martlet.functions.expressions import named_exprs
from martlet.functions.rules import ITEM_COST, is_delivered, is_eligible, rescaled_score
from martlet.operators.joins import join_lookups, union_by_name
from martlet.sources.marketplace import Marketplace
from martlet.sources.schemas import ORDER_COLUMNS


def source_quality(
    market: Marketplace, config: MartConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return one ``check_name, violations`` row per check, including checks that pass.

    Checks count rows, including duplicates, and null ids never match.
    """
    buyers = market.users.groupBy("buyer_id").agg(
        *named_exprs(
            account_rows="count(*)",
            no_user="count_if(user_id IS NULL)",
            no_region="count_if(region IS NULL)",
        )
    )
    buyer_checks = evaluate_checks(
        buyers,
        surplus_buyer_rows="sum(account_rows - 1) FILTER (WHERE buyer_id IS NOT NULL)",
        null_user_id="sum(no_user)",
        null_region="sum(no_region)",
    )
    order_checks = evaluate_checks(
        _count_rows_per_order(
            market, buyers.select("buyer_id", "account_rows"), config
        ),
        surplus_order_rows="sum(order_rows - 1) FILTER (WHERE order_id IS NOT NULL)",
        orders_without_buyer="sum(rows_without_buyer)",
        null_purchase_ts="sum(untimed_rows)",
        items_null_amount="sum(uncosted_items)",
        delivered_without_items="sum(delivered_rows) FILTER (WHERE items IS NULL OR order_id IS NULL)",
        eligible_without_payments="sum(eligible_rows) FILTER (WHERE payments IS NULL OR order_id IS NULL)",
    )
    review_checks = evaluate_checks(
        market.reviews,
        scores_above_5=f"count_if(review_score > {config.max_score})",
        scores_out_of_range=f"count_if({rescaled_score(market.reviews, config)} NOT BETWEEN 1 AND {config.max_score})",
    )
    return union_by_name([buyer_checks, order_checks, review_checks])


def evaluate_checks(rows: DataFrame, **checks: str) -> DataFrame:
    """Evaluate aggregates over ``rows`` in one pass and return them as ``check_name, violations`` rows."""
    counts = rows.agg(
        *named_exprs(
            **{
                name: f"coalesce({count_expr}, 0L)"
                for name, count_expr in checks.items()
            }
        )
    )
    return counts.unpivot([], list(checks), "check_name", "violations")


def _count_rows_per_order(
    market: Marketplace, buyers: DataFrame, config: MartConfig
) -> DataFrame:
    """Count the order, item and payment rows for each order, using a single shuffle on order id."""
    orders = market.orders.select(*ORDER_COLUMNS)
    order_counts = named_exprs(
        order_rows="1",
        rows_without_buyer="if(account_rows IS NULL, 1, 0)",
        untimed_rows="if(order_purchase_ts IS NULL, 1, 0)",
        delivered_rows=f"if({is_delivered(config)}, 1, 0)",
        eligible_rows=f"if({is_eligible(config)}, account_rows, 0)",
    )
    combined = union_by_name(
        [
            join_lookups(orders, buyers, on="buyer_id", hot=market.hot.buyers).select(
                "order_id", *order_counts
            ),
            market.items.select(
                "order_id",
                *named_exprs(
                    items="1", uncosted_items=f"if({ITEM_COST} IS NULL, 1, 0)"
                ),
            ),
            market.payments.select("order_id", *named_exprs(payments="1")),
        ]
    )
    sum_exprs = {
        column: f"sum({column})" for column in combined.columns if column != "order_id"
    }
    return combined.groupBy("order_id").agg(*named_exprs(**sum_exprs))
