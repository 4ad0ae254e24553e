"""Integrity and coverage checks for the customer mart."""

from __future__ import annotations

from pyspark.sql import DataFrame

from martlet.config import DEFAULT_CONFIG, MartConfig
from martlet.functions.clock import seconds_between
from martlet.functions.decimals import fraction, cast_money, rounded_ratio
from martlet.functions.expressions import sql_literals, named_exprs
from martlet.functions.rules import ITEM_COST, is_eligible
from martlet.mart.features import FEATURE_COLUMNS, MART_KEY, UNRATED, customer_features
from martlet.mart.orders import get_top_regions, get_weighted_orders
from martlet.operators.joins import union_by_name
from martlet.operators.routing import with_shuffle_reuse
from martlet.quality.assumptions import evaluate_checks
from martlet.sources.marketplace import Marketplace

# Possible outcomes for an order, in the order that the mart's filters are applied.
COVERAGE_STAGES = (
    "status_not_closed",
    "unknown_buyer",
    "no_region",
    "other_region",
    "in_mart",
)

_ORDER_SUBSET_COUNT_COLUMNS = (
    "num_orders_with_rating",
    "num_canceled_orders",
    "num_installment_orders",
    "num_orders_with_promo",
)
_FLAG_COLUMNS = ("used_money_transfer", "used_installments", "used_cancel")
_NON_NULL_COLUMNS = (
    "region",
    "total_orders",
    "avg_order_rating",
    *_ORDER_SUBSET_COUNT_COLUMNS,
    *_FLAG_COLUMNS,
)
_MEAN_COST = rounded_ratio("total_order_costs", "total_orders")

# Row-level invariant violations. No valid mart row matches these, regardless of the source data.
_VIOLATION_CONDITIONS = {
    "forbidden_null": " OR ".join(f"{column} IS NULL" for column in _NON_NULL_COLUMNS),
    "negative_count": f"least(total_orders, {', '.join(_ORDER_SUBSET_COUNT_COLUMNS)}) < 0",
    "part_exceeds_total": f"greatest({', '.join(_ORDER_SUBSET_COUNT_COLUMNS)}) > total_orders",
    "flag_out_of_range": " OR ".join(f"{flag} NOT IN (0, 1)" for flag in _FLAG_COLUMNS),
    "cancel_flag_missing": "num_canceled_orders > 0 AND used_cancel = 0",
    "installment_flag_missing": "num_installment_orders > 0 AND used_installments = 0",
    "rating_without_reviews": f"num_orders_with_rating = 0 AND avg_order_rating != {UNRATED}",
    "ends_before_it_starts": "last_order_ts < first_order_ts",
    "wrong_lifetime": f"NOT (lifetime_seconds <=> {seconds_between('first_order_ts', 'last_order_ts')})",
    "wrong_cancel_ratio": f"NOT (canceled_orders_ratio <=> {rounded_ratio('num_canceled_orders', 'total_orders')})",
    # Allow a one-cent tolerance because the mean is computed from the unrounded total.
    "wrong_mean_cost": f"NOT coalesce(abs(avg_order_cost - {_MEAN_COST}) <= 0.01, avg_order_cost <=> {_MEAN_COST})",
}


class MartIntegrityError(RuntimeError):
    """Raised when a stored mart violates an integrity constraint."""


def require_unique_key(mart: DataFrame) -> None:
    """Raise ``MartIntegrityError`` if any ``(user_id, region)`` key is duplicated."""
    if duplicates := mart.groupBy(*MART_KEY).count().filter("count > 1").take(1):
        user_id, region, row_count = duplicates[0]
        raise MartIntegrityError(
            f"the mart has {row_count} rows for user {user_id} in region {region!r}"
        )


def mart_integrity(
    mart: DataFrame, market: Marketplace, config: MartConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Validate a stored mart against its invariants and the current sources, returning ``check_name, violations``.

    Every feature is compared with a rebuilt mart using null-safe equality. A stale mart or a missed
    incremental update shows up in the ``<feature>_differs`` checks, which count mismatched customers.
    """
    invariant_checks = evaluate_checks(
        mart,
        **{
            name: f"count_if({condition})"
            for name, condition in _VIOLATION_CONDITIONS.items()
        },
    )
    feature_struct = f"struct({', '.join(FEATURE_COLUMNS)})"
    sides = {"stored": mart, "fresh": customer_features(market, config)}
    combined = union_by_name(
        df.select(*MART_KEY, *named_exprs(**{side: feature_struct}))
        for side, df in sides.items()
    )
    paired = combined.groupBy(*MART_KEY).agg(
        *named_exprs(
            mart_rows="count(stored)", stored="max(stored)", fresh="max(fresh)"
        )
    )
    mismatch_exprs = {
        f"{name}_differs": f"count_if(mart_rows = 1 AND fresh IS NOT NULL AND NOT (stored.{name} <=> fresh.{name}))"
        for name in FEATURE_COLUMNS
    }
    source_checks = evaluate_checks(
        paired,
        repeated_customers="count_if(mart_rows > 1)",
        missing_customers="count_if(mart_rows = 0)",
        unexpected_customers="count_if(fresh IS NULL)",
        **mismatch_exprs,
    )
    return invariant_checks.union(source_checks)


def mart_coverage(
    market: Marketplace, config: MartConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Report order count and cost for each of ``COVERAGE_STAGES``, showing where the mart filters orders out.

    An order with multiple versions or accounts is counted once, at the furthest stage any of them reaches.
    """
    eligible = with_shuffle_reuse(
        get_weighted_orders(market, config, keeping=()).select("order_id", "region")
    )
    # Safe to broadcast: at most ``region_count`` rows.
    top_regions = (
        get_top_regions(eligible, config.region_count)
        .select("region", "rank")
        .hint("broadcast")
    )
    region_stage = "CASE WHEN region IS NULL THEN 2 WHEN rank IS NULL THEN 3 ELSE 4 END"
    stages_and_costs = union_by_name(
        [
            market.orders.select(
                "order_id", *named_exprs(reached=f"if({is_eligible(config)}, 1, 0)")
            ),
            eligible.join(top_regions, "region", "left").select(
                "order_id", *named_exprs(reached=region_stage)
            ),
            market.items.select("order_id", *named_exprs(cost=ITEM_COST)),
        ]
    )
    orders = stages_and_costs.groupBy("order_id").agg(
        *named_exprs(reached="max(reached)", cost="sum(cost)")
    )
    totals = named_exprs(
        order_count="count(*)",
        order_share=fraction("count(*)", "sum(count(*)) OVER ()"),
        total_cost=cast_money("sum(cost)"),
    )
    valid_orders = orders.filter("order_id IS NOT NULL AND reached IS NOT NULL")
    return valid_orders.groupBy(
        *named_exprs(stage=f"array({sql_literals(COVERAGE_STAGES)})[reached]")
    ).agg(*totals)
