"""The four standard reports over the mart.

The mart has one row per customer and region. Customer counts are distinct, while means and shares are per
row, so a customer active in two regions counts once in the former and twice in the latter.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, asc_nulls_last, desc, desc_nulls_first, expr

from martlet.config import DEFAULT_CONFIG, MartConfig
from martlet.functions.clock import month_start, whole_days, in_time_range
from martlet.functions.decimals import format_percent, rounded_mean, rounded_ratio
from martlet.functions.expressions import sql_literals, named_exprs
from martlet.functions.rules import segment_label

DISTINCT_USERS = "count(DISTINCT user_id)"
COST_PER_ORDER = rounded_ratio("sum(total_order_costs)", "sum(total_orders)")

_RATING_OR_NULL = "if(num_orders_with_rating > 0, avg_order_rating, NULL)"


def with_segment(features: DataFrame, config: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """Add the order-frequency ``segment`` column to ``features``."""
    return features.select(
        "*", *named_exprs(segment=segment_label("total_orders", config))
    )


def assign_segments(
    features: DataFrame, config: MartConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return a targeting list with the customer, order count, spend and segment of each mart row."""
    return with_segment(features, config).select(
        "user_id", "total_orders", "total_order_costs", "segment"
    )


def segment_sort_order(config: MartConfig = DEFAULT_CONFIG) -> list[Column]:
    """Return sort keys for segments by ascending order frequency, with the unknown segment last."""
    labels = [label for _, label in config.segments] + [config.unknown_segment]
    return [expr(f"array_position(array({sql_literals(labels)}), segment)")]


def segment_summary(
    features: DataFrame, config: MartConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Summarise customers, orders per mart row and cost per order for each non-empty segment."""
    measures = named_exprs(
        total_users=DISTINCT_USERS,
        avg_orders_per_user=rounded_mean("total_orders"),
        avg_order_cost_weighted=COST_PER_ORDER,
    )
    return (
        with_segment(features, config)
        .groupBy("segment")
        .agg(*measures)
        .orderBy(*segment_sort_order(config))
    )


def top_customer_sort_order() -> list[Column]:
    """Return sort keys for descending average order cost. Null costs sort first so that they stay visible."""
    return [
        desc_nulls_first("avg_order_cost"),
        asc_nulls_last("user_id"),
        asc("region"),
    ]


def top_customers(
    features: DataFrame, min_orders: int = 3, limit: int = 15
) -> DataFrame:
    """Return the top ``limit`` mart rows by average order cost among those with at least ``min_orders`` orders."""
    repeat_customers = features.filter(f"total_orders >= {min_orders}")
    ranked = repeat_customers.select(
        "user_id", "region", "total_orders", "avg_order_cost"
    ).orderBy(*top_customer_sort_order())
    return ranked.limit(limit)


def region_sort_order() -> list[Column]:
    """Return sort keys for regions by descending customer count."""
    return [desc("total_users"), asc_nulls_last("region")]


def region_stats(features: DataFrame) -> DataFrame:
    """Summarise volume, cost and the shares of installment orders, promo orders and cancelling customers per region."""
    measures = named_exprs(
        total_users=DISTINCT_USERS,
        total_orders="sum(total_orders)",
        avg_order_cost=COST_PER_ORDER,
        installment_order_ratio=format_percent(
            "sum(num_installment_orders)", "sum(total_orders)"
        ),
        promo_orders_ratio=format_percent(
            "sum(num_orders_with_promo)", "sum(total_orders)"
        ),
        users_wt_cancel_ratio=format_percent("sum(used_cancel)", "count(used_cancel)"),
    )
    return features.groupBy("region").agg(*measures).orderBy(*region_sort_order())


def month_sort_order(config: MartConfig = DEFAULT_CONFIG) -> list[Column]:
    """Return sort keys for month names in calendar order."""
    return [
        expr(f"array_position(array({sql_literals(config.month_names)}), month_name)")
    ]


def first_order_cohorts(
    features: DataFrame,
    year: int = 2023,
    exclude_unrated: bool = False,
    config: MartConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Summarise lifetime customer activity for each monthly first-order cohort of ``year``.

    The cost is an unweighted mean over mart rows, and the mean rating includes the -1 sentinel of unrated
    rows unless ``exclude_unrated`` is set. Neither caveat applies to ``cohorts_all_years``.
    """
    cohort = features.filter(
        in_time_range("first_order_ts", date(year, 1, 1), date(year + 1, 1, 1))
    )
    month_name = (
        f"element_at(array({sql_literals(config.month_names)}), month(first_order_ts))"
    )
    measures = _cohort_measures(
        rounded_mean("avg_order_cost"),
        _RATING_OR_NULL if exclude_unrated else "avg_order_rating",
    )
    return (
        cohort.groupBy(*named_exprs(month_name=month_name))
        .agg(*measures)
        .orderBy(*month_sort_order(config))
    )


def cohorts_all_years(features: DataFrame) -> DataFrame:
    """Summarise first-order cohorts by region and month, with order-weighted cost and ratings from rated rows only."""
    customers = features.filter("first_order_ts IS NOT NULL")
    cohorts = customers.groupBy(
        "region", *named_exprs(cohort_month=month_start("first_order_ts"))
    )
    return cohorts.agg(*_cohort_measures(COST_PER_ORDER, _RATING_OR_NULL))


def _cohort_measures(cost_expr: str, rating_expr: str) -> list[Column]:
    return named_exprs(
        new_users=DISTINCT_USERS,
        total_orders="sum(total_orders)",
        avg_order_cost=cost_expr,
        avg_rating=rounded_mean(rating_expr),
        money_used_ratio=rounded_ratio("count_if(used_money_transfer = 1)", "count(*)"),
        avg_lifetime_days=f"CAST({rounded_mean(whole_days('lifetime_seconds'), places=0)} AS bigint)",
    )
