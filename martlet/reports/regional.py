"""Reports that compare regions.

The data is skewed, with over a third of it in one region. Every window here therefore runs after an
aggregation, where the row count depends on the number of regions and periods, not on the number of orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from martlet.config import DEFAULT_CONFIG, MartConfig
from martlet.functions.clock import month_index, month_start
from martlet.functions.decimals import fraction, cast_money, rounded_mean
from martlet.functions.expressions import named_exprs
from martlet.functions.rules import is_canceled, is_delivered, is_eligible
from martlet.mart.features import compute_customer_totals
from martlet.mart.orders import (
    REGION_SORT_ORDER,
    repartition_by_order,
    get_mart_orders,
    order_costs,
    build_order_details,
    order_facts,
    payment_flag_exprs,
    get_weighted_orders,
)
from martlet.operators.joins import salted_join
from martlet.operators.routing import get_grouping_columns
from martlet.reports.standard import COST_PER_ORDER, DISTINCT_USERS, with_segment
from martlet.sources.marketplace import Marketplace


def region_versus_rest(
    market: Marketplace, config: MartConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compare each region's order cost, installments and cancellations with all other regions combined."""
    orders = repartition_by_order(
        get_weighted_orders(market, config).filter("region IS NOT NULL"), market
    )
    facts = order_facts(
        orders,
        build_order_details(market.without("reviews"), config),
        market.hot.orders,
    )
    totals = named_exprs(
        total_users="count(user_id)",
        mart_rows="count(*)",
        total_orders="sum(total_orders)",
        cost="coalesce(sum(total_order_costs), 0)",
        installment_orders="sum(num_installment_orders)",
        cancelling_rows="sum(used_cancel)",
    )
    measures = {}
    for name, numerator, denominator in (
        ("avg_order_cost", "cost", "total_orders"),
        ("installment_share", "installment_orders", "total_orders"),
        ("cancel_user_share", "cancelling_rows", "mart_rows"),
    ):
        measures[name] = fraction(numerator, denominator)
        measures[f"rest_{name}"] = fraction(
            f"sum({numerator}) OVER () - {numerator}",
            f"sum({denominator}) OVER () - {denominator}",
        )
    regions = compute_customer_totals(facts, config).groupBy("region").agg(*totals)
    return regions.select(
        "region", "total_users", "total_orders", *named_exprs(**measures)
    )


def region_segment_totals(
    features: DataFrame, config: MartConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute totals over a cube of region and segment; ``grain`` identifies the aggregation level."""
    totals = (
        with_segment(features, config)
        .cube("region", "segment")
        .agg(
            *named_exprs(
                grain="array('region_segment', 'region', 'segment', 'total')[CAST(grouping_id() AS int)]",
                total_users=DISTINCT_USERS,
                mart_rows="count(*)",
                total_orders="sum(total_orders)",
                total_cost=cast_money("sum(total_order_costs)"),
                avg_order_cost=COST_PER_ORDER,
            )
        )
    )
    return totals.select(
        "grain", *(column for column in totals.columns if column != "grain")
    )


def region_overlap(
    market: Marketplace, config: MartConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the shared customer count and Jaccard index for each pair of regions with a customer in common.

    Customers are first counted per set of regions. Only those few distinct sets are exploded into
    region pairs, so no pair without shared customers is generated. Self-pairs provide each region's
    total customer count.
    """
    buyers = market.orders.filter(is_eligible(config)).select("buyer_id").distinct()
    accounts = market.users.filter("user_id IS NOT NULL AND region IS NOT NULL")
    region_sets = (
        salted_join(accounts, buyers, "buyer_id", hot_left=market.hot.accounts)
        .groupBy("user_id")
        .agg(*named_exprs(regions="sort_array(collect_set(region))"))
        .groupBy("regions")
        .agg(*named_exprs(users="count(*)"))
    )
    pairs = (
        region_sets.selectExpr("*", "posexplode(regions) AS (place, region_a)")
        .selectExpr(
            "users",
            "region_a",
            "explode(slice(regions, place + 1, size(regions))) AS region_b",
        )
        .groupBy("region_a", "region_b")
        .agg(*named_exprs(shared_users="sum(users)"))
    )
    total_template = (
        "max(if(region_a = region_b, shared_users, NULL)) OVER (PARTITION BY {})"
    )
    return (
        pairs.select(
            "*",
            *named_exprs(
                users_a=total_template.format("region_a"),
                users_b=total_template.format("region_b"),
            ),
        )
        .filter("region_a != region_b")
        .select(
            "*",
            *named_exprs(
                jaccard=fraction("shared_users", "users_a + users_b - shared_users")
            ),
        )
    )


def monthly_region_trends(
    market: Marketplace, config: MartConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return orders, customers and revenue per mart region and month, with MoM and YoY revenue growth."""
    orders = get_mart_orders(market, config).filter(
        "order_id IS NOT NULL AND order_purchase_ts IS NOT NULL"
    )
    facts = order_facts(orders, [order_costs(market.items)], market.hot.orders)
    group_keys = ["region", "order_month"]
    # Grouping sets deduplicate both orders and customers per region and month in a single pass.
    deduplicated = (
        facts.select("*", *named_exprs(order_month=month_start("order_purchase_ts")))
        .groupingSets(
            [[*group_keys, "order_id"], [*group_keys, "user_id"]],
            *group_keys,
            "order_id",
            "user_id",
        )
        .agg(
            *named_exprs(
                canceled=f"bool_or({is_canceled(config)})",
                delivered_cost=f"max(order_total_cost) FILTER (WHERE {is_delivered(config)})",
            )
        )
    )
    monthly_totals = deduplicated.groupBy(*group_keys).agg(
        *named_exprs(
            order_count="count(order_id)",
            customers="count(user_id)",
            canceled_orders="count(order_id) FILTER (WHERE canceled)",
            revenue=cast_money(
                "coalesce(sum(delivered_cost) FILTER (WHERE order_id IS NOT NULL), 0)"
            ),
        )
    )
    return monthly_totals.select(
        "*",
        *named_exprs(
            month_growth=_revenue_growth_expr(1), year_growth=_revenue_growth_expr(12)
        ),
    )


def _revenue_growth_expr(lag_months: int) -> str:
    frame = f"RANGE BETWEEN {lag_months} PRECEDING AND {lag_months} PRECEDING"
    prior_revenue = f"max(revenue) OVER (PARTITION BY region ORDER BY {month_index('order_month')} {frame})"
    return fraction(f"revenue - {prior_revenue}", prior_revenue)


def payment_mix(market: Marketplace, config: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """Summarise order share, installments, promo codes and cost by mart region and first payment type."""
    mart_orders = get_mart_orders(market, config).filter("order_id IS NOT NULL")
    orders = mart_orders.select(
        "region", *get_grouping_columns(mart_orders, "order_id")
    ).distinct()
    first_type = "min(payment_type) FILTER (WHERE payment_sequential = 1)"
    payments = market.payments.groupBy("order_id").agg(
        *named_exprs(first_payment_type=first_type, **payment_flag_exprs(config))
    )
    measures = named_exprs(
        order_count="count(*)",
        region_share=fraction("count(*)", "sum(count(*)) OVER (PARTITION BY region)"),
        installment_orders="count_if(used_installments = 1)",
        promo_orders="count_if(used_promocode = 1)",
        avg_order_cost=rounded_mean("order_total_cost"),
    )
    facts = order_facts(orders, [payments, order_costs(market.items)])
    return facts.groupBy("region", "first_payment_type").agg(*measures)


def top_region_history(
    eligible: DataFrame, limit: int = DEFAULT_CONFIG.region_count
) -> DataFrame:
    """Return the top ``limit`` regions by cumulative orders at each month end, with each one's lead over the next.

    A change in this list replaces an entire region in the mart, so a small lead at the last rank signals that risk.
    """
    orders = eligible.filter("order_purchase_ts IS NOT NULL").groupBy(
        "region", "order_id"
    )
    history_window = "OVER (PARTITION BY region ORDER BY since)"
    intervals = (
        orders.agg(
            *named_exprs(
                since=month_start("min(order_purchase_ts)"),
                last_seen=month_start("max(order_purchase_ts)"),
            )
        )
        .groupBy("region", "since")
        .agg(
            *named_exprs(
                order_count=f"sum(count(order_id)) {history_window}",
                until=f"coalesce(add_months(lead(since) {history_window}, -1), max(max(last_seen)) OVER ())",
            )
        )
    )
    rank_window = f"OVER (PARTITION BY as_of_month ORDER BY {REGION_SORT_ORDER})"
    rank_exprs = named_exprs(
        rank=f"row_number() {rank_window}",
        lead_over_next=f"order_count - lead(order_count, 1, 0) {rank_window}",
    )
    return (
        intervals.select(
            *named_exprs(
                as_of_month="explode(sequence(since, until, INTERVAL 1 MONTH))"
            ),
            "region",
            "order_count",
        )
        .select("*", *rank_exprs)
        .filter(f"rank <= {limit}")
    )
