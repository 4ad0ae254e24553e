"""Customer activity metrics: cohort retention, growth accounting, rolling counts and loyalty streaks.

Purchases are first aggregated to one row per customer and day or month. Window partition sizes are then
bounded by the date range, regardless of how many orders a customer has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from martlet.config import DEFAULT_CONFIG, MartConfig
from martlet.functions.clock import day_of, month_index, month_start
from martlet.functions.decimals import fraction, cast_money, rounded_ratio
from martlet.functions.expressions import sql_literals, named_exprs
from martlet.functions.rules import is_delivered
from martlet.lifecycle.purchases import IS_ATTRIBUTABLE
from martlet.operators.calendar import fill_calendar


def compute_cohort_retention(purchases_with_spend: DataFrame) -> DataFrame:
    """Compute monthly retention and cumulative spend per customer for each first-purchase cohort."""
    customer_months = (
        purchases_with_spend.groupBy(
            "user_id", *named_exprs(active_month=month_start("purchase_ts"))
        )
        .agg(*named_exprs(spend="sum(spend)"))
        .select(
            "*",
            *named_exprs(cohort_month="min(active_month) OVER (PARTITION BY user_id)"),
        )
    )
    cohort_age = named_exprs(
        months_since=f"{month_index('active_month')} - {month_index('cohort_month')}"
    )
    agg_exprs = named_exprs(active_users="count(*)", spend=cast_money("sum(spend)"))
    cohort_totals = customer_months.groupBy("cohort_month", *cohort_age).agg(*agg_exprs)
    cohort_window = "OVER (PARTITION BY cohort_month ORDER BY months_since)"
    cohort_users = f"first(active_users) {cohort_window}"
    return cohort_totals.select(
        "cohort_month",
        "months_since",
        *named_exprs(
            cohort_users=cohort_users,
            active_users="active_users",
            retention=fraction("active_users", cohort_users),
            spend="spend",
            cumulative_spend_per_user=rounded_ratio(
                f"sum(spend) {cohort_window}", cohort_users
            ),
        ),
    )


def compute_growth_accounting(purchases: DataFrame) -> DataFrame:
    """Count each month's active customers (new, retained and returned) and lapsed customers."""
    customer_months = purchases.select(
        "user_id", *named_exprs(activity_month=month_start("purchase_ts"))
    ).distinct()
    last_active = (
        "lag(activity_month) OVER (PARTITION BY user_id ORDER BY activity_month)"
    )
    monthly_counts = (
        customer_months.select("*", *named_exprs(last_active=last_active))
        .groupBy("activity_month")
        .agg(
            *named_exprs(
                active_users="count(*)",
                new_users="count_if(last_active IS NULL)",
                retained_users="count_if(last_active = add_months(activity_month, -1))",
                returned_users="count_if(last_active < add_months(activity_month, -1))",
            )
        )
    )
    lapsed_users = (
        "lag(active_users, 1, 0) OVER (ORDER BY activity_month) - retained_users"
    )
    return fill_calendar(monthly_counts, "activity_month", "MONTH").select(
        "*", *named_exprs(lapsed_users=lapsed_users)
    )


def count_rolling_active_customers(
    purchases: DataFrame, widths: Sequence[int] = (1, 7, 30, 90)
) -> DataFrame:
    """Compute exact daily counts of distinct purchasing customers over trailing windows of ``widths`` days.

    An active day counts a customer toward a window until their next active day or until it expires,
    whichever comes first. Each count is therefore a running sum of entries minus exits, which avoids
    exploding each purchase into every day that it covers.
    """
    customer_days = purchases.select(
        "user_id", *named_exprs(active_date=day_of("purchase_ts"))
    ).distinct()
    gap_days = "datediff(lead(active_date) OVER (PARTITION BY user_id ORDER BY active_date), active_date)"
    gap_counts = (
        customer_days.select(
            "active_date", *named_exprs(pause=f"least({gap_days}, {max(widths)})")
        )
        .groupBy("active_date", "pause")
        .agg(*named_exprs(users="count(*)"))
    )
    # Width 0 represents the entry event, which falls on the active day.
    exit_exprs = {
        f"exits_{width}": f"sum(if(width = {width}, users, 0))" for width in widths
    }
    daily_deltas = (
        gap_counts.select(
            "*", *named_exprs(width=f"explode(array(0, {sql_literals(widths)}))")
        )
        .groupBy(
            *named_exprs(activity_date="date_add(active_date, least(pause, width))")
        )
        .agg(*named_exprs(entries="sum(if(width = 0, users, 0))", **exit_exprs))
    )
    counts = {
        f"active_{width}d": f"sum(entries - exits_{width}) OVER (ORDER BY activity_date)"
        for width in widths
    }
    return (
        fill_calendar(daily_deltas, "activity_date", "DAY")
        .select(
            "activity_date",
            *named_exprs(
                **counts, last_date="max(if(entries > 0, activity_date, NULL)) OVER ()"
            ),
        )
        .filter("activity_date <= last_date")
        .drop("last_date")
    )


def loyal_customers(
    orders: DataFrame, min_months: int = 3, config: MartConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Find customers with delivered orders in at least ``min_months`` consecutive calendar months.

    Returns each customer's longest streak, breaking ties by the most recent.
    """
    customers = (
        orders.filter(f"{is_delivered(config)} AND {IS_ATTRIBUTABLE}")
        .groupBy("user_id")
        .agg(
            *named_exprs(
                months=f"sort_array(collect_set({month_start('order_purchase_ts')}))",
                delivered_orders="count(DISTINCT order_id)",
            )
        )
        .select("*", *named_exprs(active_months="size(months)"))
        .filter(f"active_months >= {min_months}")
    )
    # Gaps and islands: the month index minus the sorted array position is constant within a streak.
    streaks = (
        customers.selectExpr("*", "posexplode(months) AS (place, active_month)")
        .groupBy(
            "user_id",
            "active_months",
            "delivered_orders",
            *named_exprs(run=f"{month_index('active_month')} - place"),
        )
        .agg(
            *named_exprs(
                streak_months="int(count(*))",
                streak_start="min(active_month)",
                streak_end="max(active_month)",
            )
        )
        .filter(f"streak_months >= {min_months}")
    )
    longest_streaks = streaks.groupBy(
        "user_id", "active_months", "delivered_orders"
    ).agg(*named_exprs(streak="max(struct(streak_months, streak_start, streak_end))"))
    return longest_streaks.select(
        "user_id", "streak.*", "active_months", "delivered_orders"
    )
