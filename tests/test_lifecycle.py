"""Boundary cases for lifecycle metrics, checked against hand-computed results."""

from datetime import date

import pytest

from martlet.lifecycle import activity, second_order, segments
from martlet.lifecycle.purchases import (
    get_purchases_with_spend,
    purchase_history,
    get_purchases,
    find_reorders_after_cancel,
)
from martlet.mart.orders import get_weighted_orders
from tests.example import make_market
from tests.messy import CANCELED, DELIVERED
from tests.support import to_text_rows, to_tuples


def shop(spark, *orders):
    """Build a marketplace from ``(user, timestamp[, status])`` orders. IDs start at 1 and each cost equals the ID."""
    indexed_orders = list(enumerate(orders, start=1))
    return make_market(
        spark,
        users=[(user, user, "A") for user in {order[0] for order in orders}],
        orders=[
            (order_id, user, *(status or [DELIVERED]), ts)
            for order_id, (user, ts, *status) in indexed_orders
        ],
        items=[(order_id, f"{order_id}.00", "0.00") for order_id, _ in indexed_orders],
    )


def test_purchase_history_uses_wall_clock_time_across_dst_change(spark):
    market = shop(
        spark,
        (1, "2023-03-12 04:00"),
        (1, "2023-03-12 01:00"),
        (1, "2023-03-12 04:00", CANCELED),
    )
    history = purchase_history(get_purchases_with_spend(market)).orderBy("order_number")
    result_df = history.select("order_id", "gap_seconds", "running_spend")
    assert to_text_rows(result_df) == ["2,,2.00", "1,10800,3.00", "3,0,3.00"]


def test_reorder_is_strictly_after_canceled_order_and_within_one_week(spark):
    market = shop(
        spark,
        (1, "2024-01-01", CANCELED),
        (1, "2024-01-01"),
        (1, "2024-01-08"),
        (1, "2024-01-08"),
        (2, "2024-01-01", CANCELED),
        (2, "2024-01-08 00:00:00.000001"),
    )
    reorders = find_reorders_after_cancel(get_purchases_with_spend(market)).drop(
        "user_id", "purchase_ts"
    )
    assert sorted(to_text_rows(reorders)) == ["1,3,3.00,604800", "5,,,"]


def test_growth_accounting_includes_empty_months(spark):
    market = shop(
        spark,
        (1, "2023-11-30"),
        (1, "2023-12-01"),
        (2, "2023-12-05"),
        (1, "2024-03-01"),
    )
    assert sorted(
        to_text_rows(activity.compute_growth_accounting(get_purchases(market)))
    ) == [
        "2023-11-01,1,1,0,0,0",
        "2023-12-01,2,1,1,0,0",
        "2024-01-01,0,0,0,0,2",
        "2024-02-01,0,0,0,0,0",
        "2024-03-01,1,0,0,1,0",
    ]


def test_rolling_counts_deduplicate_customers(spark):
    market = shop(
        spark,
        (1, "2024-01-01"),
        (1, "2024-01-02"),
        (2, "2024-01-02"),
        (1, "2024-01-06"),
    )
    counts = activity.count_rolling_active_customers(
        get_purchases(market), widths=(1, 3)
    ).orderBy("activity_date")
    assert to_text_rows(counts.drop("activity_date")) == [
        "1,1",
        "2,2",
        "0,2",
        "0,2",
        "0,0",
        "1,1",
    ]


def test_longest_streak_ties_are_broken_by_recency(spark):
    months = [
        "2022-11",
        "2022-12",
        "2023-01",
        "2023-03",
        "2023-04",
        "2023-05",
        "2023-05",
    ]
    market = shop(
        spark, *((1, f"{month}-15") for month in months), (1, "2023-02-15", CANCELED)
    )
    assert to_text_rows(activity.loyal_customers(get_weighted_orders(market))) == [
        "1,3,2023-03-01,2023-05-01,6,7"
    ]


def test_simultaneous_orders_skip_a_segment(spark):
    later_orders = [(1, f"2024-03-{day:02}") for day in range(1, 20)]
    market = shop(spark, (1, "2024-01-01"), *[(1, "2024-02-01")] * 6, *later_orders)
    history = segments.segment_history(get_weighted_orders(market)).orderBy(
        "valid_from"
    )
    assert to_text_rows(history.drop("user_id", "region")) == [
        "1 заказ,2024-01-01 00:00:00,2024-02-01 00:00:00,1",
        "6 - 10 заказов,2024-02-01 00:00:00,2024-03-04 00:00:00,7",
        "11+ заказов,2024-03-04 00:00:00,,11",
    ]


def test_survival_keeps_customers_at_risk_until_censored(spark):
    market = shop(
        spark,
        (1, "2024-01-01"),
        (1, "2024-01-02 23:59"),
        (2, "2024-01-08"),
        (2, "2024-01-10"),
        (3, "2024-01-01"),
        (3, "2024-01-06"),
    )
    curve = to_tuples(
        second_order.second_order_survival(
            get_purchases(market), date(2024, 1, 10)
        ).orderBy("duration_days")
    )
    assert [row[1:5] for row in curve] == [(1, 3, 1, 0), (2, 2, 0, 1), (5, 1, 1, 0)]
    assert [row[5] for row in curve] == pytest.approx([2 / 3, 2 / 3, 0])
