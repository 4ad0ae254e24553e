"""Tests for the mart's business rules, using datasets small enough to verify by hand."""

from datetime import date
from decimal import Decimal

import pytest

from martlet import Marketplace, MartConfig
from martlet.mart import orders
from martlet.mart.features import customer_features, customer_stats
from martlet.mart.snapshots import (
    SnapshotStore,
    backfill,
    build_feature_snapshots,
    quarter_starts,
)
from tests.example import EXAMPLE_TABLES, make_example_market, make_market
from tests.messy import CANCELED, DELIVERED, PROMO
from tests.support import (
    SimulatedInterruption,
    to_text_rows,
    assert_same_rows,
    stopping,
    to_tuples,
)

EXAMPLE_MART = [
    "u1,MSK,2023-01-01 10:00:00,2023-03-15 09:00:00,6303600,3,4.25,2,1,0.33,300.00,100.00,2,1,1,1,1",
    "u1,SPB,2023-01-20 08:00:00,2023-01-20 08:00:00,0,1,0.00,1,0,0.00,40.00,40.00,0,1,0,0,0",
    "u2,MSK,2023-01-31 23:59:59,2023-01-31 23:59:59,0,1,-1.00,0,1,1.00,0.00,0.00,0,0,0,0,1",
    "u3,SPB,2022-12-31 23:00:00,2023-01-01 22:00:00,82800,2,3.50,2,0,0.00,2.01,1.01,1,0,0,1,0",
    "u4,NSK,2023-12-31 23:59:59,2023-12-31 23:59:59,0,1,-1.00,0,0,0.00,,,0,0,0,0,0",
    "u7,NSK,2023-12-01 00:00:00,2023-12-01 00:00:00,0,1,4.00,1,0,0.00,66.00,66.00,0,0,1,0,0",
]


def test_example_mart(spark):
    assert (
        sorted(to_text_rows(customer_features(make_example_market(spark))))
        == EXAMPLE_MART
    )


def test_region_ranking_excludes_open_orders(spark):
    top_regions = orders.get_top_regions(
        orders.get_eligible_orders(make_example_market(spark))
    )
    assert to_text_rows(top_regions) == ["MSK,4,1", "SPB,3,2", "NSK,2,3"]


def test_null_region_is_ranked_but_produces_no_mart_rows(spark):
    users = [
        (buyer, user, None if buyer == "b7" else region)
        for buyer, user, region in EXAMPLE_TABLES["users"]
    ]
    extra_orders = [
        (order, "b7", DELIVERED, "2023-05-08 12:00:00") for order in ("o20", "o21")
    ]
    mart = customer_features(
        make_example_market(
            spark, users=users, orders=EXAMPLE_TABLES["orders"] + extra_orders
        )
    )
    assert sorted(to_text_rows(mart)) == EXAMPLE_MART[:4]


def test_duplicate_account_inflates_cost_but_not_counts(spark):
    mart = customer_features(
        make_example_market(
            spark, users=[*EXAMPLE_TABLES["users"], ("b9", "u7", "NSK")]
        )
    )
    assert to_text_rows(
        mart.filter("user_id = 'u7'").select("total_orders", "total_order_costs")
    ) == ["1,132.00"]


def test_average_of_repeating_decimal_ratings_rounds_half_up(spark):
    scores = {1: (3, 3, 4), 2: (3, 3, 4), 3: (3, 3, 4), 4: (2, 3)}
    market = make_market(
        spark,
        users=[(1, 1, "A")],
        orders=[(order, 1, DELIVERED) for order in scores],
        reviews=[
            (order, score)
            for order, order_scores in scores.items()
            for score in order_scores
        ],
    )
    assert customer_features(market).first().avg_order_rating == Decimal("3.13")


def test_max_amounts_do_not_lose_precision(spark):
    max_amount = "9999999999999999.99"
    market = make_market(
        spark,
        users=[(1, 1, "A")],
        orders=[(1, 1, DELIVERED), (2, 1, CANCELED)],
        items=[(1, max_amount, max_amount)] * 5 + [(1, "0.01", "0.00")],
    )
    costs = customer_features(market).select("total_order_costs", "avg_order_cost")
    assert to_text_rows(costs) == ["99999999999999999.91,49999999999999999.96"]


def test_normalize_reviews_truncates_integer_scores_but_not_doubles(spark):
    integer_df = spark.createDataFrame(
        [(1, score) for score in (5, 40, 45, 7, -20)], "order_id long, review_score int"
    )
    assert [
        row.review_score for row in orders.normalize_reviews(integer_df).collect()
    ] == [5, 4, 4, 0, -20]
    double_df = spark.createDataFrame([(1, 45.0)], "order_id long, review_score double")
    assert orders.normalize_reviews(double_df).first().review_score == 4.5


def test_weighted_and_duplicated_rows_produce_same_stats(spark, messy_source):
    market = Marketplace.from_folder(spark, messy_source)
    unweighted_stats, weighted_stats = (
        to_tuples(
            customer_stats(
                orders.order_facts(orders_df, orders.build_order_details(market))
            )
        )
        for orders_df in (
            orders.get_eligible_orders(market),
            orders.get_weighted_orders(market, fold_orders=True),
        )
    )
    assert_same_rows(weighted_stats, unweighted_stats)


def test_labels_and_region_count_are_configurable(spark):
    config = MartConfig(delivered="it's done", canceled="back\\out", region_count=1)
    market = make_market(
        spark,
        users=[(1, 1, "A"), (2, 2, "B")],
        orders=[
            (1, 1, "it's done"),
            (2, 1, "back\\out"),
            (3, 1, DELIVERED),
            (4, 2, "it's done"),
        ],
    )
    mart = customer_features(market, config)
    assert to_text_rows(
        mart.select("region", "total_orders", "num_canceled_orders")
    ) == ["A,2,1"]


def test_snapshot_excludes_events_at_or_after_midnight_cutoff(spark):
    before_cutoff = "2023-03-31 23:59:59.999999"
    cutoff = "2023-04-01 00:00:00"
    market = make_market(
        spark,
        users=[(1, 1, "A")],
        orders=[
            (1, 1, DELIVERED, before_cutoff),
            (2, 1, DELIVERED, cutoff),
            (3, 1, DELIVERED, None),
        ],
        payments=[(1, 1, "card", 3, before_cutoff), (1, 2, PROMO, 1, cutoff)],
        reviews=[(1, 5, before_cutoff), (1, 2, cutoff), (1, 1, None)],
    )
    snapshots = build_feature_snapshots(
        market, quarter_starts(date(2023, 1, 1), date(2023, 7, 1))
    )
    result_df = snapshots.select(
        "snapshot_date", "total_orders", "avg_order_rating", "num_orders_with_promo"
    )
    assert sorted(to_text_rows(result_df)) == [
        "2023-04-01,1,5.00,0",
        "2023-07-01,2,3.50,1",
    ]


def test_backfill_resumes_pending_dates_and_overwrites_only_requested_date(
    spark, output
):
    market = make_example_market(spark)
    store = SnapshotStore(spark, output)
    empty_date, first_date, second_date = dates = quarter_starts(
        date(2022, 10, 1), date(2023, 4, 1)
    )
    with stopping(at_write=2), pytest.raises(SimulatedInterruption):
        backfill(market, store, dates, dates_per_pass=2)
    assert store.finished_dates() == {empty_date, first_date}
    assert backfill(market, store, dates) == [second_date]
    assert backfill(market, store, dates) == []
    assert sorted(to_text_rows(store.read(dates).groupBy("snapshot_date").count())) == [
        f"{first_date},1",
        f"{second_date},4",
    ]

    backfill(market.without("orders"), store, [first_date], replace=True)
    assert to_text_rows(store.read(dates).groupBy("snapshot_date").count()) == [
        f"{second_date},4"
    ]
