"""Tests that data quality checks detect injected defects without false positives."""

from martlet.mart.features import FEATURE_COLUMNS, MART_KEY, customer_features
from martlet.quality import keys, values
from martlet.quality.assumptions import source_quality
from martlet.quality.jobs import source_profile
from martlet.quality.mart_checks import mart_coverage, mart_integrity
from martlet.sources.scratch import stage
from tests.example import EXAMPLE_TABLES, make_example_market, frame, make_market
from tests.messy import CANCELED
from tests.support import (
    LARGE_DATA_SETTINGS,
    to_text_rows,
    settings,
    to_tuples,
    write_tables,
)


def test_source_quality_counts_injected_defects(spark):
    violations = dict(to_tuples(source_quality(make_example_market(spark))))
    assert len(violations) == 11
    assert {check: count for check, count in violations.items() if count} == {
        "orders_without_buyer": 1,
        "items_null_amount": 1,
        "delivered_without_items": 2,
        "eligible_without_payments": 3,
        "scores_above_5": 4,
        "scores_out_of_range": 1,
    }


def test_label_variants_normalize_unicode_compatibility_forms_but_not_tabs(spark):
    spellings = ["fife", "fife", "ﬁfe", "ＦIFE ", "fife\t", "b", "B"]
    variants = values.label_variants(
        make_market(spark, users=[(1, 1, spelling) for spelling in spellings])
    )
    assert sorted(to_tuples(variants.select("spelling", "usual_spelling"))) == [
        ("b", "B"),
        ("ﬁfe", "fife"),
        ("ＦIFE ", "fife"),
    ]


def test_payment_sequence_audit_detects_invalid_duplicate_and_missing_numbers(spark):
    sequences = {1: [2, 1], 2: [1, 1, 4], 3: [None, 0], 4: [2**31 - 1], None: [5]}
    payments = frame(
        spark,
        "payments",
        [
            (order, number)
            for order, sequence in sequences.items()
            for number in sequence
        ],
    )
    assert sorted(to_text_rows(values.payment_sequence_audit(payments))) == [
        "2,3,0,1,2,True",
        "3,2,2,0,0,False",
        "4,1,0,0,2147483646,False",
    ]


def test_linked_groups_handle_transitive_links_and_high_degree_accounts(spark):
    chain_edges = [
        (buyer, buyer + step) for buyer in range(100, 140) for step in (0, 1)
    ]
    star_edges = [(7, user) for user in range(500, 800)]
    isolated_users = [(None, 1), (None, 2), (8, None), (8, 3), (9, 3)]
    with settings(spark, LARGE_DATA_SETTINGS):
        groups = keys.linked_customer_groups(
            frame(spark, "users", chain_edges + star_edges + isolated_users)
        )
        summary = sorted(
            to_tuples(groups.groupBy("group_id", "group_users", "group_buyers").count())
        )
    assert summary == [
        (1, 1, 0, 1),
        (2, 1, 0, 1),
        (3, 1, 2, 1),
        (100, 41, 40, 41),
        (500, 300, 1, 300),
    ]


def test_integrity_check_passes_fresh_mart_and_counts_stale_or_corrupted_rows(spark):
    market = make_example_market(spark)
    mart = stage(customer_features(market))
    assert {count for _, count in to_tuples(mart_integrity(mart, market))} == {0}

    updated_market = make_example_market(
        spark,
        orders=[
            order
            for order in EXAMPLE_TABLES["orders"]
            if order[0] not in ("o03", "o04")
        ],
        items=[*EXAMPLE_TABLES["items"], ("o09", "0.01", "0.00")],
    )
    corrupted_mart = mart.filter("user_id != 'u3'").union(
        mart.filter("user_id = 'u2'").replace(1, 0, "used_cancel")
    )
    assert {
        check: count
        for check, count in to_tuples(mart_integrity(corrupted_mart, updated_market))
        if count
    } == {
        "cancel_flag_missing": 1,
        "repeated_customers": 1,
        "missing_customers": 1,
        "unexpected_customers": 1,
        "last_order_ts_differs": 1,
        "lifetime_seconds_differs": 1,
        "total_orders_differs": 1,
        "num_canceled_orders_differs": 1,
        "canceled_orders_ratio_differs": 1,
        "total_order_costs_differs": 1,
        "avg_order_cost_differs": 2,
        "num_installment_orders_differs": 1,
        "used_cancel_differs": 1,
    }


def test_integrity_check_detects_corruption_in_each_feature(spark):
    customers = range(len(FEATURE_COLUMNS))
    orders = [(user, user, CANCELED, "2024-01-01") for user in customers]
    market = make_market(
        spark, users=[(user, user, "A") for user in customers], orders=orders
    )
    # Set one feature to NULL per customer; in most cases the original value is 0.
    null_exprs = (
        f"if(user_id = {user}, NULL, {name}) AS {name}"
        for user, name in enumerate(FEATURE_COLUMNS)
    )
    violations = dict(
        to_tuples(
            mart_integrity(
                stage(customer_features(market).selectExpr(*MART_KEY, *null_exprs)),
                market,
            )
        )
    )
    assert [violations[f"{name}_differs"] for name in FEATURE_COLUMNS] == [1] * 15
    consistency_checks = (
        "forbidden_null",
        "wrong_lifetime",
        "wrong_cancel_ratio",
        "wrong_mean_cost",
    )
    assert [violations[check] for check in consistency_checks] == [9, 3, 3, 3]


def test_profile_covers_undeclared_columns_of_any_type(spark, tmp_path):
    extra_columns = "'Tver' city, array(id) tags, id / 2 `odd.ratio`, id * 0.001 fine, TIMESTAMP '2024-01-01 12:00:00Z' zoned"
    spark.sql(f"SELECT id buyer_id, {extra_columns} FROM range(2)").write.parquet(
        f"{tmp_path}/market_users.parquet"
    )
    profile = (
        source_profile(spark, write_tables(tmp_path))
        .filter("table_name = 'market_users'")
        .drop("table_name")
    )
    assert sorted(to_text_rows(profile)) == [
        *[
            "buyer_id,2,0,2,0.00,1.00,,,",
            "city,2,0,1,,,,,4",
            "fine,2,0,2,0.00,0.00,,,",
            "odd.ratio,2,0,2,,,,,",
        ],
        *["tags,2,0,2,,,,,", "zoned,2,0,1,,,2024-01-01 12:00:00,2024-01-01 12:00:00,"],
    ]


def test_coverage_accounts_for_every_order(spark):
    assert sorted(
        to_text_rows(mart_coverage(make_example_market(spark)).drop("order_share"))
    ) == [
        "in_mart,9,1035.01",
        "other_region,1,11.00",
        "status_not_closed,3,",
        "unknown_buyer,1,",
    ]
