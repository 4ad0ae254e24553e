"""Tests for physical plan properties that cannot be verified from query results."""

import re
from datetime import date

import pytest

from martlet import Marketplace
from martlet.models.churn import build_churn_examples
from martlet.plans.catalog import JOBS
from martlet.sketches.cost_quantiles import get_delivered_costs
from tests.support import LARGE_DATA_SETTINGS, HIGH_HOT_KEY_THRESHOLD_SETTINGS, settings


@pytest.fixture
def plan_of(spark, small_source, capsys):
    """Provide a function that runs a job with automatic broadcast joins disabled and returns its executed plan."""

    def explain(job, source=small_source, overrides=None):
        base_settings = {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        }
        with settings(spark, base_settings | (overrides or {})):
            result_df = JOBS.get(job, job)(spark, source)
            result_df.collect()
            result_df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return explain


def get_shuffle_keys(plan):
    """Return the first partitioning key of each hash shuffle in ``plan``, excluding reused exchanges."""
    return sorted(re.findall(r"- Exchange hashpartitioning\((\w+)", plan))


def test_mart_scans_each_source_once_with_column_pruning_and_no_python_udfs(plan_of):
    plan = plan_of("customer_features")
    assert plan.count("FileScan") == 5 and "PushedFilters: [In(order_status" in plan
    assert not re.search(
        "review_text|loaded_ts|payment_ts|Python|Expand|SortAggregate|Cartesian|NestedLoop",
        plan,
    )
    assert (
        plan.count("BroadcastExchange") == 1 and "TakeOrderedAndProject(limit=3" in plan
    )
    assert get_shuffle_keys(plan) == ["buyer_id"] * 3 + ["order_id"] * 4 + [
        "region",
        "user_id",
    ]


def test_hot_buyer_and_null_order_ids_add_no_mart_shuffles(plan_of, unnumbered_source):
    plan = plan_of(
        "customer_features",
        unnumbered_source,
        LARGE_DATA_SETTINGS | HIGH_HOT_KEY_THRESHOLD_SETTINGS,
    )
    assert re.search(r"hashpartitioning\(buyer_id[^,]*, salt", plan)
    assert get_shuffle_keys(plan) == ["buyer_id"] * 3 + ["order_id"] * 3 + [
        "order_id_route",
        "region",
        "user_id",
    ]


def test_spend_reports_do_not_scan_payments_or_reviews(plan_of):
    assert not re.search(
        "order_payments|order_reviews", plan_of("region_segment_totals")
    )


@pytest.mark.parametrize(
    "name", ["top_customers_by_region", "segment_history", "second_order_survival"]
)
def test_window_group_limit_is_applied_before_shuffle(plan_of, name):
    assert re.search(r"WindowGroupLimit .*, Partial", plan_of(name))


@pytest.mark.parametrize("name", ["orphan_order_rows", "order_costs", "payment_flags"])
def test_job_shuffles_once_on_order_id(plan_of, name):
    assert get_shuffle_keys(plan_of(name)) == ["order_id"]


def find_table_scans(plan, table):
    return [line for line in plan.splitlines() if "FileScan" in line and table in line]


def test_reading_upserted_orders_shuffles_only_updated_keys(plan_of):
    plan_above_base_scan = plan_of("upsert_orders").partition("FileScan")[0]
    assert (
        "BroadcastHashJoin" in plan_above_base_scan
        and "Exchange" not in plan_above_base_scan
    )


def test_unchanged_orders_are_not_shuffled_after_large_upsert(plan_of):
    plan = plan_of("upsert_orders", overrides=LARGE_DATA_SETTINGS)
    assert "filter_page" in plan and "Exchange" not in plan.partition("FileScan")[0]


def test_churn_examples_join_once_and_push_down_filter_with_hot_buyer(plan_of):
    def build_examples(spark, source):
        return build_churn_examples(Marketplace.at(spark, source), [date(2024, 1, 1)])

    plan = plan_of(build_examples, overrides=HIGH_HOT_KEY_THRESHOLD_SETTINGS)
    [orders_scan], [_] = find_table_scans(plan, "market_orders"), find_table_scans(
        plan, "market_users"
    )
    assert "salt" in plan and "LessThan(order_purchase_ts,2024-07-01" in orders_scan


def test_ratings_prune_unused_columns_with_hot_buyer(plan_of):
    plan = plan_of("order_ratings", overrides=HIGH_HOT_KEY_THRESHOLD_SETTINGS)
    assert "salt" in plan and "order_purchase_ts" not in plan


def test_delivered_costs_push_down_filter_with_hot_buyer(plan_of):
    plan = plan_of(
        lambda spark, source: get_delivered_costs(Marketplace.at(spark, source)),
        overrides=HIGH_HOT_KEY_THRESHOLD_SETTINGS,
    )
    assert (
        "salt" in plan
        and "EqualTo(order_status" in plan
        and "order_purchase_ts" not in plan
    )


def test_correlations_explode_only_after_aggregation(plan_of):
    plan = plan_of("feature_correlations")
    assert plan.count("Generate") == 1 and plan.index("Generate") < plan.index(
        "var_pop"
    )
