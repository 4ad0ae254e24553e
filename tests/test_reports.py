"""Tests for report values, row ordering and the pipeline that publishes the reports."""

from datetime import date

import pytest

from martlet import Marketplace
from martlet.mart.features import customer_features
from martlet.plans.mart_run import mart_and_reports_run, run
from martlet.reports import standard, value
from martlet.sources.schemas import SchemaError
from martlet.sources.scratch import stage
from martlet.sources.table import Table
from tests.example import make_example_market
from tests.support import (
    SimulatedInterruption,
    to_text_rows,
    assert_matches_reference_sql,
    stopping,
)

RUN_OUTPUTS = (
    "source_quality",
    "product_user_features",
    "segment_summary",
    "top_customers",
    "region_stats",
    "first_order_cohorts",
)


@pytest.fixture(scope="module")
def mart(spark):
    return stage(customer_features(make_example_market(spark)))


def test_segment_summary(mart):
    assert to_text_rows(standard.segment_summary(mart)) == [
        "1 заказ,4,1.00,26.50",
        "2 - 5 заказов,2,2.50,60.40",
    ]


def test_segment_bounds_are_inclusive(spark):
    counts = spark.createDataFrame(
        [(n,) for n in (0, 1, 2, 5, 6, 10, 11, None)], "total_orders long"
    )
    assert to_text_rows(standard.with_segment(counts).select("segment")) == [
        "Неизвестно",
        "1 заказ",
        *["2 - 5 заказов"] * 2,
        *["6 - 10 заказов"] * 2,
        "11+ заказов",
        "Неизвестно",
    ]


def test_top_customers_sort_null_costs_first(mart):
    assert to_text_rows(standard.top_customers(mart)) == ["u1,MSK,3,100.00"]
    assert to_text_rows(standard.top_customers(mart, min_orders=1, limit=2)) == [
        "u4,NSK,1,",
        "u1,MSK,3,100.00",
    ]


def test_region_stats_break_ties_by_name(mart):
    assert to_text_rows(standard.region_stats(mart)) == [
        "MSK,2,4,75.00,50.00%,25.00%,100.00%",
        "NSK,2,2,33.00,0.00%,0.00%,0.00%",
        "SPB,2,3,14.00,33.33%,33.33%,0.00%",
    ]


def test_cohort_average_includes_unrated_sentinel_by_default(mart):
    cohorts = standard.first_order_cohorts(mart)
    assert to_text_rows(cohorts) == [
        "Январь,2,5,46.67,1.08,0.33,24",
        "Декабрь,2,2,66.00,1.50,0.50,0",
    ]
    assert to_text_rows(
        standard.first_order_cohorts(mart, exclude_unrated=True).select("avg_rating")
    ) == ["2.13", "4.00"]
    assert to_text_rows(standard.first_order_cohorts(mart, year=2022)) == [
        "Декабрь,1,2,1.01,3.50,0.00,0"
    ]


def test_abc_classes_change_exactly_at_the_thresholds(spark):
    spend_df = spark.createDataFrame(
        [(1, 50), (1, 30), (2, 15), (3, 5), (4, 0), (None, 9)], "user_id long, cost int"
    )
    ranked_df = value.spend_concentration(
        spend_df.selectExpr("user_id", "CAST(cost AS decimal(20,2)) total_order_costs")
    )
    assert sorted(to_text_rows(ranked_df)) == [
        "1,80.00,1,0.8,A",
        "2,15.00,2,0.95,B",
        "3,5.00,3,1.0,C",
    ]


def test_equal_values_share_an_rfm_score(mart):
    scores = value.rfm_scores(mart.filter("region = 'NSK'"), as_of=date(2023, 12, 30))
    assert sorted(to_text_rows(scores)) == [
        "u4,NSK,-1,1,0.00,3,1,1",
        "u7,NSK,29,1,66.00,1,1,3",
    ]


def test_run_interrupted_at_every_step_writes_each_output_once(
    spark, messy_source, output
):
    for completed_steps in range(1, len(RUN_OUTPUTS)):
        with stopping(at_write=2), pytest.raises(SimulatedInterruption):
            mart_and_reports_run(spark, messy_source, output)
        assert (
            sum(Table(spark, f"{output}/{name}").exists() for name in RUN_OUTPUTS)
            == completed_steps
        )
    for _ in range(2):
        assert_matches_reference_sql(
            mart_and_reports_run(spark, messy_source, output),
            "mart_and_reports_run",
            messy_source,
        )
    assert {Table(spark, f"{output}/{name}").version() for name in RUN_OUTPUTS} == {0}


def test_run_validates_schemas_before_writing(spark, tmp_path):
    invalid_market = Marketplace.from_frames(
        spark, reviews=spark.range(1).selectExpr("id AS order_id")
    )
    with pytest.raises(SchemaError, match="review_score"):
        run(invalid_market, str(tmp_path))
    assert not list(tmp_path.iterdir())
