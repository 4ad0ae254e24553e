"""Joins and aggregations on order ID scale their task count with order volume, keeping task size bounded."""

import math
import re
from datetime import date
from pathlib import Path
from unittest import mock

import pytest

from martlet import Marketplace
from martlet.mart.orders import repartition_by_order, get_weighted_orders
from martlet.mart.snapshots import build_feature_snapshots
from martlet.operators.routing import TASK_BYTES_SETTING, estimate_task_count
from martlet.plans.catalog import JOBS
from tests.messy import DELIVERED
from tests.support import (
    HIGH_HOT_KEY_THRESHOLD_SETTINGS,
    SimulatedInterruption,
    assert_matches_reference_sql,
    settings,
    write_tables,
)


def settings_for_task_count(task_count, source):
    """Return Spark settings that split the orders in ``source`` into ``task_count`` tasks."""
    total_bytes = sum(
        file.stat().st_size for file in Path(source, "market_orders.parquet").iterdir()
    )
    return {
        TASK_BYTES_SETTING: str(math.ceil(total_bytes / task_count)),
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }


def test_task_size_stays_bounded_when_orders_quadruple(spark, tmp_path):
    source = write_tables(
        tmp_path, users=[(buyer_id, buyer_id, "A") for buyer_id in range(50)]
    )
    max_task_rows = []
    for file_ids in ([0], [1, 2, 3]):
        for file_id in file_ids:
            write_tables(
                source,
                orders=[
                    (file_id * 6000 + n, n % 50, DELIVERED, "2024-01-01")
                    for n in range(6000)
                ],
            )
        if not max_task_rows:
            conf = settings_for_task_count(6, source)
        with settings(spark, conf):
            market = Marketplace.at(spark, source)
            task_ids_df = repartition_by_order(
                get_weighted_orders(market), market
            ).selectExpr("spark_partition_id() AS task")
            max_task_rows.append(
                max(
                    row["count"]
                    for row in task_ids_df.groupBy("task").count().collect()
                )
            )
    assert max_task_rows[1] < 1.2 * max_task_rows[0] < 1500


def test_snapshot_task_count_scales_with_date_count(spark, messy_source, capsys):
    dates = [date(2024, month, 1) for month in (1, 4, 7)]
    with settings(spark, settings_for_task_count(5, messy_source)):
        snapshots_df = build_feature_snapshots(
            Marketplace.at(spark, messy_source), dates
        )
        snapshots_df.collect()
        snapshots_df.explain()
    plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
    assert re.findall(
        r"- Exchange hashpartitioning\(order_id[^,]*, (\d+)\), REPARTITION_BY_NUM", plan
    ) == ["10"]


def test_snapshots_match_reference_sql_with_multiple_tasks(spark, unnumbered_source):
    job_name = "backfill_feature_snapshots"
    with settings(
        spark,
        settings_for_task_count(3, unnumbered_source) | HIGH_HOT_KEY_THRESHOLD_SETTINGS,
    ):
        assert_matches_reference_sql(
            JOBS[job_name](spark, unnumbered_source), job_name, unnumbered_source
        )


def test_small_joined_and_unknown_size_inputs_defer_to_aqe(spark, messy_source):
    market = Marketplace.at(spark, messy_source)
    unknown_size_df = spark.createDataFrame([(1,)], "order_id long")
    for df in (
        market.orders,
        market.orders.join(market.users, "buyer_id"),
        unknown_size_df,
    ):
        assert estimate_task_count(df) is None


@pytest.mark.parametrize(
    ("name", "tasks"),
    [
        ("backfill_feature_snapshots", 18),
        ("purchase_history", 6),
        ("approx_order_cost_quantiles", 6),
        ("region_versus_rest", 6),
        ("churn_backtest", 15),
        ("churn_watchlist", 9),
        ("refresh_customer_features", 6),
        ("customer_clusters", 6),
        ("customer_features", 6),
        ("customer_stats", 6),
        ("feature_correlations", 6),
        ("feature_drift", 6),
        ("feature_summary", 6),
        ("first_order_cohorts", 6),
        ("segment_summary", 6),
        ("top_customers", 6),
        ("mart_and_reports_run", 6),
        ("mart_integrity", 6),
        ("materialize_features", 6),
    ],
)
def test_jobs_derive_order_shuffle_partitions_from_input_size(
    spark, messy_source, name, tasks
):
    dataframe_cls = type(spark.range(0))
    original_repartition = dataframe_cls.repartition
    repartition_calls = []

    def intercept_order_repartition(df, *args):
        if "order_id" not in args:
            return original_repartition(df, *args)
        repartition_calls.append(args)
        raise SimulatedInterruption

    with (
        settings(spark, {TASK_BYTES_SETTING: "1000"}),
        mock.patch("martlet.operators.routing.scanned_bytes", return_value=6000),
        mock.patch.object(dataframe_cls, "repartition", intercept_order_repartition),
        pytest.raises(SimulatedInterruption),
    ):
        JOBS[name](spark, messy_source)
    assert repartition_calls == [(tasks, "order_id")]
