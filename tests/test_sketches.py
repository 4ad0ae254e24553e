"""Estimates stay within their error bounds of the exact results."""

import pytest

from martlet.sketches import jobs
from martlet.sketches.active_customers import estimate_active_customers
from martlet.sketches.cost_quantiles import order_cost_quantiles
from martlet.sketches.heavy_keys import find_heavy_hitters
from martlet.sources.table import Table
from tests.example import make_market
from tests.messy import DELIVERED
from tests.support import to_text_rows, assert_same_rows, run_reference_sql, to_tuples


@pytest.fixture(params=["medium_source", "messy_source"])
def source(request):
    return request.getfixturevalue(request.param)


def test_active_customers_are_within_five_percent_at_every_grain(spark, source, output):
    exact_df = run_reference_sql("exact_active_customers", source)
    exact_counts = {
        (region, month): user_count for region, month, user_count in to_tuples(exact_df)
    }
    estimates = to_tuples(jobs.approx_active_customers(spark, source, output))
    assert len(estimates) == len(exact_counts)
    for grain, region, month, estimate in estimates:
        assert (region is not None, month is not None) == (
            "region" in grain,
            "month" in grain,
        )
        assert abs(estimate - exact_counts[region, month]) <= max(
            2, 0.05 * exact_counts[region, month]
        )
    assert_same_rows(
        to_tuples(
            estimate_active_customers(
                Table(spark, f"{output}/customer_sketches").read()
            )
        ),
        estimates,
    )


def test_cost_quantiles_are_observed_values_within_rank_error(spark, source):
    costs_by_region = dict(
        to_tuples(run_reference_sql("delivered_order_costs", source))
    )
    estimates = to_tuples(jobs.approx_order_cost_quantiles(spark, source))
    assert {row[:2] for row in estimates} == {
        (region, len(costs)) for region, costs in costs_by_region.items()
    }
    for region, count, *percentiles in estimates:
        costs = costs_by_region[region]
        assert percentiles == sorted(percentiles) and set(percentiles) <= set(costs)
        for quantile, estimate in zip((0.5, 0.9, 0.99), percentiles):
            assert (
                sum(cost < estimate for cost in costs) <= (quantile + 0.002) * count + 1
            )
            assert (
                sum(cost <= estimate for cost in costs)
                >= (quantile - 0.002) * count - 1
            )


def test_cost_quantiles_preserve_decimal_precision_for_large_amounts(spark):
    price = "1234567890123456.79"
    orders = [(1, 1, DELIVERED), (2, 2, DELIVERED)]
    market = make_market(
        spark,
        users=[(1, 1, "A"), (2, 2, "B")],
        orders=orders,
        items=[(1, price, "0"), (2, "0.07", "0")],
    )
    assert sorted(to_text_rows(order_cost_quantiles(market))) == [
        f"A,1,{price},{price},{price}",
        "B,1,0.07,0.07,0.07",
    ]


def test_finds_heavy_hitters_at_threshold_regardless_of_partition_distribution(spark):
    key_expr = "CASE WHEN id % 100 = 99 THEN -1 WHEN id < 1010 THEN -2 WHEN id % 100 = 50 THEN -3 ELSE id END AS key"
    df = spark.range(100_000, numPartitions=16).selectExpr(key_expr)
    assert sorted(to_tuples(find_heavy_hitters(df, "key"))) == [
        ("-1", 1000),
        ("-2", 1000),
    ]
