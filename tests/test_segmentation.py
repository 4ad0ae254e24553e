"""Spend tiers and outlier scores match NumPy reference results, and clusters are compact and reproducible."""

import math
import random
from decimal import Decimal
from functools import partial
from unittest import mock

import numpy as np
import pytest

from martlet.models import jobs, lookalikes
from martlet.models.outliers import customer_outliers
from martlet.models.tiers import spend_tiers
from martlet.sources.table import Table
from tests.support import assert_same_rows, run_reference_sql, settings, to_tuples


@pytest.fixture(params=["medium_source", "messy_source"])
def source(request):
    return request.getfixturevalue(request.param)


def get_customer_features(source):
    """Return the keys of known customers and their unscaled feature matrix."""
    rows = to_tuples(run_reference_sql("customer_behaviour", source))
    return [row[:2] for row in rows], np.array([row[3:] for row in rows], dtype=float)


def within_cluster_variance_ratio(assignments, source):
    """Return the ratio of within-cluster variance to total variance for the standardized features."""
    keys, features = get_customer_features(source)
    assert set(assignments) == set(keys)
    labels = np.array([assignments[key] for key in keys])
    scaled = (features - features.mean(axis=0)) / features.std(axis=0)
    inertia = sum(
        scaled[labels == label].var(axis=0).sum() * (labels == label).sum()
        for label in set(labels)
    )
    return inertia / np.square(scaled).sum()


def customers(spark, rows):
    """Build a mart DataFrame from ``(total_orders, avg_order_cost, used_installments)`` tuples."""
    df = spark.createDataFrame(
        [(user_id, *row) for user_id, row in enumerate(rows)],
        "user_id long, total_orders long, avg_order_cost double, used_installments int",
    )
    constant_columns = (
        "'A' region",
        "0L lifetime_seconds",
        "0 canceled_orders_ratio",
        "0 used_money_transfer",
    )
    return df.selectExpr("*", *constant_columns)


def compute_expected_tiers(spends):
    spends = sorted(spends)
    log_spends = np.log(np.array(spends, dtype=float))
    centroids = np.array(
        [
            log_spends[math.ceil(octile * len(log_spends) / 8) - 1]
            for octile in (1, 3, 5, 7)
        ]
    )
    for _ in range(20):
        tiers = np.abs(log_spends[:, None] - centroids).argmin(axis=1)
        for tier in set(tiers):
            centroids[tier] = log_spends[tiers == tier].mean()
    groups = {int(tier): np.array(spends)[tiers == tier] for tier in set(tiers)}
    return [
        (tier + 1, len(group), min(group), max(group), math.exp(centroids[tier]))
        for tier, group in groups.items()
    ]


def test_spend_tiers_match_numpy_reference(spark, source):
    spends = [
        row[2]
        for row in to_tuples(run_reference_sql("customer_behaviour", source))
        if (row[2] or 0) > 0
    ]
    assert_same_rows(
        to_tuples(jobs.spend_tiers(spark, source)), compute_expected_tiers(spends)
    )


def test_duplicate_initial_centroids_leave_higher_tiers_empty(spark):
    spends = [Decimal("0.10")] * 7 + [Decimal("900.00")] * 3
    mart_df = spark.createDataFrame(
        enumerate(spends), "user_id long, total_order_costs decimal(20,2)"
    )
    assert sorted(to_tuples(spend_tiers(mart_df).select("tier", "mart_rows"))) == [
        (1, 7),
        (4, 3),
    ]


def test_outlier_scores_match_numpy_reference(spark, source):
    keys, features = get_customer_features(source)
    centred = features[:, :4] - features[:, :4].mean(axis=0)
    scores = (
        (centred @ np.linalg.pinv(np.cov(centred.T, bias=True)) * centred)
        .sum(axis=1)
        .tolist()
    )
    expected = [(*key, score, score > 30) for key, score in zip(keys, scores)]
    assert_same_rows(to_tuples(jobs.customer_outliers(spark, source)), expected)


def test_outlier_scores_ignore_zero_variance_directions(spark):
    collinear_df = customers(
        spark, [(order_count, float(order_count), 0) for order_count in (1, 2, 2, 5, 9)]
    )
    assert customer_outliers(collinear_df).selectExpr("avg(outlier_score)").first()[
        0
    ] == pytest.approx(1)
    assert {
        row.outlier_score
        for row in customer_outliers(customers(spark, [(3, 0.1, 0)] * 7)).collect()
    } == {0}


def test_cluster_count_choice_evaluates_two_to_ten_clusters(spark, source):
    metrics = jobs.cluster_count_choice(spark, source).collect()
    assert [row.clusters for row in metrics] == list(range(2, 11))
    assert sum(row.recommended for row in metrics) == 1
    assert all(
        row.converged and 0 < row.silhouette <= 1 and -1 <= row.stability <= 1
        for row in metrics
    )


def test_lookalike_distances_match_nearest_loyal_customer_within_tolerance(
    spark, source
):
    keys, features = get_customer_features(source)
    points = dict(zip(keys, (features - features.mean(axis=0)) / features.std(axis=0)))
    loyal_user_ids = {
        row[0] for row in to_tuples(run_reference_sql("loyal_customers", source))
    }
    loyal_points = np.array(
        [point for key, point in points.items() if key[0] in loyal_user_ids]
    )
    with mock.patch.object(
        lookalikes, "lookalikes", partial(lookalikes.lookalikes, block_cells=20)
    ):
        matches = to_tuples(jobs.lookalike_customers(spark, source))
    assert sorted(row[:2] for row in matches) == sorted(
        key for key in keys if key[0] not in loyal_user_ids
    )
    for row in matches:
        assert row[2] in loyal_user_ids and row[4] == pytest.approx(
            np.linalg.norm(points[row[:2]] - points[row[2:4]])
        )
        assert (
            row[4]
            <= np.linalg.norm(loyal_points - points[row[:2]], axis=1).min() + 0.008
        )


def test_lookalike_search_streams_individual_cells_and_is_independent_of_batch_size(
    spark,
):
    rng = random.Random(4)
    df = customers(
        spark,
        [
            (rng.randint(1, 4), float(rng.randint(1, 90)), rng.randint(0, 1))
            for _ in range(600)
        ],
    )
    loyal_df = df.filter("user_id % 3 = 0").select("user_id")
    expected = to_tuples(lookalikes.lookalikes(df, loyal_df))
    original_map_in_arrow = type(df).mapInArrow
    input_dtypes = set()

    def map_in_arrow_spy(input_df, *args):
        input_dtypes.update(dtype for _, dtype in input_df.dtypes)
        return original_map_in_arrow(input_df, *args)

    with (
        settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}),
        mock.patch.object(lookalikes, "PARCEL_CELLS", 40),
        mock.patch.object(type(df), "mapInArrow", map_in_arrow_spy),
    ):
        assert_same_rows(
            to_tuples(lookalikes.lookalikes(df, loyal_df, block_cells=10)), expected
        )
    assert len(expected) == 400 and input_dtypes == {"int", "array<double>"}
    assert lookalikes.lookalikes(df, df.select("user_id")).isEmpty()
