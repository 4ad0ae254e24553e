"""Tests for prediction labels, holdout accuracy and the absence of data leakage."""

from datetime import date, datetime

import numpy as np
import pytest

from martlet.models import jobs
from martlet.models.churn import (
    INPUTS_BY_FEATURE,
    explain_churn_risk,
    rank_features,
    score_churn,
)
from martlet.models.evaluation import with_holdout
from martlet.models.linear import LinearModel, fit_logistic
from martlet.models.store import ModelStore
from martlet.sources.table import Table
from tests.messy import DELIVERED, generate_messy_tables
from tests.support import assert_same_rows, run_reference_sql, to_tuples, write_tables

MID_2024 = datetime(2024, 7, 1)
PREDICTIONS = (
    "churn_prediction",
    "churn_backtest",
    "loyalty_prediction",
    "future_spend_prediction",
)
BACKTEST_DATES = (date(2023, 7, 1), date(2024, 1, 1), date(2024, 7, 1))


def outcomes(job_name, source):
    """Return the expected rows for ``job_name``, excluding the prediction column."""
    if job_name == "churn_prediction":
        return [
            row[1:]
            for row in to_tuples(run_reference_sql("churn_outcomes", source))
            if row[0] == MID_2024.date()
        ]
    if job_name == "churn_backtest":
        return [
            (*row[:3], row[4])
            for row in to_tuples(run_reference_sql("churn_outcomes", source))
            if row[0] in BACKTEST_DATES
        ]
    return to_tuples(
        run_reference_sql(
            (
                "loyalty_outcomes"
                if job_name == "loyalty_prediction"
                else "spend_outcomes"
            ),
            source,
        )
    )


def roc_area(labels, scores):
    positives = labels.sum()
    return (
        (scores.rank()[labels == 1].sum() - positives * (positives + 1) / 2)
        / positives
        / (len(labels) - positives)
    )


@pytest.mark.parametrize("name", PREDICTIONS)
def test_every_customer_is_labelled_and_scored_on_messy_data(spark, messy_source, name):
    rows = to_tuples(getattr(jobs, name)(spark, messy_source))
    assert_same_rows([row[:-1] for row in rows], outcomes(name, messy_source))
    upper_bound = 1e18 if name == "future_spend_prediction" else 1
    assert all(0 <= row[-1] <= upper_bound for row in rows)


def test_churn_model_beats_base_rate_on_holdout(spark, medium_source, output):
    predictions = jobs.churn_prediction(spark, medium_source, output).toPandas()
    holdout = predictions[predictions.holdout]
    base_rate = predictions[~predictions.holdout].churned.mean()
    auc = roc_area(holdout.churned, holdout.churn_probability)
    mse = ((holdout.churn_probability - holdout.churned) ** 2).mean()
    assert auc >= 0.82
    assert mse <= 0.8 * ((base_rate - holdout.churned) ** 2).mean()

    stored_metrics = (
        Table(spark, f"{output}/churn_quality").read().where("holdout").first()
    )
    assert stored_metrics.scored_rows == len(holdout)
    assert (
        stored_metrics.roc_area,
        stored_metrics.mean_squared_error,
    ) == pytest.approx((auc, mse), rel=1e-9)


def test_backtest_meets_auc_and_calibration_thresholds_on_every_date(
    spark, medium_source, output
):
    predictions = jobs.churn_backtest(spark, medium_source, output).toPandas()
    for _, period in predictions.groupby("snapshot_date"):
        assert roc_area(period.churned, period.churn_probability) >= 0.8
        assert period.churn_probability.mean() == pytest.approx(
            period.churned.mean(), abs=0.03
        )
    assert Table(spark, f"{output}/churn_backtest_quality").read().count() == 3


def test_backtest_scores_do_not_depend_on_future_orders(spark, messy_source, tmp_path):
    tables = generate_messy_tables(seed=1)
    tables["orders"] = [
        order for order in tables["orders"] if order[3] and order[3] < MID_2024
    ]
    with_future, without_future = (
        to_tuples(jobs.churn_backtest(spark, source, periods=1).drop("churned"))
        for source in (messy_source, write_tables(tmp_path, **tables))
    )
    assert_same_rows(with_future, without_future)


@pytest.mark.parametrize(
    ("name", "label"),
    [("future_spend_prediction", "actual_spend"), ("churn_prediction", "churned")],
)
def test_holdout_labels_do_not_leak_into_training(
    spark, messy_source, tmp_path, name, label
):
    tables = generate_messy_tables(seed=1)
    training_buyers = {
        buyer for buyer, user, _ in tables["users"] if user is not None and user % 5
    }
    filtered_orders = [
        order
        for order in tables["orders"]
        if order[1] in training_buyers or not order[3] or order[3] < MID_2024
    ]
    assert len(filtered_orders) < len(tables["orders"])
    with_outcomes, without_outcomes = (
        to_tuples(getattr(jobs, name)(spark, source).drop(label))
        for source in (
            messy_source,
            write_tables(tmp_path, **(tables | {"orders": filtered_orders})),
        )
    )
    assert_same_rows(with_outcomes, without_outcomes)


def test_holdout_loyalty_labels_do_not_leak_into_training(spark, tmp_path):
    def make_orders(users, day):
        return [
            (100 * day + user, user, DELIVERED, f"2023-01-{day:02}") for user in users
        ]

    users = [(user, user, "A") for user in range(20)]
    items = [(100 + user, f"{user}0", "0") for user in range(20)]
    orders = (
        make_orders(range(20), 1)
        + make_orders([7, 13, 19], 2)
        + make_orders([7, 13, 19], 3)
    )
    before = to_tuples(
        jobs.loyalty_prediction(
            spark, write_tables(tmp_path, users=users, orders=orders, items=items)
        )
    )
    holdout_orders = make_orders([5, 10], 2) + make_orders([5, 10], 3)
    after = to_tuples(
        jobs.loyalty_prediction(spark, write_tables(tmp_path, orders=holdout_orders))
    )
    assert [sum(row[2] for row in rows) for rows in (before, after)] == [3, 5]
    assert_same_rows(
        [(row[0], row[3]) for row in before], [(row[0], row[3]) for row in after]
    )


def test_loyalty_is_predictable_from_the_first_order(spark, medium_source):
    holdout = (
        jobs.loyalty_prediction(spark, medium_source)
        .where("holdout AND loyal IS NOT NULL")
        .toPandas()
    )
    assert roc_area(holdout.loyal, holdout.loyal_probability) >= 0.68


def test_top_predicted_decile_captures_most_actual_spend(spark, medium_source):
    holdout = (
        jobs.future_spend_prediction(spark, medium_source).where("holdout").toPandas()
    )
    actual = holdout.sort_values(
        "predicted_spend", ascending=False
    ).actual_spend.astype(float)
    assert actual.head(-(-len(holdout) // 10)).sum() >= 0.55 * actual.sum()
    assert holdout.predicted_spend.sum() == pytest.approx(actual.sum(), rel=0.25)


@pytest.mark.parametrize(
    "job",
    [jobs.loyalty_prediction, jobs.churn_prediction, jobs.future_spend_prediction],
)
def test_stored_model_scores_new_data_without_retraining(
    spark, small_source, messy_source, output, job
):
    with pytest.raises(FileNotFoundError, match="no fitted model"):
        ModelStore(spark, f"{output}/loyalty_model", LinearModel).load()
    initial_predictions = to_tuples(job(spark, small_source, output))
    assert not job(spark, messy_source, output, retrain=False).isEmpty()
    assert_same_rows(
        to_tuples(job(spark, small_source, output, retrain=False)), initial_predictions
    )


def test_fit_logistic_reports_convergence(spark):
    df = spark.range(200).selectExpr("id", "int(id + id % 7 * 20 > 150) AS outcome")
    assert fit_logistic(df, {"size": "id"}, "outcome").converged
    with pytest.warns(UserWarning, match="did not converge"):
        assert not fit_logistic(
            df, {"size": "id"}, "outcome", max_iterations=1
        ).converged


def test_single_class_fit_predicts_constant_probability(spark):
    df = spark.range(8).selectExpr("id", "1 AS outcome")
    model = fit_logistic(df, {"size": "id"}, "outcome")
    assert [
        row[0] for row in df.selectExpr(model.probability()).collect()
    ] == pytest.approx([0.9] * 8)


def test_holdout_split_supports_string_ids(spark):
    split_df = with_holdout(spark.range(1000).selectExpr("concat('u', id) AS user_id"))
    assert 150 < split_df.where("holdout").count() < 250


def test_feature_contributions_and_baseline_sum_to_log_odds(spark):
    inputs = {name: name for group in INPUTS_BY_FEATURE.values() for name in group}
    weights = dict.fromkeys(inputs, 0.0) | {
        "log_orders": -1.0,
        "is_repeat_customer": -0.5,
        "promo_share": 0.25,
    }
    model = LinearModel(inputs, dict.fromkeys(inputs, 1.0), weights, baseline=0.5)
    values = dict.fromkeys(inputs, 0.0) | {"promo_share": 3.0}
    snapshot = spark.createDataFrame(
        [{"user_id": 1, "region": "A", "snapshot_date": date(2024, 1, 1), **values}]
    )
    drivers = (
        explain_churn_risk(score_churn(snapshot, model), model)
        .orderBy("reason_rank")
        .collect()
    )
    assert [row.feature for row in drivers] == ["total_orders", "num_orders_with_promo"]
    assert [row.contribution for row in drivers] == [1.5, 0.5]
    assert to_tuples(rank_features(snapshot, model))[:2] == [
        ("total_orders", 1.5, 1),
        ("num_orders_with_promo", 0.5, 2),
    ]
    assert drivers[0].churn_probability == pytest.approx(1 / (1 + np.exp(-2.5)))


def test_recency_and_order_count_are_top_churn_drivers(spark, medium_source):
    drivers = jobs.churn_drivers(spark, medium_source)
    assert {row.feature for row in drivers.where("feature_rank <= 2").collect()} == {
        "last_order_ts",
        "total_orders",
    }
    assert drivers.where("reason_rank = 1").count() == len(
        outcomes("churn_prediction", medium_source)
    )


def test_historical_watchlist_meets_precision_threshold(spark, medium_source):
    watchlist = jobs.churn_watchlist(
        spark, medium_source, as_of=MID_2024.date(), min_probability=0.7
    ).collect()
    churned = {row[:2]: row[3] for row in outcomes("churn_prediction", medium_source)}
    assert len(watchlist) > 100
    assert np.mean([churned[row.user_id, row.region] for row in watchlist]) >= 0.7
    assert all(row.total_orders > 1 and row.spend_at_risk > 0 for row in watchlist)
