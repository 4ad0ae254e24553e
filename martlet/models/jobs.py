"""Modelling jobs over the tables in a ``source`` folder.

Jobs that fit a model save it to ``output``. With ``retrain=False`` they score with the saved model.
Training stops at convergence or after ``max_iterations``; the saved model records whether it converged.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from martlet.config import DEFAULT_CONFIG, MartConfig
from martlet.functions.clock import add_months
from martlet.functions.rules import is_delivered
from martlet.lifecycle.activity import loyal_customers
from martlet.lifecycle.purchases import get_purchases_with_spend
from martlet.mart.features import customer_features, build_customer_spend
from martlet.mart.orders import get_weighted_orders
from martlet.models import (
    churn,
    clusters,
    diagnostics,
    future_spend,
    kmeans,
    lookalikes,
    loyalty,
    outliers,
    tiers,
)
from martlet.models.evaluation import evaluate_classifier, with_holdout
from martlet.models.linear import MAX_ITERATIONS, LinearModel
from martlet.models.store import ModelStore
from martlet.sources.marketplace import Marketplace
from martlet.sources.scratch import resolve_output_folder, stage
from martlet.sources.table import publish

MID_2024 = date(2024, 7, 1)


def feature_summary(
    spark: SparkSession, source: str, *, config: MartConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute summary statistics for each numeric mart feature by region."""
    return diagnostics.feature_summary(
        customer_features(Marketplace.at(spark, source), config)
    )


def feature_drift(
    spark: SparkSession,
    source: str,
    *,
    base_year: int = 2023,
    recent_year: int = 2024,
    config: MartConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Measure each mart feature's drift between two yearly acquisition cohorts."""
    mart = customer_features(Marketplace.at(spark, source), config)
    return diagnostics.feature_drift(mart, base_year, recent_year)


def feature_correlations(
    spark: SparkSession, source: str, *, config: MartConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute pairwise correlations of numeric mart features to identify redundant model inputs."""
    return diagnostics.feature_correlations(
        customer_features(Marketplace.at(spark, source), config)
    )


def spend_tiers(
    spark: SparkSession,
    source: str,
    *,
    tier_count: int = 4,
    config: MartConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Learn spend tiers from the mart to complement the rule-based order segments."""
    return tiers.spend_tiers(
        build_customer_spend(Marketplace.at(spark, source), config), tier_count
    )


def customer_outliers(
    spark: SparkSession,
    source: str,
    *,
    threshold: float = 30.0,
    config: MartConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Compute each customer's outlier score and flag those above ``threshold``."""
    return outliers.customer_outliers(
        stage(build_customer_spend(Marketplace.at(spark, source), config)), threshold
    )


def _stage_customer_features(
    spark: SparkSession, source: str, config: MartConfig
) -> DataFrame:
    market = Marketplace.at(spark, source).without("reviews")
    return stage(customer_features(market, config).filter("user_id IS NOT NULL"))


def customer_clusters(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    groups: int = 5,
    restarts: int = 24,
    max_iterations: int = kmeans.MAX_ITERATIONS,
    retrain: bool = True,
    config: MartConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Cluster customers by behaviour and publish a profile of each cluster."""
    customers = _stage_customer_features(spark, source, config)
    folder = resolve_output_folder(spark, output)
    store = ModelStore(spark, f"{folder}/cluster_model", clusters.ClusterModel)
    model = store.current(
        lambda: clusters.fit_clusters(customers, groups, restarts, max_iterations),
        retrain,
    )
    assignments = clusters.assign_clusters(customers, model)
    publish(clusters.cluster_profiles(assignments), f"{folder}/cluster_profiles")
    return assignments.select("user_id", "region", "cluster")


def cluster_count_choice(
    spark: SparkSession,
    source: str,
    *,
    most_groups: int = 10,
    restarts: int = 3,
    max_iterations: int = kmeans.MAX_ITERATIONS,
    config: MartConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Compare cluster counts from 2 to ``most_groups`` on separation and stability, and recommend one."""
    customers = _stage_customer_features(spark, source, config)
    return clusters.cluster_count_choice(
        customers, range(2, most_groups + 1), restarts, max_iterations
    )


def lookalike_customers(
    spark: SparkSession,
    source: str,
    *,
    min_months: int = 3,
    config: MartConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Match each non-loyal customer to the loyal customer with the most similar behaviour."""
    delivered_orders = get_weighted_orders(
        Marketplace.at(spark, source), config, where=is_delivered(config)
    )
    loyal_users = loyal_customers(delivered_orders, min_months, config)
    return lookalikes.lookalikes(
        _stage_customer_features(spark, source, config), loyal_users
    )


def _load_or_fit_churn_model(
    spark: SparkSession,
    source: str,
    folder: str,
    as_of: date,
    max_iterations: int,
    retrain: bool,
    config: MartConfig,
) -> tuple[DataFrame, LinearModel]:
    examples = with_holdout(
        stage(
            churn.build_churn_examples(Marketplace.at(spark, source), [as_of], config)
        )
    )
    store = ModelStore(spark, f"{folder}/churn_model", LinearModel)
    return examples, store.current(
        lambda: churn.fit_churn(examples.filter("NOT holdout"), max_iterations), retrain
    )


def churn_prediction(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    as_of: date = MID_2024,
    max_iterations: int = MAX_ITERATIONS,
    retrain: bool = True,
    config: MartConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Predict each customer's six-month churn probability, and publish holdout metrics when retraining."""
    folder = resolve_output_folder(spark, output)
    scored = churn.score_churn(
        *_load_or_fit_churn_model(
            spark, source, folder, as_of, max_iterations, retrain, config
        )
    )
    if retrain:
        publish(
            evaluate_classifier(scored, "holdout", "churned", "churn_probability"),
            f"{folder}/churn_quality",
        )
    return scored.select("user_id", "region", "holdout", "churned", "churn_probability")


def churn_drivers(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    as_of: date = MID_2024,
    reasons: int = 3,
    max_iterations: int = MAX_ITERATIONS,
    retrain: bool = True,
    config: MartConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Return each customer's top churn drivers, with each feature's global importance rank."""
    folder = resolve_output_folder(spark, output)
    examples, model = _load_or_fit_churn_model(
        spark, source, folder, as_of, max_iterations, retrain, config
    )
    ranking = publish(
        churn.rank_features(examples, model), f"{folder}/churn_feature_ranking"
    )
    drivers = churn.explain_churn_risk(
        churn.score_churn(examples, model), model, reasons
    ).join(ranking, "feature")
    return drivers.select(
        "user_id",
        "region",
        "churn_probability",
        "reason_rank",
        "contribution",
        *ranking.columns,
    )


def churn_watchlist(
    spark: SparkSession,
    source: str,
    *,
    as_of: date = date(2025, 1, 1),
    min_probability: float = 0.5,
    max_iterations: int = MAX_ITERATIONS,
    config: MartConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """List active repeat customers likely to churn, using a model trained on the last complete six-month horizon."""
    training_date = churn.get_training_date(as_of)
    examples = stage(
        churn.build_churn_examples(
            Marketplace.at(spark, source), [training_date, as_of], config
        )
    )
    model = churn.fit_churn(
        churn.filter_by_snapshot_dates(examples, training_date), max_iterations
    )
    return churn.build_watchlist(
        churn.filter_by_snapshot_dates(examples, as_of), model, min_probability
    )


def churn_backtest(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    last: date = MID_2024,
    periods: int = 3,
    max_iterations: int = MAX_ITERATIONS,
    config: MartConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Run a walk-forward churn backtest, scoring each six-month period with a model trained on the previous one."""
    dates = [
        add_months(last, -churn.HORIZON_MONTHS * offset)
        for offset in reversed(range(periods))
    ]
    market = Marketplace.at(spark, source)
    examples = stage(
        churn.build_churn_examples(
            market, [churn.get_training_date(dates[0]), *dates], config
        )
    )
    scored = churn.backtest(examples, dates, max_iterations)
    metrics = evaluate_classifier(
        scored, "snapshot_date", "churned", "churn_probability"
    )
    publish(metrics, f"{resolve_output_folder(spark, output)}/churn_backtest_quality")
    return scored.select(
        "snapshot_date", "user_id", "region", "churned", "churn_probability"
    )


def loyalty_prediction(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    known_before: date = date(2024, 1, 1),
    max_iterations: int = MAX_ITERATIONS,
    retrain: bool = True,
    config: MartConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Predict each customer's probability of reaching three orders within a year, using only their first order."""
    market = Marketplace.at(spark, source)
    folder = resolve_output_folder(spark, output)
    examples = with_holdout(
        stage(loyalty.build_loyalty_examples(market, known_before, config))
    )
    store = ModelStore(spark, f"{folder}/loyalty_model", LinearModel)
    model = store.current(
        lambda: loyalty.fit_loyalty(examples.filter("NOT holdout"), max_iterations),
        retrain,
    )
    return loyalty.score_loyalty(examples, model).select(
        "user_id", "holdout", "loyal", "loyal_probability"
    )


def future_spend_prediction(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    as_of: date = MID_2024,
    max_iterations: int = MAX_ITERATIONS,
    retrain: bool = True,
    config: MartConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Predict each customer's spend over the next six months."""
    market = Marketplace.at(spark, source)
    folder = resolve_output_folder(spark, output)
    examples = with_holdout(
        stage(
            future_spend.build_spend_examples(
                get_purchases_with_spend(market, config), as_of
            )
        )
    )
    training = examples.filter("NOT holdout")
    propensity_store, amount_store = (
        ModelStore(spark, f"{folder}/spend_{part}_model", LinearModel)
        for part in ("chance", "amount")
    )
    scored = future_spend.score_spend(
        examples,
        propensity_store.current(
            lambda: future_spend.fit_propensity(training, max_iterations), retrain
        ),
        amount_store.current(lambda: future_spend.fit_amount(training), retrain),
    )
    return scored.select("user_id", "holdout", "actual_spend", "predicted_spend")
