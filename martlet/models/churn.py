"""Customer churn prediction, trained on historical mart snapshots labeled with subsequent orders."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from martlet.config import DEFAULT_CONFIG, MartConfig
from martlet.functions.clock import SECONDS_PER_DAY, add_months, seconds_between
from martlet.functions.expressions import literal, sql_literals, named_exprs
from martlet.mart.snapshots import get_orders_before, build_snapshots_from_orders
from martlet.models.linear import MAX_ITERATIONS, LinearModel, fit_logistic
from martlet.models.parallel import in_parallel
from martlet.sources.marketplace import Marketplace

HORIZON_MONTHS = 6

_SNAPSHOT_TS = "CAST(snapshot_date AS timestamp_ntz)"
_RECENCY_DAYS = (
    f"({seconds_between('last_order_ts', _SNAPSHOT_TS)} / {SECONDS_PER_DAY})"
)
_TENURE_DAYS = (
    f"({seconds_between('first_order_ts', _SNAPSHOT_TS)} / {SECONDS_PER_DAY})"
)
_ORDERS_PER_DAY = f"(greatest(total_orders - 1, 0) / ({_TENURE_DAYS} + 30))"

# Model inputs, grouped by source mart feature. Counts are capped so that outliers such as
# resellers do not distort the fit.
INPUTS_BY_FEATURE = {
    "last_order_ts": {
        "log_silent_days": f"log1p({_RECENCY_DAYS})",
        "silent_days_up_to_a_year": f"least({_RECENCY_DAYS}, 365)",
        "orders_missed_at_usual_pace": f"least({_ORDERS_PER_DAY} * {_RECENCY_DAYS}, 10)",
    },
    "total_orders": {
        "log_orders": "log1p(least(total_orders, 50))",
        "is_repeat_customer": "total_orders > 1",
    },
    "lifetime_seconds": {
        "log_lifetime_days": f"log1p(lifetime_seconds / {SECONDS_PER_DAY})"
    },
    "avg_order_rating": {
        "is_unrated": "num_orders_with_rating = 0",
        "rating": "if(num_orders_with_rating = 0, 4, least(greatest(avg_order_rating, 1), 5))",
    },
    "canceled_orders_ratio": {"cancel_share": "coalesce(canceled_orders_ratio, 0)"},
    "avg_order_cost": {"log_order_cost": "log1p(greatest(avg_order_cost, 0))"},
    "num_installment_orders": {
        "installment_share": "num_installment_orders / greatest(total_orders, 1)"
    },
    "num_orders_with_promo": {
        "promo_share": "num_orders_with_promo / greatest(total_orders, 1)"
    },
    "used_money_transfer": {"paid_by_transfer": "used_money_transfer"},
}


def build_churn_examples(
    market: Marketplace, dates: Sequence[date], config: MartConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Build labeled mart snapshots for each date, excluding rows with a null ``user_id``.

    ``churned`` is 1 if the customer has no eligible order in any region within the horizon starting on that date.
    """
    horizon_end = f"CAST(add_months(snapshot_date, {HORIZON_MONTHS}) AS timestamp_ntz)"
    orders = get_orders_before(
        market, add_months(max(dates), HORIZON_MONTHS), config, len(dates)
    )
    retained_users = (
        orders.select(
            "user_id",
            "order_purchase_ts",
            *named_exprs(snapshot_date=f"explode(array({sql_literals(dates)}))"),
        )
        .filter(
            f"order_purchase_ts >= {_SNAPSHOT_TS} AND order_purchase_ts < {horizon_end}"
        )
        .selectExpr("snapshot_date", "user_id", "true AS returned")
        .distinct()
    )
    snapshots = build_snapshots_from_orders(orders, market, dates, config).filter(
        "user_id IS NOT NULL"
    )
    outcomes = snapshots.join(retained_users, ["snapshot_date", "user_id"], "left")
    return outcomes.select("*", *named_exprs(churned="if(returned, 0, 1)")).drop(
        "returned"
    )


def fit_churn(examples: DataFrame, max_iterations: int = MAX_ITERATIONS) -> LinearModel:
    """Fit a logistic regression for ``churned`` using only snapshot features."""
    inputs = {
        name: expr
        for group in INPUTS_BY_FEATURE.values()
        for name, expr in group.items()
    }
    return fit_logistic(examples, inputs, "churned", max_iterations)


def score_churn(snapshot: DataFrame, model: LinearModel) -> DataFrame:
    """Add a ``churn_probability`` column to ``snapshot``."""
    return snapshot.select("*", *named_exprs(churn_probability=model.probability()))


def get_training_date(scoring_date: date) -> date:
    """Return the latest snapshot date whose labels are fully observed by ``scoring_date``."""
    return add_months(scoring_date, -HORIZON_MONTHS)


def filter_by_snapshot_dates(examples: DataFrame, *dates: date) -> DataFrame:
    """Filter ``examples`` to the given snapshot dates."""
    return examples.filter(f"snapshot_date IN ({sql_literals(dates)})")


def backtest(
    examples: DataFrame, dates: Sequence[date], max_iterations: int = MAX_ITERATIONS
) -> DataFrame:
    """Score each date's examples with a model trained only on the snapshot given by ``get_training_date``."""
    fit = partial(fit_churn, max_iterations=max_iterations)
    models = in_parallel(
        examples.sparkSession,
        fit,
        [filter_by_snapshot_dates(examples, get_training_date(day)) for day in dates],
    )
    cases = " ".join(
        f"WHEN {literal(day)} THEN {model.probability()}"
        for day, model in zip(dates, models)
    )
    return filter_by_snapshot_dates(examples, *dates).select(
        "*", *named_exprs(churn_probability=f"CASE snapshot_date {cases} END")
    )


def rank_features(snapshot: DataFrame, model: LinearModel) -> DataFrame:
    """Rank mart features by ``feature_influence``, their mean absolute contribution across all customers."""
    influence_exprs = {
        feature: f"avg(abs({model.effect(inputs)}))"
        for feature, inputs in INPUTS_BY_FEATURE.items()
    }
    influence = snapshot.agg(*named_exprs(**influence_exprs)).unpivot(
        [], list(influence_exprs), "feature", "feature_influence"
    )
    return influence.select(
        "*",
        *named_exprs(
            feature_rank="row_number() OVER (ORDER BY feature_influence DESC, feature)"
        ),
    )


def explain_churn_risk(
    snapshot: DataFrame, model: LinearModel, reasons: int = 3
) -> DataFrame:
    """Explode ``snapshot`` to one row per top churn driver, adding ``reason_rank``, ``feature`` and ``contribution``.

    A contribution is the feature's effect on the log-odds of churn relative to the average customer.
    Contributions are exactly additive in a linear model. Up to ``reasons`` of the largest positive
    contributions are returned. The top one is kept regardless of sign so that every customer appears.
    """
    contribution_structs = ", ".join(
        f"struct({model.effect(inputs)} AS contribution, {literal(feature)} AS feature)"
        for feature, inputs in INPUTS_BY_FEATURE.items()
    )
    top_reasons = f"posexplode(slice(sort_array(array({contribution_structs}), false), 1, {reasons})) AS (place, reason)"
    return (
        snapshot.selectExpr("*", top_reasons)
        .filter("place = 0 OR reason.contribution > 0")
        .select(
            *snapshot.columns,
            *named_exprs(reason_rank="place + 1"),
            "reason.feature",
            "reason.contribution",
        )
    )


def build_watchlist(
    snapshot: DataFrame, model: LinearModel, min_probability: float = 0.5
) -> DataFrame:
    """Return repeat customers who ordered in the last horizon but are likely to churn, with their spend at risk.

    ``spend_at_risk`` is the churn probability times the average spend per horizon since the first order.
    """
    lookback_start = (
        f"CAST(add_months(snapshot_date, -{HORIZON_MONTHS}) AS timestamp_ntz)"
    )
    num_horizons = f"greatest({_TENURE_DAYS} / {HORIZON_MONTHS * 365.25 / 12}, 1)"
    active = snapshot.filter(
        f"total_orders > 1 AND total_order_costs > 0 AND last_order_ts >= {lookback_start}"
    )
    at_risk = score_churn(active, model).filter(
        f"churn_probability >= {min_probability}"
    )
    return explain_churn_risk(at_risk, model, reasons=1).select(
        "user_id",
        "region",
        "total_orders",
        "last_order_ts",
        "churn_probability",
        *named_exprs(
            spend_at_risk=f"churn_probability * total_order_costs / {num_horizons}",
            main_reason="feature",
        ),
    )
