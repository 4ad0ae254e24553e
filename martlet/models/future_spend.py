"""Prediction of each customer's spend over the forecast horizon.

Most customers spend nothing, so this is a two-part (hurdle) model: the probability of spending,
multiplied by the expected amount conditional on spending.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame

from martlet.functions.clock import (
    SECONDS_PER_DAY,
    day_start,
    add_months,
    seconds_between,
    in_time_range,
)
from martlet.functions.decimals import cast_money
from martlet.functions.expressions import named_exprs
from martlet.models.linear import MAX_ITERATIONS, LinearModel, fit_linear, fit_logistic

HORIZON_MONTHS = 6

# Natural log of the largest amount that the money type can represent.
_MAX_LOG_SPEND = 41

PROPENSITY_INPUTS = {
    "log_silent_days": "log1p(silent_days)",
    "root_silent_days": "sqrt(silent_days)",
    "log_tenure_days": "log1p(tenure_days)",
    "log_orders": "ln(least(past_orders, 50))",
    "is_repeat_customer": "past_orders > 1",
    "log_recent_orders": "log1p(least(recent_orders, 50))",
    "orders_missed_at_usual_pace": "least((past_orders - 1) * silent_days / (tenure_days + 30), 10)",
    "cancel_share": "canceled_orders / past_orders",
    "has_paid": "usual_spend IS NOT NULL",
    "log_usual_spend": "coalesce(log1p(usual_spend), 7)",
}

# Propensity saturates for the most active customers, but spend keeps growing with orders, so drop the cap.
AMOUNT_INPUTS = PROPENSITY_INPUTS | {"log_recent_orders": "log1p(recent_orders)"}


def build_spend_examples(purchases: DataFrame, as_of: date) -> DataFrame:
    """Aggregate each existing customer's purchases before ``as_of``, labeled with ``actual_spend`` over the horizon."""
    is_past = f"purchase_ts < {day_start(as_of)}"
    is_recent = in_time_range("purchase_ts", add_months(as_of, -HORIZON_MONTHS), as_of)
    in_horizon = in_time_range("purchase_ts", as_of, add_months(as_of, HORIZON_MONTHS))
    age_days = f"{seconds_between('purchase_ts', day_start(as_of))} / {SECONDS_PER_DAY}"
    summary_exprs = named_exprs(
        past_orders=f"count_if({is_past})",
        recent_orders=f"count_if({is_recent})",
        canceled_orders=f"count_if({is_past} AND canceled)",
        silent_days=f"min({age_days}) FILTER (WHERE {is_past})",
        tenure_days=f"max({age_days}) FILTER (WHERE {is_past})",
        usual_spend=f"avg(double(spend)) FILTER (WHERE {is_past} AND spend > 0)",
        actual_spend=cast_money(f"sum(if({in_horizon}, spend, 0))"),
    )
    return purchases.groupBy("user_id").agg(*summary_exprs).filter("past_orders > 0")


def fit_propensity(
    examples: DataFrame, max_iterations: int = MAX_ITERATIONS
) -> LinearModel:
    """Fit a logistic regression for whether a customer has positive spend."""
    return fit_logistic(examples, PROPENSITY_INPUTS, "actual_spend > 0", max_iterations)


def fit_amount(examples: DataFrame) -> LinearModel:
    """Fit a model for the log of mean spend among customers with positive spend.

    Regressing on log spend estimates the geometric mean, which is below the arithmetic mean. Duan's
    smearing factor, the mean of the exponentiated residuals, corrects this retransformation bias.
    """
    spenders = examples.filter("actual_spend > 0")
    log_model = fit_linear(spenders, AMOUNT_INPUTS, "ln(actual_spend)")
    log_smearing = spenders.selectExpr(
        f"coalesce(ln(avg(actual_spend / exp({log_model.score()}))), 0D)"
    ).first()[0]
    return replace(log_model, baseline=log_model.baseline + log_smearing)


def score_spend(
    examples: DataFrame, propensity_model: LinearModel, amount_model: LinearModel
) -> DataFrame:
    """Add a ``predicted_spend`` column to ``examples``."""
    expected_spend = f"{propensity_model.probability()} * exp(least({amount_model.score()}, {_MAX_LOG_SPEND}))"
    return examples.select("*", *named_exprs(predicted_spend=expected_spend))
