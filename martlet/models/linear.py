"""Logistic and linear regression, fitted with MLlib on all rows and scored with SQL expressions."""

from __future__ import annotations

import math
import warnings
from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Row

from martlet.functions.expressions import literal, named_exprs

# Light L2 regularization keeps weights stable with correlated inputs or small samples.
_L2_REG_PARAM = 1e-3

MAX_ITERATIONS = 200


@dataclass(frozen=True)
class LinearModel:
    """A model whose score is ``baseline`` plus a weighted sum of input expressions centered on their training means."""

    inputs: dict[str, str]
    means: dict[str, float]
    weights: dict[str, float]
    baseline: float
    converged: bool = True

    def effect(self, names: Iterable[str]) -> str:
        """Return SQL for the named inputs' contribution to the score, relative to the average training row."""
        terms = (
            f"{literal(self.weights[n])} * (double({self.inputs[n]}) - {literal(self.means[n])})"
            for n in names
        )
        return f"({' + '.join(terms)})"

    def score(self) -> str:
        """Return SQL for a linear model's prediction or a logistic model's log-odds."""
        return f"({literal(self.baseline)} + {self.effect(self.inputs)})"

    def probability(self) -> str:
        """Return SQL for a logistic model's predicted probability."""
        return f"(1 / (1 + exp(-{self.score()})))"


def fit_logistic(
    df: DataFrame,
    inputs: dict[str, str],
    label: str,
    max_iterations: int = MAX_ITERATIONS,
) -> LinearModel:
    """Fit a logistic regression of a binary ``label`` on ``inputs``, whose expressions must never be null.

    If either class is missing, the model predicts a Laplace-smoothed constant rate.
    A fit that reaches ``max_iterations`` emits a warning and sets ``converged=False``.
    """
    training, summary = _build_training_set(df, inputs, label)
    if summary.lowest == summary.highest:
        positives = summary.rows * (summary.lowest or 0.0)
        return _model(
            inputs,
            summary,
            [0.0] * len(inputs),
            math.log((positives + 1) / (summary.rows - positives + 1)),
        )
    fitted = LogisticRegression(
        family="binomial", regParam=_L2_REG_PARAM, maxIter=max_iterations, tol=1e-4
    ).fit(training)
    model = _model(
        inputs, summary, fitted.coefficients.toArray().tolist(), fitted.intercept
    )
    if fitted.summary.totalIterations < max_iterations:
        return model
    warnings.warn(
        f"the model of {label} did not converge in {max_iterations} iterations",
        stacklevel=2,
    )
    return replace(model, converged=False)


def fit_linear(df: DataFrame, inputs: dict[str, str], label: str) -> LinearModel:
    """Fit a linear regression of a numeric ``label`` on ``inputs`` with a single-pass least-squares solver."""
    training, summary = _build_training_set(df, inputs, label)
    if summary.lowest == summary.highest:
        return _model(inputs, summary, [0.0] * len(inputs), summary.lowest or 0.0)
    fitted = LinearRegression(solver="normal", regParam=_L2_REG_PARAM).fit(training)
    return _model(
        inputs, summary, fitted.coefficients.toArray().tolist(), fitted.intercept
    )


def _build_training_set(
    df: DataFrame, inputs: dict[str, str], label: str
) -> tuple[DataFrame, Row]:
    numeric_df = df.select(
        *named_exprs(
            **{
                name: f"double({expr})"
                for name, expr in (inputs | {"label": label}).items()
            }
        )
    )
    means = ", ".join(f"coalesce(avg({name}), 0D)" for name in inputs)
    summary = numeric_df.agg(
        *named_exprs(
            rows="count(*)",
            lowest="min(label)",
            highest="max(label)",
            means=f"array({means})",
        )
    )
    assembled = VectorAssembler(inputCols=list(inputs), outputCol="features").transform(
        numeric_df
    )
    return assembled.select("features", "label"), summary.first()


def _model(
    inputs: dict[str, str], summary: Row, weights: list[float], intercept: float
) -> LinearModel:
    baseline = intercept + sum(
        weight * mean for weight, mean in zip(weights, summary.means)
    )
    return LinearModel(
        inputs, dict(zip(inputs, summary.means)), dict(zip(inputs, weights)), baseline
    )
