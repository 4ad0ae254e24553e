"""Multivariate outlier detection for atypical customers, such as resellers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from martlet.functions.expressions import literal, named_exprs
from martlet.models.behaviour import ORDERING_BEHAVIOUR, standardized

# Principal components of the standardized features with variance below this are treated as constant.
_MIN_VARIANCE = 1e-11


def customer_outliers(features: DataFrame, threshold: float = 30.0) -> DataFrame:
    """Compute each known customer's squared Mahalanobis distance from the mean and flag those above ``threshold``.

    The distance is a sum of squares over the principal components of the covariance matrix. Dropping
    zero-variance components is equivalent to using the pseudo-inverse. ``features`` is read three times,
    so pass a stored or staged mart.
    """
    customers = features.filter("user_id IS NOT NULL")
    scaled = standardized(customers, ORDERING_BEHAVIOUR)
    points = customers.select("user_id", "region", *named_exprs(**scaled))
    covariances = points.selectExpr(
        *(f"coalesce(avg({a} * {b}), 0D)" for a in scaled for b in scaled)
    ).first()
    variances, components = np.linalg.eigh(
        np.reshape(covariances, (len(scaled), len(scaled)))
    )

    squared_terms = ["0D"]
    for variance, component in zip(variances, components.T):
        if variance > _MIN_VARIANCE:
            projection = " + ".join(
                f"{literal(loading)} * {name}"
                for loading, name in zip(component, scaled)
            )
            squared_terms.append(f"pow({projection}, 2) / {literal(variance)}")
    scores = points.select(
        "user_id", "region", *named_exprs(outlier_score=" + ".join(squared_terms))
    )
    return scores.select(
        "*", *named_exprs(is_outlier=f"outlier_score > {literal(threshold)}")
    )
