"""Exact quantiles without collecting a group's values into a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame

from martlet.functions.expressions import named_exprs
from martlet.operators.running import (
    WindowMeasure,
    with_window_measures,
    group_sum,
    sum_preceding,
)


def rank_values(
    df: DataFrame, group_by: Sequence[str], weight: str = "1", **measures: WindowMeasure
) -> DataFrame:
    """Return one row per group and distinct ``value``, including null, with rank counts and any extra ``measures``.

    ``value_rows`` is the value's row count, weighted by ``weight``. ``rows_below`` counts the group's
    smaller non-null values, and ``present_rows`` counts all of its non-null values.
    """
    value_counts = df.groupBy(*group_by, "value").agg(
        *named_exprs(value_rows=f"sum({weight})")
    )
    non_null_count = "if(value IS NULL, 0, value_rows)"
    rank_measures = {
        "rows_below": sum_preceding(non_null_count),
        "present_rows": group_sum(non_null_count),
    }
    return with_window_measures(
        value_counts, group_by, ["value"], **rank_measures, **measures
    )


def quantile(share: Fraction) -> str:
    """Build an aggregate over ``rank_values`` output for the value at 1-based ascending rank ceil(share * n)."""
    rank_condition = f"(rows_below + value_rows) * {share.denominator} >= present_rows * {share.numerator}"
    return f"min(value) FILTER (WHERE {rank_condition})"


def quantile_boundaries_expr(num_buckets: int) -> str:
    """Build an aggregate over ``rank_values`` output for the array of equal-frequency bucket boundaries."""
    return f"array({', '.join(quantile(Fraction(i, num_buckets)) for i in range(1, num_buckets))})"
