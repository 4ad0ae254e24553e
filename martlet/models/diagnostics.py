"""Pre-modelling diagnostics for the mart's numeric features: distribution, drift and correlation."""

from __future__ import annotations

from fractions import Fraction
from itertools import combinations

from pyspark.sql import DataFrame

from martlet.functions.decimals import fraction
from martlet.functions.expressions import sql_literals, named_exprs
from martlet.mart.features import NUMERIC_FEATURES
from martlet.operators.joins import union_by_name
from martlet.operators.quantiles import quantile, rank_values
from martlet.operators.running import with_window_measures, group_sum, sum_preceding

# Cast each feature to double, and convert the sentinel rating for unrated customers back to null.
_FEATURE_EXPRS = {feature: f"double({feature})" for feature in NUMERIC_FEATURES} | {
    "avg_order_rating": "if(num_orders_with_rating > 0, double(avg_order_rating), NULL)"
}
_FEATURE_VALUES_ARRAY = f"array({', '.join(_FEATURE_EXPRS.values())})"
_FEATURE_NAMES_ARRAY = f"array({sql_literals(NUMERIC_FEATURES)})"
_SUMMARY_STATS_TEMPLATE = "struct(avg({0}) AS mean, var_pop({0}) AS variance, min({0}) AS low, max({0}) AS high)"

# Lower bound on a bin's share, to avoid log(0) for empty bins.
_MIN_BIN_SHARE = 0.0001


def feature_summary(features: DataFrame) -> DataFrame:
    """Compute null counts, range, mean, standard deviation, and exact median and p99 per region and feature."""
    values = features.selectExpr(
        "region", f"posexplode({_FEATURE_VALUES_ARRAY}) AS (number, value)"
    )
    ranked = rank_values(
        values, ["region", "number"], value_total=group_sum("value * value_rows")
    )
    mean = fraction("value_total", "present_rows")
    variance = fraction(
        f"sum(value_rows * pow(value - {mean}, 2))", "max(present_rows)"
    )
    return ranked.groupBy(
        "region", *named_exprs(feature=f"{_FEATURE_NAMES_ARRAY}[number]")
    ).agg(
        *named_exprs(
            present_rows="max(present_rows)",
            missing_rows="sum(if(value IS NULL, value_rows, 0))",
            min_value="min(value)",
            max_value="max(value)",
            mean_value=f"max({mean})",
            stddev_value=f"if(count(value) = 1, 0D, sqrt({variance}))",
            median_value=quantile(Fraction(1, 2)),
            p99_value=quantile(Fraction(99, 100)),
        )
    )


def feature_drift(
    features: DataFrame, base_year: int, recent_year: int, num_bins: int = 10
) -> DataFrame:
    """Compute each feature's population stability index (PSI) between two yearly acquisition cohorts.

    Bin edges are the base year's exact quantiles, with a separate bin for nulls. A value's bin follows
    from the fraction of base-year values below it, so a single ordered pass bins both cohorts without
    looking up the edges.
    """
    value_exprs = ", ".join(f"double({feature})" for feature in NUMERIC_FEATURES)
    values = features.filter(
        f"year(first_order_ts) IN ({base_year}, {recent_year})"
    ).selectExpr(
        "year(first_order_ts) AS won",
        f"posexplode(array({value_exprs})) AS (number, value)",
    )
    counts = (
        _add_placeholder_rows(values, len(NUMERIC_FEATURES))
        .groupBy("number", "value")
        .agg(
            *named_exprs(
                base=f"count_if(won = {base_year})",
                recent=f"count_if(won = {recent_year})",
            )
        )
    )
    non_null_count = "if(value IS NULL, 0, base)"
    ranked = with_window_measures(
        counts,
        ["number"],
        ["value"],
        below=sum_preceding(non_null_count),
        present=group_sum(non_null_count),
    )
    bin_index = f"if(value IS NULL, NULL, least(below * {num_bins} DIV greatest(present, 1), {num_bins - 1}))"
    binned = ranked.groupBy("number", *named_exprs(bin=bin_index)).agg(
        *named_exprs(
            base="sum(base)",
            recent="sum(recent)",
            base_rows="sum(sum(base)) OVER (PARTITION BY number)",
            recent_rows="sum(sum(recent)) OVER (PARTITION BY number)",
        )
    )
    base_share, recent_share = (
        f"greatest({fraction(cohort, f'{cohort}_rows')}, {_MIN_BIN_SHARE})"
        for cohort in ("base", "recent")
    )
    psi = f"if(base_rows > 0 AND recent_rows > 0, sum(({recent_share} - {base_share}) * ln({recent_share} / {base_share})), NULL)"
    return binned.groupBy(
        *named_exprs(feature=f"{_FEATURE_NAMES_ARRAY}[number]"),
        "base_rows",
        "recent_rows",
    ).agg(*named_exprs(psi=psi))


def feature_correlations(features: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of each feature pair over pairwise-complete rows; null if either is constant.

    Rows are pre-aggregated map-side into one summary per null pattern. Each feature pair then pools the
    moments of the patterns in which both features are non-null.
    """
    num_features = len(NUMERIC_FEATURES)
    pairs = list(combinations(range(num_features), 2))
    covariances = (
        f"covar_pop({NUMERIC_FEATURES[i]}, {NUMERIC_FEATURES[j]})" for i, j in pairs
    )
    summary_exprs = named_exprs(
        n="count(*)",
        moments=f"array({', '.join(map(_SUMMARY_STATS_TEMPLATE.format, NUMERIC_FEATURES))})",
        covariances=f"array({', '.join(covariances)})",
    )
    null_bitmask = named_exprs(
        pattern=" + ".join(
            f"if({name} IS NULL, {1 << bit}, 0)"
            for bit, name in enumerate(_FEATURE_EXPRS)
        )
    )
    pair_ids = f"array({sql_literals(i * num_features + j for i, j in pairs)})"
    summaries = (
        features.select(*named_exprs(**_FEATURE_EXPRS))
        .groupBy(*null_bitmask)
        .agg(*summary_exprs)
        .selectExpr(
            "n",
            "moments",
            f"inline(arrays_zip({pair_ids}, covariances)) AS (number, covariance)",
        )
        .select(
            "*",
            *named_exprs(
                a=f"moments[int(number DIV {num_features})]",
                b=f"moments[number % {num_features}]",
            ),
        )
    )
    pair_window = "OVER (PARTITION BY number)"
    mean_shifts = {
        f"{side}_shift": f"{side}.mean - sum(n * {side}.mean) {pair_window} / sum(n) {pair_window}"
        for side in "ab"
    }
    pair_stats = summaries.filter("covariance IS NOT NULL").select(
        "*", *named_exprs(**mean_shifts)
    )

    sum_squares_product = " * ".join(
        f"sum(n * ({side}.variance + pow({side}_shift, 2)))" for side in "ab"
    )
    pearson = fraction(
        "sum(n * (covariance + a_shift * b_shift))", f"sqrt({sum_squares_product})"
    )
    both_non_constant = "min(a.low) < max(a.high) AND min(b.low) < max(b.high)"
    metrics = named_exprs(
        pair_rows="coalesce(sum(n), 0)",
        correlation=f"if({both_non_constant}, greatest(-1, least(1, {pearson})), NULL)",
    )
    index_a = f"int(number DIV {num_features})"
    index_b = f"number % {num_features}"
    names = f"{_FEATURE_NAMES_ARRAY}[{index_a}], {_FEATURE_NAMES_ARRAY}[{index_b}]"
    return (
        _add_placeholder_rows(pair_stats, num_features * num_features)
        .groupBy("number")
        .agg(*metrics)
        .filter(f"{index_a} < {index_b}")
        .select(
            *named_exprs(feature_a=f"least({names})", feature_b=f"greatest({names})"),
            "pair_rows",
            "correlation",
        )
    )


def _add_placeholder_rows(df: DataFrame, count: int) -> DataFrame:
    """Add an otherwise null row for each ``number`` below ``count``, so that empty groups appear in the output."""
    return union_by_name(
        [
            df,
            df.sparkSession.range(count, numPartitions=1).selectExpr(
                "int(id) AS number"
            ),
        ]
    )
