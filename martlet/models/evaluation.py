"""Train/holdout splitting and classifier evaluation metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame

from martlet.functions.decimals import fraction
from martlet.functions.expressions import named_exprs

# Probabilities are bucketed into this many bands to avoid ranking them in a single window partition.
_ROC_BANDS = 100_000


def with_holdout(df: DataFrame, num_buckets: int = 5) -> DataFrame:
    """Add a ``holdout`` flag for one in ``num_buckets`` customers, deterministic across runs and regions.

    Holdout rows are only excluded from training; they are still kept and scored.
    """
    split_key = (
        "xxhash64(user_id)" if dict(df.dtypes)["user_id"] == "string" else "user_id"
    )
    return df.select("*", *named_exprs(holdout=f"{split_key} % {num_buckets} = 0"))


def evaluate_classifier(
    scored: DataFrame, group_col: str, label_col: str, probability_col: str
) -> DataFrame:
    """Compute ranking and calibration metrics for a binary classifier, grouped by ``group_col``.

    ROC AUC is exact, with ties counting as half: a positive row outranks the lower-scored negatives in its
    own probability band and all negatives in lower bands.
    """
    sum_terms = {
        "positives": label_col,
        "negatives": f"1 - {label_col}",
        "predicted": probability_col,
        "squared_error": f"pow({probability_col} - {label_col}, 2)",
    }
    by_score = scored.groupBy(
        group_col,
        probability_col,
        *named_exprs(band=f"floor({probability_col} * {_ROC_BANDS})"),
    )
    by_score = by_score.agg(
        *named_exprs(**{name: f"sum({term})" for name, term in sum_terms.items()})
    )
    in_band_negatives = f"sum(negatives) OVER (PARTITION BY {group_col}, band ORDER BY {probability_col}) - negatives / 2"
    by_band = by_score.select(
        "*", *named_exprs(wins=f"positives * ({in_band_negatives})")
    ).groupBy(group_col, "band")
    by_band = by_band.agg(
        *named_exprs(**{name: f"sum({name})" for name in (*sum_terms, "wins")})
    )

    lower_band_negatives = f"double(sum(negatives) OVER (PARTITION BY {group_col} ORDER BY band) - negatives)"
    row_count = "sum(positives + negatives)"
    metrics = named_exprs(
        scored_rows=row_count,
        observed_rate=fraction("sum(positives)", row_count),
        predicted_rate=fraction("sum(predicted)", row_count),
        mean_squared_error=fraction("sum(squared_error)", row_count),
        roc_area=fraction(
            "sum(wins + positives * below)", "double(sum(positives)) * sum(negatives)"
        ),
    )
    return (
        by_band.select("*", *named_exprs(below=lower_band_negatives))
        .groupBy(group_col)
        .agg(*metrics)
    )
