"""Data quality audits of the mart's inputs: labels, payment sequence numbers, review scales and load times."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import lower, pandas_udf, trim

from martlet.config import DEFAULT_CONFIG, MartConfig
from martlet.functions.clock import day_of, month_start
from martlet.functions.expressions import literal, named_exprs
from martlet.functions.rules import rescaled_score
from martlet.operators.joins import union_by_name
from martlet.sources.marketplace import Marketplace

LABEL_COLUMNS = {
    "users": "region",
    "orders": "order_status",
    "payments": "payment_type",
}


def label_variants(market: Marketplace) -> DataFrame:
    """Find label spellings that differ from the most common one only in case, padding or Unicode form.

    Spark has no Unicode normalization, so that step runs in a pandas UDF, on the distinct spellings only.
    """

    @pandas_udf("string")
    def normalize_nfkc(text: pd.Series) -> pd.Series:
        return text.str.normalize("NFKC")

    labels = union_by_name(
        market.table(role).select(
            *named_exprs(column_name=literal(column), spelling=column)
        )
        for role, column in LABEL_COLUMNS.items()
    )
    spellings = (
        labels.dropna()
        .groupBy("column_name", "spelling")
        .agg(*named_exprs(row_count="count(*)"))
    )
    most_common_template = "first({}) OVER (PARTITION BY column_name, plain ORDER BY row_count DESC, spelling)"
    return (
        spellings.withColumn("plain", trim(lower(normalize_nfkc("spelling"))))
        .select(
            "column_name",
            "spelling",
            *named_exprs(
                usual_spelling=most_common_template.format("spelling"),
                row_count="row_count",
                usual_row_count=most_common_template.format("row_count"),
            ),
        )
        .where("spelling != usual_spelling")
    )


def payment_sequence_audit(payments: DataFrame) -> DataFrame:
    """Find orders whose n payments are not numbered 1 to n, and count invalid, duplicate and missing numbers."""
    valid_number = named_exprs(
        number="if(payment_sequential >= 1, payment_sequential, NULL)"
    )
    measures = named_exprs(
        payment_rows="count(*)",
        invalid_rows="count(*) - count(number)",
        repeated_rows="count(number) - count(DISTINCT number)",
        missing_numbers="coalesce(max(number), 0) - count(DISTINCT number)",
        has_first="min(number) <=> 1",
    )
    sequence_numbers = payments.where("order_id IS NOT NULL").select(
        "order_id", *valid_number
    )
    return (
        sequence_numbers.groupBy("order_id")
        .agg(*measures)
        .where("invalid_rows + repeated_rows + missing_numbers > 0")
    )


def review_scale_audit(
    reviews: DataFrame, config: MartConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Count scores on the 10x scale per review month, and report the mean before and after rescaling."""
    rescaled = rescaled_score(reviews, config)
    return reviews.groupBy(*named_exprs(review_month=month_start("review_ts"))).agg(
        *named_exprs(
            reviews="count(*)",
            null_scores="count_if(review_score IS NULL)",
            tenfold_scores=f"count_if(review_score > {config.max_score})",
            out_of_range_scores=f"count_if({rescaled} NOT BETWEEN 1 AND {config.max_score})",
            raw_mean="avg(review_score)",
            rescaled_mean=f"avg({rescaled})",
        )
    )


def late_order_report(orders: DataFrame) -> DataFrame:
    """Report ingestion lag per purchase date. Lag is measured to an order's first load, so reloads are not late."""
    order_lags = (
        orders.where("order_id IS NOT NULL AND order_purchase_ts IS NOT NULL")
        .groupBy("order_id")
        .agg(
            *named_exprs(
                purchase_date=day_of("min(order_purchase_ts)"),
                delay="min(loaded_ts) - min(order_purchase_ts)",
            )
        )
    )
    return order_lags.groupBy("purchase_date").agg(
        *named_exprs(
            order_count="count(*)",
            late_over_hour="count_if(delay > INTERVAL 1 HOUR)",
            late_over_day="count_if(delay > INTERVAL 24 HOURS)",
            late_over_week="count_if(delay > INTERVAL 168 HOURS)",
            max_lag_seconds="greatest(CAST(max(delay) AS bigint), 0L)",
        )
    )
