"""Heavy-hitter detection without counting every distinct value."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from martlet.functions.expressions import literal, named_exprs
from martlet.operators.joins import union_by_name
from martlet.sources.marketplace import Marketplace
from martlet.sources.schemas import SCHEMAS

_KEY_COLUMNS = {"orders": "buyer_id", "items": "order_id", "users": "region"}


def find_heavy_hitters(df: DataFrame, column: str, one_in: int = 100) -> DataFrame:
    """Return the values that account for at least ``1 / one_in`` of non-null rows, as ``key_value, approx_rows``.

    The first pass builds a frequent-items summary, which may have false positives but no false negatives.
    The second pass counts only those candidates, so only a few hundred rows per task are shuffled.
    """
    values = df.filter(f"{column} IS NOT NULL").select(*named_exprs(value=column))
    summary = values.freqItems(["value"], support=1 / (2 * one_in))
    # The summary holds at most 2 * one_in values, which bounds the size of the broadcast and the window.
    candidates = broadcast(summary.selectExpr("explode(value_freqItems) AS candidate"))
    grouped = values.join(candidates, expr("value = candidate"), "left").groupBy(
        "candidate"
    )
    return (
        grouped.agg(
            *named_exprs(approx_rows="count(*)", all_rows="sum(count(*)) OVER ()")
        )
        .filter(f"candidate IS NOT NULL AND approx_rows * {one_in} >= all_rows")
        .selectExpr("CAST(candidate AS string) AS key_value", "approx_rows")
    )


def find_heavy_keys(market: Marketplace, one_in: int = 100) -> DataFrame:
    """Find the heavy hitters in ``orders.buyer_id``, ``items.order_id`` and ``users.region``."""
    return union_by_name(
        find_heavy_hitters(market.table(role), column, one_in).select(
            *named_exprs(source_column=literal(f"{SCHEMAS[role].name}.{column}")), "*"
        )
        for role, column in _KEY_COLUMNS.items()
    )
