"""Single source of truth for the marketplace's row-level business rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import IntegralType

from martlet.config import MartConfig
from martlet.functions.expressions import literal, sql_literals

# The item cost is null if either amount is null.
ITEM_COST = "price + delivery_cost"


def is_delivered(config: MartConfig) -> str:
    """Return a predicate matching delivered order rows."""
    return f"(order_status = {literal(config.delivered)})"


def is_canceled(config: MartConfig) -> str:
    """Return a predicate matching canceled order rows."""
    return f"(order_status = {literal(config.canceled)})"


def is_eligible(config: MartConfig) -> str:
    """Return a predicate matching the order rows included in analytics: delivered or canceled."""
    return f"(order_status IN ({sql_literals([config.delivered, config.canceled])}))"


def rescaled_score(reviews: DataFrame, config: MartConfig) -> str:
    """Rescale review scores above ``max_score``. 45 becomes 4 in an integer column, and 4.5 otherwise."""
    rescaled = f"CAST(review_score DIV {config.score_divisor} AS int)"
    if not isinstance(reviews.schema["review_score"].dataType, IntegralType):
        rescaled = f"review_score / {config.score_divisor}"
    return f"if(review_score > {config.max_score}, {rescaled}, review_score)"


def payment_flag_conditions(config: MartConfig) -> dict[str, str]:
    """Map each order flag to the condition under which a payment row sets it."""
    return {
        "used_money_transfer": f"payment_type = {literal(config.money_transfer)} AND payment_sequential = 1",
        "used_installments": "payment_installments > 1",
        "used_promocode": f"payment_type = {literal(config.promo_code)}",
    }


def segment_label(
    order_count: str, config: MartConfig, default_label: str | None = None
) -> str:
    """Return a CASE expression that maps ``order_count`` to its order-frequency segment label."""
    when_clauses = " ".join(
        f"WHEN {order_count} >= {min_orders} THEN {literal(label)}"
        for min_orders, label in reversed(config.segments)
    )
    return f"CASE {when_clauses} ELSE {literal(default_label or config.unknown_segment)} END"
