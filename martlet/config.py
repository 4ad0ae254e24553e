"""Marketplace labels and business rule configuration for the customer mart."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass
from pathlib import Path


@dataclass(frozen=True)
class MartConfig:
    """Labels and thresholds shared by every job. Labels must match the stored values exactly."""

    # Order statuses that the mart covers: delivered and canceled.
    delivered: str = "Доставлено"
    canceled: str = "Отменено"

    # Payment types that the mart flags: money transfer and promo code.
    money_transfer: str = "денежный перевод"
    promo_code: str = "промокод"

    # Number of top regions by volume to include in the mart.
    region_count: int = 3

    # Review scores above max_score use a larger scale and are divided by score_divisor.
    max_score: int = 5
    score_divisor: int = 10

    # Order-frequency segments as (minimum orders, label), plus a fallback label for any other count.
    segments: tuple[tuple[int, str], ...] = (
        (1, "1 заказ"),
        (2, "2 - 5 заказов"),
        (6, "6 - 10 заказов"),
        (11, "11+ заказов"),
    )
    unknown_segment: str = "Неизвестно"

    # Month names for reports, January to December.
    month_names: tuple[str, ...] = (
        "Январь",
        "Февраль",
        "Март",
        "Апрель",
        "Май",
        "Июнь",
        "Июль",
        "Август",
        "Сентябрь",
        "Октябрь",
        "Ноябрь",
        "Декабрь",
    )

    def __post_init__(self) -> None:
        thresholds = [min_orders for min_orders, _ in self.segments]
        if not thresholds or thresholds != sorted(set(thresholds)):
            raise ValueError("segments must be listed by strictly rising order count")
        if len(self.month_names) != 12:
            raise ValueError("month_names must hold twelve names")
        if self.region_count < 1 or self.score_divisor < 1:
            raise ValueError("region_count and score_divisor must be positive")

    def mart_rules(self) -> dict:
        """Return the fields that affect the mart itself, excluding report-only fields."""
        report_fields = ("segments", "unknown_segment", "month_names")
        return {
            name: value
            for name, value in asdict(self).items()
            if name not in report_fields
        }

    @classmethod
    def from_file(cls, path: str) -> MartConfig:
        """Load a config from a JSON file, using defaults for omitted fields."""
        overrides = json.loads(Path(path).read_text(encoding="utf-8"))
        return cls(
            **{name: _lists_to_tuples(value) for name, value in overrides.items()}
        )


def _lists_to_tuples(value: object) -> object:
    return (
        tuple(_lists_to_tuples(item) for item in value)
        if isinstance(value, list)
        else value
    )


DEFAULT_CONFIG = MartConfig()
