"""Date and time arithmetic on timestamps without a time zone (``timestamp_ntz``).

``timestampdiff`` and ``date_trunc`` convert these values through the session time zone and are an hour
off around daylight-saving transitions. Subtraction and casts to ``date`` are time zone independent.
"""

from __future__ import annotations

from calendar import monthrange
from datetime import date

SECONDS_PER_DAY = 86_400


def to_utc(timestamp_ltz: str) -> str:
    """Convert a time-zone-aware timestamp to ``timestamp_ntz`` in UTC, regardless of the session time zone."""
    return f"(TIMESTAMP_NTZ '1970-01-01 00:00:00' + INTERVAL '0.000001' SECOND * unix_micros({timestamp_ltz}))"


def seconds_between(start: str, end: str) -> str:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return f"CAST({end} - {start} AS bigint)"


def whole_days(seconds: str) -> str:
    """Convert ``seconds`` to complete 24-hour periods, which may be fewer than the calendar days crossed."""
    return f"({seconds} DIV {SECONDS_PER_DAY})"


def day_of(timestamp: str) -> str:
    """Cast ``timestamp`` to a date."""
    return f"CAST({timestamp} AS date)"


def month_start(timestamp: str) -> str:
    """Truncate ``timestamp`` to the first day of its month."""
    return f"trunc({day_of(timestamp)}, 'month')"


def month_index(timestamp: str) -> str:
    """Return an index that increases by one with each calendar month."""
    return f"(year({timestamp}) * 12 + month({timestamp}))"


def time_bucket(timestamp: str, bucket_seconds: int) -> str:
    """Return the bucket index of ``timestamp``, using fixed-width buckets of ``bucket_seconds``."""
    since_year_zero = seconds_between("TIMESTAMP_NTZ '0000-01-01 00:00:00'", timestamp)
    return f"({since_year_zero} DIV {bucket_seconds})"


def day_start(day: date) -> str:
    """Return a ``timestamp_ntz`` literal for the start of ``day``."""
    return f"TIMESTAMP_NTZ '{day.isoformat()} 00:00:00'"


def in_time_range(timestamp: str, start: date, end: date) -> str:
    """Return a predicate that checks whether ``timestamp`` is in the half-open range ``[start, end)``."""
    return f"({timestamp} >= {day_start(start)} AND {timestamp} < {day_start(end)})"


def add_months(day: date, months: int) -> date:
    """Add ``months`` to ``day``, clamping to the last day of the target month."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, min(day.day, monthrange(year, month + 1)[1]))
