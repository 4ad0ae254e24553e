"""Helpers for using Spark SQL expression strings in DataFrame calls.

Jobs use the DataFrame API for query structure and SQL strings for expressions. Each expression then
costs one JVM call rather than one per operator, which keeps wide plans fast to build.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark applies ${name} variable substitution even inside quotes, so the dollar sign is escaped too.
_ESCAPES = str.maketrans({"\\": r"\\", "'": r"\'", "$": r"\u0024"})


def named_exprs(**exprs: str) -> list[Column]:
    """Build one aliased column per ``name="SQL expression"`` argument, for ``select`` and ``agg``."""
    return [F.expr(f"{expr} AS {name}") for name, expr in exprs.items()]


def literal(value: str | int | float | date) -> str:
    """Format ``value`` as a Spark SQL literal."""
    if isinstance(value, str):
        return f"'{value.translate(_ESCAPES)}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, float):
        return f"({float(value)!r}D)"
    return str(int(value))


def sql_literals(values: Iterable[str | int | float | date]) -> str:
    """Format ``values`` as comma-separated literals, for ``IN (...)`` and ``array(...)``."""
    return ", ".join(literal(value) for value in values)


def is_in(column: str, values: Sequence[str | int | None]) -> str:
    """Return a predicate that checks whether ``column`` is in ``values``. A ``None`` value matches null."""
    conditions = [f"{column} IS NULL"] if None in values else []
    if non_null_values := [value for value in values if value is not None]:
        conditions.append(f"{column} IN ({sql_literals(non_null_values)})")
    return f"({' OR '.join(conditions) or 'false'})"
