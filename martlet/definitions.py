"""Reference SQL definitions of the job results, in DuckDB's dialect.

Each package stores them in its ``sql`` folder. They favor clarity over scalability, and serve as
documentation and as an independent check of the Spark jobs.

Three macros avoid duplication between the files:

``-- uses: a, b``
    makes the results of ``a.sql`` and ``b.sql`` available as CTEs.
``$query(a)``
    inlines ``a.sql`` as a subquery, so that it reads whichever source tables are in scope there.
``$rounded(sum, count)``
    divides and rounds to two decimal places, half away from zero. It uses integer arithmetic,
    because DuckDB divides decimals as doubles.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}

_ROUNDED_RATIO_SQL = r"((sign(\1) * ((abs(200 * \1)::HUGEINT + \2) // nullif(2 * \2, 0)))::DECIMAL(24, 0) * 0.01)::DECIMAL(20, 2)"


def has_definition(name: str) -> bool:
    """Return whether a SQL definition exists for ``name``."""
    return name in _SQL_FILES


def build_definition_sql(name: str) -> str:
    """Build a self-contained query for ``name`` over the source tables."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_expand_macros(sql)})"
        for cte_name, sql in _resolve_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> dict[str, str]:
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    ctes: dict[str, str] = {}
    for line in re.findall(r"^-- uses: (.+)$", sql, flags=re.MULTILINE):
        for dependency in line.split(", "):
            ctes |= _resolve_dependencies(dependency)
    return ctes | {name: sql}


def _expand_macros(sql: str) -> str:
    sql = re.sub(r"\$rounded\(([^,()]+), ([^,()]+)\)", _ROUNDED_RATIO_SQL, sql)
    return re.sub(
        r"\$query\((\w+)\)", lambda match: f"({build_definition_sql(match[1])})", sql
    )
