"""Exact column profiles computed from full table scans."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DecimalType,
    IntegralType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from martlet.functions.clock import to_utc
from martlet.functions.expressions import literal, named_exprs
from martlet.operators.joins import union_by_name

# Each cell is unpivoted into the slots (struct fields) matching its type, so all columns can share a shuffle.
_SLOT_TYPES = {
    "whole": "bigint",
    "amount": "decimal(22,2)",
    "moment": "timestamp_ntz",
    "text": "string",
    "other": "string",
}
_IS_NULL = " AND ".join(f"{slot} IS NULL" for slot in _SLOT_TYPES)


def profile_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """Return the row count, null count, exact distinct count and min/max for each column of ``tables``.

    Each table is read once, and columns of empty tables are reported with zero rows. Min/max statistics cover
    only integer, decimal, timestamp and string (max length) columns. Timezone-aware timestamps are reported in UTC.
    """
    name_structs: list[str] = []
    cell_dfs = []
    for table, df in tables.items():
        structs = [
            _cell_struct_expr(len(name_structs) + offset, field)
            for offset, field in enumerate(df.schema)
        ]
        name_structs += [
            f"struct({literal(table)} AS table_name, {literal(name)} AS column_name)"
            for name in df.columns
        ]
        cell_dfs.append(
            df.selectExpr(f"inline(array({', '.join(structs)}))", "1 AS weight")
        )
    column_numbers = cell_dfs[0].sparkSession.range(len(name_structs), numPartitions=1)
    cell_dfs.append(
        column_numbers.selectExpr("CAST(id AS int) AS column_number", "0 AS weight")
    )

    value_counts = (
        union_by_name(cell_dfs)
        .groupBy("column_number", *_SLOT_TYPES)
        .agg(*named_exprs(weight="sum(weight)"))
    )
    measures = {
        "total_rows": "sum(weight)",
        "null_rows": f"sum(if({_IS_NULL}, weight, 0))",
        "distinct_values": f"count_if(NOT ({_IS_NULL}))",
        "min_number": "CAST(coalesce(min(whole), min(amount)) AS decimal(22,2))",
        "max_number": "CAST(coalesce(max(whole), max(amount)) AS decimal(22,2))",
        "min_ts": "min(moment)",
        "max_ts": "max(moment)",
        "max_length": "max(length(text))",
    }
    profiles = value_counts.groupBy("column_number").agg(*named_exprs(**measures))
    return profiles.selectExpr(
        f"array({', '.join(name_structs)})[column_number] AS name", "*"
    ).select("name.*", *measures)


def _cell_struct_expr(column_number: int, field: StructField) -> str:
    value_exprs = _slot_exprs(f"`{field.name.replace('`', '``')}`", field)
    slots = (
        f"try_cast({value_exprs.get(slot, 'NULL')} AS {sql_type}) AS {slot}"
        for slot, sql_type in _SLOT_TYPES.items()
    )
    return f"struct({column_number} AS column_number, {', '.join(slots)})"


def _slot_exprs(column: str, field: StructField) -> dict[str, str]:
    """Map slots to SQL expressions for ``column``, using JSON in ``other`` when no typed slot is lossless."""
    json_fallback = {"other": f"if({column} IS NULL, NULL, to_json(array({column})))"}
    match field.dataType:
        case IntegralType():
            return {"whole": column}
        case DecimalType(precision=precision, scale=scale):
            return {"amount": column} | (
                json_fallback if scale > 2 or precision - scale > 20 else {}
            )
        case TimestampNTZType():
            return {"moment": column}
        case TimestampType():
            return {"moment": to_utc(column)}
        case StringType():
            return {"text": column}
    return json_fallback
