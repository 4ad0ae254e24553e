"""Schema definitions and schema enforcement for the marketplace tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DecimalType,
    FractionalType,
    NumericType,
    StringType,
)

from martlet.functions.clock import to_utc
from martlet.functions.expressions import literal

ID = "id"
SCORE = "score"
AMOUNT = "decimal(18,2)"
TIME = "timestamp_ntz"

_INTEGERS = ("tinyint", "smallint", "int", "bigint")

# Amounts keep their source scale, up to the maximum at which their sums and products stay exact.
_AMOUNT_DIGITS = 16
_MAX_AMOUNT_PLACES = 6
_DOUBLE_DIGITS = 15


class SchemaError(ValueError):
    """Raised when a table or declared column is missing, or a column cannot be cast losslessly."""


@dataclass(frozen=True)
class TableSchema:
    """A table's storage name and columns. The ``optional`` columns are not required to build the mart."""

    name: str
    columns: dict[str, str]
    optional: tuple[str, ...] = ()

    def types(self, id_type: str = "bigint") -> dict[str, str]:
        """Map column names to Spark SQL types. Ids are only joined and counted, so they may also be strings."""
        return {
            column: {ID: id_type, SCORE: "int"}.get(dtype, dtype)
            for column, dtype in self.columns.items()
        }

    def id_type_of(self, df: DataFrame) -> str:
        """Infer the id type from the first id column of ``df``."""
        id_types = [
            field.dataType for field in df.schema if self.columns.get(field.name) == ID
        ]
        return (
            "string" if id_types and isinstance(id_types[0], StringType) else "bigint"
        )

    def ddl(self, id_type: str = "bigint") -> str:
        """Return the schema as a DDL string for Spark readers."""
        return ", ".join(
            f"{column} {dtype}" for column, dtype in self.types(id_type).items()
        )

    def conform(
        self, df: DataFrame, id_type: str = "bigint", label: str | None = None
    ) -> DataFrame:
        """Select and cast the declared columns, or raise a ``SchemaError`` naming the table and every mismatch.

        If a cast could be lossy, the column is scanned first. A streaming DataFrame cannot be scanned up front,
        so its query fails on the first value that cannot be cast losslessly.
        """
        label = label or self.name
        source_types = {field.name: field.dataType for field in df.schema}
        exprs, checks, errors = {}, {}, []
        for column, declared_type in self.types(id_type).items():
            if column not in source_types:
                errors += (
                    []
                    if column in self.optional
                    else [f"column {column} ({declared_type}) is missing"]
                )
            elif target := _resolve_target_type(
                source_types[column], declared_type, self.columns[column]
            ):
                exprs[column], lossy = _build_cast_exprs(
                    column, source_types[column], target
                )
                checks |= (
                    {
                        column: (
                            lossy,
                            f"column {column} has a value that {target} cannot hold",
                        )
                    }
                    if lossy
                    else {}
                )
            else:
                errors.append(
                    f"column {column} is {source_types[column].simpleString()}, expected {declared_type}"
                )
        for column, (lossy, message) in checks.items():
            if df.isStreaming:
                exprs[column] = (
                    f"if({lossy}, raise_error({literal(f'{label}: {message}')}), {exprs[column]})"
                )
            elif not df.filter(lossy).isEmpty():
                errors.append(message)
        if errors:
            raise SchemaError(f"{label}: " + "; ".join(errors))
        return df.selectExpr(*(f"{expr} AS {column}" for column, expr in exprs.items()))


def _resolve_target_type(
    source_type: DataType, declared_type: str, logical_type: str
) -> str | None:
    """Return the type to cast a ``source_type`` column to, or None if it is incompatible with the declared type."""
    type_name = source_type.simpleString()
    if logical_type == AMOUNT and isinstance(source_type, NumericType):
        scale = getattr(
            source_type,
            "scale",
            _MAX_AMOUNT_PLACES if isinstance(source_type, FractionalType) else 0,
        )
        target_scale = min(max(scale, 2), _MAX_AMOUNT_PLACES)
        return f"decimal({_AMOUNT_DIGITS + target_scale},{target_scale})"
    if logical_type == SCORE and isinstance(source_type, FractionalType):
        return "double"
    castable = {type_name, declared_type} <= set(_INTEGERS) or (
        logical_type == TIME and type_name in ("timestamp", "date")
    )
    return declared_type if castable or type_name == declared_type else None


def _build_cast_exprs(
    column: str, source_type: DataType, target_type: str
) -> tuple[str, str | None]:
    """Return the SQL cast for ``column`` and a predicate that detects data loss (None if the cast is lossless)."""
    type_name = source_type.simpleString()
    if type_name == "timestamp":
        return to_utc(column), None
    if type_name in (target_type, "date") or _is_lossless_cast(
        source_type, target_type
    ):
        return f"CAST({column} AS {target_type})", None
    # Cast via string so that a floating-point number converts to its printed decimal value.
    cast_expr = f"try_cast(CAST({column} AS string) AS {target_type})"
    return cast_expr, f"NOT (try_cast({cast_expr} AS {type_name}) <=> {column})"


def _is_lossless_cast(source_type: DataType, target_type: str) -> bool:
    type_name = source_type.simpleString()
    if type_name in _INTEGERS:
        return _INTEGERS.index(type_name) <= _INTEGERS.index(
            target_type if target_type in _INTEGERS else "int"
        )
    if not isinstance(source_type, DecimalType):
        return False
    if target_type == "double":
        return source_type.precision <= _DOUBLE_DIGITS
    return (
        source_type.scale <= _MAX_AMOUNT_PLACES
        and source_type.precision - source_type.scale <= _AMOUNT_DIGITS
    )


SCHEMAS = {
    "users": TableSchema(
        "market_users", {"buyer_id": ID, "user_id": ID, "region": "string"}
    ),
    "orders": TableSchema(
        "market_orders",
        {
            "order_id": ID,
            "buyer_id": ID,
            "order_status": "string",
            "order_purchase_ts": TIME,
            "loaded_ts": TIME,
        },
        optional=("loaded_ts",),
    ),
    "items": TableSchema(
        "order_items", {"order_id": ID, "price": AMOUNT, "delivery_cost": AMOUNT}
    ),
    "payments": TableSchema(
        "order_payments",
        {
            "order_id": ID,
            "payment_sequential": "int",
            "payment_type": "string",
            "payment_installments": "int",
            "payment_ts": TIME,
        },
        optional=("payment_ts",),
    ),
    "reviews": TableSchema(
        "order_reviews",
        {
            "order_id": ID,
            "review_score": SCORE,
            "review_ts": TIME,
            "review_text": "string",
        },
        optional=("review_ts", "review_text"),
    ),
    "updates": TableSchema(
        "order_updates",
        {
            "update_id": "bigint",
            "order_id": ID,
            "buyer_id": ID,
            "order_status": "string",
            "order_purchase_ts": TIME,
            "is_deleted": "boolean",
            "changed_ts": TIME,
        },
    ),
    "export_lines": TableSchema(
        "order_export_lines",
        {"line_id": "bigint", "file_name": "string", "raw_line": "string"},
    ),
}

# The five source tables of the customer mart.
MART_SOURCES = ("users", "orders", "items", "payments", "reviews")

# The business columns of an order, excluding the load timestamp.
ORDER_COLUMNS = ("order_id", "buyer_id", "order_status", "order_purchase_ts")
