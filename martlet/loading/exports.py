"""Load CSV order exports with strict validation.

Spark's CSV reader accepts stray quotes, padded numbers and loosely formatted dates. That would
silently corrupt orders, so every line is validated against the RFC 4180 record format instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martlet.functions.expressions import literal, named_exprs
from martlet.operators.joins import semi_join, prefilter_by_keys, union_by_name
from martlet.sources.schemas import ORDER_COLUMNS
from martlet.sources.scratch import stage, transient
from martlet.sources.table import Table

_HEADER = ",".join(ORDER_COLUMNS)

# A quoted or unquoted field. Possessive quantifiers keep matching linear on very long lines.
_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^",]*+)'
_RECORD_PATTERN = r"\A" + ",".join([_FIELD_PATTERN] * len(ORDER_COLUMNS)) + r"\z"
_INTEGER_PATTERN = r"\A-?[0-9]++\z"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)

_VALIDATION_EXPR = """CASE
    WHEN fields IS NULL THEN 'bad_shape'
    WHEN order_id IS NULL OR (buyer_id IS NULL AND fields[1] IS NOT NULL) THEN 'bad_id'
    WHEN order_purchase_ts IS NULL AND fields[3] IS NOT NULL THEN 'bad_time'
    ELSE 'ok' END"""


def parse_export_lines(lines: DataFrame) -> DataFrame:
    """Parse lines into a ``verdict`` and typed order columns (null unless ``ok``), skipping headers and empty lines."""
    split_expr = (
        f"regexp_extract_all(raw_line || ',', {literal(_FIELD_PATTERN + ',')}, 1)"
    )
    fields_expr = f"if(raw_line RLIKE {literal(_RECORD_PATTERN)}, transform({split_expr}, field -> {_unquote('field')}), NULL)"
    parsed = (
        lines.filter(f"raw_line NOT IN ('', {literal(_HEADER)})")
        # Emitting the fields from a generator stops downstream filters from re-evaluating the regex.
        .select("*", *named_exprs(fields=f"explode(array({fields_expr}))"))
        .select(
            "*",
            *named_exprs(
                order_id=_strict_cast("fields[0]", _INTEGER_PATTERN, "bigint"),
                buyer_id=_strict_cast("fields[1]", _INTEGER_PATTERN, "bigint"),
                order_status="fields[2]",
                order_purchase_ts=_strict_cast(
                    "fields[3]", _TIMESTAMP_PATTERN, "timestamp_ntz"
                ),
            ),
        )
        .select("*", *named_exprs(verdict=_VALIDATION_EXPR))
    )
    order_exprs = {
        column: f"if(verdict = 'ok', {column}, NULL)" for column in ORDER_COLUMNS
    }
    return parsed.select(
        "line_id", "file_name", "raw_line", *named_exprs(**order_exprs), "verdict"
    )


def _unquote(field: str) -> str:
    unescaped_expr = (
        f"""replace(substring({field}, 2, length({field}) - 2), '""', '"')"""
    )
    return f"""nullif(if(startswith({field}, '"'), {unescaped_expr}, {field}), '')"""


def _strict_cast(expr: str, pattern: str, data_type: str) -> str:
    return f"if({expr} RLIKE {literal(pattern)}, try_cast({expr} AS {data_type}), NULL)"


class ExportConflictError(ValueError):
    """Raised when a batch conflicts with previously loaded data. Nothing from the batch is written."""


class ExportLoader:
    """Load ``exported_orders`` and ``export_quarantine`` in ``folder``, tracking files in ``loaded_exports``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.orders = Table(spark, f"{folder}/exported_orders")
        self.quarantine = Table(spark, f"{folder}/export_quarantine")
        self.files = Table(spark, f"{folder}/loaded_exports")

    def load(self, lines: DataFrame) -> None:
        """Append valid lines from new files to the orders table and quarantine the invalid ones.

        Previously loaded files are skipped, even if their line ids differ. Raises ``ExportConflictError`` if their
        lines have changed, or if a new file reuses a ``line_id`` with different content. A file is marked as loaded
        only after both tables are written, so an interrupted load can be completed by rerunning it.
        """
        with transient(self.files.spark):
            new_files = self._new_files(lines)
            parsed = parse_export_lines(
                semi_join(lines, new_files.select("file_name"), ["file_name"])
            )
            new_lines = self._not_yet_stored(parsed)
            self.orders.append(
                new_lines.filter("verdict = 'ok'").select(
                    "line_id", "file_name", *ORDER_COLUMNS
                )
            )
            self.quarantine.append(
                new_lines.filter("verdict != 'ok'").drop(*ORDER_COLUMNS)
            )
            self.files.append(new_files)

    def outcomes(self) -> DataFrame:
        """Return every loaded line with its order columns and ``verdict``."""
        all_lines = union_by_name(
            [
                self.orders.read().selectExpr("*", "'ok' AS verdict"),
                self.quarantine.read(),
            ]
        )
        return all_lines.select("line_id", *ORDER_COLUMNS, "verdict")

    def _new_files(self, lines: DataFrame) -> DataFrame:
        digest_exprs = named_exprs(
            line_count="count(*)",
            checksum="sum(CAST(xxhash64(raw_line) AS decimal(20,0)))",
        )
        files = stage(lines.groupBy("file_name").agg(*digest_exprs))
        if not self.files.exists():
            return files
        loaded_files = self.files.read()
        files = files.join(loaded_files, files.columns, "left_anti")
        if modified_file := files.join(loaded_files, "file_name", "left_semi").first():
            raise ExportConflictError(
                f"{modified_file.file_name} was loaded before with other lines"
            )
        return files

    def _not_yet_stored(self, parsed: DataFrame) -> DataFrame:
        if not self.orders.exists():
            return parsed
        new_lines = parsed = stage(parsed)
        for table in filter(Table.exists, (self.orders, self.quarantine)):
            stored = prefilter_by_keys(table.read(), parsed, ["line_id"])
            row_expr = f"struct({', '.join(stored.columns)})"
            stored = stage(stored.select("line_id", *named_exprs(stored=row_expr)))
            if (
                conflict := parsed.join(stored, "line_id")
                .filter(f"NOT (stored <=> {row_expr})")
                .first()
            ):
                detail = (
                    f"was loaded from {conflict.stored.file_name} with other content"
                )
                raise ExportConflictError(
                    f"line {conflict.line_id} of {conflict.file_name} {detail}"
                )
            new_lines = new_lines.join(stored, "line_id", "left_anti")
        return new_lines
