"""Test helpers for building small source tables, comparing results and simulating job failures."""

from __future__ import annotations

import math
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from martlet.definitions import build_definition_sql
from martlet.operators.skew import HOT_KEY_ROWS_SETTING
from martlet.sources.commits import CommitLog
from martlet.sources.schemas import SCHEMAS

# Force small inputs through the large-data code paths: shuffle joins, many partitions and salted keys.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    HOT_KEY_ROWS_SETTING: "8",
}
HIGH_HOT_KEY_THRESHOLD_SETTINGS = {HOT_KEY_ROWS_SETTING: "50"}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "decimal(18,2)": pa.decimal128(18, 2),
    "timestamp_ntz": pa.timestamp("us"),
}
_TEXT_PARSERS = {"timestamp_ntz": datetime.fromisoformat, "decimal(18,2)": Decimal}


def make_arrow_table(role, rows, id_type="bigint"):
    """Build a source table from tuples. Timestamps and decimals may be strings; trailing columns default to null."""
    columns = {}
    for index, (name, data_type) in enumerate(SCHEMAS[role].types(id_type).items()):
        values = [row[index] if index < len(row) else None for row in rows]
        if data_type in _TEXT_PARSERS:
            values = [
                _TEXT_PARSERS[data_type](value) if isinstance(value, str) else value
                for value in values
            ]
        columns[name] = pa.array(values, _ARROW_TYPES[data_type])
    return pa.table(columns)


def write_tables(source_dir, id_type="bigint", **rows_by_role):
    """Append one Parquet file to each given table in ``source_dir``, and create any other missing tables empty."""
    for role, schema in SCHEMAS.items():
        table_dir = Path(source_dir) / f"{schema.name}.parquet"
        if role in rows_by_role or not table_dir.exists():
            table_dir.mkdir(parents=True, exist_ok=True)
            file_name = f"part-{len(list(table_dir.iterdir()))}.parquet"
            # Write to a hidden file and rename it, so a running stream never reads a partial file.
            pq.write_table(
                make_arrow_table(role, rows_by_role.get(role, []), id_type),
                table_dir / f"_{file_name}",
            )
            (table_dir / f"_{file_name}").rename(table_dir / file_name)
    return str(source_dir)


def run_reference_sql(name, source_dir):
    """Run the reference SQL for ``name`` in DuckDB over the tables in ``source_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for schema in SCHEMAS.values():
            path = Path(source_dir) / f"{schema.name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {schema.name} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(build_definition_sql(name)).to_arrow_table()


def to_arrow(result):
    """Convert a Spark DataFrame to an Arrow table. Arrow tables are returned unchanged."""
    return result if isinstance(result, pa.Table) else result.toArrow()


def to_tuples(result):
    """Return the rows of ``result`` as tuples, preserving their order."""
    return list(zip(*(column.to_pylist() for column in to_arrow(result).columns)))


def to_text_rows(result):
    """Format each row as a comma-separated string, with nulls as empty fields."""
    return [
        ",".join("" if value is None else str(value) for value in row)
        for row in to_tuples(result)
    ]


def assert_same_rows(actual, expected):
    """Assert that the rows match in any order, including duplicates. Floats are compared with a tolerance."""

    def non_float_key(row):
        return repr([value for value in row if not isinstance(value, float)])

    actual, expected = sorted(actual, key=non_float_key), sorted(
        expected, key=non_float_key
    )
    assert [non_float_key(row) for row in actual] == [
        non_float_key(row) for row in expected
    ]
    for actual_row, expected_row in zip(actual, expected):
        float_pairs = (
            (a, b) for a, b in zip(actual_row, expected_row) if isinstance(b, float)
        )
        assert all(
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) for a, b in float_pairs
        ), (actual_row, expected_row)


def assert_matches_reference_sql(result, name, source_dir):
    """Assert that ``result`` has the same columns, types and rows as the reference SQL output for ``name``."""
    actual = to_arrow(result)
    expected = run_reference_sql(name, source_dir)
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(to_tuples(actual), to_tuples(expected))


@contextmanager
def settings(spark, changes):
    """Temporarily override Spark session settings, restoring the original values on exit."""
    original_values = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class SimulatedInterruption(RuntimeError):
    """Raised to simulate a job failure in tests."""


@contextmanager
def stopping(at_write, finished=False):
    """Interrupt a job on write number ``at_write`` (1-based), once its data files are written.

    The failure occurs after the commit if ``finished`` is true, and before it otherwise.
    """
    original_add, write_paths = CommitLog.add, []

    def add_with_failure(log, write, *args, **kwargs):
        write_paths.append(log.path)
        if len(write_paths) != at_write:
            return original_add(log, write, *args, **kwargs)

        def write_then_fail(output_dir):
            write(output_dir)
            raise SimulatedInterruption(log.path)

        original_add(log, write if finished else write_then_fail, *args, **kwargs)
        raise SimulatedInterruption(log.path)

    with mock.patch.object(CommitLog, "add", add_with_failure):
        yield
