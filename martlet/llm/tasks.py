"""Helpers for running NumPy and Arrow code in Spark tasks on batches of bounded size."""

from __future__ import annotations

import io
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from martlet.llm.arrays import batch_slices
from martlet.sources.scratch import Scratch

# Columnar output: maps each column name to an array or list of values.
Columns = dict[str, object]

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_contexts_with_package = weakref.WeakSet()


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's iterator of Arrow batches."""
    spark_schema, arrow_schema = _prepare_task(df.sparkSession, schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield from pa.table(columns, schema=arrow_schema).to_batches()
        _release_memory()

    return df.mapInArrow(run, spark_schema)


def map_texts(
    docs: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    batch_bytes: int,
) -> DataFrame:
    """Apply ``func`` to batches with about ``batch_bytes`` in their ``text`` column."""
    return map_partitions(
        docs,
        lambda batches: map(func, split_by_text_size(batches, batch_bytes)),
        schema,
    )


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Group by ``key`` and apply ``func`` to each group. The caller must ensure group sizes are bounded."""
    spark_schema, arrow_schema = _prepare_task(df.sparkSession, schema)
    return df.groupBy(key).applyInArrow(
        lambda group: _to_arrow_table(func(group), arrow_schema), spark_schema
    )


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    func: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Like ``map_groups``, but for two DataFrames cogrouped on ``keys``."""
    spark_schema, arrow_schema = _prepare_task(left.sparkSession, schema)
    # Re-alias the columns to avoid ambiguous references when both sides derive from the same DataFrame.
    groups = (
        left.toDF(*left.columns)
        .groupBy(*keys)
        .cogroup(right.toDF(*right.columns).groupBy(*keys))
    )
    return groups.applyInArrow(
        lambda lhs, rhs: _to_arrow_table(func(lhs, rhs), arrow_schema), spark_schema
    )


def make_struct_udf(
    spark: SparkSession, func: Callable[[pa.Array], Columns], schema: str
) -> Callable[..., Column]:
    """Wrap ``func`` as an Arrow UDF that maps one column to a struct. Other columns stay in the JVM."""
    spark_schema, arrow_schema = _prepare_task(spark, schema)

    def run(values: pa.Array) -> pa.Array:
        return pa.record_batch(func(values), schema=arrow_schema).to_struct_array()

    return arrow_udf(run, spark_schema)


def split_by_text_size(
    batches: Iterable[pa.RecordBatch], batch_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` to at most ``batch_bytes`` of ``text`` each. An oversized text gets its own batch."""
    for batch in batches:
        for row_slice in batch_slices(
            pc.binary_length(batch["text"]).to_numpy(), batch_bytes
        ):
            yield batch[row_slice]


def _to_arrow_table(columns: Columns, schema: pa.Schema) -> pa.Table:
    _release_memory()
    return pa.table(columns, schema=schema)


def _release_memory() -> None:
    """Release unused Arrow memory to the OS. Workers are reused across tasks and would retain it while idle."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _prepare_task(spark: SparkSession, schema: str) -> tuple[StructType, pa.Schema]:
    _distribute_package(spark)
    spark_schema = StructType.fromDDL(schema)
    return spark_schema, to_arrow_schema(spark_schema)


def _distribute_package(spark: SparkSession) -> None:
    """Ship this package to the executors, unless it runs from an archive already shipped with ``--py-files``."""
    if spark.sparkContext in _contexts_with_package or not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for module in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.write(module, module.relative_to(_PACKAGE_DIR.parent))
    spark.sparkContext.addPyFile(
        Scratch(spark).put(f"martlet-{uuid.uuid4().hex}.zip", buffer.getvalue())
    )
    _contexts_with_package.add(spark.sparkContext)
