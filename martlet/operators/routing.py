"""Partitioning by key once, so that later joins and aggregations on that key reuse the shuffle.

Shuffling by a key sends all null-key rows to a single task. These rows never match in a join, so they
can go to any partition. When nulls are frequent, rows are partitioned by a *routing column* instead: the key,
or a row hash if the key is null. Unlike salting, this leaves the other side of a join unchanged.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame

from martlet.functions.expressions import named_exprs
from martlet.operators.skew import ROW_HASH, scanned_bytes

# Session setting: how many on-disk bytes of a table one task may join and aggregate in a single stage.
TASK_BYTES_SETTING = "spark.martlet.joinTaskBytes"
DEFAULT_TASK_BYTES = 4 << 20


def routing_column_name(key: str) -> str:
    """Return the name of the routing column for ``key``."""
    return f"{key}_route"


def with_routing_column(df: DataFrame, key: str) -> DataFrame:
    """Add the routing column for ``key`` to ``df``."""
    routing_expr = f"coalesce({key}, CAST({ROW_HASH} AS {dict(df.dtypes)[key]}))"
    return df.select(
        key,
        *(column for column in df.columns if column != key),
        *named_exprs(**{routing_column_name(key): routing_expr}),
    )


def get_grouping_columns(df: DataFrame, key: str) -> list[str]:
    """Return the grouping columns that give one row per non-null ``key`` without reshuffling routed rows."""
    return [
        column for column in (key, routing_column_name(key)) if column in df.columns
    ]


def estimate_task_count(df: DataFrame, cost_factor: float = 1) -> int | None:
    """Estimate the tasks needed to join and aggregate ``df``, scaling the usual per-row cost by ``cost_factor``.

    Adaptive query execution (AQE) coalesces partitions by compressed size, ignoring the many sorts and hash tables
    that one stage holds. Return ``None`` to defer to AQE only when one task per core is enough. Otherwise return
    at least the session's shuffle partition count, since with fewer partitions Spark would reshuffle for a join.
    """
    spark = df.sparkSession
    task_bytes = int(spark.conf.get(TASK_BYTES_SETTING, str(DEFAULT_TASK_BYTES)))
    required_tasks = math.ceil(cost_factor * scanned_bytes(df) / task_bytes)
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        max(required_tasks, shuffle_partitions)
        if required_tasks
        > min(shuffle_partitions, spark.sparkContext.defaultParallelism)
        else None
    )


def repartition_by_key(
    df: DataFrame, key: str, hot_keys: Sequence, num_partitions: int | None = None
) -> DataFrame:
    """Repartition ``df`` by ``key``, or by its routing column if null is a hot key, into ``num_partitions`` if given.

    If a non-null key is hot, either partitioning would be skewed, so ``df`` is returned unchanged
    and each downstream step does its own salting or pre-aggregation.
    """
    if set(hot_keys) - {None}:
        return df
    df, partition_col = (
        (with_routing_column(df, key), routing_column_name(key))
        if hot_keys
        else (df, key)
    )
    return (
        df.repartition(num_partitions, partition_col)
        if num_partitions
        else df.repartition(partition_col)
    )


def with_shuffle_reuse(df: DataFrame) -> DataFrame:
    """Let multiple branches of a query plan share ``df``, so that its upstream shuffles run only once.

    Spark reuses a shuffle only for branches that read the same columns and rows from it. Observing
    every column blocks each branch's column pruning and predicate pushdown, without caching anything.
    """
    return df.observe(
        uuid.uuid4().hex, *named_exprs(complete_rows=f"count({', '.join(df.columns)})")
    )
