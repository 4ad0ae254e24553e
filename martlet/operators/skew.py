"""Hot key detection and salting to mitigate data skew.

Treating a key as hot only affects how rows are partitioned, never the result.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr

from martlet.functions.expressions import is_in, named_exprs

# Session setting: a key with at least this many rows is distributed across multiple tasks.
HOT_KEY_ROWS_SETTING = "spark.martlet.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000

# Only the most frequent keys are salted. The rest join normally, and adaptive query execution splits them if needed.
MAX_HOT_KEYS = 256

# Including the partition id spreads exact duplicates too, while keeping routing deterministic across task retries.
ROW_HASH = "xxhash64(*, spark_partition_id())"

_SAMPLED_ROWS_PER_HOT_KEY = 50
_STORED_BYTES_PER_ROW = 100
_ROWS_PER_CHUNK = 10_000
_UNKNOWN_BYTES = 2**63 - 1


@dataclass(frozen=True, eq=False)
class HotKeyTable:
    """An entry in a hot key list that represents all the distinct keys in a materialized single-column table."""

    keys: DataFrame


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate for ``df``, which is close for a materialized table but far too high for a join."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def scanned_bytes(df: DataFrame) -> int:
    """Return the total size of the tables ``df`` reads, which joins do not inflate. Unknown sizes count as zero."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )
    return sum(size for size in sizes if size < _UNKNOWN_BYTES)


def is_small(df: DataFrame) -> bool:
    """Return whether ``df`` roughly fits in one task, based on the size estimate Spark uses for broadcast joins."""
    return estimate_size_bytes(df) < _get_hot_key_threshold(df) * _STORED_BYTES_PER_ROW


def find_hot_keys(df: DataFrame, key: str) -> list:
    """Return up to ``MAX_HOT_KEYS`` values of ``key``, including null, that have too many rows for one task.

    Runs one lightweight job on a sample of the column, unless the whole input is small.
    """
    if is_small(df):
        return []
    threshold = _get_hot_key_threshold(df)
    sample_fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / threshold)
    key_counts = (
        df.select(key).sample(fraction=sample_fraction, seed=0).groupBy(key).count()
    )
    top_counts = (
        key_counts.filter(f"count >= {threshold * sample_fraction}")
        .orderBy(desc("count"))
        .take(MAX_HOT_KEYS)
    )
    return [row[key] for row in top_counts]


def with_salt(
    df: DataFrame, key: str, spread: Sequence = (), copied: Sequence = ()
) -> DataFrame:
    """Add a ``salt`` column to one side of a join. Keys that are not hot get salt 0.

    Rows with a ``spread`` key are each assigned to one salt bucket, with as many buckets as shuffle partitions.
    Rows with a ``copied`` key, which the other side spreads, are replicated to every bucket.
    """
    num_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    flagged = _flag_hot_keys(
        _flag_hot_keys(df, key, spread, "is_spread"), key, copied, "is_copied"
    )
    salted = flagged.select(
        "*",
        *named_exprs(
            salt=(
                f"if(is_spread, int(pmod({ROW_HASH}, {num_salts})), 0)"
                if spread
                else "0"
            )
        ),
    )
    salt_expr = (
        f"explode(if(is_copied, sequence(0, {num_salts - 1}), array(salt)))"
        if copied
        else "salt"
    )
    return salted.select(*df.columns, *named_exprs(salt=salt_expr))


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``, then drop that column.

    Large counts are split into chunks and shuffled first, so that no single task writes a huge group.
    """
    chunk_starts = named_exprs(
        chunk_start=f"explode(sequence(0L, {count_col} - 1L, {_ROWS_PER_CHUNK}L))"
    )
    chunks = df.filter(f"{count_col} > 0").select("*", *chunk_starts)
    positions = named_exprs(
        place=f"explode(sequence(1L, least({count_col} - chunk_start, {_ROWS_PER_CHUNK}L)))"
    )
    return (
        chunks.repartition(*chunks.columns)
        .select("*", *positions)
        .drop(count_col, "chunk_start", "place")
    )


def _flag_hot_keys(
    df: DataFrame, key: str, hot_keys: Sequence, flag_col: str
) -> DataFrame:
    """Add a boolean column ``flag_col`` indicating whether each row's ``key`` is in ``hot_keys``."""
    df = df.select(
        "*",
        *named_exprs(
            **{
                flag_col: is_in(
                    key,
                    [entry for entry in hot_keys if not isinstance(entry, HotKeyTable)],
                )
            }
        ),
    )
    for key_table in (
        entry.keys.toDF("listed_key")
        for entry in hot_keys
        if isinstance(entry, HotKeyTable)
    ):
        joined = df.join(
            broadcast(key_table) if is_small(key_table) else key_table,
            expr(f"{key} = listed_key"),
            "left",
        )
        df = joined.withColumn(
            flag_col, expr(f"{flag_col} OR listed_key IS NOT NULL")
        ).drop("listed_key")
    return df


def _get_hot_key_threshold(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS))
    )
