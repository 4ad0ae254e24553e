"""Utilities for streaming source tables and processing their micro-batches exactly once.

No job uses a watermark, because late rows must never be dropped. Each batch writes one version of
every table it maintains, numbered by the batch id, and reads the tables as of the previous batch.
A batch replayed after a restart therefore computes the same rows and skips completed writes.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from martlet.functions.expressions import named_exprs
from martlet.operators.joins import semi_join
from martlet.sources.files import HadoopFileSystem
from martlet.sources.marketplace import (
    CATALOG_PREFIX,
    ID_TYPE_SETTING,
    get_catalog_table_names,
    table_path,
)
from martlet.sources.schemas import SCHEMAS
from martlet.sources.scratch import stage, transient
from martlet.sources.table import Table

# State is never evicted, so keep it on disk in RocksDB. Explicit session settings take precedence.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_QUERY_START_LOCK = threading.Lock()

# In a streaming query this is the batch timestamp, which is checkpointed and stays the same on replay.
BATCH_TIME = "current_timestamp()"


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger interval and per-source size limit for each micro-batch.

    Without an ``interval`` such as ``"5 minutes"``, a job processes the available files and stops.
    """

    interval: str | None = None
    bytes_per_batch: int = 64 * 2**30


AVAILABLE_NOW = TriggerConfig()


@dataclass(frozen=True)
class MicroBatch:
    """A single micro-batch. Data staged while processing it is kept only until the batch ends."""

    id: int
    rows: DataFrame

    @property
    def previous(self) -> int | None:
        """The table version written by the previous batch, or ``None`` for the first batch."""
        return self.id - 1 if self.id else None

    def stored(self, table: Table, template_df: DataFrame) -> DataFrame:
        """Read ``table`` as of the previous batch. The first batch gets no rows, with the schema of ``template_df``."""
        return table.read(self.previous) if self.id else template_df.limit(0)

    def fold(self, table: Table, delta_df: DataFrame, **aggregations: str) -> DataFrame:
        """Aggregate ``delta_df`` with the existing rows for the same keys, then upsert and return the result.

        This scans ``table``, so use it only for tables whose size is bounded by the number of dates and regions.
        """
        existing_df = semi_join(
            self.stored(table, delta_df),
            delta_df.select(*table.key).distinct(),
            table.key,
        )
        table.merge(
            delta_df.unionByName(existing_df)
            .groupBy(*table.key)
            .agg(*named_exprs(**aggregations)),
            version=self.id,
        )
        return table.written(self.id)


class QueryChain:
    """Chained streaming queries, for pipelines that Spark cannot express as a single query.

    Each query passes its batches downstream as files under ``checkpoint``, whose file system already needs
    atomic renames. The queries run sequentially for a backfill, or concurrently with a trigger interval.
    """

    def __init__(self, checkpoint: str, trigger: TriggerConfig):
        self._checkpoint, self._pace = checkpoint, trigger
        self._queries: list[StreamingQuery] = []

    def relay(
        self,
        name: str,
        stream: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        stateful: bool = False,
    ) -> DataFrame:
        """Apply ``transform`` to each staged batch of ``stream`` and return the output as an exactly-once stream."""
        spark = stream.sparkSession
        output_dir = f"{self._checkpoint}/{name}/relayed"
        fs = HadoopFileSystem(spark, output_dir)

        def write_batch(df: DataFrame, label: str) -> None:
            if not fs.exists(f"{output_dir}/batch-{label}"):
                df.write.parquet(
                    temp_path := f"{output_dir}/_unfinished-{uuid.uuid4().hex}"
                )
                fs.rename(temp_path, f"{output_dir}/batch-{label}")

        def process_batch(batch: MicroBatch) -> None:
            write_batch(
                transform(batch.rows if stateful else stage(batch.rows)),
                f"{batch.id:010d}",
            )

        # Write an empty first batch so downstream queries can create their tables before any data arrives.
        empty_df = transform(spark.createDataFrame([], stream.schema).limit(0))
        write_batch(empty_df, "empty")
        self._queries.append(
            start(
                stream,
                process_batch,
                f"{self._checkpoint}/{name}/query",
                self._pace,
                stateful,
            )
        )
        if not self._pace.interval:
            await_all(self._queries[-1])
        return (
            _build_stream_reader(spark, self._pace)
            .schema(empty_df.schema)
            .parquet(f"{output_dir}/batch-*")
        )

    def end(
        self, stream: DataFrame, process_batch: Callable[[MicroBatch], None]
    ) -> list[StreamingQuery]:
        """Start the final query, passing the updated groups of ``stream`` to ``process_batch``. Return all queries."""
        return [
            *self._queries,
            start(
                stream,
                process_batch,
                f"{self._checkpoint}/end",
                self._pace,
                stateful=True,
            ),
        ]

    def __enter__(self) -> QueryChain:
        return self

    def __exit__(self, exc_type: type | None, *_) -> None:
        for query in self._queries if exc_type else ():
            query.stop()


def read_stream(
    spark: SparkSession, source: str, role: str, trigger: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Stream a table from the ``source`` directory or catalog namespace, conformed to its declared schema."""
    schema = SCHEMAS[role]
    id_type = spark.conf.get(ID_TYPE_SETTING, None)
    if source.startswith(CATALOG_PREFIX):
        stream = _build_stream_reader(spark, trigger).table(
            get_catalog_table_names(source.removeprefix(CATALOG_PREFIX))[role]
        )
    else:
        stream = _read_file_stream(
            spark, table_path(source, role), schema.ddl(id_type or "bigint"), trigger
        )
    return schema.conform(stream, id_type or schema.id_type_of(stream))


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first appears. The result is a stateful stream.

    ``dropDuplicates`` would shuffle every duplicate of a row to one task, whereas an aggregation combines
    them map-side first.
    """
    return (
        stream.select("*", *named_exprs(seen=BATCH_TIME))
        .groupBy(*stream.columns)
        .agg(*named_exprs(first_seen="min(seen)", last_seen="max(seen)"))
        .filter("first_seen = last_seen")
        .select(*stream.columns)
    )


def start(
    stream: DataFrame,
    process_batch: Callable[[MicroBatch], None],
    checkpoint: str,
    trigger: TriggerConfig = AVAILABLE_NOW,
    stateful: bool = False,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` on the new rows of ``stream``, or its updated groups if ``stateful``."""
    spark = stream.sparkSession

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        with transient(spark):
            # A stateful batch must be computed exactly once, even if all of its writes are skipped.
            process_batch(
                MicroBatch(batch_id, stage(batch_df) if stateful else batch_df)
            )

    writer = stream.writeStream.outputMode(
        "update" if stateful else "append"
    ).foreachBatch(on_batch)
    writer = (
        writer.trigger(processingTime=trigger.interval)
        if trigger.interval
        else writer.trigger(availableNow=True)
    )
    with _QUERY_START_LOCK, _temporary_conf_defaults(spark, _STATE_SETTINGS):
        return writer.option("checkpointLocation", checkpoint).start()


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all ``queries`` to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()


def _build_stream_reader(
    spark: SparkSession, trigger: TriggerConfig
) -> DataStreamReader:
    return spark.readStream.option("maxBytesPerTrigger", trigger.bytes_per_batch)


def _read_file_stream(
    spark: SparkSession, path: str, fallback_schema: str, trigger: TriggerConfig
) -> DataFrame:
    """Stream the Parquet files at ``path`` with their inferred schema, or ``fallback_schema`` if none exist yet."""
    fs = HadoopFileSystem(spark, path)
    has_data = any(not name.startswith("_") for name in fs.names_in(path))
    reader = _build_stream_reader(spark, trigger).schema(
        spark.read.parquet(path).schema if has_data else fallback_schema
    )
    if fs.is_file(path):
        # The file source requires a directory or a glob, so wrap a single file name in a glob.
        parent_dir, name = path.rsplit("/", 1)
        path = f"{parent_dir}/{{{name}}}"
    return reader.parquet(path)


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` not set in the session, so that a query can copy them on startup."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
