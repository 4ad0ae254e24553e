"""Intermediate tables in the cluster's shared checkpoint folder.

Staging a DataFrame truncates its lineage and is resilient to executor loss. The staged Parquet
files also give Spark accurate size statistics, so it only broadcasts data that is actually small.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from martlet.operators.skew import estimate_size_bytes
from martlet.sources.files import HadoopFileSystem

_MIN_FILE_BYTES = 1 << 20

_transient_scratch: ContextVar[Scratch | None] = ContextVar(
    "transient_scratch", default=None
)


def get_shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without one."""
    sc = spark.sparkContext
    if root := spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir():
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return f"file:{_local_root().name}"


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output``, defaulting to a unique path under the shared root."""
    return output or f"{get_shared_root(spark)}/martlet-output-{uuid.uuid4().hex}"


class Scratch:
    """A private staging folder, deleted when its ``with`` block or the Spark application exits."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._path = f"{get_shared_root(spark)}/martlet-scratch-{uuid.uuid4().hex}"
        self._files = HadoopFileSystem(spark, self._path)
        self._folder = self._files.make_temporary_folder(self._path)

    def stage(self, df: DataFrame, like: DataFrame | None = None) -> DataFrame:
        """Materialize ``df`` as Parquet and read it back. ``like`` is an optional stored table of similar size."""
        path = f"{self._path}/{uuid.uuid4().hex}"
        writer = (df if like is None else coalesce_for_write(df, like)).write
        writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
        ).parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def put(self, name: str, content: bytes) -> str:
        """Write a small file and return its fully qualified URI."""
        self._files.create(f"{self._path}/{name}", content)
        return self._files.qualified(f"{self._path}/{name}")

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *exc_info) -> None:
        self._folder.remove()


def stage(df: DataFrame, like: DataFrame | None = None) -> DataFrame:
    """Stage ``df`` until the innermost ``transient`` block exits, or until application exit if there is none."""
    return (_transient_scratch.get() or Scratch(df.sparkSession)).stage(df, like)


def coalesce_for_write(df: DataFrame, like: DataFrame) -> DataFrame:
    """Repartition ``df`` if needed to avoid small files, estimating its size from the stored table ``like``.

    Adaptive query execution (AQE) handles this when partition coalescing is enabled. Otherwise a small result
    would be written as one tiny file per shuffle partition, which every downstream step then has to open.
    """
    conf = df.sparkSession.conf
    num_files = estimate_size_bytes(like) // _MIN_FILE_BYTES + 1
    aqe_coalesces = all(
        conf.get(f"spark.sql.adaptive.{part}enabled") == "true"
        for part in ("", "coalescePartitions.")
    )
    return (
        df
        if aqe_coalesces or num_files >= int(conf.get("spark.sql.shuffle.partitions"))
        else df.repartition(num_files)
    )


@contextmanager
def transient(spark: SparkSession) -> Iterator[None]:
    """Delete everything ``stage`` wrote inside the block on exit. The block must write its own results elsewhere."""
    with Scratch(spark) as scratch:
        token = _transient_scratch.set(scratch)
        try:
            yield
        finally:
            _transient_scratch.reset(token)


@cache
def _local_root() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="martlet-", ignore_cleanup_errors=True)
