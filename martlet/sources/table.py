"""Parquet output tables with atomic overwrite, append and merge."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import takewhile
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.types import StructType

from martlet.functions.expressions import literal, named_exprs
from martlet.operators.bloom import BloomFilter
from martlet.operators.joins import anti_join, union_by_name
from martlet.operators.skew import is_small
from martlet.sources.commits import COMMIT_COLUMN, SNAPSHOT, Commit, CommitLog
from martlet.sources.files import HadoopFileSystem
from martlet.sources.scratch import transient

_APPEND = "append"
_MERGE = "merge"
_TOMBSTONE_COLUMN = "key_removed"

# Auto-compaction runs once the writes since the last snapshot reach the count or size threshold and total at least
# 25% of the snapshot size, keeping its cost proportional to the data written. It always runs at MAX_WRITES.
MANY_WRITES = 32
LARGE_WRITES_BYTES = 256 << 20
MAX_WRITES = 256


class Table:
    """A merge-on-read table: the latest full snapshot under ``path``, plus subsequent appends and merges.

    A merge writes only the changed rows, and readers filter out older rows with the same ``key``, so a
    small update to a large table stays cheap. ``compact`` rewrites those changes into a new snapshot.
    Only writers need to specify the ``key`` and the partition columns.

    A write with an explicit ``version`` is skipped if the table is already at that version, which makes
    batch replays idempotent. A write may also record lineage metadata in ``origin``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.key = list(key)
        self._partition_by = list(partition_by)
        self._log = CommitLog(spark, path)
        self._files = HadoopFileSystem(spark, path)
        self._views = f"{self._log.path}/_views"

    def version(self) -> int | None:
        """Return the latest committed version, or None if there are no commits."""
        return self._log.version()

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self.version() is not None

    def origin(self) -> dict | None:
        """Return the lineage metadata (``origin``) of the latest commit, if any."""
        return (
            self._log.note(latest_commit)["origin"]
            if (latest_commit := self._log.newest())
            else None
        )

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version``, defaulting to the latest."""
        return self._combine(self._live(version))

    def written(self, version: int) -> DataFrame:
        """Read only the rows written in ``version``."""
        *_, target_commit = takewhile(
            lambda commit: commit.version >= version, self._log.newest_first()
        )
        return self._combine([target_commit])

    def merged_after(self, version: int) -> tuple[DataFrame, DataFrame]:
        """Return the distinct keys changed by merges after ``version``, and the current rows for those keys."""
        later_commits = takewhile(
            lambda commit: commit.version > version, self._log.newest_first()
        )
        merges = [commit for commit in later_commits if commit.kind == _MERGE][::-1]
        if not merges:
            raise ValueError(
                f"nothing was merged into {self.path} after version {version}"
            )
        return self._scan(merges).select(*self.key).distinct(), self._combine(merges)

    def replace(
        self, df: DataFrame, version: int | None = None, origin: dict | None = None
    ) -> None:
        """Overwrite the table with ``df``."""
        self._write(df, SNAPSHOT, version, origin)

    def append(self, df: DataFrame, version: int | None = None) -> None:
        """Append ``df`` to the table."""
        self._write(df, _APPEND, version, None)

    def merge(
        self,
        df: DataFrame,
        remove: DataFrame | None = None,
        version: int | None = None,
        origin: dict | None = None,
    ) -> None:
        """Upsert by key: delete existing rows whose key is in ``df`` or ``remove``, then insert ``df``."""
        if not self.key:
            raise ValueError(f"{self.path} needs a key to be merged into")
        if not self.exists():
            self._write(df, SNAPSHOT, version, origin)
            return
        if remove is not None:
            df = union_by_name(
                [df, remove.selectExpr(*self.key, f"true AS {_TOMBSTONE_COLUMN}")]
            )
        self._write(df, _MERGE, version, origin)

    def compact(self) -> str:
        """Compact past changes into a single snapshot to speed up reads, and return its Parquet folder."""
        *earlier_commits, latest = self._live()
        if earlier_commits:
            with transient(self.spark):
                latest = self._commit(
                    self.read(latest.version),
                    SNAPSHOT,
                    latest.version,
                    self._log.note(latest),
                )
        return latest.folder

    def expose(self, name: str) -> None:
        """Register the table as the catalog view ``name``, which is refreshed after every write.

        The view reads a single plain Parquet folder, so each subsequent append or merge is compacted immediately.
        """
        if not self._files.exists(
            marker_path := f"{self._views}/{quote(name, safe='')}"
        ):
            self._files.create(marker_path)
        query = f"SELECT * FROM parquet.`{self._files.qualified(self.compact()).replace('`', '``')}`"
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {name} COMMENT {literal(self._files.qualified(self.path))} AS {query}"
        )

    def obsolete_folders(self) -> list[str]:
        """List folders the current version does not use. Safe to delete once every job on the table has caught up."""
        live_folders = {commit.folder for commit in self._live()}
        return [folder for folder in self._log.folders() if folder not in live_folders]

    def _live(self, version: int | None = None) -> list[Commit]:
        """Return the latest snapshot and subsequent commits as of ``version``, oldest first."""
        live_commits = []
        for commit in self._log.newest_first():
            if version is None or commit.version <= version:
                live_commits.insert(0, commit)
                if commit.kind == SNAPSHOT:
                    break
        if not live_commits:
            raise FileNotFoundError(f"{self.path} holds no finished table")
        return live_commits

    def _combine(self, commits: list[Commit]) -> DataFrame:
        """Read ``commits``, excluding rows replaced or deleted by a later merge among them."""
        df = self._scan(commits).filter(f"{_TOMBSTONE_COLUMN} IS NULL")
        if merges := [commit for commit in commits[1:] if commit.kind == _MERGE]:
            df = _drop_superseded_rows(
                df, self._scan(merges), self._log.note(merges[-1])["key"]
            )
        return df.drop(COMMIT_COLUMN, _TOMBSTONE_COLUMN)

    def _scan(self, commits: list[Commit]) -> DataFrame:
        schema = StructType.fromJson(self._log.note(commits[-1])["schema"])
        schema = schema.add(_TOMBSTONE_COLUMN, "boolean").add(COMMIT_COLUMN, "string")
        reader = self.spark.read.schema(schema).option("basePath", self._log.writes)
        return reader.parquet(*(commit.folder for commit in commits)).selectExpr(
            *schema.names
        )

    def _write(
        self, df: DataFrame, kind: str, version: int | None, origin: dict | None
    ) -> None:
        latest_version = None if version is None else self.version()
        if latest_version is not None and version < latest_version:
            raise ValueError(
                f"{self.path} is at version {latest_version} and cannot take version {version}"
            )
        if latest_version is None or version > latest_version:
            schema = StructType(
                [field for field in df.schema if field.name != _TOMBSTONE_COLUMN]
            )
            metadata = {
                "schema": schema.jsonValue(),
                "key": self.key,
                "partition_by": self._partition_by,
                "origin": origin,
            }
            self._commit(df, kind, version, metadata)
        if kind != SNAPSHOT and self._needs_compaction():
            self.compact()
        for name in self._own_views():
            self.expose(name)

    def _needs_compaction(self) -> bool:
        base_size, *deltas = (
            self._files.size(commit.folder) for commit in self._live()
        )
        is_due = (
            len(deltas) >= MANY_WRITES or sum(deltas) >= LARGE_WRITES_BYTES
        ) and 4 * sum(deltas) >= base_size
        return is_due or len(deltas) >= MAX_WRITES

    def _own_views(self) -> list[str]:
        """List the views registered by ``expose`` that still exist and point to this table."""
        catalog = self.spark.catalog
        names = map(unquote, self._files.names_in(self._views))
        existing = (name for name in names if catalog.tableExists(name))
        return [
            name
            for name in existing
            if catalog.getTable(name).description == self._files.qualified(self.path)
        ]

    def _commit(
        self, df: DataFrame, kind: str, version: int | None, metadata: dict
    ) -> Commit:
        if partition_by := metadata["partition_by"]:
            # Rebalance to write few files per partition while still splitting large partitions across tasks.
            writer = df.hint("rebalance", *partition_by).write.partitionBy(
                *partition_by
            )
        else:
            writer = df.write
        return self._log.add(writer.parquet, kind, version, metadata)


def publish(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and read it back."""
    table = Table(df.sparkSession, path)
    table.replace(df)
    return table.read()


def _drop_superseded_rows(
    df: DataFrame, changes_df: DataFrame, key: list[str]
) -> DataFrame:
    """Drop rows superseded by a later merge. Small key sets are broadcast; large ones use a Bloom filter to shuffle less."""
    latest_commits = changes_df.groupBy(*key).agg(
        *named_exprs(newest_commit=f"max({COMMIT_COLUMN})")
    )
    is_superseded = f"{COMMIT_COLUMN} < newest_commit"
    if is_small(latest_commits):
        return anti_join(df, broadcast(latest_commits), key, is_superseded)
    unchanged_df, candidate_df = BloomFilter.of(changes_df, key).split(df, key)
    return unchanged_df.unionByName(
        anti_join(candidate_df, latest_commits, key, is_superseded)
    )
