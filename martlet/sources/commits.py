"""Commit log for atomic writes to output folders.

Each write goes to a new subfolder and is committed only once an empty marker file of the same name exists::

    <path>/_writes/commit=0000000002-snapshot-9f3c01aa/     Parquet files or a saved model
    <path>/_commits/00000000/0000000002-snapshot-9f3c01aa   commit marker, written last; 100 versions per folder
    <path>/read-this-table-through-martlet.parquet          invalid Parquet, so reading <path> directly fails

Nothing is overwritten, renamed or deleted, so an interrupted job leaves the previous version
readable and the protocol is safe on object stores. Assumes a single writer per path at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import SparkSession

from martlet.sources.files import HadoopFileSystem

COMMIT_COLUMN = "commit"
SNAPSHOT = "snapshot"

_METADATA_FILE = "_note.json"
_READ_GUARD_FILE = "read-this-table-through-martlet.parquet"
_READ_GUARD_TEXT = "This folder holds several versions of a table. Read it with martlet's Table, or through its view.\n"


@dataclass(frozen=True)
class Commit:
    """A committed write. Commit names sort by version."""

    name: str
    version: int
    kind: str
    folder: str


class CommitLog:
    """The log of committed writes under a path."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self.writes = f"{self.path}/_writes"
        self._markers = f"{self.path}/_commits"
        self._files = HadoopFileSystem(spark, self.path)

    def newest_first(self) -> Iterator[Commit]:
        """Yield commits from newest to oldest, listing older marker folders lazily."""
        for bucket in reversed(self._files.names_in(self._markers)):
            yield from map(
                self._commit,
                reversed(self._files.names_in(f"{self._markers}/{bucket}")),
            )

    def newest(self) -> Commit | None:
        """Return the latest commit, or None if the log is empty."""
        return next(self.newest_first(), None)

    def version(self) -> int | None:
        """Return the latest committed version, or None if the log is empty."""
        return latest_commit.version if (latest_commit := self.newest()) else None

    def note(self, commit: Commit) -> dict:
        """Return the metadata stored with ``commit``."""
        return json.loads(self._files.read(f"{commit.folder}/{_METADATA_FILE}"))

    def add(
        self,
        write_fn: Callable[[str], None],
        kind: str = SNAPSHOT,
        version: int | None = None,
        note: dict | None = None,
    ) -> Commit:
        """Call ``write_fn`` with a new folder path, then commit it. ``version`` defaults to the next version."""
        latest_version = self.version()
        if latest_version is None:
            self._claim_folder()
        if version is None:
            version = 0 if latest_version is None else latest_version + 1
        commit = self._commit(f"{version:010d}-{kind}-{uuid.uuid4().hex[:8]}")
        write_fn(commit.folder)
        self._files.create(f"{commit.folder}/{_METADATA_FILE}", json.dumps(note or {}))
        self._files.create(f"{self._markers}/{version // 100:08d}/{commit.name}")
        return commit

    def folders(self) -> list[str]:
        """List all write folders, including uncommitted ones."""
        return [f"{self.writes}/{name}" for name in self._files.names_in(self.writes)]

    def _commit(self, name: str) -> Commit:
        version, kind, _ = name.split("-")
        return Commit(name, int(version), kind, f"{self.writes}/{COMMIT_COLUMN}={name}")

    def _claim_folder(self) -> None:
        names = self._files.names_in(self.path)
        if not names:
            self._files.create(f"{self.path}/{_READ_GUARD_FILE}", _READ_GUARD_TEXT)
        elif _READ_GUARD_FILE not in names:
            raise FileExistsError(
                f"{self.path} already holds other data ({names[0]}); choose another location"
            )
