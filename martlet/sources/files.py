"""Basic file operations on any file system that Spark can access."""

from __future__ import annotations

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop file system for ``location``, using the session's credentials."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def is_file(self, path: str) -> bool:
        """Return whether ``path`` is a regular file."""
        return self._system.isFile(self._path(path))

    def names_in(self, folder: str) -> list[str]:
        """Return the sorted entry names in ``folder``, excluding dotfiles, or an empty list if it does not exist."""
        hadoop_path = self._path(folder)
        if not self._system.exists(hadoop_path):
            return []
        # Concatenate the paths in the JVM to fetch the whole listing in one Py4J call, regardless of its size.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._system.listStatus(hadoop_path)
        )
        listing = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(paths).mkString("\n")
        )
        names = (path.rpartition("/")[2] for path in listing.splitlines())
        return sorted(name for name in names if not name.startswith("."))

    def create(self, path: str, content: str | bytes = "") -> None:
        """Create a small file. Fails rather than overwriting an existing file."""
        stream = self._system.create(self._path(path), False)
        try:
            stream.write(
                bytearray(content.encode() if isinstance(content, str) else content)
            )
        finally:
            stream.close()

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at ``path``."""
        return self._system.exists(self._path(path))

    def size(self, folder: str) -> int:
        """Return the total size in bytes of all files under ``folder``."""
        return self._system.getContentSummary(self._path(folder)).getLength()

    def rename(self, path: str, new_path: str) -> None:
        """Rename a folder. Fails if ``new_path`` already exists."""
        if self.exists(new_path) or not self._system.rename(
            self._path(path), self._path(new_path)
        ):
            raise OSError(f"cannot rename {path} to {new_path}")

    def qualified(self, path: str) -> str:
        """Return the fully qualified URI of ``path``, including its scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def read(self, path: str) -> str:
        """Read a small file as text."""
        return self.read_bytes(path).decode()

    def read_bytes(self, path: str) -> bytes:
        """Read a small file as bytes."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def make_temporary_folder(self, path: str) -> TemporaryFolder:
        """Create a folder that is deleted on application exit unless removed earlier. ``path`` must not exist."""
        hadoop_path = self._path(path)
        if self._system.exists(hadoop_path):
            raise FileExistsError(path)
        self._system.mkdirs(hadoop_path)
        self._system.deleteOnExit(hadoop_path)
        return TemporaryFolder(self._system, hadoop_path)


class TemporaryFolder:
    """A temporary folder created by this run. The library never deletes anything else."""

    def __init__(self, system, folder):
        self._system = system
        self._folder = folder

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._system.delete(self._folder, True)
        self._system.cancelDeleteOnExit(self._folder)
