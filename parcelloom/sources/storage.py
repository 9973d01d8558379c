"""Hadoop file system operations not provided by Spark's readers and writers."""

from collections.abc import Callable

from pyspark.sql import SparkSession


class StoragePath:
    """A path on a Hadoop-compatible file system, resolved from its URI."""

    def __init__(self, spark: SparkSession, uri: str):
        self._spark = spark
        self._uri = uri.rstrip("/")
        self._path = self._hadoop_path(self._uri)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._uri

    def __truediv__(self, name: str) -> "StoragePath":
        return StoragePath(self._spark, f"{self._uri}/{name}")

    def _hadoop_path(self, uri: str):
        return getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(uri)

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def contains(self, other: "StoragePath") -> bool:
        """Return whether `other` is this path or one of its descendants."""
        return other.qualified().startswith(self.qualified())

    def qualified(self) -> str:
        """Return the fully qualified URI with a trailing slash."""
        return self._fs.makeQualified(self._path).toString().rstrip("/") + "/"

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted URIs under this folder that match `pattern`."""
        matches = self._fs.globStatus(self._hadoop_path(f"{self._uri}/{pattern}"))
        return sorted(status.getPath().toString() for status in matches or ())

    def empty_files(self) -> list[str]:
        """Return the names of zero-byte files in this folder, which Spark's readers skip."""
        entries = self._fs.listStatus(self._path)
        return [
            entry.getPath().getName()
            for entry in entries
            if entry.isFile() and not entry.getLen()
        ]

    def touch(self) -> None:
        """Create an empty file, failing if it already exists."""
        self._fs.create(self._path, False).close()

    def write_bytes(self, content: bytes) -> None:
        """Create a small file containing `content`, failing if it already exists."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def rename(self, target: "StoragePath") -> None:
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not rename {self} to {target}")

    def make_temporary_folder(self) -> Callable[[], None]:
        """Create this folder, which must not exist, and mark it for deletion on application exit.

        Returns a cleanup callback that deletes it immediately.
        """
        if self.exists():
            raise FileExistsError(self._uri)
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)

        def cleanup() -> None:
            self._fs.delete(self._path, True)
            self._fs.cancelDeleteOnExit(self._path)

        return cleanup
