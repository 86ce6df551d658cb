"""Path utilities for any file system Spark is configured with: local, HDFS or an object store."""

from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class Size(NamedTuple):
    n_files: int
    n_bytes: int


class Location:
    """A file or directory accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path)
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._file_system = self._hadoop_path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves the same way on every node."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def size(self) -> Size:
        summary = self._file_system.getContentSummary(self._hadoop_path)
        return Size(summary.getFileCount(), summary.getLength())

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths under this directory that match `pattern`."""
        statuses = (
            self._file_system.globStatus(self._hadoop_path.suffix(f"/{pattern}")) or []
        )
        return sorted(status.getPath().toString() for status in statuses)

    def touch(self) -> None:
        """Create an empty file, failing if it already exists."""
        self._file_system.create(self._hadoop_path, False).close()

    def claim(self) -> bool:
        """Create an empty file if it does not exist, and return whether this call created it."""
        try:
            return self._file_system.createNewFile(self._hadoop_path)
        except Py4JJavaError:
            if not self.exists():
                raise
            return False

    def move_to(self, target: "Location") -> None:
        """Rename this path to `target`, failing if the target already exists."""
        if target.exists() or not self._file_system.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise FileExistsError(f"Cannot move {self.path} to {target.path}")

    def remove(self) -> None:
        """Delete recursively. Use only on temporary directories that the caller has just created."""
        self._file_system.delete(self._hadoop_path, True)
