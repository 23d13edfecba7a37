"""Hadoop file system operations that the DataFrame API does not provide."""

from __future__ import annotations

from pyspark.sql import SparkSession


class Folder:
    """A path on local disk, HDFS or an object store. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._at().getFileSystem(spark._jsc.hadoopConfiguration())

    def _at(self, *parts: str):
        return self._hadoop_path("/".join([self.path, *parts]))

    def qualified(self) -> str:
        """Return the fully qualified path, which is independent of the working directory."""
        return self._system.makeQualified(self._at()).toString()

    def exists(self) -> bool:
        return self._system.exists(self._at())

    def is_file(self) -> bool:
        return self._system.isFile(self._at())

    def is_empty_file(self) -> bool:
        return self.is_file() and self._system.getFileStatus(self._at()).getLen() == 0

    def first(self, pattern: str) -> str | None:
        """Return the full path of the first glob match in this folder, or None."""
        statuses = self._system.globStatus(self._at(pattern))
        return statuses[0].getPath().toString() if statuses else None

    def has(self, pattern: str) -> bool:
        return self.first(pattern) is not None

    def glob(self, pattern: str) -> list[str]:
        """Return the full paths of all glob matches in this folder."""
        statuses = self._system.globStatus(self._at(pattern)) or []
        return [status.getPath().toString() for status in statuses]

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a small text file, failing if it already exists."""
        stream = self._system.create(self._at(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, target: str) -> None:
        """Rename this folder to ``target``, which must not exist."""
        path = self._hadoop_path(target)
        if self._system.exists(path) or not self._system.rename(self._at(), path):
            raise OSError(f"could not rename {self.path} to {target}")

    def make_temporary(self, name: str) -> str:
        """Create a new subfolder that is deleted when the application exits."""
        if self._system.exists(self._at(name)):
            raise FileExistsError(f"{self.path}/{name}")
        self._system.mkdirs(self._at(name))
        self._system.deleteOnExit(self._at(name))
        return f"{self.path}/{name}"
