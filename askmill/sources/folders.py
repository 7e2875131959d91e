"""Hadoop file system operations that Spark's readers and writers do not provide."""

import re

from pyspark.sql import SparkSession

from askmill.workspace import make_unique_name


def escape_glob_path(path: str) -> str:
    """Escape glob characters in a path so that readers treat it literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Folder:
    """A folder accessed using the cluster's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(
            spark.sparkContext._jvm, "org.apache.hadoop.fs.Path"
        )
        hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._files = self._hadoop_path(self.path).getFileSystem(hadoop_conf)

    @property
    def full_path(self) -> str:
        """The fully qualified path. The catalog would resolve an unqualified path differently."""
        return self._files.makeQualified(self._hadoop_path(self.path)).toString()

    def has(self, name: str) -> bool:
        """Return whether a file or subfolder with this name exists."""
        return self._files.exists(self._child(name))

    def has_file(self, name: str) -> bool:
        """Return whether a regular file with this name exists."""
        return self._files.isFile(self._child(name))

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        matches = self._files.globStatus(self._child(pattern)) or []
        return sorted(match.getPath().getName() for match in matches)

    def size(self, name: str) -> int:
        """Return the size of a file or subfolder in bytes."""
        return self._files.getContentSummary(self._child(name)).getLength()

    def make(self, name: str) -> None:
        """Create a subfolder if it does not exist."""
        self._files.mkdirs(self._child(name))

    def read_text(self, name: str) -> str:
        """Read a small text file into a string."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> None:
        """Write a small text file with the same guarantees as ``add_bytes``."""
        self.add_bytes(name, text.encode())

    def add_bytes(self, name: str, content: bytes) -> None:
        """Write a small file atomically, raising ``FileExistsError`` rather than overwriting."""
        temp_path = self._child(make_unique_name(".draft"))
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(temp_path, self._child(name)):
            raise FileExistsError(f"{self.path}/{name}")

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")
