"""Helpers for small control files on any file system Spark writes to. Not used to read or write table data."""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.sql import SparkSession

# Hadoop and Arrow use different URI schemes for S3.
HADOOP_S3, ARROW_S3 = "s3a://", "s3://"


def literal_path(uri: str) -> str:
    """Decode a percent-encoded URI and escape its glob characters so that Spark reads exactly that file."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", unquote(uri))


class Folder:
    """A folder on a Hadoop-compatible file system; it need not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_class(str(path))
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The folder's fully qualified URI, which resolves the same way on every node."""
        return self._fs.makeQualified(self._path).toUri().toASCIIString()

    @property
    def arrow_uri(self) -> str:
        """The folder's URI with the scheme that Arrow file systems expect."""
        return self.uri.replace(HADOOP_S3, ARROW_S3)

    def exists(self) -> bool:
        """Return whether the folder exists."""
        return self._fs.exists(self._path)

    def holds(self, pattern: str) -> bool:
        """Return whether any entry in the folder matches a glob pattern."""
        return bool(self._fs.globStatus(self._path_class(self._path, pattern)))

    def names(self) -> list[str]:
        """Return the sorted names of the folder's files and subfolders."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def write(self, name: str, content: str | bytes = "") -> None:
        """Create or overwrite a file, encoding text as UTF-8. Empty files appear atomically, so can act as markers."""
        stream = self._fs.create(self._path_class(self._path, name), True)
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()

    def read(self, name: str) -> bytes:
        """Return the contents of a file in the folder."""
        stream = self._fs.open(self._path_class(self._path, name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def move(self, name: str, target: str) -> None:
        """Rename a file or subfolder to ``target``, which must not exist. Atomic on file systems with native rename."""
        source = self._path_class(self._path, name)
        destination = self._path_class(str(target))
        self._fs.mkdirs(destination.getParent())
        if self._fs.exists(destination) or not self._fs.rename(source, destination):
            raise OSError(f"{source.toString()} could not be moved to {target}.")

    def remove(self) -> None:
        """Delete the folder recursively. Use only for folders created by the current job."""
        self._fs.delete(self._path, True)
