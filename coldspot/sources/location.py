"""Path operations on any Hadoop file system available to the Spark session."""

import re
from contextlib import closing

from pyspark.sql import SparkSession

_HADOOP_PATH = "org.apache.hadoop.fs.Path"


class Location:
    """A file or folder, resolved as Spark's own readers and writers would resolve it."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, _HADOOP_PATH)(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def children(self) -> list[str]:
        """List the names in this folder, excluding those that Spark's readers treat as hidden."""
        names = (
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )
        return sorted(name for name in names if name[0] not in "._")

    def read_text(self) -> str:
        with closing(self._files.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        """Create a small text file, failing if it already exists."""
        with closing(self._files.create(self._path, False)) as stream:
            stream.write(bytearray(text.encode()))

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def qualified(self) -> str:
        """Return the absolute path with its scheme, as file scans report it."""
        return self._files.makeQualified(self._path).toString()

    def uri(self) -> str:
        """Return the URI that tasks use to access this path through Arrow's file systems."""
        return re.sub(
            r"\As3[an]:",
            "s3:",
            self._files.makeQualified(self._path).toUri().toASCIIString(),
        )

    def remove(self) -> None:
        """Delete this path recursively. Intended for temporary folders that the caller has just created."""
        self._files.delete(self._path, True)

    def rename_to(self, target: "Location") -> None:
        self._files.mkdirs(target._path.getParent())
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(
                f"could not rename {self.qualified()} to {target.qualified()}"
            )
