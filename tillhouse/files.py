"""File system utilities for the cluster's configured storage (HDFS, an object store or a shared mount)."""

from __future__ import annotations

import re
from uuid import uuid4

from pyspark.sql import SparkSession

# By default a file stream silently skips files that were last modified a week before the newest one it has seen.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


def literal_path(path: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{},])", r"\\\1", path)


class Folder:
    """A directory accessed through the session's Hadoop configuration. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        root = self._path_class(str(path))
        self._fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._fs.makeQualified(root).toString()

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._at(name))

    def children(self, name: str = "") -> list[str]:
        """Return the sorted names of a subdirectory's non-hidden entries, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._at(name))
        )
        return sorted(child for child in names if not child.startswith(("_", ".")))

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a subdirectory."""
        return self._fs.getContentSummary(self._at(name)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> bool:
        """Create a file atomically via a temporary file. Return False and change nothing if it already exists."""
        temp_name = f".pending-{uuid4().hex}"
        stream = self._fs.create(self._at(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        created = not self.exists(name) and self.move(temp_name, name)
        if not created:
            self.remove(temp_name)
        return created

    def move(self, name: str, new_name: str) -> bool:
        """Rename a path within this directory and return whether the rename succeeded."""
        target = self._at(new_name)
        self._fs.mkdirs(target.getParent())
        return self._fs.rename(self._at(name), target)

    def remove(self, name: str) -> None:
        """Delete a path recursively. Use only on paths that the caller named and wrote itself."""
        self._fs.delete(self._at(name), True)

    def _at(self, name: str):
        return self._path_class(f"{self.path}/{name}")
