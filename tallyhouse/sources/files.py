"""File operations that Spark's readers and writers do not provide.

They use the Hadoop FileSystem API, so they work on any file system the cluster can access.
"""

import posixpath
from contextlib import closing
from datetime import datetime, timezone
from uuid import uuid4

from pyspark.sql import SparkSession


def join(folder: str, *names: str) -> str:
    return posixpath.join(folder, *names)


def generate_unique_name() -> str:
    """Return a name that is unique across runs and sorts by creation time."""
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid4().hex[:8]}"


class Folder:
    """A folder that holds small text files. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._path_class(path)
        self._fs = self._root.getFileSystem(_hadoop_conf(spark))

    def full_path(self) -> str:
        """Return the fully qualified path, which resolves to the same location for any reader."""
        return self._fs.makeQualified(self._root).toString()

    def names(self, subfolder: str = ".") -> list[str]:
        """List the sorted names in this folder or a subfolder, excluding hidden and marker files."""
        folder = self._child(subfolder)
        if not self._fs.exists(folder):
            return []
        names = (status.getPath().getName() for status in self._fs.listStatus(folder))
        return sorted(name for name in names if not name.startswith((".", "_")))

    def last_name(self, pattern: str) -> str | None:
        """Return the name that sorts last among any number of glob matches, or None if no match."""
        matches = self._fs.globStatus(self._child(pattern))
        return matches[-1].getPath().getName() if matches else None

    def size(self) -> int:
        """Return the total size in bytes of all files under this folder."""
        exists = self._fs.exists(self._root)
        return self._fs.getContentSummary(self._root).getLength() if exists else 0

    def read_text(self, name: str) -> str:
        with closing(self._fs.open(self._child(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raise `FileExistsError` if it already exists."""
        temp_path = self._child(f"_{generate_unique_name()}")
        target_path = self._child(name)
        with closing(self._fs.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            self._fs.delete(temp_path, False)
            raise FileExistsError(target_path.toString())

    def _child(self, name: str):
        return self._path_class(self._root, name)


class RunFolder(Folder):
    """A folder that tracks the entries this instance creates and can delete only those."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._own_names: set[str] = set()

    def new_subfolder(self, prefix: str) -> str:
        name = f"{prefix}{generate_unique_name()}"
        self._own_names.add(name)
        return name

    def create_text(self, name: str, text: str) -> None:
        super().create_text(name, text)
        self._own_names.add(name)

    def discard(self, relative_path: str) -> None:
        """Delete an entry created by this instance, or a path under one. Ignore other paths."""
        name = relative_path.split("/")[0]
        if name not in self._own_names:
            return
        self._fs.delete(self._child(relative_path), True)
        if not self.names(name):
            self._fs.delete(self._child(name), True)
            self._own_names.remove(name)


def _hadoop_conf(spark: SparkSession):
    return spark._jsparkSession.sessionState().newHadoopConf()
