"""File system operations that DataFrame readers and writers do not provide.

They use the Hadoop FileSystem API, so they work on any path that Spark can read.
This module only deletes the uniquely named temporary folders that it allocates itself.
"""

import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in a path, since Spark treats every input path as a glob."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Folder:
    """A folder on any Hadoop file system; it need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._file_system().exists(self._hadoop_path(self.path))

    def is_same_as(self, other: "Folder") -> bool:
        """Return whether both folders resolve to the same fully qualified path."""
        lhs, rhs = (
            f._file_system().makeQualified(f._hadoop_path(f.path))
            for f in (self, other)
        )
        return lhs.equals(rhs)

    def find(self, pattern: str) -> list[str]:
        """Return the paths matching a glob pattern, relative to this folder."""
        glob = self._hadoop_path(f"{escape_glob(self.path)}/{pattern}")
        matches = self._file_system().globStatus(glob)
        if not matches:
            return []
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(matches)
        # Passing one joined string over Py4J is much faster than thousands of Java objects.
        listing = self._java("scala.Predef").genericWrapArray(paths).mkString("\n")
        depth = pattern.count("/") + 1
        return ["/".join(line.split("/")[-depth:]) for line in listing.split("\n")]

    def size(self) -> tuple[int, int]:
        """Return the number of files under this folder and their total size in bytes."""
        if not self.exists():
            return 0, 0
        summary = self._file_system().getContentSummary(self._hadoop_path(self.path))
        return summary.getFileCount(), summary.getLength()

    def versions(self) -> list[tuple[str, int, int]]:
        """Return the name, size and modification time of every file at or under this path."""
        if not self.exists():
            return []
        files = self._file_system().listFiles(self._hadoop_path(self.path), True)
        metadata = []
        while files.hasNext():
            file = files.next()
            metadata.append(
                (file.getPath().getName(), file.getLen(), file.getModificationTime())
            )
        return sorted(metadata)

    def create(self) -> None:
        self._file_system().mkdirs(self._hadoop_path(self.path))

    def mark(self, marker: str) -> None:
        """Create an empty marker file with the given name."""
        self._file_system().create(self._hadoop_path(f"{self.path}/{marker}")).close()

    def change_mark(self, old_marker: str, new_marker: str) -> None:
        self._rename(f"{self.path}/{old_marker}", f"{self.path}/{new_marker}")

    def state(self) -> str | None:
        """Return the name of the single marker file written by :meth:`set_state`, if any."""
        return next(iter(self.find("*")), None)

    def set_state(self, marker: str) -> None:
        if (current_marker := self.state()) is None:
            self.mark(marker)
        elif current_marker != marker:
            self.change_mark(current_marker, marker)

    def hand_over(self, relative_path: str, target: "Folder") -> None:
        """Move a staged file to the same relative path under ``target``."""
        (target / relative_path.rpartition("/")[0]).create()
        self._rename((self / relative_path).path, (target / relative_path).path)

    @contextmanager
    def working_folder(self) -> Iterator["Folder"]:
        """Yield a uniquely named temporary subfolder, deleted only if the block succeeds."""
        folder = self / uuid.uuid4().hex
        yield folder
        self._file_system().delete(self._hadoop_path(folder.path), True)

    def session_folder(self, write_fn: Callable[[str], None]) -> "Folder":
        """Return a uniquely named subfolder, written by ``write_fn`` and deleted on Spark exit."""
        folder = self / f"slotlake-{uuid.uuid4().hex}"
        write_fn(folder.path)
        self._file_system().deleteOnExit(self._hadoop_path(folder.path))
        return folder

    def _rename(self, source: str, target: str) -> None:
        if not self._file_system().rename(
            self._hadoop_path(source), self._hadoop_path(target)
        ):
            raise OSError(f"could not rename {source} to {target}")

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)

    def _hadoop_path(self, path: str):
        return self._java("org.apache.hadoop.fs.Path")(path)

    def _file_system(self):
        return self._hadoop_path(self.path).getFileSystem(
            self.spark._jsc.hadoopConfiguration()
        )
