"""File listing and renaming through the Hadoop FileSystem API."""

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A local, HDFS or object store directory, accessed with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self.hadoop_path = self._new_path(path)
        self.file_system = self.hadoop_path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def find(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob, relative to this directory."""
        depth = pattern.count("/") + 1
        matches = self.file_system.globStatus(self._child(pattern)) or []
        paths = (match.getPath().toString() for match in matches)
        return sorted("/".join(path.split("/")[-depth:]) for path in paths)

    def has(self, relative_path: str) -> bool:
        return self.file_system.exists(self._child(relative_path))

    def size(self, relative_path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self.file_system.getContentSummary(
            self._child(relative_path)
        ).getLength()

    def claim(self, owner: str) -> None:
        """Mark the directory as owned by `owner`; raise if it is non-empty without that marker."""
        owner_marker = f"_owner-{owner}"
        if self.has(owner_marker):
            return
        if self.find("[^.]*"):
            raise ValueError(
                f"{self.hadoop_path} is not empty and belongs to another job or to other settings"
            )
        self.file_system.mkdirs(self._child(owner_marker))

    def rename(self, src: str, dst: str) -> None:
        if not self.file_system.rename(self._child(src), self._child(dst)):
            raise OSError(f"could not rename {src} to {dst} in {self.hadoop_path}")

    def _child(self, relative_path: str) -> JavaObject:
        return self._new_path(self.hadoop_path, relative_path)
