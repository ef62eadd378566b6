"""Small-file helpers for any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


def new_folder_path(root: str, name: str) -> str:
    """Return a unique folder path under `ROOT/NAME`."""
    return f"{root}/{name}/{uuid.uuid4().hex}"


class Folder:
    """A folder in local, HDFS or object storage."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm = spark._jvm
        self._path_type = self._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._path_type(str(path))
        self._system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._system.makeQualified(hadoop_path).toString()

    def _child(self, name: str):
        return self._path_type(f"{self.path}/{name}")

    def has(self, name: str) -> bool:
        return self._system.exists(self._child(name))

    def find(self, pattern: str) -> list[str]:
        """Return the paths under this folder that match a glob pattern."""
        return [
            status.getPath().toString()
            for status in self._system.globStatus(self._child(pattern)) or ()
        ]

    def describe(self) -> str:
        """Return a fingerprint for change detection: path, file count, size in bytes and modification time."""
        hadoop_path = self._path_type(self.path)
        summary = self._system.getContentSummary(hadoop_path)
        mtime = self._system.getFileStatus(hadoop_path).getModificationTime()
        return f"{self.path} {summary.getFileCount()} {summary.getLength()} {mtime}"

    def move(self, name: str, new_name: str) -> None:
        """Move a file or subfolder within this folder. The destination must not exist."""
        self._system.mkdirs(self._child(new_name).getParent())
        if self.has(new_name) or not self._system.rename(
            self._child(name), self._child(new_name)
        ):
            raise FileExistsError(f"{self.path}/{new_name} was written by another job")

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Write a new text file atomically. Never overwrites an existing file."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._system.create(self._child(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)
