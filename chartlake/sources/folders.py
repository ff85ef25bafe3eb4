"""Marker file and listing utilities for any Hadoop file system. Table data is only transferred by Spark."""

import json
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from datetime import datetime, timedelta
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A folder named by a URI such as `s3a://bucket/landing`. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, uri: str):
        self.uri = str(uri).rstrip("/")
        self._path_type = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path_type(self.uri).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def path(self, name: str) -> str:
        return f"{self.uri}/{name}"

    def full_uri(self, name: str) -> str:
        """Return the fully qualified URI, independent of the working directory and default file system."""
        return self._system.makeQualified(self._hadoop_path(name)).toString()

    def exists(self, name: str) -> bool:
        return self._system.exists(self._hadoop_path(name))

    def is_file(self, name: str) -> bool:
        return self._system.isFile(self._hadoop_path(name))

    def modified_at(self, name: str) -> datetime:
        return _modified_at(self._system.getFileStatus(self._hadoop_path(name)))

    def size_bytes(self, name: str) -> int:
        return self._system.getContentSummary(self._hadoop_path(name)).getLength()

    def marked_folders(self, prefix: str, marker: str) -> dict[str, datetime]:
        """Map subdirectories that start with `prefix` and contain `marker` to the marker's modification time."""
        statuses = self._matching(prefix, f"*/{marker}")
        depth = marker.count("/") + 2
        return {
            status.getPath().toString().split("/")[-depth]: _modified_at(status)
            for status in statuses
        }

    def files(self, prefix: str, extension: str) -> dict[str, datetime]:
        """Map regular files with the given prefix and extension to their modification times."""
        statuses = self._matching(prefix, f"*{extension}")
        return {
            status.getPath().getName(): _modified_at(status)
            for status in statuses
            if status.isFile()
        }

    def touch(self, name: str) -> None:
        self._system.create(self._hadoop_path(name)).close()

    def read_json(self, name: str) -> Any:
        with closing(self._system.open(self._hadoop_path(name))) as stream:
            return json.loads(stream.readAllBytes())

    def read_record(self, name: str) -> Any:
        """Read a JSON file, returning None if it is missing or malformed (e.g. after a partial write)."""
        try:
            return self.read_json(name) if self.exists(name) else None
        except ValueError:
            return None

    def write_json(self, name: str, value: Any) -> None:
        with closing(self._system.create(self._hadoop_path(name))) as stream:
            stream.write(bytearray(json.dumps(value, default=str).encode()))

    def rename(self, name: str, new_name: str) -> None:
        if not self._system.rename(
            self._hadoop_path(name), self._hadoop_path(new_name)
        ):
            raise OSError(
                f"Could not rename {self.path(name)} to {self.path(new_name)}."
            )

    @contextmanager
    def staging(self) -> Iterator[str]:
        """Yield a unique staging directory name that table readers ignore. Delete the directory on exit."""
        name = f"_staging-{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self._system.delete(self._hadoop_path(name), True)

    def _matching(self, prefix: str, pattern: str) -> list:
        """Return the FileStatus of each path matching the literal `prefix` followed by the glob `pattern`."""
        escaped_prefix = "".join(
            f"\\{char}" if char in r"\*?[]{}" else char for char in prefix
        )
        return list(
            self._system.globStatus(self._hadoop_path(escaped_prefix + pattern)) or []
        )

    def _hadoop_path(self, name: str):
        return self._path_type(self.path(name))


def _modified_at(status) -> datetime:
    return datetime(1970, 1, 1) + timedelta(milliseconds=status.getModificationTime())
