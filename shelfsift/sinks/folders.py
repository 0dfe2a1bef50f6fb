"""Basic folder operations for any Hadoop-compatible file system."""

from __future__ import annotations

import re
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A folder that may not exist yet. Methods accept and return paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def find(self, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern."""
        escaped_path = re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", self.path)
        statuses = (
            self._files.globStatus(self._hadoop_path(f"{escaped_path}/{pattern}")) or []
        )
        return [
            "/".join(status.getPath().toString().split("/")[-pattern.count("/") - 1 :])
            for status in statuses
        ]

    def has(self, name: str) -> bool:
        """Return whether the file or folder exists."""
        return self._files.exists(self._below(name))

    def touch(self, name: str) -> None:
        """Create an empty file and any missing parent folders. The file must not already exist."""
        self._files.create(self._below(name), False).close()

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or folder. The destination must not already exist."""
        if not self._files.rename(self._below(name), self._below(new_name)):
            raise OSError(f"Could not rename {name} to {new_name} in {self.path}")

    def _below(self, name: str) -> Any:
        return self._hadoop_path(f"{self.path}/{name}")
