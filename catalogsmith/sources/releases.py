"""Releases of several tables that change together or not at all.

A release is written whole into a folder of its own. Only then does an empty
file with its number and name appear among the commits, which is one step on every
file system that Spark writes to. Readers take the last commit, so a job that stops
anywhere leaves the release before it, never parts of two.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


class Releases:
    """The releases below the folder ``location``. Earlier ones stay until somebody removes them."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = location.rstrip("/")
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(self.location).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _commits(self) -> list[str]:
        """Names of all commits, the last one at the end."""
        folder = self._path(f"{self.location}/commits")
        return sorted(f.getPath().getName() for f in self._files.listStatus(folder)) if self._files.exists(folder) else []

    def current(self) -> str | None:
        """Folder of the release in force, or None before the first."""
        names = self._commits()
        return f"{self.location}/{names[-1]}" if names else None

    def write(self, fill: Callable[[str], None]) -> str:
        """Put a new release in force, once ``fill`` has written all of it into the folder it is given."""
        names = self._commits()
        number = int(names[-1].split("-")[0]) + 1 if names else 1
        name = f"{number:010d}-{uuid.uuid4().hex}"
        fill(f"{self.location}/{name}")
        if not self._files.createNewFile(self._path(f"{self.location}/commits/{name}")):
            raise RuntimeError(f"release {name} exists already")
        return f"{self.location}/{name}"
