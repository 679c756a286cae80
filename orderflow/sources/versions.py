"""Tables at a fixed address that are replaced as a whole.

Every version of a table is a folder of its own, ``<home>/<name>/<version>``. Which one counts
is said by the names of empty marker files in ``<home>/<name>/_current``: the last in order
wins. A new version is written and checked before its marker is made, and a marker is either
there or not, so readers see the old version or the new one and never a mixture. Queries that
have begun on the old version can finish, since it stays. Removing old versions is up to
whoever runs the warehouse.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


class Versions:
    """The published tables below one folder."""

    def __init__(self, spark: SparkSession, home: str):
        self.spark, self.home = spark, home.rstrip("/")

    def stage(self, name: str, df: DataFrame) -> tuple[str, DataFrame]:
        """Write a version that no reader sees yet; returns its id and the written table."""
        version = uuid.uuid4().hex
        df.write.parquet(self._path(name, version))
        return version, self.spark.read.parquet(self._path(name, version)).select(*df.columns)

    def publish(self, name: str, version: str) -> None:
        """Let a staged version replace the current one."""
        markers = self._markers(name)
        number = int(markers[-1].split("-")[0]) + 1 if markers else 1
        files, folder = self._current(name)
        marker = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder, f"{number:012d}-{version}")
        files.create(marker, False).close()

    def exists(self, name: str) -> bool:
        return bool(self._markers(name))

    def read(self, name: str) -> DataFrame:
        """The current version of a table."""
        markers = self._markers(name)
        if not markers:
            raise FileNotFoundError(f"no published table {name} under {self.home}")
        return self.spark.read.parquet(self._path(name, markers[-1].split("-")[1]))

    def read_versions(self, name: str, versions: list[str]) -> DataFrame:
        """The rows of several staged versions together, published or not."""
        return self.spark.read.parquet(*[self._path(name, v) for v in versions])

    def create_views(self, *names: str) -> None:
        """Make the current versions known to SQL under their names, for this session."""
        for name in names:
            self.read(name).createOrReplaceTempView(name)

    def _path(self, name: str, version: str) -> str:
        return f"{self.home}/{name}/{version}"

    def _current(self, name: str) -> tuple:
        context = self.spark.sparkContext
        folder = context._jvm.org.apache.hadoop.fs.Path(f"{self.home}/{name}/_current")
        return folder.getFileSystem(context._jsc.hadoopConfiguration()), folder

    def _markers(self, name: str) -> list[str]:
        files, folder = self._current(name)
        return sorted(f.getPath().getName() for f in files.listStatus(folder)) if files.exists(folder) else []
