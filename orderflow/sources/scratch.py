"""Intermediate tables of one job, removed as soon as they are no longer needed.

A job that has to cut its lineage, or that reads an intermediate several times, writes it
as Parquet below the shared ``spark.checkpoint.dir``, so a lost executor never costs more
than the current step. Tables are dropped explicitly once consumed; whatever a returned
DataFrame still reads is removed when the process ends.
"""

from __future__ import annotations

import atexit
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from orderflow.sources.tables import checkpoint_root

_OPEN: dict[str, SparkSession] = {}


def _delete(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


@atexit.register
def _remove_left_over() -> None:
    for path, spark in list(_OPEN.items()):
        if spark.sparkContext._jsc is None:
            continue  # the session ended first; its shared folder is the cluster's to clean
        try:
            _delete(spark, path)
        except (Py4JError, OSError):
            continue


@contextmanager
def freed_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within, what a query shuffled is removed when it ends, not when the driver next collects its garbage."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


class Scratch:
    """A private folder of named intermediate tables."""

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.path = f"{checkpoint_root(spark)}/orderflow/scratch/{label}-{uuid.uuid4().hex}"
        self._tables: dict[str, str] = {}

    def folder(self, name: str) -> str:
        """A new path for files that the job writes in another format."""
        path = f"{self.path}/{name}-{uuid.uuid4().hex[:8]}"
        _OPEN[path] = self.spark
        self._tables[name] = path
        return path

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` once and return the written table."""
        path = self.folder(name)
        df.write.option("compression", "zstd").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Remove tables that nothing reads any more."""
        for name in names:
            path = self._tables.pop(name)
            _delete(self.spark, path)
            _OPEN.pop(path, None)
