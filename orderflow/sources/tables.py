"""Reading and writing tables.

A table lives under a root folder either as ``<root>/<name>.parquet`` (an exported
snapshot) or as a directory ``<root>/<name>`` written by this library. Reads always
use the declared schema so that projections and filters reach the Parquet scan.

``Workspace`` is where a job writes: appended bronze parts, new state, dead letters.
A job never writes over its input; new state goes to a new location.
"""

from __future__ import annotations

import atexit
import hashlib
import logging
import uuid

from py4j.protocol import Py4JError
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from orderflow.sources.schemas import TABLES
from orderflow.sources.versions import Versions


log = logging.getLogger(__name__)


def path_exists(spark: SparkSession, path: str) -> bool:
    files, found = _filesystem(spark, path)
    return bool(files.exists(found))


def table_path(spark: SparkSession, root: str, name: str) -> str | None:
    """Location of a table under ``root``, or None when it does not exist."""
    for candidate in (f"{root}/{name}.parquet", f"{root}/{name}"):
        if path_exists(spark, candidate):
            return candidate
    return None


def read_table(
    spark: SparkSession,
    root: str,
    name: str,
    columns: list[str] | None = None,
    where: Column | None = None,
    missing_ok: bool = False,
) -> DataFrame:
    """Typed scan of a table with optional projection and filter.

    A table that is being appended to reads as far as it is committed. A missing one is an
    error, or empty with its declared schema where the caller says ``missing_ok``.
    """
    schema = TABLES[name]
    path = table_path(spark, root, name)
    if path is None and not missing_ok:
        raise FileNotFoundError(f"no table {name} under {root}")
    if path is None:
        df = spark.createDataFrame([], schema)
    else:
        df = spark.read.schema(schema).parquet(path)
    if where is not None:
        df = df.where(where)
    if columns is not None:
        df = df.select(*columns)
    return df


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and continue from the copy.

    Used where a parsed intermediate feeds filters and several consumers: without the
    cut, the optimizer pushes filters through the parsing projections and inlines every
    nested JSON expression into them, which grows the plan far faster than the data.
    The copy is a Parquet table in the shared folder, written by one job (an RDD
    checkpoint of an unpersisted plan would compute it twice), so a lost executor
    does not force a re-parse and later reads prune columns. The copy is removed when the
    process ends, as results that derive from it may be read until then.
    """
    path = f"{checkpoint_root(df.sparkSession)}/orderflow/materialized/{uuid.uuid4().hex}"
    df.write.parquet(path)
    atexit.register(_remove_copy, *_filesystem(df.sparkSession, path))
    return df.sparkSession.read.parquet(path)


def _filesystem(spark: SparkSession, path: str) -> tuple:
    """Hadoop's file system and path objects of ``path``."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def _remove_copy(files, copy) -> None:
    """Remove one stored intermediate of this process."""
    try:
        files.delete(copy, True)
    except (Py4JError, OSError):
        log.warning("the stored intermediate was not removed, as Spark had ended before")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or the context's checkpoint dir)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder to write to")
    return root.rstrip("/")


class Workspace:
    """A folder of tables a job writes to, with reads that fall back to an input root.

    Shared tables (the log, bronze) are only ever appended to, at ``<root>/<name>``.
    ``read`` of such a table returns the input snapshot (if any) together with every
    appended part. A job that is given the workspace of an earlier run goes on from what
    that run appended. Results and new state of a run lie under its own folder
    ``<root>/runs/<run id>``, so an overwrite can only ever replace files this run made.
    ``marts`` holds the published models, which runs replace version by version.
    """

    def __init__(self, spark: SparkSession, root: str, inputs: str | None = None, marts: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.inputs = inputs
        self.marts = Versions(spark, marts or f"{self.root}/marts")
        self.run_id = uuid.uuid4().hex[:12]
        self._written: set[str] = set()

    @classmethod
    def fresh(cls, spark: SparkSession, inputs: str | None, label: str) -> "Workspace":
        """A new, empty workspace under the shared checkpoint folder."""
        root = f"{checkpoint_root(spark)}/orderflow/{label}-{uuid.uuid4().hex[:12]}"
        return cls(spark, root, inputs)

    @classmethod
    def at(cls, spark: SparkSession, inputs: str, label: str, home: str | None) -> "Workspace":
        """The lasting workspace ``home``, or a fresh one where none is given.

        A fresh one still publishes its models at a fixed address, which follows from
        ``inputs``.
        """
        if home:
            return cls(spark, home, inputs)
        ws = cls.fresh(spark, inputs, label)
        place = hashlib.sha256(inputs.rstrip("/").encode()).hexdigest()[:12]
        ws.marts = Versions(spark, f"{checkpoint_root(spark)}/orderflow/marts-{place}")
        return ws

    def path(self, name: str) -> str:
        """Location of a shared (append-only) table."""
        return f"{self.root}/{name}"

    def run_path(self, name: str) -> str:
        """Location of a table this run writes and may replace."""
        return f"{self.root}/runs/{self.run_id}/{name}"

    def exists(self, name: str) -> bool:
        return path_exists(self.spark, self.path(name))

    def read(self, name: str, missing_ok: bool = False) -> DataFrame:
        """Input snapshot plus appended parts (declared tables only).

        A table that has neither is an error, or empty where the caller says ``missing_ok``.
        """
        parts = []
        if self.inputs is not None:
            base = table_path(self.spark, self.inputs, name)
            if base is not None:
                parts.append(self.spark.read.schema(TABLES[name]).parquet(base))
        if self.exists(name):
            written = self.spark.read.parquet(self.path(name))
            parts.append(written.select(*[F.col(f.name).cast(f.dataType) for f in TABLES[name].fields]))
        if not parts and not missing_ok:
            raise FileNotFoundError(f"no table {name} under {self.inputs} or {self.root}")
        if not parts:
            return self.spark.createDataFrame([], TABLES[name])
        df = parts[0]
        for part in parts[1:]:
            df = df.unionByName(part)
        return df

    def files(self, name: str) -> DataFrame:
        """``path, length, modificationTime`` of every data file of a table; only listed, not read."""
        roots = [table_path(self.spark, self.inputs, name) if self.inputs else None, self.path(name) if self.exists(name) else None]
        if not any(roots):
            raise FileNotFoundError(f"no table {name} under {self.inputs} or {self.root}")
        listing = self.spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
        return listing.load([r for r in roots if r]).select("path", "length", "modificationTime")

    def appended(self, name: str, columns: list[str]) -> DataFrame:
        """Columns of the rows that jobs in this workspace appended to a shared table."""
        if not self.exists(name):
            return self.spark.createDataFrame([], TABLES[name]).select(*columns)
        return self.spark.read.parquet(self.path(name)).select(*columns)

    def read_written(self, name: str) -> DataFrame:
        """A table this run wrote, with the schema it was written with."""
        return self.spark.read.parquet(self.run_path(name))

    def append(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> int:
        """Append ``df`` to table ``name`` and return the number of rows written.

        The count is observed while writing, so the input is computed once. Empty input
        writes nothing.
        """
        if df.isEmpty():
            return 0
        observation = Observation(f"append-{name}")
        counted = df.observe(observation, F.count(F.lit(1)).alias("rows"))
        writer = counted.write.mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))
        self._written.add(name)
        return int(observation.get["rows"])

    def overwrite(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as this run's table ``name`` and return the written table."""
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.run_path(name))
        self._written.add(name)
        return self.read_written(name).select(*df.columns)
