"""Tables that streams write batch by batch.

Each micro-batch writes its rows to ``<table>/batch_id=<n>``. A batch that is replayed after
a failure finds its folder complete and keeps it, or writes it again, so nothing is lost or
counted twice. What a stream has to remember per key lies in Spark's own state store, not here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.sources.tables import Workspace, path_exists, table_path

BATCH = "batch_id"
FILES_PER_BATCH = 256


def stream_table(spark: SparkSession, root: str, name: str, schema, max_files: int | None = None) -> DataFrame:
    """A streaming read of a table under ``root`` (a folder, or a single exported file).

    A micro-batch takes ``max_files`` files, so the first one does not hold the whole table.
    """
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files or FILES_PER_BATCH)
    found = table_path(spark, root, name)
    if found is None:
        raise FileNotFoundError(f"no table {name} under {root}")
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(found)
    if path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).isFile(path):
        return reader.option("pathGlobFilter", path.getName()).parquet(root)
    return reader.parquet(found)


def write_batch(ws: Workspace, table: str, df: DataFrame, batch_id: int) -> DataFrame:
    """Write one batch's rows, unless an earlier attempt has, and return them as written."""
    path = ws.path(f"{table}/{BATCH}={batch_id}")
    if not path_exists(ws.spark, f"{path}/_SUCCESS"):
        df.write.mode("overwrite").parquet(path)
    return ws.spark.read.schema(df.schema).parquet(path)


def written_stream(ws: Workspace, table: str, schema) -> DataFrame:
    """A streaming read of what another stream writes to ``table``."""
    return ws.spark.readStream.schema(schema).option("maxFilesPerTrigger", FILES_PER_BATCH).parquet(ws.path(table))


def earlier(ws: Workspace, table: str, batch_id: int, schema) -> DataFrame:
    """Rows written by batches before ``batch_id`` (empty when there are none)."""
    if not ws.exists(table):
        return ws.spark.createDataFrame([], schema)
    rows = ws.spark.read.parquet(ws.path(table)).where(F.col(BATCH) < batch_id)
    return rows.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def everything(ws: Workspace, table: str, schema) -> DataFrame:
    """Rows of every batch written so far, with their batch id."""
    if not ws.exists(table):
        return ws.spark.createDataFrame([], schema).withColumn(BATCH, F.lit(0).cast("long"))
    rows = ws.spark.read.parquet(ws.path(table))
    return rows.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields], F.col(BATCH).cast("long"))


def latest_batch(rows: DataFrame, key: str) -> DataFrame:
    """Of the rows of ``everything``, those of the newest batch that wrote their ``key``."""
    columns = [c for c in rows.columns if c != BATCH]
    newest = rows.groupBy(key).agg(F.max_by(F.struct(*columns), F.col(BATCH)).alias("_row"))
    return newest.select("_row.*")


def run_available(query) -> None:
    """Wait for an ``availableNow`` query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
