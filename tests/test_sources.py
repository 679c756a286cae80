import datetime as dt
import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from orderflow.sources.bronze import watermark_value
from orderflow.sources.schemas import OUTBOX
from orderflow.sources.tables import Workspace, read_table
from orderflow.streaming.state import run_available, stream_table


def test_missing_table_raises_unless_allowed(spark):
    empty = tempfile.mkdtemp(prefix="orderflow-empty-")
    with pytest.raises(FileNotFoundError):
        read_table(spark, empty, "outbox")
    rows = read_table(spark, empty, "outbox", missing_ok=True)
    assert rows.count() == 0 and rows.schema == OUTBOX


def test_table_with_an_append_in_progress_reads_in_full(spark, data_dir):
    root = tempfile.mkdtemp(prefix="orderflow-append-")
    rows = read_table(spark, os.path.join(data_dir, "odd"), "outbox")
    rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{root}/outbox.parquet")
    os.makedirs(f"{root}/outbox.parquet/_temporary/0")
    assert read_table(spark, root, "outbox").count() == rows.count()


def test_watermark_does_not_depend_on_the_drivers_time_zone(spark, monkeypatch):
    rows = spark.sql("SELECT TIMESTAMP '2024-03-01 12:00:00.000001 UTC' AS t")
    for zone in ("UTC", "America/Santiago", "Asia/Tokyo"):
        monkeypatch.setenv("TZ", zone)
        time.tzset()
        assert watermark_value(rows, "t") == dt.datetime(2024, 3, 1, 12, 0, 0, 1, tzinfo=dt.timezone.utc)
    monkeypatch.undo()
    time.tzset()


def test_stream_reads_a_folder_written_by_spark(spark, data_dir):
    root = tempfile.mkdtemp(prefix="orderflow-folder-")
    rows = read_table(spark, os.path.join(data_dir, "odd"), "erp_orders")
    rows.repartition(3).write.parquet(f"{root}/erp_orders.parquet")
    seen = []
    query = (
        stream_table(spark, root, "erp_orders", rows.schema, max_files=1)
        .writeStream.foreachBatch(lambda batch, batch_id: seen.append(batch.count()))
        .option("checkpointLocation", tempfile.mkdtemp(prefix="orderflow-probe-"))
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)
    assert len(seen) == 3 and sum(seen) == rows.count()


def test_projection_and_filter(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    rows = read_table(spark, root, "outbox", ["id", "status"], F.col("status") == "dlq")
    assert rows.columns == ["id", "status"] and {r.status for r in rows.collect()} == {"dlq"}


def test_stream_reads_a_single_exported_file(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    ws = Workspace(spark, tempfile.mkdtemp(prefix="orderflow-ws-"), root)
    seen = []
    source = stream_table(spark, root, "erp_orders", read_table(spark, root, "erp_orders").schema)
    query = (
        source.writeStream.foreachBatch(lambda batch, batch_id: seen.append(batch.count()))
        .option("checkpointLocation", ws.path("_checkpoints/probe"))
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)
    assert sum(seen) == read_table(spark, root, "erp_orders").count()
