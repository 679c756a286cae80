"""Rerunning a keyed merge on its own output changes nothing, and partitioning never matters."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from orderflow.operators import admission
from orderflow.operators.masterdata import upsert_by_key
from orderflow.plans import inbound
from orderflow.plans.inbound import admit
from orderflow.sources.tables import Workspace, read_table


def test_second_admission_of_the_same_deliveries_adds_nothing(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    ws = Workspace(spark, tempfile.mkdtemp(prefix="orderflow-ws-"), root)
    deliveries = read_table(spark, root, "deliveries")
    firsts = {r.seq: r.outcome for r in admit(ws, deliveries).collect()}
    assert "new" in firsts.values()
    logged = ws.read("webhook_log").count()
    second = Workspace(spark, ws.root, root)
    again = admit(second, deliveries)
    assert again.where("outcome = 'new'").count() == 0
    assert second.read("webhook_log").count() == logged
    assert {r.seq for r in again.where("outcome = 'duplicate'").collect()} == {
        s for s, o in firsts.items() if o in ("new", "duplicate")
    }


def test_an_interrupted_run_leaves_no_event_unannounced(spark, data_dir, monkeypatch):
    root = os.path.join(data_dir, "odd")
    ws = Workspace(spark, tempfile.mkdtemp(prefix="orderflow-ws-"), root)
    deliveries = read_table(spark, root, "deliveries")

    def stop(ws):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(inbound, "announce", stop)
        with pytest.raises(KeyboardInterrupt):
            admit(ws, deliveries)
    logged = {r.id for r in ws.appended("webhook_log", ["id"]).collect()}
    assert logged and not ws.exists("envelopes")
    for _ in range(2):
        admit(Workspace(spark, ws.root, root), deliveries)
        announced = [r.id for r in ws.appended("envelopes", ["id"]).collect()]
        assert sorted(announced) == sorted(logged)


def test_product_merge_is_idempotent(spark):
    # Made-up products and feed for the test.
    target = spark.createDataFrame(
        [(1, "A", "a", 1.0), (2, "B", "b", None), (3, "A", "x", 3.0)], "id bigint, default_code string, name string, list_price double"
    )
    feed = spark.createDataFrame(
        [("A", "AA", 10.0, 1), ("C", "CC", None, 2), ("C", "C2", 5.0, 3)], "default_code string, name string, list_price double, o bigint"
    )
    once = upsert_by_key(target, feed, "default_code", ["name", "list_price"], "o")
    rows = {r.id: tuple(r) for r in once.collect()}
    assert rows[1] == (1, "A", "AA", 10.0) and rows[3] == (3, "A", "x", 3.0) and rows[4] == (4, "C", "C2", 5.0)
    twice = upsert_by_key(once, feed, "default_code", ["name", "list_price"], "o")
    assert sorted(map(tuple, twice.collect())) == sorted(rows.values())


def test_verdicts_do_not_depend_on_partitioning(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    deliveries = read_table(spark, root, "deliveries")
    log = read_table(spark, root, "webhook_log", ["source", "event_id"])
    base = {tuple(r) for r in admission.classify_deliveries(deliveries, log).select("seq", "outcome").collect()}
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "37")
        shuffled = deliveries.repartition(11, F.col("received_at"))
        other = {tuple(r) for r in admission.classify_deliveries(shuffled, log.repartition(3)).select("seq", "outcome").collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert other == base
