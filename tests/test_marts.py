"""Published marts: versions, runs that go on from earlier ones, and the resynchronization."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from orderflow.operators import quality, resync, silver
from orderflow.plans import warehouse
from orderflow.sources import bronze
from orderflow.sources.schemas import RAW_ORDERS, RAW_WEBHOOKS
from orderflow.sources.tables import Workspace, read_table
from orderflow.sources.versions import Versions

AS_OF = dt.datetime(2024, 4, 2, tzinfo=dt.timezone.utc)
MODELS = quality.MODEL_ORDER


def rows(df):
    return sorted(map(str, df.collect()))


@pytest.fixture
def home():
    return tempfile.mkdtemp(prefix="orderflow-home-")


def test_readers_see_one_whole_version(spark, home):
    marts = Versions(spark, home)
    with pytest.raises(FileNotFoundError):
        marts.read("t")
    first, _ = marts.stage("t", spark.range(3))
    assert not marts.exists("t")
    marts.publish("t", first)
    begun = marts.read("t")
    second, _ = marts.stage("t", spark.range(5))
    assert marts.read("t").count() == 3
    marts.publish("t", second)
    assert (marts.read("t").count(), begun.count()) == (5, 3)
    for n in range(6, 20):  # the order of versions is that of numbers, not of text
        marts.publish("t", marts.stage("t", spark.range(n))[0])
    marts.create_views("t")
    assert spark.sql("SELECT count(*) FROM t").first()[0] == 19


def test_a_refresh_replaces_the_tables_of_the_one_before(spark, data_dir, home):
    root = os.path.join(data_dir, "odd")
    loaded = {r["table"]: r["rows"] for r in warehouse.warehouse_refresh_job(spark, root, home).collect()}
    marts = Workspace(spark, home, root).marts
    before = {m: rows(marts.read(m)) for m in MODELS}
    assert loaded["raw_webhooks"] > 0 and all(len(before[m]) == loaded[m] for m in MODELS)
    again = {r["table"]: r["rows"] for r in warehouse.warehouse_refresh_job(spark, root, home).collect()}
    assert again == {**loaded, "raw_webhooks": 0, "raw_orders": 0}
    assert {m: rows(marts.read(m)) for m in MODELS} == before
    assert warehouse.load_bronze_webhooks_job(spark, root, home).count() == 0


def test_without_a_home_marts_keep_their_address(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    found = [Workspace.at(spark, root, "refresh", None) for _ in range(2)]
    assert found[0].root != found[1].root and found[0].marts.home == found[1].marts.home


def test_a_broken_contract_keeps_the_old_version(spark, home):
    inputs = tempfile.mkdtemp(prefix="orderflow-in-")
    good = (1, 1, "paris", "a", "delivered", AS_OF, AS_OF, AS_OF, AS_OF)
    spark.createDataFrame([good], RAW_ORDERS).write.parquet(f"{inputs}/raw_orders")
    spark.createDataFrame([(7, "e", "paris", AS_OF, "{}", "{}", AS_OF)], RAW_WEBHOOKS).write.parquet(f"{inputs}/raw_webhooks")
    ws = Workspace(spark, home, inputs)
    assert all(r["rows"] == 1 for r in quality.refresh_marts(ws, AS_OF).collect() if r["table"] not in ("dlq_root_causes", "daily_throughput"))
    # A made-up order without a marketplace breaks the contract of silver orders.
    spark.createDataFrame([(2, 2, None, "b", *good[4:])], RAW_ORDERS).write.mode("append").parquet(f"{inputs}/raw_orders")
    report = {r["table"]: r["rows"] for r in quality.refresh_marts(ws, AS_OF).collect()}
    assert report["orders_normalized"] is None and report["events_normalized"] == 1
    assert [r.internal_id for r in ws.marts.read("orders_normalized").collect()] == [1]
    assert ws.marts.read("quality_report").where("test = 'contracts'").first().status == "fail"


def test_silver_takes_in_new_bronze_files_only(spark, data_dir, home):
    root = os.path.join(data_dir, "odd")
    ws = Workspace(spark, home, root)
    quality.refresh_marts(ws, AS_OF)
    bronze.load_webhooks(ws, AS_OF)
    bronze.load_orders(ws, AS_OF)
    bronze.backfill(ws, dt.date(2024, 3, 15), AS_OF + dt.timedelta(days=1))
    model, _ = quality._silver(ws, "orders_normalized", "raw_orders", silver.orders_normalized)
    read = {f.split("?")[0] for f in model.inputFiles()}
    assert not any(f.endswith("odd/raw_orders.parquet") for f in read)
    quality.refresh_marts(ws, AS_OF)
    full = quality.build_models(ws.read("raw_orders"), ws.read("raw_webhooks"), AS_OF)
    for name in ("orders_normalized", "events_normalized", "error_trends", "daily_throughput"):
        assert rows(ws.marts.read(name)) == rows(full[name].select(*ws.marts.read(name).columns)), name


def test_resync_loads_all_that_is_missing_and_lists_what_it_changed(spark, data_dir, home):
    root = os.path.join(data_dir, "odd")
    ws = Workspace(spark, home, root)
    log, hooks, state, orders = (read_table(spark, root, t).collect() for t in ("webhook_log", "raw_webhooks", "order_state", "raw_orders"))
    known, snapshots = {r.id for r in hooks}, {tuple(r)[:-1] for r in orders}
    changed = resync.resync_warehouse(ws, AS_OF)
    added = {t: ws.appended(t, ["*"]).collect() for t in ("raw_webhooks", "raw_orders")}
    assert sorted(r.id for r in added["raw_webhooks"]) == sorted(r.id for r in log if r.id not in known)
    assert sorted(r.internal_id for r in added["raw_orders"]) == sorted(r.internal_id for r in state if tuple(r) not in snapshots)

    def cells(raw_orders, raw_webhooks):
        models = quality._gold_models(silver.orders_normalized(raw_orders), silver.events_normalized(raw_webhooks), AS_OF, exact=True)
        found = {}
        for mart, (table, day, status, names) in resync.MARTS.items():
            for r in models[table].collect():
                key = (mart, r.marketplace, r[day] if day else None, r[status] if status else None)
                found.update({(*key, n): None if r[n] is None else float(r[n]) for n in names})
        return found

    before = cells(read_table(spark, root, "raw_orders"), read_table(spark, root, "raw_webhooks"))
    after = cells(ws.read("raw_orders"), ws.read("raw_webhooks"))
    expected = {(*k, before.get(k), after.get(k)) for k in before.keys() | after.keys() if before.get(k) != after.get(k)}
    assert expected and {tuple(r) for r in changed.collect()} == expected
    again = Workspace(spark, home, root)
    assert resync.resync_warehouse(again, AS_OF).count() == 0
    assert {t: len(again.appended(t, ["*"]).collect()) for t in added} == {t: len(r) for t, r in added.items()}


def test_a_mistyped_folder_is_an_error(spark, home):
    with pytest.raises(FileNotFoundError):
        bronze.load_webhooks(Workspace(spark, home, f"{home}/nowhere"), AS_OF)
    assert Workspace(spark, home, None).read("raw_orders", missing_ok=True).where(F.lit(True)).count() == 0
