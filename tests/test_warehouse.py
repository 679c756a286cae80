import datetime as dt
import tempfile

from orderflow.operators import gold, quality
from orderflow.sources import bronze
from orderflow.sources.schemas import ORDER_STATE, RAW_ORDERS, RAW_WEBHOOKS, WEBHOOK_LOG
from orderflow.sources.tables import Workspace

T0 = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)
AS_OF = dt.datetime(2024, 4, 2, tzinfo=dt.timezone.utc)


def at(hours, seconds=0.0):
    return T0 + dt.timedelta(hours=hours, seconds=seconds)


def _workspace(spark, tables):
    """A workspace whose input folder holds the given made-up tables."""
    inputs = tempfile.mkdtemp(prefix="orderflow-in-")
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{inputs}/{name}.parquet")
    return Workspace(spark, tempfile.mkdtemp(prefix="orderflow-ws-"), inputs)


def test_incremental_loads_and_backfill(spark):
    log = [(i, f"e{i}", "paris", at(i), "{}", "{}") for i in range(1, 5)]
    bronze_rows = [(1, "e1", "paris", at(1), "{}", "{}", at(1)), (2, "e2", "paris", at(2), "{}", "{}", at(2))]
    tables = {"webhook_log": (log, WEBHOOK_LOG), "raw_webhooks": (bronze_rows, RAW_WEBHOOKS), "order_state": ([], ORDER_STATE), "raw_orders": ([], RAW_ORDERS)}
    ws = _workspace(spark, tables)
    first = bronze.load_webhooks(ws, AS_OF)
    assert first.written == 2
    assert sorted(r.id for r in first.rows.collect()) == [3, 4]
    assert bronze.load_webhooks(ws, AS_OF).written == 0
    assert ws.read("raw_webhooks").count() == 4
    before = quality.build_models(ws.read("raw_orders"), ws.read("raw_webhooks"), AS_OF)["events_normalized"].collect()
    counts = {r.table: r.rows for r in bronze.backfill(ws, T0.date(), AS_OF).collect()}
    assert counts == {"raw_webhooks": 4, "raw_orders": 0}
    after = quality.build_models(ws.read("raw_orders"), ws.read("raw_webhooks"), AS_OF)["events_normalized"]
    assert ws.read("raw_webhooks").count() == 8
    assert sorted((r.id, r.event_id) for r in after.collect()) == sorted((r.id, r.event_id) for r in before)


def test_missing_bronze_table_loads_everything(spark):
    state = [(1, None, "paris", "p", "pending", None, at(0), at(0)), (2, None, "paris", "q", "pending", None, at(0), at(3))]
    ws = _workspace(spark, {"order_state": (state, ORDER_STATE)})
    assert bronze.load_orders(ws, AS_OF).written == 2
    assert bronze.load_orders(ws, AS_OF).written == 0
    assert {r.ingested_at.replace(tzinfo=dt.timezone.utc) for r in ws.read("raw_orders").collect()} == {AS_OF}


def test_gold_edge_cases(spark):
    rows = [
        # Made-up snapshots: sub-second, negative and cross-midnight sync times, and a repeat.
        (1, 1, "paris", "a", "confirmed", at(0, 1.9), at(0), at(0), at(1)),
        (2, 2, "paris", "b", "shipped", at(0, -0.5), at(0), at(0), at(1)),
        (3, 3, "paris", "c", "delivered", at(23, 3600.25), at(23), at(23), at(24)),
        (3, 3, "paris", "c", "delivered", at(23, 3600.25), at(23), at(23), at(24)),
        (4, 4, "mercadolibre", None, "cancelled", None, at(0), at(0), at(1)),
    ]
    orders = spark.createDataFrame(rows, RAW_ORDERS)
    from orderflow.operators import silver

    normalized = silver.orders_normalized(orders)
    assert normalized.count() == 4
    sla = {r.marketplace: r for r in gold.sla_by_marketplace(normalized, exact=True).collect()}
    assert sla["paris"].total_synced == 3
    assert (sla["paris"].p50_sync_seconds, sla["paris"].max_sync_seconds) == (1.0, 3600.0)
    assert sla["paris"].avg_sync_seconds == round((1 + 0 + 3600) / 3, 1)
    trends = {(r.order_date, r.marketplace): r for r in gold.error_trends(normalized).collect()}
    assert trends[(dt.date(2024, 2, 1), "mercadolibre")].cancellation_rate_pct == 100.0
    assert trends[(dt.date(2024, 2, 1), "paris")].total_orders == 3
    empty = spark.createDataFrame([], RAW_ORDERS)
    assert gold.sla_by_marketplace(silver.orders_normalized(empty), exact=True).count() == 0
    assert gold.dlq_root_causes(silver.orders_normalized(empty), AS_OF).count() == 0


def test_planted_violations_are_found_and_block_publishing(spark):
    from orderflow.operators import silver

    # Made-up bronze rows, each planting one violation.
    orders = [
        (1, 1, "paris", "a", "delivered", at(0), at(1), at(1), at(2)),
        (2, 2, None, "b", "pending", None, at(0), at(0), at(1)),
        (3, 3, "paris", "c", "paid", None, at(0), at(0), at(1)),
    ]
    hooks = [
        (7, "e1", "paris", at(0), "{}", "{}", at(0)),
        (7, "e2", "paris", at(0), "{}", "{}", at(0)),
        (8, None, "shopify", at(0), None, None, at(0)),
    ]
    ws = _workspace(spark, {"raw_orders": (orders, RAW_ORDERS), "raw_webhooks": (hooks, RAW_WEBHOOKS)})
    raw_orders, raw_webhooks = ws.read("raw_orders"), ws.read("raw_webhooks")
    assert {(r.table, r.column) for r in quality.bronze_not_null(raw_webhooks, raw_orders).collect()} == {
        ("raw_webhooks", "event_id"), ("raw_orders", "marketplace")
    }
    sla = gold.sla_by_marketplace(silver.orders_normalized(raw_orders), exact=True)
    assert [(r.table, r.value) for r in quality.unique_keys(raw_webhooks.select("id"), sla).collect()] == [("raw_webhooks", "7")]
    bad = {(r.table, r.column, r.value) for r in quality.accepted_values(raw_orders, raw_webhooks, silver.orders_normalized(raw_orders)).collect()}
    assert bad == {("raw_orders", "status", "paid"), ("raw_webhooks", "source", "shopify"), ("orders_normalized", "status", "paid")}
    assert [r.key for r in quality.non_negative(sla, gold.daily_throughput(silver.events_normalized(raw_webhooks), silver.orders_normalized(raw_orders))).collect()] == ["paris"]
    report = {r.table: r.rows for r in quality.refresh_marts(ws, AS_OF).collect()}
    assert report["orders_normalized"] is None and report["events_normalized"] is None
    violations = {(r.model, r.column, r.kind) for r in quality.check_contracts(quality.build_models(raw_orders, raw_webhooks, AS_OF)).collect()}
    assert ("orders_normalized", "marketplace", "null") in violations and ("events_normalized", "event_id", "null") in violations


def test_exact_quantiles_equal_percentile_disc(spark):
    import random

    rng = random.Random(1)
    values = [(m, int(rng.choice([rng.gauss(0, 9000), rng.randrange(-3, 4), 3600 * rng.randrange(-2, 3)]))) for m in ("a", "b", None) for _ in range(rng.randrange(1, 900))]
    values += [("one", 7), ("twenty", 5)] + [("twenty", k) for k in range(6, 25)]
    rows = spark.createDataFrame(values, "marketplace string, sync_seconds bigint")
    counts = rows.groupBy("marketplace", "sync_seconds").count().withColumnRenamed("count", "n")
    found = {r.marketplace: (r.p50, r.p95) for r in gold.exact_quantiles(counts).collect()}
    expected = {}
    for name in {m for m, _ in values}:
        own = sorted(v for m, v in values if m == name)
        expected[name] = (own[-(-len(own) // 2) - 1], own[-(-19 * len(own) // 20) - 1])
    assert found == expected


def test_one_marketplace_is_read_from_the_scan_on(spark, data_dir):
    from orderflow.plans import warehouse

    lookup = warehouse.sla_lookup_job(spark, f"{data_dir}/odd")
    plan = lookup._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scans and all("EqualTo(marketplace,paris)" in line for line in scans)
    assert [r.marketplace for r in lookup.collect()] == ["paris"]


def test_accepted_values_read_each_table_once(spark, data_dir):
    from orderflow.plans import warehouse

    found = warehouse.check_accepted_values_job(spark, f"{data_dir}/odd")
    assert found._jdf.queryExecution().executedPlan().toString().count("FileScan parquet") == 3
