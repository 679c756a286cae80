"""The stored filter of logged keys: no logged key is missed, and verdicts stay as they are."""

from pyspark.sql import functions as F

from orderflow.operators import admission, seen_keys
from orderflow.plans import inbound
from orderflow.sources import derived
from orderflow.sources.schemas import WEBHOOK_LOG
from orderflow.sources.tables import Workspace, read_table


def keys(spark, start, end):
    return spark.range(start, end).select(
        F.when(F.col("id") % 2 == 0, "paris").otherwise("mercadolibre").alias("source"),
        F.concat(F.lit("E-"), "id").alias("event_id"),
    )


def test_every_logged_key_is_found_and_few_others(spark):
    seen = seen_keys.key_filter(keys(spark, 0, 20_000)).union(seen_keys.key_filter(keys(spark, 20_000, 21_000)))
    found = {r.event_id for r in seen_keys.maybe_logged(keys(spark, 0, 41_000), seen).collect()}
    assert {f"E-{i}" for i in range(21_000)} <= found
    assert len(found) - 21_000 < 400  # of 20,000 new keys
    none = seen_keys.key_filter(keys(spark, 0, 0))
    assert seen_keys.maybe_logged(keys(spark, 0, 10), none).count() == 0


def test_new_keys_leave_the_log_unread(spark, data_dir):
    deliveries = read_table(spark, f"{data_dir}/odd", "deliveries")
    unreadable = spark.createDataFrame([("paris", "x")], "source string, event_id string").select(
        F.raise_error(F.lit("the log was read")).cast("string").alias("source"), "event_id"
    )
    other = seen_keys.key_filter(keys(spark, 0, 1))
    verdicts = admission.classify_deliveries(deliveries, unreadable, seen=other)
    assert verdicts.where("outcome = 'new'").count() > 0


def test_admission_with_the_filter_gives_the_same_verdicts(spark, data_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(derived, "MOST_SEGMENTS", 2)
    root, home = f"{data_dir}/odd", str(tmp_path / "home")
    columns = ["seq", "source", "event_id", "outcome", "log_id"]
    plain = inbound.ingest_webhooks_job(spark, root).select(columns)
    assert sorted(map(str, inbound.ingest_webhooks_job(spark, root, home).select(columns).collect())) == sorted(map(str, plain.collect()))
    ws = Workspace(spark, home, root)
    for _ in range(2):
        assert inbound.ingest_webhooks_job(spark, root, home).where("outcome = 'new'").count() == 0
        more = ws.read("webhook_log").limit(1).withColumn("event_id", F.lit("made-up")).select(*WEBHOOK_LOG.fieldNames())
        ws.append(more, "webhook_log")
    log = ws.read("webhook_log").select("source", "event_id").distinct()
    assert seen_keys.maybe_logged(log, seen_keys.logged_keys(ws)).count() == log.count()
