"""Streams equal their batch form however the input is cut, across a stop and restart."""

import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from orderflow.operators import admission
from orderflow.sources.schemas import OUTBOX, RESPONSES
from orderflow.sources.tables import Workspace, read_table
from orderflow.streaming import jobs as streams


def _write_parts(df, order, parts, scratch, table, which):
    """Write the chosen slices of ``df`` (cut in ``order``) as files of one input folder."""
    sliced = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order)))
    target = f"{scratch}/input/{table}"
    os.makedirs(target, exist_ok=True)
    for i in which:
        staging = f"{scratch}/staging/{table}-{i}"
        sliced.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(staging)
        for name in os.listdir(staging):
            if name.endswith(".parquet"):
                os.replace(f"{staging}/{name}", f"{target}/{i:03d}.parquet")
                os.utime(f"{target}/{i:03d}.parquet", (1_000_000 + i, 1_000_000 + i))


def test_ingest_stream_equals_batch_across_restart(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    scratch = tempfile.mkdtemp(prefix="orderflow-stream-")
    deliveries = read_table(spark, root, "deliveries")
    ws = Workspace(spark, f"{scratch}/ws", root)

    _write_parts(deliveries, "seq", 4, scratch, "deliveries", [1, 2])
    streams.start_ingest(spark, root, ws, max_files=1, source_root=f"{scratch}/input").awaitTermination()
    _write_parts(deliveries, "seq", 4, scratch, "deliveries", [3, 4])
    streams.start_ingest(spark, root, ws, max_files=1, source_root=f"{scratch}/input").awaitTermination()

    got = {r.seq: r.outcome for r in streams.admissions(ws).collect()}
    log = read_table(spark, root, "webhook_log", ["source", "event_id"])
    expected = {r.seq: r.outcome for r in admission.classify_deliveries(deliveries, log).collect()}
    assert got == expected
    assert spark.read.parquet(ws.path("admissions")).select("batch_id").distinct().count() == 4


def _rows(df, columns):
    return sorted(map(tuple, df.select(columns).collect()), key=str)


@pytest.mark.parametrize("order", ["id", "-id", "xxhash64(id)"])
def test_order_state_stream_equals_batch_whatever_the_order_of_files(spark, data_dir, order):
    from orderflow.operators import normalize, orders

    root = os.path.join(data_dir, "odd")
    scratch = tempfile.mkdtemp(prefix="orderflow-stream-")
    log, state = read_table(spark, root, "webhook_log"), read_table(spark, root, "order_state")
    ws = Workspace(spark, f"{scratch}/ws", root)
    for parts in ([1, 2], [3, 4, 5]):  # stopped in between
        _write_parts(log, F.expr(order), 5, scratch, "webhook_log", parts)
        streams.run_order_state(spark, root, ws, max_files=1, source_root=f"{scratch}/input")
    events = normalize.normalize_events(log)
    expected = orders.upsert_orders(state, normalize.order_changes(events))
    got = streams.final_order_state(ws, state)
    assert _rows(got, expected.columns) == _rows(expected, expected.columns)
    poison = normalize.route_poison(events)
    assert _rows(spark.read.parquet(ws.path("poison")), poison.columns) == _rows(poison, poison.columns)


def test_order_state_stream_takes_a_log_in_hundreds_of_files(spark, data_dir):
    from orderflow.operators import normalize, orders

    root = os.path.join(data_dir, "odd")
    scratch = tempfile.mkdtemp(prefix="orderflow-stream-")
    log, state = read_table(spark, root, "webhook_log"), read_table(spark, root, "order_state")
    log.repartition(400, F.xxhash64("id")).write.parquet(f"{scratch}/input/webhook_log")
    ws = Workspace(spark, f"{scratch}/ws", root)
    streams.run_order_state(spark, root, ws, source_root=f"{scratch}/input")
    expected = orders.upsert_orders(state, normalize.order_changes(normalize.normalize_events(log)))
    assert _rows(streams.final_order_state(ws, state), expected.columns) == _rows(expected, expected.columns)
    assert spark.read.parquet(ws.path("events")).select("batch_id").distinct().count() > 1


def test_a_micro_batch_touches_only_its_own_orders(spark):
    scratch = tempfile.mkdtemp(prefix="orderflow-stream-")
    ws = Workspace(spark, f"{scratch}/ws")
    columns = "id bigint, event_id string, source string, received_at timestamp, raw_body string, headers string"
    for n, orders in enumerate([range(20), [3, 99]]):
        rows = [(100 * n + k, f"e{n}-{k}", "paris", None, f'{{"order_id": "PO-{k}", "status": "shipped"}}', "{}") for k in orders]
        spark.createDataFrame(rows, columns).coalesce(1).write.mode("append").parquet(f"{scratch}/input/webhook_log")
        streams.run_order_state(spark, scratch, ws, source_root=f"{scratch}/input")
    changed = spark.read.parquet(ws.path("order_changes")).where("batch_id = 1")
    assert {(r.marketplace_order_id, r.first_seq, r.last_seq) for r in changed.collect()} == {("PO-3", 3, 103), ("PO-99", 199, 199)}


@pytest.mark.parametrize("order", ["ts", "backwards", "mixed"])
def test_outbox_stream_equals_batch_whatever_the_order_of_files(spark, data_dir, order):
    import datetime as dt

    from orderflow.operators import outbox as ob

    root = os.path.join(data_dir, "odd")
    scratch = tempfile.mkdtemp(prefix="orderflow-stream-")
    responses, outbox = read_table(spark, root, "responses"), read_table(spark, root, "outbox")
    ws = Workspace(spark, f"{scratch}/ws", root)
    as_of = dt.datetime(2024, 4, 2, tzinfo=dt.timezone.utc)
    keys = {"ts": ["ts", "outbox_id", "seq"], "backwards": [F.desc("ts"), "outbox_id", F.desc("seq")], "mixed": [F.xxhash64("outbox_id", "seq")]}
    for parts in ([1, 2], [3, 4, 5]):
        _write_parts(responses, keys[order], 5, scratch, "responses", parts)
        streams.run_outbox_state(spark, root, ws, as_of, max_files=1, source_root=f"{scratch}/input")
    expected = ob.apply_attempts(outbox, ob.classify_responses(responses), as_of)
    columns = ["id", "status", "attempts", "next_attempt_at", "error_log"]
    assert _rows(streams.final_outbox_state(ws, outbox), columns) == _rows(expected.state, columns)
    dead = expected.dead_letters
    assert dead.count() and _rows(streams.final_dead_letters(ws), dead.columns) == _rows(dead, dead.columns)


def test_a_late_success_brings_a_dead_row_back(spark):
    import datetime as dt

    scratch = tempfile.mkdtemp(prefix="orderflow-stream-")
    ws = Workspace(spark, f"{scratch}/ws")
    as_of = dt.datetime(2024, 4, 2, tzinfo=dt.timezone.utc)
    row = (1, "order", "7", "{}", "paris", "pending", 0, as_of, None, as_of, as_of)
    spark.createDataFrame([row], OUTBOX).write.parquet(f"{scratch}/outbox")

    def reply(seq, code):
        # A made-up reply of the marketplace.
        return (1, seq, "paris", as_of + dt.timedelta(seconds=seq), 0.1, code, '{"id": "P1", "status": "created"}', None)

    seen = []
    for replies in ([reply(k, 500) for k in (2, 3, 4, 5, 6, 7)], [reply(1, 200)]):
        spark.createDataFrame(replies, RESPONSES).coalesce(1).write.mode("append").parquet(f"{scratch}/input/responses")
        streams.run_outbox_state(spark, scratch, ws, as_of, source_root=f"{scratch}/input")
        state = streams.final_outbox_state(ws, read_table(spark, scratch, "outbox")).first()
        seen.append((state.status, state.attempts, streams.final_dead_letters(ws).count()))
    assert seen == [("dlq", 5, 1), ("done", 0, 0)]


def test_outbox_stream_keeps_results_without_python_code_per_row(spark):
    import datetime as dt

    ws = Workspace(spark, tempfile.mkdtemp(prefix="orderflow-stream-"))
    as_of = dt.datetime(2024, 4, 2, tzinfo=dt.timezone.utc)
    outbox = spark.createDataFrame([(1, "order", "7", "{}", "paris", "pending", 0, as_of, None, as_of, as_of)], OUTBOX)
    results = [(1, seq, as_of, 0.1, False, f"fail {seq}") for seq in (3, 1, 1)]
    spark.createDataFrame(results, streams.RESULTS).coalesce(1).write.parquet(ws.path("results/batch_id=0"))
    query = streams.start_outbox_state(ws, outbox, as_of)
    query.awaitTermination()
    assert {op["operatorName"] for op in query.lastProgress["stateOperators"]} == {"stateStoreSave"}
    state = streams.final_outbox_state(ws, outbox).first()
    assert (state.status, state.attempts, state.error_log) == ("pending", 2, "fail 3")


def test_metrics_stream_equals_batch_rates(spark, data_dir):
    from orderflow.operators import metrics

    root = os.path.join(data_dir, "odd")
    scratch = tempfile.mkdtemp(prefix="orderflow-stream-")
    deliveries = read_table(spark, root, "deliveries")
    ws = Workspace(spark, f"{scratch}/ws", root)
    _write_parts(deliveries, "seq", 3, scratch, "deliveries", [1, 2, 3])
    streams.start_ingest(spark, root, ws, max_files=1, source_root=f"{scratch}/input").awaitTermination()
    got = streams.finish_webhook_rate(spark, ws)
    log = read_table(spark, root, "webhook_log", ["source", "event_id"])
    expected = metrics.webhook_rate(admission.classify_deliveries(deliveries, log))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, expected.select(got.columns).collect()), key=str)


def test_push_outcome_stream_equals_batch_across_restart(spark, data_dir):
    from orderflow.operators import metrics
    from orderflow.operators import outbox as ob

    root = os.path.join(data_dir, "odd")
    scratch = tempfile.mkdtemp(prefix="orderflow-stream-")
    responses = read_table(spark, root, "responses")
    ws = Workspace(spark, f"{scratch}/ws", root)
    order = ["ts", "outbox_id", "seq"]
    _write_parts(responses, order, 4, scratch, "responses", [1, 2])
    streams.start_sync_metrics(spark, f"{scratch}/input", ws, max_files=1).awaitTermination()
    emitted = spark.read.parquet(ws.path("sync_metrics")).drop("batch_id").collect()
    assert emitted
    _write_parts(responses, order, 4, scratch, "responses", [3, 4])
    for _ in range(2):
        streams.start_sync_metrics(spark, f"{scratch}/input", ws, max_files=1).awaitTermination()
        got = list(map(str, streams.final_sync_metrics(ws).collect()))
        expected = metrics.sync_metrics(metrics.reply_panes(ob.classify_responses(responses))).collect()
        assert sorted(got) == sorted(map(str, expected))
        assert set(map(str, emitted)) <= set(got)


def test_streams_equal_batch_when_files_run_backwards(spark, data_dir):
    from orderflow.operators import metrics
    from orderflow.operators import outbox as ob

    root = os.path.join(data_dir, "odd")
    scratch = tempfile.mkdtemp(prefix="orderflow-stream-")
    ws = Workspace(spark, f"{scratch}/ws", root)
    responses, deliveries = read_table(spark, root, "responses"), read_table(spark, root, "deliveries")
    _write_parts(responses, F.desc("ts"), 3, scratch, "responses", [1, 2, 3])
    streams.start_sync_metrics(spark, f"{scratch}/input", ws, max_files=1).awaitTermination()
    got = streams.final_sync_metrics(ws).collect()
    expected = metrics.sync_metrics(metrics.reply_panes(ob.classify_responses(responses))).collect()
    assert sorted(map(str, got)) == sorted(map(str, expected))

    _write_parts(deliveries, F.desc("seq"), 3, scratch, "deliveries", [1, 2, 3])
    streams.start_ingest(spark, root, ws, max_files=1, source_root=f"{scratch}/input").awaitTermination()
    verdicts = admission.classify_deliveries(deliveries, read_table(spark, root, "webhook_log", ["source", "event_id"]))
    found = streams.admissions(ws)
    assert {r.seq: r.outcome for r in found.collect()} == {r.seq: r.outcome for r in verdicts.collect()}
    assert found.where("outcome = 'new' AND log_id IS NULL OR outcome <> 'new' AND log_id IS NOT NULL").count() == 0
    rates = streams.finish_webhook_rate(spark, ws)
    expected = metrics.webhook_rate(verdicts).select(rates.columns)
    assert sorted(map(str, rates.collect())) == sorted(map(str, expected.collect()))
