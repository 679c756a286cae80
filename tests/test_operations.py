import datetime as dt
import hashlib

import pytest

from orderflow.functions.timefmt import parse_lookback
from orderflow.operators import operations as ops
from orderflow.sources.schemas import ORDER_STATE, OUTBOX

T0 = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)


def order(i, odoo, mp, mid, status="pending"):
    return (i, odoo, mp, mid, status, None, T0, T0)


def box(i, agg, status, attempts=5):
    return (i, "order", agg, "{}", "paris", status, attempts, T0, "err" if status == "dlq" else None, T0, T0)


def test_lookup_digits_and_marketplace_ids(spark):
    state = spark.createDataFrame(
        [order(1, 42, "paris", "PO-1"), order(2, 1, "mercadolibre", "123"), order(3, None, "paris", "PO-1")], ORDER_STATE
    )
    req = spark.createDataFrame([("1",), ("PO-1",), ("123",), ("po-1",)], "requested string")
    got = {r.requested: r.internal_id for r in ops.lookup_orders(state, req).collect()}
    assert got == {"1": 1, "PO-1": 1, "123": None, "po-1": None}


def test_replay_and_retry(spark):
    outbox = spark.createDataFrame([box(1, "42", "dlq"), box(2, "42", "done"), box(3, "1", "dlq"), box(4, "42", "pending", 2)], OUTBOX)
    req = spark.createDataFrame([("1",), (" 2",), ("77",), ("abc",)], "requested string")
    results, new = ops.replay_dlq(outbox, req, T0)
    assert {r.requested: r.result for r in results.collect()} == {
        "1": "replayed", " 2": "wrong_status", "77": "not_found", "abc": "invalid"
    }
    row1 = [r for r in new.collect() if r.id == 1][0]
    assert (row1.status, row1.attempts, row1.error_log) == ("pending", 0, None)
    state = spark.createDataFrame([order(1, 42, "paris", "PO-1")], ORDER_STATE)
    res, new2 = ops.retry_failed_sync(outbox, state, spark.createDataFrame([("1",), ("zzz",)], "requested string"), T0)
    assert {r.requested: (r.found, r.entries_reset) for r in res.collect()} == {"1": (True, 2), "zzz": (False, 0)}
    assert {r.id: r.attempts for r in new2.collect()} == {1: 0, 2: 5, 3: 5, 4: 0}
    listing, drained = ops.drain_dlq(outbox, T0, dry_run=False)
    assert sorted(r.id for r in listing.collect()) == [1, 3]
    assert all(r.status != "dlq" for r in drained.collect())


def test_audit_records(spark):
    # Made-up tokens and calls for the test.
    calls = spark.createDataFrame(
        [
            (T0, "tok-123", "_replay_dlq_message", '{"outbox_id": "1", "api_token": "tok-123"}', "s", None, None, 0.1234),
            (T0, "", "get_order_status", '{"order_id": "1"}', "s", "PermissionError", "no", 1.0),
            (T0, None, "x", "{}", "s", "ValueError", "bad", 0.0),
        ],
        "ts timestamp, api_token string, tool string, params string, scope string, error_class string, error_message string, elapsed_seconds double",
    )
    rows = ops.audit_records(calls).collect()
    assert rows[0].user_id == "token:" + hashlib.sha256(b"tok-123").hexdigest()[:16]
    assert rows[0].tool_name == "replay_dlq_message" and "api_token" not in rows[0].params_json
    assert rows[0].latency_ms == 123 and rows[0].result_status == "ok"
    assert (rows[1].user_id, rows[1].result_status) == ("token:anonymous", "denied")
    assert rows[2].result_status == "error"
    assert ops.audit_failures(ops.audit_records(calls)).count() == 2


def test_lookback_forms():
    assert parse_lookback("7d") == dt.timedelta(days=7)
    assert parse_lookback("24h") == dt.timedelta(hours=24)
    for bad in ("bad", "7w", "h", ""):
        with pytest.raises(ValueError):
            parse_lookback(bad)


def test_internal_id_key_mode_reproduces_older_lookups(spark):
    from orderflow.sources.schemas import WEBHOOK_LOG

    state = spark.createDataFrame([order(1, 42, "paris", "PO-9", "cancelled"), order(2, None, "paris", "PO-8", "cancelled")], ORDER_STATE)
    outbox = spark.createDataFrame([box(10, "1", "dlq"), box(11, "42", "dlq"), box(12, "2", "dlq")], OUTBOX)
    req = spark.createDataFrame([("1",)], "requested string")
    res, new = ops.retry_failed_sync(outbox, state, req, T0, outbox_key="internal_id")
    assert [(r.found, r.entries_reset) for r in res.collect()] == [(True, 1)]
    assert {r.id: r.status for r in new.collect()} == {10: "pending", 11: "dlq", 12: "dlq"}
    log = spark.createDataFrame([(5, "PO-8", "paris", T0, '{"order_id": "PO-8", "status": "x"}', "{}")], WEBHOOK_LOG)
    timeline = ops.trace_orders(state.where("internal_id = 2"), log, outbox, outbox_key="internal_id", webhook_key="event_id")
    rows = timeline.collect()
    assert [r.layer for r in rows] == ["bronze", "outbox", "silver"]
    assert [r.in_dlq for r in rows] == [False, True, False]


def test_identifiers_end_where_their_text_ends_and_long_numbers_are_numbers(spark):
    requests = spark.createDataFrame([("1",), ("1\n",), ("9" * 20,), ("x",)], "requested string")
    state = spark.createDataFrame([(1, "paris", "PO-1")], "internal_id long, marketplace string, marketplace_order_id string")
    found = {r.requested: r.internal_id for r in ops.lookup_orders(state, requests).collect()}
    assert found == {"1": 1, "1\n": None, "9" * 20: None, "x": None}
    outbox = spark.createDataFrame([], OUTBOX)
    results = ops.replay_dlq(outbox, requests, "2024-04-02T00:00:00+00:00")[0]
    assert {r.requested: r.result for r in results.collect()} == {
        "1": "not_found", "1\n": "not_found", "9" * 20: "not_found", "x": "invalid",
    }
