"""Set-based repairs and drains equal a simulation that takes one step after the other."""

import datetime as dt
import hashlib
import json
import os
import random

import pytest

from orderflow.operators import outbox as ob
from orderflow.operators.repairs import audited_repairs, next_time
from orderflow.plans.outbound import drain_outbox_until_quiet_job
from orderflow.sources.schemas import CALLS, ORDER_STATE, OUTBOX
from orderflow.sources.tables import read_table

T0 = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)


def at(hours):
    return T0 + dt.timedelta(hours=hours)


def _simulated(calls, outbox, orders):
    """Rows reset per call and the final outbox, call by call in time order."""
    state = {r["id"]: r for r in outbox}
    counts = []
    for ts in sorted({c[0] for c in calls}):
        before, touched = {i: dict(r) for i, r in state.items()}, set()
        for c in (c for c in calls if c[0] == ts):
            params, hit = json.loads(c[3]), []
            seen = [r for r in before.values() if r["updated_at"] <= ts]
            tool = c[2].lstrip("_")
            if c[5] is None and tool == "replay_dlq_message":
                hit = [r for r in seen if r["status"] == "dlq" and str(r["id"]) == params["outbox_id"]]
            elif c[5] is None and tool == "retry_failed_sync":
                erp = orders.get(params["order_id"])
                hit = [r for r in seen if r["status"] in ("dlq", "pending") and erp and r["aggregate_id"] == str(erp)]
            elif c[5] is None and tool == "drain_dlq" and params.get("dry_run") == "false":
                hit = [r for r in seen if r["status"] == "dlq"]
            touched |= {r["id"] for r in hit}
            counts.append((ts, tool, len(hit)))
        for i in touched:
            state[i] = {**state[i], "status": "pending", "attempts": 0, "error_log": None, "updated_at": ts, "next_attempt_at": ts}
    return sorted(counts), state


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_repairs_equal_a_call_by_call_run(spark, seed):
    # Made-up outbox rows, orders and tool calls for the test.
    rng = random.Random(seed)
    names = OUTBOX.fieldNames()
    outbox = []
    for i in range(1, 41):
        status = rng.choice(["dlq", "dlq", "pending", "done"])
        when = at(rng.randrange(0, 60))
        outbox.append(dict(zip(names, (i, "order", str(i % 12), "{}", "paris", status, 5, when, "x", T0, when))))
    state = [(i, i % 12, "paris", f"PO-{i}", "pending", None, T0, T0) for i in range(1, 12)]
    orders = {o[3]: o[1] for o in state} | {str(o[0]): o[1] for o in state}
    calls = []
    for _ in range(60):
        tool, params = rng.choice(
            [
                ("replay_dlq_message", {"outbox_id": str(rng.randrange(1, 45))}),
                ("_retry_failed_sync", {"order_id": rng.choice(["PO-3", "4", "PO-5", "PO-99"])}),
                ("drain_dlq", {"dry_run": rng.choice(["true", "false"])}),
                ("drain_dlq", {}),
                ("trace_order", {"order_id": "4"}),
            ]
        )
        calls.append((at(rng.randrange(0, 70)), "made-up-token", tool, json.dumps(params), "s", rng.choice([None, None, "ValueError"]), None, 0.1))
    calls.append(calls[0])
    repairs = [c for c in calls if "trace" not in c[2]]
    expected, final = _simulated(repairs, outbox, orders)
    audit, new = audited_repairs(
        spark.createDataFrame(calls, CALLS),
        spark.createDataFrame([tuple(r[n] for n in names) for r in outbox], OUTBOX),
        spark.createDataFrame(state, ORDER_STATE),
    )
    utc = dt.timezone.utc
    rows = audit.selectExpr("unix_seconds(ts) AS at", "tool_name", "rows_reset", "user_id").collect()
    assert sorted((dt.datetime.fromtimestamp(r["at"], utc), r.tool_name, r.rows_reset) for r in rows) == expected
    assert {r.user_id for r in rows} == {"token:" + hashlib.sha256(b"made-up-token").hexdigest()[:16]}
    got = {r.id: (r.status, r.attempts, r.error_log, r.at) for r in new.selectExpr("*", "unix_seconds(updated_at) AS at").collect()}
    assert got == {i: (r["status"], r["attempts"], r["error_log"], int(r["updated_at"].timestamp())) for i, r in final.items()}


def test_next_time_with_one_time_in_most_rows(spark):
    since = [at(5)] * 500 + [at(h / 4) for h in range(60)] + [None]
    times = [at(5), at(5), at(5.5), at(9.75), at(13)]
    rows = spark.createDataFrame(list(enumerate(since)), "id int, since timestamp")
    found = next_time(rows, "since", spark.createDataFrame([(t,) for t in times], "ts timestamp"), "next")
    got = {r.id: r.at for r in found.selectExpr("id", "unix_seconds(next) AS at").collect()}
    later = [min((t for t in times if s and t >= s), default=None) for s in since]
    assert got == {i: t and int(t.timestamp()) for i, t in enumerate(later)}


def test_repairs_of_empty_tables(spark):
    empty = [spark.createDataFrame([], schema) for schema in (CALLS, OUTBOX, ORDER_STATE)]
    audit, new = audited_repairs(*empty)
    assert audit.count() == 0 and new.count() == 0


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_drain_equals_a_push_by_push_run(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    outbox = read_table(spark, root, "outbox")
    old = {(r.aggregate_id, r.target_adapter, r.id): r for r in outbox.collect()}
    valid = {r.id: r.valid for r in ob.validate_payloads(outbox).collect()}
    replies = {}
    for r in ob.classify_responses(read_table(spark, root, "responses")).collect():
        replies.setdefault(r.outbox_id, []).append((r.seq, r.ok))
    new = read_table(spark, root, "push_replies").selectExpr(
        "xxhash64(order_id, target_adapter) AS outbox_id", "order_id", "seq", "target_adapter", "ts", "duration_seconds",
        "status_code", "body", "transport_error",
    )
    names = {r.outbox_id: (str(r.order_id), r.target_adapter) for r in new.collect()}
    for r in ob.classify_responses(new).collect():
        replies.setdefault(names[r.outbox_id], []).append((r.seq, r.ok))

    def pushed(status, attempts, answers):
        pushes = 0
        while status == "pending" and (answers is None or pushes < len(answers)):
            ok = answers is not None and answers[pushes][1]
            pushes += 1
            attempts += not ok
            status = "done" if ok else "dlq" if attempts >= 5 else "pending"
        return status, attempts, pushes

    expected = []
    for (aggregate, target, number), r in old.items():
        sendable = valid[number] and target in ("paris", "mercadolibre")
        answers = sorted(replies.get(number, [])) if sendable else None
        expected.append((aggregate, target, *pushed(r.status, r.attempts, answers)))
    documents = ob.assemble_orders(*[read_table(spark, root, t) for t in ("erp_orders", "erp_lines", "erp_products")])
    queued = {k[:2] for k in old}
    for d in documents.where("valid").collect():
        for target in ("paris", "mercadolibre"):
            key = (str(d.odoo_order_id), target)
            if key not in queued:
                expected.append((*key, *pushed("pending", 0, sorted(replies.get(key, [])))))
    got = drain_outbox_until_quiet_job(spark, root).collect()
    assert sorted(map(tuple, got)) == sorted(expected)
