"""Jobs over stuck pushes, refused webhooks and refused products, against plain loops over the tables."""

import datetime as dt
import json
import os
from collections import Counter, defaultdict

import pytest

from orderflow.operators import admission, normalize, operations
from orderflow.operators import outbox as ob
from orderflow.sources import erp_exports
from orderflow.sources.tables import read_table

AS_OF = dt.datetime(2024, 4, 2, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "odd")


@pytest.fixture(scope="module")
def pushes(spark, root):
    outbox, responses = read_table(spark, root, "outbox"), read_table(spark, root, "responses")
    replies = defaultdict(list)
    for r in ob.classify_responses(responses).collect():
        replies[r.outbox_id].append(r)
    valid = {r.id for r in ob.validate_payloads(outbox).collect() if r.valid}
    return outbox, responses, replies, valid


def test_triage_tells_why_a_dead_letter_stays(pushes):
    outbox, responses, replies, valid = pushes

    def decide(row):
        own = sorted(replies[row.id], key=lambda r: r.seq)
        if row.target_adapter not in ("paris", "mercadolibre"):
            return "unknown_target"
        if row.id not in valid:
            return "invalid_payload"
        if any(r.ok for r in own):
            return "accepted"
        return "rejected" if own and own[-1].permanent else "requeued"

    rows = outbox.collect()
    expected = {r.id: (decide(r), r.error_log) for r in rows if r.status == "dlq"}
    decisions, after = operations.triage_dead_letters(outbox, responses, AS_OF)
    assert {r.id: (r.decision, r.error_log) for r in decisions.collect()} == expected
    assert {"requeued", "rejected"} <= {d for d, _ in expected.values()}
    new = {r.id: r for r in after.collect()}
    for row in rows:
        if expected.get(row.id, ("",))[0] == "requeued":
            assert (new[row.id].status, new[row.id].attempts, new[row.id].error_log) == ("pending", 0, None)
        else:
            assert new[row.id] == row
    again, _ = operations.triage_dead_letters(after, responses, AS_OF)
    assert {r.id: r.decision for r in again.collect()} == {k: d for k, (d, _) in expected.items() if d != "requeued"}


def test_forecast_counts_every_pending_row_in_its_minute(pushes):
    rows = [r for r in pushes[0].collect() if r.status == "pending"]
    expected = Counter((r.next_attempt_at.replace(second=0, microsecond=0), r.target_adapter) for r in rows)
    assert {(r.minute, r.target_adapter): r.due_rows for r in operations.requeue_forecast(pushes[0]).collect()} == expected


def test_rejected_skus(pushes):
    outbox, responses, replies, valid = pushes
    pushed, rejected = defaultdict(set), defaultdict(dict)
    for row in outbox.collect():
        if row.id in valid and replies[row.id]:
            refusals = [r.ts for r in replies[row.id] if r.permanent]
            for sku in {i["sku"] for i in json.loads(row.payload)["items"]}:
                pushed[row.target_adapter, sku].add(row.id)
                if refusals:
                    rejected[row.target_adapter, sku][row.id] = max(refusals)
    expected = {(*k, len(pushed[k]), len(v), max(v.values())) for k, v in rejected.items()}
    assert expected and {tuple(r) for r in ob.rejected_skus(outbox, responses).collect()} == expected


def test_lost_webhooks(spark, root):
    deliveries, log = read_table(spark, root, "deliveries"), read_table(spark, root, "webhook_log")
    logged = {(r.source, r.event_id) for r in log.collect()}
    by_key = defaultdict(list)
    for r in admission.judge(deliveries).collect():
        if r.event_id is not None:
            by_key[r.source, r.event_id].append(r)
    bodies = {r.seq: r.body for r in deliveries.collect()}
    expected = {}
    for key, own in by_key.items():
        if key not in logged and not any(r.valid for r in own):
            times = [r.received_at for r in own]
            body = json.loads(bytes(bodies[min(r.seq for r in own)]))
            expected[key] = (len(own), min(times), max(times), body.get("status") if key[0] == "paris" and body.get("order_id") else ...)
    found = {(r.source, r.event_id): r for r in normalize.lost_webhooks(deliveries, log).collect()}
    assert expected and found.keys() == expected.keys()
    for key, (refused, first, last, status) in expected.items():
        r = found[key]
        assert (r.refused, r.first_refused_at, r.last_refused_at) == (refused, first, last)
        assert status is ... or r.status == status


def test_exports_are_read_by_their_types_and_damage_is_kept(spark):
    # Made-up records; two are damaged.
    orders = [
        '{"id": 1, "state": "sale", "note": false, "partner_id": [9, "false"], "order_line": [12, 11]}',
        '{"id": 2, "state": "draft", "note": "", "partner_id": false, "order_line": []}',
        '{"id": 3, "state": "done", "note": "a\\nb \\u00e9 \\"q\\"", "partner_id": [9, ""], "order_line": [13, 99]}',
        '{"id": 4, "state": "sa',
        "",
    ]
    lines = [
        '{"id": 11, "product_id": [5, "x"], "product_uom_qty": 2.5}',
        '{"id": 12, "product_id": false, "product_uom_qty": 1}',
        '{"id": 13, "product_id": [6, "y"], "product_uom_qty": 0.1}',
        '{"id": 14, "product_id": [7, "of no order"], "product_uom_qty": 1}',
    ]
    texts = [spark.createDataFrame([(t,) for t in x], "record string") for x in (orders, lines)]
    found = {r.id: (r.state, r.partner_name, r.note, [tuple(i) for i in r.lines]) for r in erp_exports.import_orders(*texts).collect()}
    assert found == {
        1: ("sale", "false", None, [(None, 1.0), (5, 2.5)]),
        2: ("draft", None, "", []),
        3: ("done", "", 'a\nb é "q"', [(6, 0.1)]),
    }
    damaged = erp_exports.damaged_records(orders=texts[0], lines=texts[1]).collect()
    assert sorted(map(tuple, damaged)) == [("orders", ""), ("orders", orders[3])]
