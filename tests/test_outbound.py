"""Requests, messages and lists of faulty documents, with expected values worked out by hand."""

import datetime as dt
import json

from orderflow.operators import outbox as ob
from orderflow.sources.schemas import ERP_LINES, ERP_ORDERS, ERP_PRODUCTS, OUTBOX

T0 = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)
DOCUMENT = '{"odoo_order_id": 7, "buyer": "Ñandú", "items": [{"sku": "K", "qty": 2}], "external_ref": "odoo-7"}'


def _outbox(spark, rows):
    return spark.createDataFrame(
        [(i, "order", "7", payload, target, "pending", 0, T0, None, T0, T0) for i, target, payload in rows], OUTBOX
    )


def test_requests_follow_the_shape_of_their_marketplace(spark):
    rows = _outbox(spark, [(1, "paris", DOCUMENT), (2, "mercadolibre", DOCUMENT), (3, "other", DOCUMENT), (4, "paris", "{}")])
    got = {r.id: json.loads(r.body) for r in ob.render_requests(rows).collect()}
    assert got == {
        1: {"buyer": "Ñandú", "items": [{"sku": "K", "qty": 2}], "external_ref": "odoo-7"},
        2: {"external_reference": "odoo-7", "buyer": "Ñandú", "items": [{"sku": "K", "quantity": 2}]},
    }
    reasons = {r.id: r.reason for r in ob.unsendable(rows).collect()}
    assert reasons == {3: "no adapter registered for 'other'", 4: "invalid payload"}


def test_a_payload_is_parsed_once_for_all_its_rules(spark):
    # Made-up rows: repeated ids, missing payloads and targets, and text after the document.
    rows = [(1, "paris", DOCUMENT), (1, "paris", DOCUMENT), (1, "other", "{}"), (2, "paris", None), (None, None, DOCUMENT)]
    rows += [(3, None, ""), (4, "paris", DOCUMENT + " {}"), (5, "mercadolibre", DOCUMENT.replace("2", "0"))]
    judged = ob.with_push_fault(_outbox(spark, rows), "fault")
    unknown, invalid = "no adapter registered for 'other'", "invalid payload"
    expected = [(1, None), (1, None), (1, unknown), (2, invalid), (None, None), (3, invalid), (4, invalid), (5, invalid)]
    assert sorted(map(tuple, judged.select("id", "fault").collect()), key=str) == sorted(expected, key=str)
    plan = judged._jdf.queryExecution().optimizedPlan().toString()
    # The parse itself, and whether it gave anything.
    assert plan.lower().count("parsejson") == 2


def test_message_nests_the_payload_as_written(spark):
    # Made-up payloads: numbers in unusual forms, a repeated key, broken JSON, very deep nesting.
    payloads = {
        1: '{"b": 1.50, "a": [1e3, {"z": null, "é": "\\u007f😀"}]}',
        2: '{"a": 1, "a": 2}',
        3: "{broken",
        4: "[" * 100_000 + "]" * 100_000,
        5: "NaN",
        6: "",
    }
    rows = spark.createDataFrame(
        [(i, "7", "paris", 5, "no response", p) for i, p in payloads.items()],
        "outbox_id bigint, aggregate_id string, target_adapter string, attempts bigint, error string, payload string",
    )
    got = {r.outbox_id: r.message for r in ob.dead_letter_messages(rows).collect()}
    assert got[1] == (
        '{"aggregate_id":"7","attempts":5,"error":"no response","outbox_id":1,'
        '"payload":{"a":[1e3,{"z":null,"\\u00e9":"\\u007f\\ud83d\\ude00"}],"b":1.50},"target_adapter":"paris"}'
    )
    assert {i: json.loads(got[i])["payload"] for i in (2, 3, 4, 5, 6)} == {i: payloads[i] for i in (2, 3, 4, 5, 6)}


def test_invalid_documents_show_the_lines_to_correct(spark):
    orders = spark.createDataFrame([(1, "sale", None, None), (2, "done", "b", None), (3, "draft", "c", None)], ERP_ORDERS)
    lines = spark.createDataFrame(
        [(1, 2, 5, 0.5), (1, 1, 6, -2.0), (1, 3, 5, 1.9), (2, 1, 5, 1.0), (2, 2, None, 0.0), (3, 1, 5, 0.0)], ERP_LINES
    )
    products = spark.createDataFrame([(5, "K", "k", 1.0)], ERP_PRODUCTS)
    (row,) = ob.invalid_documents(orders, lines, products).collect()
    assert (row.odoo_order_id, row.buyer, row.external_ref) == (1, "unknown", "odoo-1")
    assert [tuple(i) for i in row.bad_items] == [(1, "PID-6", -2.0), (2, "K", 0.5)]


def test_negative_attempts_allow_more_failures(spark):
    outbox = spark.createDataFrame([(1, "order", "7", DOCUMENT, "paris", "pending", -2, T0, None, T0, T0)], OUTBOX)
    results = spark.createDataFrame(
        [(1, seq, "paris", T0, 0.1, False, False, f"e{seq}", None, None) for seq in range(1, 10)],
        "outbox_id bigint, seq bigint, target_adapter string, ts timestamp, duration_seconds double, ok boolean, "
        "permanent boolean, error string, marketplace_order_id string, status string",
    )
    applied = ob.apply_attempts(outbox, results, T0)
    row = applied.state.first()
    assert (row.status, row.attempts, row.error_log) == ("dlq", 5, "e7")
    assert applied.pushes.first().pushes == 7
