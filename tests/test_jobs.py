"""Whole jobs on one small made-up shop, with results worked out by hand."""

import datetime as dt
import hashlib
import hmac
import json

import pytest

from orderflow.config import DELIVERED_MARKER, MERCADOLIBRE, PARIS
from orderflow.plans import inbound, monitoring, outbound, warehouse
from orderflow.sources.schemas import TABLES

T0 = dt.datetime(2024, 3, 30, 12, 0, tzinfo=dt.timezone.utc)


def at(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def delivery(seq, shop, minutes, body, signed=True):
    raw = json.dumps(body).encode()
    signature = hmac.new(shop.secret.encode(), raw, hashlib.sha256).hexdigest() if signed else "0" * 64
    return (seq, shop.name, at(minutes), raw, json.dumps({shop.signature_header: signature}))


def paris(event, order, **fields):
    return {"event_id": event, "order_id": order, **fields}


LOGGED = {"_id": "m1", "order_id": 77, "status": "paid", "external_reference": "odoo-11"}
SALE = json.dumps({"odoo_order_id": 5, "buyer": "b", "items": [{"sku": "S", "qty": 1}], "external_ref": "odoo-5"})


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("shop"))
    rows = {
        "deliveries": [
            delivery(1, PARIS, 0, paris("e1", "P1", status="confirmed", external_ref="odoo-10")),
            delivery(2, PARIS, 1, paris("e1", "P1", status="confirmed", external_ref="odoo-10")),
            delivery(3, PARIS, 10, paris("e2", "P1", status="delivered", external_ref="odoo-10")),
            delivery(4, PARIS, 11, paris("e3", "P2", status="confirmed"), signed=False),
            delivery(5, MERCADOLIBRE, 12, LOGGED),
            delivery(6, PARIS, 13, paris("e4", "P3")),
        ],
        "webhook_log": [(1, "m1", "mercadolibre", at(-60), json.dumps(LOGGED), "{}")],
        "order_state": [
            (1, 11, "mercadolibre", "77", "delivered", at(-30), at(-50), at(-30)),
            (2, None, "paris", None, "pending", None, at(-40), at(-40)),
        ],
        "raw_webhooks": [(1, "m1", "mercadolibre", at(-60), json.dumps(LOGGED), "{}", at(-5))],
        "raw_orders": [
            (1, 11, "mercadolibre", "77", "confirmed", at(-45), at(-50), at(-45), at(-5)),
            (1, 11, "mercadolibre", "77", "delivered", at(-30), at(-50), at(-30), at(-4)),
            (2, None, "paris", None, "lost", None, at(-40), at(-40), at(-5)),
        ],
        "erp_orders": [(10, "sale", "A", None), (11, "done", None, "call first"), (12, "draft", "C", None), (13, "sale", "D", None)],
        "erp_lines": [(10, 1, 1, 2.0), (11, 1, 2, 1.9), (12, 1, 1, 1.0), (13, 1, 1, 0.5)],
        "erp_products": [(1, "SKU-1", "one", 1.0), (2, None, "two", 1.0)],
        "outbox": [
            (1, "order", "5", SALE, "paris", "pending", 0, at(-9), None, at(-9), at(-9)),
            (2, "order", "6", "{}", "paris", "pending", 0, at(-9), None, at(-9), at(-9)),
            (3, "order", "7", SALE, "paris", "dlq", 5, at(-9), "x", at(-9), at(-9)),
        ],
        "responses": [
            (1, 1, "paris", at(-8), 0.2, 500, None, None),
            (1, 2, "paris", at(-6), 0.2, 200, '{"id": "Z", "status": "created"}', None),
        ],
        "samples": [(at(0), "dlq_depth", "{}", 3.0), (at(0), "up", '{"i":"a"}', 1.0)],
    }
    for name, table in rows.items():
        spark.createDataFrame(table, TABLES[name]).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return root


def utc(value):
    return value.replace(tzinfo=dt.timezone.utc)


def test_inbound_end_to_end(spark, shop):
    state = {r.internal_id: r for r in inbound.inbound_end_to_end_job(spark, shop).collect()}
    assert set(state) == {1, 2, 3} and state[1].status == "delivered"
    new = state[3]
    assert (new.marketplace_order_id, new.odoo_order_id, new.status) == ("P1", 10, "delivered")
    assert (utc(new.created_at), utc(new.updated_at)) == (at(0), at(10))


def test_operational_counters(spark, shop):
    found = {(r.counter, r.labels): r.value for r in monitoring.operational_counters_job(spark, shop).collect()}
    assert found == {
        ("webhook_received_total", '{"source":"paris","dedup_status":"new"}'): 3,
        ("webhook_received_total", '{"source":"paris","dedup_status":"duplicate"}'): 1,
        ("webhook_received_total", '{"source":"mercadolibre","dedup_status":"duplicate"}'): 1,
        ("order_sync_total", '{"target_adapter":"paris","status":"retry"}'): 1,
        ("order_sync_total", '{"target_adapter":"paris","status":"done"}'): 1,
        ("silver_orders_total", '{"marketplace":"mercadolibre"}'): 1,
        ("reconcile_drift_fixed_total", "{}"): 1,
    }


def test_ops_dashboard(spark, shop):
    panels = {(r.panel, r.window_start and utc(r.window_start), r.labels): r.value for r in monitoring.ops_dashboard_job(spark, shop).collect()}
    new = '{"source":"paris","dedup_status":"new"}'
    assert panels["webhook_rate", at(9), new] == pytest.approx(2 / 5) and panels["webhook_rate", at(0), new] == pytest.approx(1 / 5)
    assert panels["gauge_dlq_depth", None, "{}"] == 3
    assert {p: v for (p, _, _), v in panels.items() if p.startswith("outbox_")} == {"outbox_dlq_depth": 1, "outbox_pending": 2}


def test_outbound_sync_cycle(spark, shop):
    requests = outbound.outbound_sync_cycle_job(spark, shop).collect()
    bodies = {(r.target_adapter, json.loads(r.body).get("external_ref") or json.loads(r.body)["external_reference"]) for r in requests}
    # Order 13 has a quantity below 1, order 12 is a draft, and the payload of outbox row 2 is invalid.
    assert bodies == {("paris", "odoo-5"), *((m, ref) for m in ("paris", "mercadolibre") for ref in ("odoo-10", "odoo-11"))}
    assert len(requests) == 5


def test_quality_report(spark, shop):
    report = {r.test: (r.violations, r.status) for r in warehouse.quality_report_job(spark, shop).collect()}
    # The status "lost" stands in bronze and in silver.
    assert report == {
        "not_null_bronze": (0, "pass"), "unique_keys": (0, "pass"), "accepted_values": (2, "fail"),
        "non_negative": (0, "pass"), "contracts": (0, "pass"),
    }


def test_order_timeline_latency(spark, shop):
    rows = {r.order_key: r for r in warehouse.order_timeline_latency_job(spark, shop).collect()}
    assert (rows["77"].webhook_to_creation_seconds, rows["77"].creation_to_sync_seconds) == (600, 1200)
    assert (rows["2"].first_webhook_at, rows["2"].webhook_to_creation_seconds, rows["2"].creation_to_sync_seconds) == (None, None, None)


def test_delivered_orders_get_their_note_from_the_stream(spark, shop):
    from orderflow.operators import reconcile
    from orderflow.sources.tables import read_table
    from orderflow.streaming import jobs as streams

    state = streams.stream_order_state_job(spark, shop)
    assert {r.internal_id: r.status for r in state.collect()} == {1: "paid", 2: "pending"}
    drift = reconcile.detect_drift(read_table(spark, shop, "order_state"), read_table(spark, shop, "erp_orders"))
    assert [(r.id, r.note) for r in reconcile.note_updates(drift).collect()] == [(11, DELIVERED_MARKER)]
