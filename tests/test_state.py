import datetime as dt

from pyspark.sql import functions as F

from orderflow.operators import orders, outbox as ob, reconcile
from orderflow.sources.schemas import ORDER_STATE, OUTBOX

T0 = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)
CHANGES = "marketplace string, marketplace_order_id string, odoo_order_id bigint, status string, seq bigint, processed_at timestamp"


def at(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def naive(minutes):
    """Timestamps come back from Spark as naive UTC datetimes."""
    return at(minutes).replace(tzinfo=None)


def test_upsert_last_change_wins_and_null_erases(spark):
    state = spark.createDataFrame(
        [
            (1, 42, "paris", "p1", "shipped", None, at(0), at(0)),
            (2, None, "paris", None, "pending", None, at(0), at(0)),
            (3, 7, "mercadolibre", "m1", "pending", None, at(0), at(0)),
        ],
        ORDER_STATE,
    )
    changes = spark.createDataFrame(
        [
            ("paris", "p1", None, "confirmed", 11, at(5)),
            ("paris", "p1", 43, "delivered", 10, at(9)),
            ("paris", "p9", 5, "paid", 12, at(6)),
            ("paris", "p9", 6, "shipped", 13, at(7)),
        ],
        CHANGES,
    )
    new = {(r.marketplace, r.marketplace_order_id): r for r in orders.upsert_orders(state, changes).collect()}
    p1 = new[("paris", "p1")]
    assert (p1.internal_id, p1.status, p1.odoo_order_id, p1.created_at) == (1, "confirmed", None, naive(0))
    assert p1.last_sync_at == naive(5) and p1.updated_at == naive(5)
    p9 = new[("paris", "p9")]
    assert (p9.internal_id, p9.status, p9.odoo_order_id) == (4, "shipped", 6)
    assert p9.created_at == naive(6)
    assert new[("mercadolibre", "m1")].status == "pending"
    assert ("paris", None) in new
    again = orders.upsert_orders(spark.createDataFrame(list(new.values()), ORDER_STATE), changes)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, new.values()))


def outbox_row(i, status="pending", attempts=0, target="paris", payload='{"x":1}'):
    return (i, "order", str(i), payload, target, status, attempts, at(0), None, at(0), at(0))


RESULTS = "outbox_id bigint, seq bigint, target_adapter string, ts timestamp, duration_seconds double, ok boolean, permanent boolean, error string, marketplace_order_id string, status string"


def result(i, seq, ok, minute=1):
    return (i, seq, "paris", at(minute), 0.1, ok, False, None if ok else f"fail {seq}", "m" if ok else None, "s" if ok else None)


def test_transitions(spark):
    box = spark.createDataFrame(
        [outbox_row(1), outbox_row(2), outbox_row(3, attempts=4), outbox_row(4, status="done"), outbox_row(5, attempts=1), outbox_row(6)],
        OUTBOX,
    )
    res = spark.createDataFrame(
        [
            result(1, 1, True),
            result(2, 1, False),
            result(3, 1, False),
            result(3, 2, True),
            result(4, 1, False),
            result(5, 1, False), result(5, 2, False), result(5, 3, True), result(5, 4, False),
            result(6, 1, False), result(6, 2, False), result(6, 3, False), result(6, 4, False), result(6, 5, False), result(6, 6, False),
            result(99, 1, False),
        ],
        RESULTS,
    )
    applied = ob.apply_attempts(box, res, at(60))
    st = {r.id: r for r in applied.state.collect()}
    assert (st[1].status, st[1].attempts, st[1].error_log) == ("done", 0, None)
    assert (st[2].status, st[2].attempts, st[2].error_log) == ("pending", 1, "fail 1")
    delay = (st[2].next_attempt_at - naive(1)).total_seconds()
    assert 2.0 <= delay <= 2.5
    assert (st[3].status, st[3].attempts, st[3].error_log) == ("dlq", 5, "fail 1")
    assert st[3].next_attempt_at == naive(0)
    assert st[4].status == "done" and st[4].attempts == 0
    assert (st[5].status, st[5].attempts, st[5].error_log) == ("done", 3, None)
    assert (st[6].status, st[6].attempts, st[6].error_log) == ("dlq", 5, "fail 5")
    assert 99 not in st
    dead = {r.outbox_id: r for r in applied.dead_letters.collect()}
    assert set(dead) == {3, 6} and dead[6].error == "fail 5" and dead[6].attempts == 5
    outcomes = sorted((r.outcome) for r in applied.attempts.collect())
    assert outcomes.count("dlq") == 2 and outcomes.count("done") == 2


def test_backoff_is_capped(spark):
    df = spark.range(1).select(
        ob.backoff_seconds(F.lit(1), F.lit(3)).alias("b3"), ob.backoff_seconds(F.lit(1), F.lit(12)).alias("b12")
    ).first()
    assert 8 <= df.b3 <= 10 and 300 <= df.b12 <= 375


def test_assemble_enqueue_and_validate(spark):
    erp = spark.createDataFrame(
        [(10, "sale", "Ñandú Ltda.", None), (11, "done", None, None), (12, "draft", "x", None), (13, "sale", "y", None)],
        "id bigint, state string, partner_name string, note string",
    )
    lines = spark.createDataFrame(
        [(10, 1, 7, 2.7), (10, 2, 8, 1.0), (10, 2, 8, 1.0), (11, 1, 9, 0.5), (12, 1, 7, 1.0), (13, 1, None, 1.0), (99, 1, 7, 1.0)],
        "order_id bigint, position bigint, product_id bigint, product_uom_qty double",
    )
    products = spark.createDataFrame(
        [(7, "SKU-7", "a", 1.0), (8, None, "b", 2.0), (9, "", "c", 3.0)],
        "id bigint, default_code string, name string, list_price double",
    )
    docs = {r.odoo_order_id: r for r in ob.assemble_orders(erp, lines, products).collect()}
    assert set(docs) == {10, 11}
    assert [(i.sku, i.qty) for i in docs[10]["items"]] == [("SKU-7", 2), ("PID-8", 1)]
    assert docs[10].external_ref == "odoo-10" and docs[10].valid
    assert docs[11].buyer == "unknown" and not docs[11].valid
    docs_df = ob.assemble_orders(erp, lines, products)
    empty = spark.createDataFrame([], OUTBOX)
    fresh = ob.enqueue_outbox(empty, docs_df, at(0))
    assert fresh.count() == 2
    again = ob.enqueue_outbox(fresh, docs_df, at(0))
    assert again.count() == 0
    valid = ob.validate_payloads(fresh.select("id", "payload")).collect()
    assert all(r.valid for r in valid)
    bad = spark.createDataFrame(
        [(1, "{}"), (2, '{"odoo_order_id":1,"buyer":"b","external_ref":"e","items":[]}'),
         (3, '{"odoo_order_id":1,"buyer":"b","external_ref":"e","items":[{"sku":"s","qty":0}]}'),
         (4, '{"odoo_order_id":1,"buyer":"b","external_ref":"e","items":[{"sku":"s","qty":2}],"extra":1}'),
         (5, "not json")],
        "id bigint, payload string",
    )
    assert {r.id: r.valid for r in ob.validate_payloads(bad).collect()} == {1: False, 2: False, 3: False, 4: True, 5: False}


def test_classify_responses(spark):
    rows = spark.createDataFrame(
        [
            (1, 1, "paris", at(0), 0.1, 201, '{"id": "p1", "status": "created"}', None),
            (1, 2, "paris", at(0), 0.1, 429, None, None),
            (1, 3, "paris", at(0), 0.1, 400, "bad", None),
            (1, 4, "mercadolibre", at(0), 0.1, 200, '{"id": 55}', None),
            (1, 5, "paris", at(0), 0.1, 200, '{"id": "p1"}', None),
            (1, 6, "paris", at(0), 0.1, None, None, "timeout"),
        ],
        "outbox_id bigint, seq bigint, target_adapter string, ts timestamp, duration_seconds double, status_code bigint, body string, transport_error string",
    )
    got = {r.seq: (r.ok, r.permanent, r.marketplace_order_id, r.status) for r in ob.classify_responses(rows).collect()}
    assert got == {
        1: (True, False, "p1", "created"),
        2: (False, False, None, None),
        3: (False, True, None, None),
        4: (True, False, "55", "created"),
        5: (False, False, None, None),
        6: (False, False, None, None),
    }


def test_drift_then_repair_is_idempotent(spark):
    state = spark.createDataFrame(
        [(1, 1, "paris", "p", "delivered", None, at(0), at(0)), (2, 9999, "paris", "q", "delivered", None, at(0), at(0))],
        ORDER_STATE,
    )
    erp = spark.createDataFrame([(1, "sale", "a", None), (2, "sale", "b", "x")], "id bigint, state string, partner_name string, note string")
    drift = reconcile.detect_drift(state, erp)
    assert [r.odoo_order_id for r in drift.collect()] == [1]
    fixed = reconcile.apply_reconciliation(erp, drift)
    assert reconcile.detect_drift(state, fixed).count() == 0
    assert sorted(map(tuple, reconcile.apply_reconciliation(fixed, reconcile.detect_drift(state, fixed)).collect())) == sorted(
        map(tuple, fixed.collect())
    )
