import hashlib
import hmac
import json

from pyspark.sql import functions as F

from orderflow.config import MARKETPLACES
from orderflow.operators import admission, normalize
from orderflow.sources.tables import read_table

SECRETS = {m.name: (m.signature_header, m.secret.encode()) for m in MARKETPLACES}
SCHEMA = "seq bigint, source string, received_at timestamp, body binary, headers string"
LOG = "id bigint, event_id string, source string, received_at timestamp, raw_body string, headers string"


def sign(source, body, header=None, key=None):
    name, secret = SECRETS[source]
    sig = hmac.new(key or secret, body, hashlib.sha256).hexdigest()
    return json.dumps({header or name: sig})


def _strict_object(raw):
    def no_dups(pairs):
        keys = [k for k, _ in pairs]
        if len(keys) != len(set(keys)):
            raise ValueError("repeated key")
        return dict(pairs)

    try:
        doc = json.loads(raw.decode("utf-8"), object_pairs_hook=no_dups)
    except (ValueError, UnicodeDecodeError):
        return None
    return doc if isinstance(doc, dict) else None


def _py_text(v):
    return None if v is None else str(v)


def brute_force(rows, logged):
    """Per-row reference: the receiver's rules applied one delivery at a time in seq order."""
    seen = set(logged)
    out = {}
    for seq, source, _, body, headers in sorted(rows, key=lambda r: r[0]):
        hdrs = {k.lower(): v for k, v in json.loads(headers).items()}
        valid = False
        if source in SECRETS:
            name, secret = SECRETS[source]
            valid = hdrs.get(name.lower()) == hmac.new(secret, body, hashlib.sha256).hexdigest()
        doc = _strict_object(body) if source in SECRETS else None
        eid = None
        if doc is not None:
            if source == "paris":
                eid = _py_text(doc.get("event_id"))
            elif doc.get("_id"):
                eid = str(doc["_id"])
            else:
                eid = f"{_py_text(doc.get('resource')) or ''}:{_py_text(doc.get('sent')) or ''}"
        if not valid:
            out[seq] = "invalid_signature"
        elif eid is None:
            out[seq] = "malformed"
        elif (source, eid) in seen:
            out[seq] = "duplicate"
        else:
            seen.add((source, eid))
            out[seq] = "new"
    return out


def test_matches_brute_force_on_odd_tables(spark, data_dir):
    root = f"{data_dir}/odd"
    deliveries = read_table(spark, root, "deliveries")
    log = read_table(spark, root, "webhook_log", ["source", "event_id"])
    got = {r.seq: r.outcome for r in admission.classify_deliveries(deliveries, log).select("seq", "outcome").collect()}
    expected = brute_force(
        [tuple(r) for r in deliveries.collect()], [(r.source, r.event_id) for r in log.collect()]
    )
    assert got == expected


def test_five_redeliveries_and_bad_signature_first(spark):
    # Made-up deliveries for the test; the first is signed with a made-up stale key.
    body = b'{"event_id": "evt-1", "order_id": "p1", "status": "paid"}'
    rows = [(1, "paris", None, body, sign("paris", body, key=b"old-key"))]
    rows += [(i, "paris", None, body, sign("paris", body, header="x-PARIS-signature")) for i in range(2, 7)]
    rows += [(7, "paris", None, body, json.dumps({"X-Paris-Signature": "deadbeef"}))]
    rows += [(8, "falabella", None, body, "{}")]
    df = spark.createDataFrame(rows, SCHEMA)
    log = spark.createDataFrame([], LOG)
    got = {r.seq: (r.outcome, r.status_code) for r in admission.classify_deliveries(df, log).collect()}
    assert got[1] == ("invalid_signature", 401)
    assert got[2] == ("new", 200)
    assert [got[i][0] for i in range(3, 7)] == ["duplicate"] * 4
    assert got[7][0] == "invalid_signature" and got[8][0] == "invalid_signature"


def test_mercadolibre_event_ids(spark):
    bodies = [
        b'{"_id": "ml-1", "resource": "/orders/9"}',
        b'{"_id": 0, "resource": "/orders/9", "sent": "t"}',
        b'{"_id": "0", "resource": "/orders/9"}',
        b'{"_id": "", "resource": "/orders/9", "sent": "t"}',
        b"{}",
        b"[1]",
        b'{"_id": 17}',
    ]
    rows = [(i, "mercadolibre", None, b, "{}") for i, b in enumerate(bodies)]
    got = [r.event_id for r in admission.extract_event_ids(spark.createDataFrame(rows, SCHEMA)).orderBy("seq").collect()]
    assert got == ["ml-1", "/orders/9:t", "0", "/orders/9:t", ":", None, "17"]


def test_envelope_is_compact_sorted_and_ascii(spark):
    log = spark.createDataFrame(
        [(5, "évt", "paris", None, "{}", "{}")], LOG
    ).withColumn("received_at", F.lit("2024-02-01 00:00:00").cast("timestamp"))
    env = admission.build_envelopes(log).first()
    assert env.raw_ref == "webhook_log:5"
    assert env.envelope == (
        '{"event_id":"\\u00e9vt","raw_ref":"webhook_log:5",'
        '"received_at":"2024-02-01T00:00:00.000000+00:00","source":"paris"}'
    )


def test_normalize_and_poison_reasons(spark):
    rows = [
        (1, "e1", "paris", '{"order_id": "p123", "external_ref": "odoo-42", "status": "delivered"}'),
        (2, "e2", "paris", '{"order_id": "p124", "status": "paid"}'),
        (3, "e3", "mercadolibre", '{"resource": "/orders/99", "status": "paid"}'),
        (4, "e4", "mercadolibre", '{"order_id": 0, "resource": "/orders/", "external_reference": "odoo-x"}'),
        (5, "e5", "paris", '{"status": "paid"}'),
        (6, "e6", "paris", '{"order_id": "p1", "status": null}'),
        (7, "e7", "falabella", "{}"),
        (8, "e8", "paris", "[1, 2]"),
        (9, "e9", "mercadolibre", '{"order_id": "0"}'),
    ]
    log = spark.createDataFrame(
        [(i, e, s, None, b, "{}") for i, e, s, b in rows], LOG
    )
    norm = {r.id: r for r in normalize.normalize_events(log).collect()}
    assert (norm[1].marketplace_order_id, norm[1].odoo_order_id, norm[1].status) == ("p123", 42, "delivered")
    assert norm[2].odoo_order_id is None and norm[2].reason is None
    assert (norm[3].marketplace_order_id, norm[3].status) == ("99", "paid")
    assert norm[4].reason == "cannot normalize mercadolibre event: 'order_id'"
    assert norm[5].reason == "cannot normalize paris event: 'order_id'"
    assert norm[6].reason == "cannot normalize paris event: 'status'"
    assert norm[7].reason == "unknown source: falabella"
    assert norm[8].reason == "cannot normalize paris event: 'body'"
    assert (norm[9].marketplace_order_id, norm[9].status) == ("0", "unknown")
    poison = {r.id: r.reason for r in normalize.route_poison(normalize.normalize_events(log)).collect()}
    assert set(poison) == {4, 5, 6, 7, 8}


def test_resolve_envelopes_keeps_misses(spark):
    log = spark.createDataFrame([(3, "a", "paris", None, "{}", "{}"), (2, "a", "paris", None, "[]", "{}")], LOG)
    env = spark.createDataFrame([("paris", "a"), ("paris", "b")], "source string, event_id string")
    got = {r.event_id: (r.log_id, r.reason) for r in normalize.resolve_envelopes(env, log).collect()}
    assert got == {"a": (2, None), "b": (None, "bronze row not found")}


def test_envelopes_are_derived_once(spark):
    envelopes = spark.createDataFrame(
        [("paris", "A"), ("paris", "A"), ("paris", None), (None, "A"), ("paris", "B")], "source string, name string"
    ).select("source", F.lower("name").alias("event_id"))
    log = spark.createDataFrame(
        [(4, "paris", "a", "late"), (2, "paris", "a", None), (3, None, "a", "x"), (5, "paris", None, "y")],
        "id long, source string, event_id string, raw_body string",
    )
    found = normalize.resolve_envelopes(envelopes, log)
    missing = (None, None, "bronze row not found")
    assert sorted(map(tuple, found.collect()), key=str) == sorted(
        [("paris", "a", 2, None, None), ("paris", None, *missing), (None, "a", *missing), ("paris", "b", *missing)], key=str
    )
    assert "lower(" not in found._jdf.queryExecution().optimizedPlan().toString()
