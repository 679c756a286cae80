"""Webhook admission: verify, key, deduplicate and announce raw deliveries.

A delivery is the exact request bytes a marketplace sent, with its headers. The
receiver answers, in this order: 401 when the HMAC signature is not valid, 400 when
the body is not a usable JSON object, and 200 otherwise, where the first delivery of
an event key is *new* and every later one a *duplicate*. Rejected deliveries never
claim a key. These operators compute the same verdicts for a whole table at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.config import MARKETPLACES, MERCADOLIBRE, PARIS, Marketplace
from orderflow.functions import json as J
from orderflow.functions.signing import hmac_sha256_hex
from orderflow.functions.timefmt import iso_utc
from orderflow.operators.seen_keys import maybe_logged
from orderflow.sources.tables import materialize

OUTCOME_INVALID = "invalid_signature"
OUTCOME_MALFORMED = "malformed"
OUTCOME_DUPLICATE = "duplicate"
OUTCOME_NEW = "new"


def _header(headers_json: Column, name: str) -> Column:
    """Value of a header from the JSON object of headers; the name ignores case."""
    pattern = '(?i)"' + name.replace("-", "\\-") + '"\\s*:\\s*"([^"\\\\]*)"'
    return F.regexp_extract(headers_json, pattern, 1)


def signature_valid(source: Column, body: Column, headers: Column,
                    marketplaces: tuple[Marketplace, ...] = MARKETPLACES) -> Column:
    """True when the source's signature header equals the lowercase hex HMAC of the body."""
    verdict = F.lit(False)
    for m in reversed(marketplaces):
        expected = hmac_sha256_hex(m.secret, body)
        verdict = F.when(source == m.name, _header(headers, m.signature_header) == expected).otherwise(verdict)
    return F.coalesce(verdict, F.lit(False))


def verify_signatures(deliveries: DataFrame) -> DataFrame:
    """One row per delivery: ``seq, valid``. The body is never parsed or altered."""
    return deliveries.select(
        "seq", signature_valid(F.col("source"), F.col("body"), F.col("headers")).alias("valid")
    )


def with_event_id(deliveries: DataFrame) -> DataFrame:
    """Add ``event_id``, the idempotency key of each body; NULL when the body is malformed.

    Paris uses ``event_id``. MercadoLibre uses ``_id`` when truthy, else
    ``resource:sent`` with missing parts as empty text. The body is parsed once into a
    column and the fields are read from it, so the parse is not repeated per field.
    """
    parsed = deliveries.withColumn("_doc", J.parse_utf8_object(F.col("body")))
    fields = parsed.withColumns(
        {
            "_event": J.field(F.col("_doc"), "event_id"),
            "_ml_id": J.field(F.col("_doc"), "_id"),
            "_resource": J.field(F.col("_doc"), "resource"),
            "_sent": J.field(F.col("_doc"), "sent"),
        }
    )
    ml_id = F.col("_ml_id")
    ml = F.when(J.is_truthy(ml_id), J.py_text(ml_id)).otherwise(
        F.concat(
            F.coalesce(J.py_text(F.col("_resource")), F.lit("")),
            F.lit(":"),
            F.coalesce(J.py_text(F.col("_sent")), F.lit("")),
        )
    )
    source = F.col("source")
    event_id = F.when(F.col("_doc").isNull(), F.lit(None).cast("string")).otherwise(
        F.when(source == PARIS.name, J.py_text(F.col("_event"))).when(source == MERCADOLIBRE.name, ml)
    )
    return fields.withColumn("event_id", event_id).drop("_doc", "_event", "_ml_id", "_resource", "_sent")


def extract_event_ids(deliveries: DataFrame) -> DataFrame:
    """``seq, source, event_id`` for deliveries of known sources; NULL id = malformed."""
    known = [m.name for m in MARKETPLACES]
    return with_event_id(deliveries.where(F.col("source").isin(known)).select("seq", "source", "body")).select(
        "seq", "source", "event_id"
    )


def judge(deliveries: DataFrame) -> DataFrame:
    """``seq, source, received_at, event_id, valid`` for every delivery."""
    keyed = with_event_id(deliveries.select("seq", "source", "received_at", "body", "headers"))
    return keyed.select(
        "seq",
        "source",
        "received_at",
        "event_id",
        signature_valid(F.col("source"), F.col("body"), F.col("headers")).alias("valid"),
    )


def classify_deliveries(
    deliveries: DataFrame, log: DataFrame, reduce_log: bool = False, seen: DataFrame | None = None
) -> DataFrame:
    """Verdict for every delivery against the log and earlier deliveries.

    Returns ``seq, source, received_at, event_id, valid, outcome, status_code``.
    The first accepted delivery of a key (lowest ``seq``) not already in the log is
    ``new``. Finding it is an aggregate (``min(seq)`` per key, combined map-side, so a
    key redelivered millions of times costs one row per task), then a join on the
    unique ``seq`` rather than on the possibly hot key. The per-delivery judgement is
    materialized once, since both the aggregate and the final join read it.

    ``reduce_log`` suits micro-batches that are small next to the log: the log is first
    narrowed to the batch's keys with a semi-join whose small side can be broadcast,
    so the anti-join never shuffles the whole log. For whole tables the direct
    anti-join is cheaper.

    ``seen`` is a filter of all logged keys (``seen_keys.logged_keys``). The log is then read
    only if some key may be in it, and joined with such keys only.
    """
    judged = materialize(judge(deliveries))
    accepted = judged.where(F.col("valid") & F.col("event_id").isNotNull())
    keys = accepted.groupBy("source", "event_id").agg(F.min("seq").alias("first_seq"))
    logged = log.select("source", "event_id")
    if seen is not None:
        doubtful = materialize(maybe_logged(keys, seen))
        logged = doubtful if doubtful.isEmpty() else logged.join(doubtful, ["source", "event_id"], "left_semi")
    elif reduce_log:
        logged = logged.join(keys.select("source", "event_id"), ["source", "event_id"], "left_semi")
    first_seen = keys.join(logged, ["source", "event_id"], "left_anti").select(
        F.col("first_seq").alias("seq"), F.lit(True).alias("is_new")
    )
    outcome = (
        F.when(~F.col("valid"), OUTCOME_INVALID)
        .when(F.col("event_id").isNull(), OUTCOME_MALFORMED)
        .when(F.col("is_new"), OUTCOME_NEW)
        .otherwise(OUTCOME_DUPLICATE)
    )
    code = F.when(~F.col("valid"), 401).when(F.col("event_id").isNull(), 400).otherwise(200)
    return (
        judged.join(first_seen, "seq", "left")
        .withColumn("outcome", outcome)
        .withColumn("status_code", code.cast("long"))
        .drop("is_new")
    )


def dedup_first_seen(deliveries: DataFrame, log: DataFrame) -> DataFrame:
    """``source, event_id, seq, received_at`` of the first accepted delivery of each new key."""
    verdicts = classify_deliveries(deliveries, log)
    return verdicts.where(F.col("outcome") == OUTCOME_NEW).select("source", "event_id", "seq", "received_at")


def envelope_json(event_id: Column, raw_ref: Column, received_at: Column, source: Column) -> Column:
    """Compact, key-sorted, ASCII-only JSON of an envelope."""
    doc = F.struct(
        event_id.alias("event_id"),
        raw_ref.alias("raw_ref"),
        iso_utc(received_at).alias("received_at"),
        source.alias("source"),
    )
    return J.ascii_escape(J.compact_json(doc))


def raw_ref_of(log_id: Column) -> Column:
    return F.concat(F.lit("webhook_log:"), log_id.cast("string"))


def build_envelopes(log: DataFrame) -> DataFrame:
    """One envelope per log row: ``id, event_id, source, raw_ref, envelope``."""
    ref = raw_ref_of(F.col("id"))
    return log.select(
        "id",
        "event_id",
        "source",
        ref.alias("raw_ref"),
        envelope_json(F.col("event_id"), ref, F.col("received_at"), F.col("source")).alias("envelope"),
    )
