"""Turning logged webhook bodies into order changes, and setting poison aside.

Every marketplace has its own body shape; normalization maps both onto
``(marketplace, marketplace_order_id, odoo_order_id, status)``. A body that cannot be
mapped is *poison*: it is routed to its own table with a reason and never blocks the
rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.config import MERCADOLIBRE, PARIS
from orderflow.functions import json as J
from orderflow.functions.text import odoo_ref_id
from orderflow.operators.admission import envelope_json, judge, raw_ref_of
from orderflow.sources.derived import follow
from orderflow.sources.tables import Workspace, materialize

ORDER_INDEX = "order_events"


def _missing(source: Column, name: str) -> Column:
    return F.concat(F.lit("cannot normalize "), source, F.lit(f" event: '{name}'"))


def _string_ref(value: Column) -> Column:
    return F.when(J.is_string(value), F.try_variant_get(value, "$", "string"))


def normalize_events(log: DataFrame) -> DataFrame:
    """Every log row with its normalized fields, or a poison ``reason``.

    Returns ``id, source, event_id, received_at, marketplace, marketplace_order_id,
    odoo_order_id, status, reason``; ``reason`` is NULL exactly for rows that normalize.
    The body is parsed once, each field is read into its own column before any rule
    looks at it, and the result is materialized so that downstream filters start from
    stored columns instead of re-deriving them.
    """
    src = F.col("source")
    parsed = log.select("id", "source", "event_id", "received_at", J.parse_object(F.col("raw_body")).alias("_doc"))
    doc = F.col("_doc")
    fields = parsed.withColumns(
        {
            "_order": J.field(doc, "order_id"),
            "_status": J.field(doc, "status"),
            "_resource": J.field(doc, "resource"),
            "_ref": F.when(src == PARIS.name, J.field(doc, "external_ref")).otherwise(
                J.field(doc, "external_reference")
            ),
        }
    )
    texts = fields.withColumns(
        {
            "_order_text": J.py_text(F.col("_order")),
            "_order_truthy": J.is_truthy(F.col("_order")),
            "_status_text": J.py_text(F.col("_status")),
            "_tail": F.substring_index(J.py_text(F.col("_resource")), "/", -1),
            "_ref_text": _string_ref(F.col("_ref")),
        }
    )
    order_id = F.when(src == PARIS.name, F.col("_order_text")).when(
        src == MERCADOLIBRE.name,
        F.when(F.col("_order_truthy"), F.col("_order_text")).otherwise(F.col("_tail")),
    )
    status = F.when(src == PARIS.name, F.col("_status_text")).when(
        src == MERCADOLIBRE.name, F.coalesce(F.col("_status_text"), F.lit("unknown"))
    )
    shaped = texts.select(
        "id",
        "source",
        "event_id",
        "received_at",
        src.alias("marketplace"),
        order_id.alias("marketplace_order_id"),
        odoo_ref_id(F.col("_ref_text")).alias("odoo_order_id"),
        status.alias("status"),
        doc.isNull().alias("_no_body"),
    )
    reason = (
        F.when(~src.isin(PARIS.name, MERCADOLIBRE.name), F.concat(F.lit("unknown source: "), src))
        .when(F.col("_no_body"), _missing(src, "body"))
        .when(
            F.col("marketplace_order_id").isNull()
            | ((src == MERCADOLIBRE.name) & (F.col("marketplace_order_id") == "")),
            _missing(src, "order_id"),
        )
        .when(F.col("status").isNull(), _missing(src, "status"))
    )
    return materialize(shaped.withColumn("reason", reason).drop("_no_body"))


_ORDER_COLUMNS = ["id", "marketplace", "marketplace_order_id", "odoo_order_id", "status"]


def normalize_paris(log: DataFrame) -> DataFrame:
    """Paris log rows that normalize: ``id, marketplace, marketplace_order_id, odoo_order_id, status``."""
    rows = normalize_events(log.where(F.col("source") == PARIS.name))
    return rows.where(F.col("reason").isNull()).select(*_ORDER_COLUMNS)


def normalize_mercadolibre(log: DataFrame) -> DataFrame:
    """MercadoLibre log rows that normalize, with the resource path as order-id fallback."""
    rows = normalize_events(log.where(F.col("source") == MERCADOLIBRE.name))
    return rows.where(F.col("reason").isNull()).select(*_ORDER_COLUMNS)


def route_poison(normalized: DataFrame) -> DataFrame:
    """Poison rows of ``normalize_events``: ``id, reason, envelope``."""
    return normalized.where(F.col("reason").isNotNull()).select(
        "id",
        "reason",
        envelope_json(F.col("event_id"), raw_ref_of(F.col("id")), F.col("received_at"), F.col("source")).alias(
            "envelope"
        ),
    )


def order_changes(normalized: DataFrame) -> DataFrame:
    """Normalized rows as order changes ordered by log id, processed at their receipt time."""
    return normalized.where(F.col("reason").isNull()).select(
        "marketplace",
        "marketplace_order_id",
        "odoo_order_id",
        "status",
        F.col("id").alias("seq"),
        F.col("received_at").alias("processed_at"),
    )


def named_orders(log: DataFrame) -> DataFrame:
    """``id, marketplace, marketplace_order_id, received_at`` of the log rows that name an order."""
    return normalize_events(log).where(F.col("reason").isNull()).select(
        "id", "marketplace", "marketplace_order_id", "received_at"
    )


def order_index(ws: Workspace) -> DataFrame:
    """``named_orders`` of the workspace's whole log, stored by order.

    The order of an event stands inside its raw body. The index keeps it, so that only bodies
    logged since the last call are parsed.
    """
    return follow(ws, "webhook_log", ORDER_INDEX, named_orders, ["marketplace", "marketplace_order_id"])


def resolve_envelopes(envelopes: DataFrame, log: DataFrame) -> DataFrame:
    """Fetch the logged body of each announced ``(source, event_id)``.

    The lookup is by the exact key, never by ``raw_ref``. With several log rows for a
    key the lowest id wins; a miss keeps the envelope with reason ``bronze row not found``.
    The keys are stored once, as both joins read them and may derive from parsed bodies.
    """
    keys = materialize(envelopes.select("source", "event_id").dropDuplicates())
    # Only log rows of announced keys are aggregated: the semi-join runs first, and its
    # key side (a batch of new events) is small enough to broadcast in the usual case.
    candidates = log.select("id", "source", "event_id", "raw_body").join(keys, ["source", "event_id"], "left_semi")
    bodies = candidates.groupBy("source", "event_id").agg(
        F.min_by(F.struct(F.col("id").alias("log_id"), "raw_body"), F.col("id")).alias("hit")
    )
    return keys.join(bodies, ["source", "event_id"], "left").select(
        "source",
        "event_id",
        F.col("hit.log_id").alias("log_id"),
        F.col("hit.raw_body").alias("raw_body"),
        F.when(F.col("hit").isNull(), F.lit("bronze row not found")).alias("reason"),
    )


def lost_webhooks(deliveries: DataFrame, log: DataFrame) -> DataFrame:
    """Events that came in with a bad signature only and are not in the log.

    Returns ``source, event_id, refused, first_refused_at, last_refused_at, marketplace_order_id,
    status``. Order and status are those of the first such delivery, NULL where its body does
    not normalize. They may be forged, so they only say what to fetch again.
    """
    key = ["source", "event_id"]
    refused = (
        materialize(judge(deliveries))
        .where(F.col("event_id").isNotNull())
        .groupBy(*key)
        .agg(
            F.count(F.lit(1)).alias("refused"),
            F.min("received_at").alias("first_refused_at"),
            F.max("received_at").alias("last_refused_at"),
            F.min("seq").alias("_seq"),
            F.max("valid").alias("_valid"),
        )
        .where(~F.col("_valid"))
        .drop("_valid")
        .join(log.select(*key), key, "left_anti")
    )
    first = deliveries.join(refused.select(F.col("_seq").alias("seq"), "event_id"), "seq").select(
        F.col("seq").alias("id"), "source", "event_id", "received_at", F.col("body").cast("string").alias("raw_body")
    )
    orders = normalize_events(first).where(F.col("reason").isNull())
    return (
        refused.join(orders.select(F.col("id").alias("_seq"), "marketplace_order_id", "status"), "_seq", "left")
        .drop("_seq")
    )
