"""Outbound sync: ERP orders to marketplace requests, and replies back to outbox state.

The outbox holds one row per ERP order and marketplace target. Rows are pushed when
due, retried with capped exponential backoff, and dead-lettered after the last
allowed failure. Sending happens outside Spark; these operators build the request
table and fold the logged replies back into state.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderflow.config import (
    BACKOFF_CAP_SECONDS,
    CONFIRMED_ERP_STATES,
    JITTER_SHARE,
    MARKETPLACE_NAMES,
    MAX_ATTEMPTS,
    MERCADOLIBRE,
    PARIS,
)
from orderflow.functions import json as J
from orderflow.functions.jsontext import JsonText, canonical_json, sorted_json
from orderflow.functions.timefmt import add_seconds, utc_literal
from orderflow.sources.ids import assign_ids, max_id
from orderflow.sources.schemas import OUTBOX
from orderflow.sources.tables import materialize

ITEM = "struct<sku:string,qty:bigint>"


# ---------------------------------------------------------------- assembly and enqueue


def assemble_orders(erp_orders: DataFrame, erp_lines: DataFrame, erp_products: DataFrame) -> DataFrame:
    """One order document per confirmed ERP order with at least one line that has a product.

    Returns ``odoo_order_id, buyer, items, external_ref, valid``. Items keep line order
    (copies of a line count once); the SKU falls back to ``PID-<product_id>`` when the
    product is unknown or has no code, the buyer to ``unknown``. Quantities are
    truncated toward zero, and a document with a quantity below 1 is flagged invalid
    rather than failing the run.
    """
    confirmed = confirmed_orders(erp_orders)
    lines = order_lines(confirmed, erp_lines, erp_products)
    items = lines.groupBy("order_id").agg(F.array_sort(F.array_distinct(F.collect_list("line"))).alias("lines"))
    buyer, external_ref = document_names()
    return confirmed.join(items, "order_id").select(
        F.col("order_id").alias("odoo_order_id"),
        buyer,
        F.transform("lines", lambda x: F.struct(x["sku"].alias("sku"), x["qty"].alias("qty"))).alias("items"),
        external_ref,
        (~F.exists("lines", lambda x: x["qty"] < 1)).alias("valid"),
    )


def confirmed_orders(erp_orders: DataFrame) -> DataFrame:
    """``order_id, partner_name`` of the ERP orders that may be sent."""
    return erp_orders.where(F.col("state").isin(*CONFIRMED_ERP_STATES)).select(
        F.col("id").alias("order_id"), "partner_name"
    )


def document_names() -> list[Column]:
    """Buyer and external reference of the document of a confirmed order."""
    return [
        F.coalesce(F.col("partner_name"), F.lit("unknown")).alias("buyer"),
        F.concat(F.lit("odoo-"), F.col("order_id").cast("string")).alias("external_ref"),
    ]


def order_lines(confirmed: DataFrame, erp_lines: DataFrame, erp_products: DataFrame) -> DataFrame:
    """``order_id, line`` for every line of a confirmed order that has a product.

    ``line`` holds ``position, sku, qty`` (truncated toward zero) and the ``quantity`` as entered.
    """
    products = erp_products.select(F.col("id").alias("product_id"), "default_code")
    code_ok = F.col("default_code").isNotNull() & (F.col("default_code") != "")
    sku = F.when(code_ok, F.col("default_code")).otherwise(F.concat(F.lit("PID-"), F.col("product_id").cast("string")))
    quantity = F.col("product_uom_qty")
    return (
        erp_lines.where(F.col("product_id").isNotNull())
        .join(confirmed.select("order_id"), "order_id", "left_semi")
        .join(products, "product_id", "left")
        .select(
            "order_id",
            F.struct("position", sku.alias("sku"), quantity.cast("long").alias("qty"), quantity.alias("quantity")).alias("line"),
        )
    )


def invalid_documents(erp_orders: DataFrame, erp_lines: DataFrame, erp_products: DataFrame) -> DataFrame:
    """Confirmed orders that cannot be sent because an item's quantity is below 1.

    Returns ``odoo_order_id, buyer, external_ref, bad_items``; the items carry the quantity
    as entered, so that the lines can be corrected. Only faulty lines are gathered, so an
    order with very many good lines costs nothing here.
    """
    confirmed = confirmed_orders(erp_orders)
    faulty = order_lines(confirmed, erp_lines.where(F.col("product_uom_qty") < 1), erp_products)
    items = faulty.groupBy("order_id").agg(F.array_sort(F.array_distinct(F.collect_list("line"))).alias("lines"))
    bad = F.transform("lines", lambda x: F.struct(x["position"].alias("position"), x["sku"].alias("sku"), x["quantity"].alias("quantity")))
    return confirmed.join(items, "order_id").select(
        F.col("order_id").alias("odoo_order_id"), *document_names(), bad.alias("bad_items")
    )


def document_payload(documents: DataFrame) -> Column:
    """The stored payload: JSON of the document without its validity flag."""
    return J.compact_json(F.struct("odoo_order_id", "buyer", "items", "external_ref"))


def enqueue_outbox(
    outbox: DataFrame,
    documents: DataFrame,
    as_of: dt.datetime | str,
    targets: tuple[str, ...] = MARKETPLACE_NAMES,
) -> DataFrame:
    """New ``pending`` outbox rows, one per valid document and target not already queued.

    Existing ``(aggregate_id, target_adapter)`` pairs are untouched whatever their
    status, so rerunning after the rows are appended adds nothing. New ids continue
    the serial after the current maximum, in ERP id then target order. Returns rows
    with the full outbox schema.
    """
    when = utc_literal(as_of)
    pairs = documents.where(F.col("valid")).select(
        "odoo_order_id",
        F.col("odoo_order_id").cast("string").alias("aggregate_id"),
        document_payload(documents).alias("payload"),
        F.posexplode(F.array(*[F.lit(t) for t in targets])).alias("target_index", "target_adapter"),
    )
    fresh = pairs.join(outbox.select("aggregate_id", "target_adapter"), ["aggregate_id", "target_adapter"], "left_anti")
    numbered = assign_ids(fresh, ["odoo_order_id", "target_index"], max_id(outbox, "id"), "id")
    return numbered.select(
        "id",
        F.lit("order").alias("aggregate_type"),
        "aggregate_id",
        "payload",
        "target_adapter",
        F.lit("pending").alias("status"),
        F.lit(0).cast("long").alias("attempts"),
        when.alias("next_attempt_at"),
        F.lit(None).cast("string").alias("error_log"),
        when.alias("created_at"),
        when.alias("updated_at"),
    )


# ---------------------------------------------------------------- payloads and requests


def document_valid(doc: Column) -> Column:
    """True when a parsed payload is a valid order document; never NULL.

    Required: integer ``odoo_order_id``, string ``buyer`` and ``external_ref``, and a
    non-empty ``items`` list whose elements are objects with a non-empty string ``sku``
    and an integer ``qty`` above 0. Extra keys are allowed.
    """
    items = F.try_variant_get(doc, "$.items", "array<variant>")

    def item_ok(x: Column) -> Column:
        sku, qty = F.try_variant_get(x, "$.sku", "variant"), F.try_variant_get(x, "$.qty", "variant")
        return (
            J.kind(x).startswith("OBJECT")
            & J.is_string(sku)
            & (F.length(F.try_variant_get(sku, "$", "string")) > 0)
            & J.is_integer(qty)
            & (F.try_variant_get(qty, "$", "decimal(38,0)") > 0)
        )

    ok = (
        doc.isNotNull()
        & J.is_integer(J.field(doc, "odoo_order_id"))
        & J.is_string(J.field(doc, "buyer"))
        & J.is_string(J.field(doc, "external_ref"))
        & (F.size(items) > 0)
        & F.forall(items, item_ok)
    )
    return F.coalesce(ok, F.lit(False))


def validate_payloads(outbox: DataFrame) -> DataFrame:
    """``id, valid`` for every outbox row."""
    return outbox.select("id", document_valid(J.parse_object(F.col("payload"))).alias("valid"))


def render_body(target: Column, doc: Column) -> Column:
    """Marketplace-specific request JSON built from a valid parsed payload."""
    items = F.try_variant_get(doc, "$.items", f"array<{ITEM}>")
    buyer = F.try_variant_get(doc, "$.buyer", "string")
    ref = F.try_variant_get(doc, "$.external_ref", "string")
    paris = F.to_json(
        F.struct(
            buyer.alias("buyer"),
            F.transform(items, lambda i: F.struct(i["sku"].alias("sku"), i["qty"].alias("qty"))).alias("items"),
            ref.alias("external_ref"),
        )
    )
    ml = F.to_json(
        F.struct(
            ref.alias("external_reference"),
            buyer.alias("buyer"),
            F.transform(items, lambda i: F.struct(i["sku"].alias("sku"), i["qty"].alias("quantity"))).alias("items"),
        )
    )
    return F.when(target == PARIS.name, paris).when(target == MERCADOLIBRE.name, ml)


def render_requests(outbox: DataFrame) -> DataFrame:
    """``id, target_adapter, body`` for rows with a valid payload and a known target.

    The body is NULL exactly for the other rows, so the filter on it comes last and the
    payload is parsed in one projection.
    """
    parsed = outbox.where(F.col("target_adapter").isin(*MARKETPLACE_NAMES)).select(
        "id", "target_adapter", J.parse_object(F.col("payload")).alias("_doc")
    )
    doc = F.col("_doc")
    return parsed.select(
        "id", "target_adapter", F.when(document_valid(doc), render_body(F.col("target_adapter"), doc)).alias("body")
    ).where(F.col("body").isNotNull())


def no_adapter(target: Column) -> Column:
    """The error of a push to an unknown target; NULL for known ones."""
    return F.when(
        ~target.isin(*MARKETPLACE_NAMES), F.concat(F.lit("no adapter registered for '"), target, F.lit("'"))
    )


def with_push_fault(outbox: DataFrame, name: str) -> DataFrame:
    """Add why a row can never be pushed (unknown target or invalid payload), else NULL.

    The payload is parsed once into a column, so the parse is not repeated per rule.
    """
    invalid = F.when(~document_valid(F.col("_doc")), F.lit("invalid payload"))
    parsed = outbox.withColumn("_doc", J.parse_object(F.col("payload")))
    return parsed.withColumn(name, F.coalesce(no_adapter(F.col("target_adapter")), invalid)).drop("_doc")


def unsendable(outbox: DataFrame) -> DataFrame:
    """Rows that cannot be pushed: invalid payload or unknown target, with the reason."""
    faults = with_push_fault(outbox, "reason").select("id", "aggregate_id", "target_adapter", "reason")
    return faults.where(F.col("reason").isNotNull())


def due(outbox: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    return outbox.where((F.col("status") == "pending") & (F.col("next_attempt_at") <= utc_literal(as_of)))


def due_entries(outbox: DataFrame, as_of: dt.datetime | str, limit: int | None = 50) -> DataFrame:
    """Pending rows due at ``as_of``, lowest id first; ``limit=None`` for bulk runs."""
    rows = due(outbox, as_of).select("id", "aggregate_id", "target_adapter", "attempts", "next_attempt_at", "payload")
    return rows.orderBy("id").limit(limit) if limit is not None else rows


# ---------------------------------------------------------------- replies and transitions


def classify_responses(responses: DataFrame) -> DataFrame:
    """Push results from logged replies.

    Returns ``outbox_id, seq, target_adapter, ts, duration_seconds, ok, permanent,
    error, marketplace_order_id, status``. Success needs a code below 400 and a JSON
    object body with ``id`` (and ``status`` for Paris). 4xx other than 429 is
    permanent; 429 is a rate limit and retryable. The result is materialized, since the
    state machine filters and joins it several times.
    """
    code, target = F.col("status_code"), F.col("target_adapter")
    doc = J.parse_object(F.col("body"))
    id_v, status_v = J.field(doc, "id"), J.field(doc, "status")
    http_ok = F.col("transport_error").isNull() & code.isNotNull() & (code < 400)
    body_ok = doc.isNotNull() & J.is_present(id_v) & ((target != PARIS.name) | J.is_present(status_v))
    ok = F.coalesce(http_ok & body_ok, F.lit(False))
    permanent = F.coalesce(~ok & code.between(400, 499) & (code != 429), F.lit(False))
    error = (
        F.when(ok, F.lit(None).cast("string"))
        .when(no_adapter(target).isNotNull(), no_adapter(target))
        .when(F.col("transport_error").isNotNull(), F.col("transport_error"))
        .when(code.isNull(), F.lit("no response"))
        .when(code == 429, F.lit("rate limited (retry after 1.0s)"))
        .when(code >= 400, F.concat(target, F.when(target == PARIS.name, " POST /orders -> ").otherwise(" push_order -> "), code.cast("string")))
        .when(doc.isNull() | ~J.is_present(id_v), F.lit("'id'"))
        .otherwise(F.lit("'status'"))
    )
    status = F.when(target == MERCADOLIBRE.name, F.coalesce(J.py_text(status_v), F.lit("created"))).otherwise(
        J.py_text(status_v)
    )
    return materialize(responses.select(
        "outbox_id",
        "seq",
        "target_adapter",
        "ts",
        "duration_seconds",
        ok.alias("ok"),
        permanent.alias("permanent"),
        error.alias("error"),
        F.when(ok, J.py_text(id_v)).alias("marketplace_order_id"),
        F.when(ok, status).alias("status"),
    ))


def rejected_skus(outbox: DataFrame, responses: DataFrame) -> DataFrame:
    """Products in orders that a marketplace refuses for good, per target.

    Returns ``target_adapter, sku, pushed_orders, rejected_orders, last_rejected_at``. Replies
    do not name the product at fault, so a rejection counts for every SKU in the order.
    """
    replies = classify_responses(responses).groupBy(F.col("outbox_id").alias("id")).agg(
        F.max("permanent").alias("rejected"), F.max(F.when(F.col("permanent"), F.col("ts"))).alias("rejected_at")
    )
    parsed = outbox.select("id", "target_adapter", J.parse_object(F.col("payload")).alias("_doc"))
    items = F.when(document_valid(F.col("_doc")), F.try_variant_get("_doc", "$.items", "array<struct<sku:string>>"))
    skus = F.explode(F.array_distinct(F.transform(items, lambda i: i["sku"])))
    return (
        parsed.select("id", "target_adapter", skus.alias("sku"))
        .join(replies, "id")
        .groupBy("target_adapter", "sku")
        .agg(
            F.count(F.lit(1)).alias("pushed_orders"),
            F.count_if("rejected").alias("rejected_orders"),
            F.max("rejected_at").alias("last_rejected_at"),
        )
        .where("rejected_orders > 0")
    )


def backoff_seconds(outbox_id: Column, attempts: Column) -> Column:
    """``min(2^n, cap)`` seconds plus up to 25% jitter.

    The jitter fraction is a hash of ``(id, attempts)``, so a retried task computes the
    same schedule.
    """
    base = F.least(F.pow(F.lit(2.0), attempts), F.lit(float(BACKOFF_CAP_SECONDS)))
    fraction = F.xxhash64(outbox_id, attempts).bitwiseAND(F.lit(0xFFFFFFFF)) / F.lit(float(1 << 32))
    return base * (F.lit(1.0) + fraction * F.lit(JITTER_SHARE))


@dataclass
class Applied:
    """Result of applying push results.

    ``state`` is the new outbox, ``dead_letters`` the rows that reached the dead-letter
    status, ``attempts`` one row per applied result and ``pushes`` their number per row.
    """

    state: DataFrame
    dead_letters: DataFrame
    attempts: DataFrame
    pushes: DataFrame


def transitions(outbox: DataFrame, results: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """What the push results do to each pending outbox row that has any.

    Per row, results apply in ``seq`` order until the first success or the failure that
    reaches ``max_attempts``; later ones are ignored. Each failure sets ``n = attempts + 1``:
    below the limit the row stays pending and is due at the result time plus backoff; at the
    limit it becomes ``dlq`` with ``next_attempt_at`` unchanged. A success marks it ``done``.
    The ``permanent`` flag does not shorten retries.

    A row needs at most ``max_attempts`` failures less its own attempts. The lowest attempts
    of all rows give a bound for a window limit that Spark applies before the shuffle, so an
    outbox row with millions of logged replies costs no more than one with five.
    """
    pending = outbox.where(F.col("status") == "pending").select("id", "target_adapter", "attempts", "next_attempt_at")
    lowest = pending.agg(F.min("attempts")).first()[0] or 0
    by_row = Window.partitionBy("outbox_id").orderBy("seq")
    result = F.struct("seq", "ts", "error", "duration_seconds")
    first_ok = results.where(F.col("ok")).groupBy("outbox_id").agg(F.min_by(result, "seq").alias("success"))
    failures = (
        results.where(~F.col("ok"))
        .withColumn("_rank", F.row_number().over(by_row))
        .where(F.col("_rank") <= max_attempts - min(lowest, 0))
        .groupBy("outbox_id")
        .agg(F.array_sort(F.collect_list(result)).alias("fails"))
    )
    replied = first_ok.join(failures, "outbox_id", "full").withColumnRenamed("outbox_id", "id")
    earlier = F.filter(
        F.coalesce("fails", F.array().cast("array<struct<seq:bigint,ts:timestamp,error:string,duration_seconds:double>>")),
        lambda x: F.col("success").isNull() | (x["seq"] < F.col("success.seq")),
    )
    a0 = F.col("attempts")
    allowed = F.greatest(F.lit(max_attempts) - a0, F.lit(1))
    dead = F.size("_earlier") >= F.col("_allowed")
    counted = (
        pending.join(replied, "id")
        .withColumns({"_earlier": earlier, "_allowed": allowed})
        .withColumns({"to_dlq": dead, "failed": F.when(dead, F.col("_allowed")).otherwise(F.size("_earlier")).cast("int")})
        .withColumns(
            {
                "applied": F.slice("_earlier", F.lit(1), F.col("failed")),
                "done": ~F.col("to_dlq") & F.col("success").isNotNull(),
                # The failure that reaches the limit schedules no retry.
                "_retries": F.col("failed") - F.col("to_dlq").cast("int"),
            }
        )
    )
    last_retry = F.try_element_at("applied", F.greatest("_retries", F.lit(1)))["ts"]
    retry_at = add_seconds(last_retry, backoff_seconds(F.col("id"), a0 + F.col("_retries")))
    return counted.select(
        "id",
        "target_adapter",
        F.when(F.col("to_dlq"), "dlq").when(F.col("done"), "done").otherwise("pending").alias("new_status"),
        (a0 + F.col("failed")).alias("new_attempts"),
        F.when(F.col("_retries") >= 1, retry_at).otherwise(F.col("next_attempt_at")).alias("new_next"),
        F.when(~F.col("done"), F.try_element_at("applied", F.greatest("failed", F.lit(1)))["error"]).alias("new_error"),
        "applied",
        "to_dlq",
        F.when(F.col("done"), F.col("success")).alias("success"),
    )


def apply_attempts(
    outbox: DataFrame, results: DataFrame, as_of: dt.datetime | str, max_attempts: int = MAX_ATTEMPTS
) -> Applied:
    """Fold push results into outbox state; see ``transitions`` for the rules.

    The transitions are stored once, as the new state, the dead letters and the attempts
    all derive from them.
    """
    when = utc_literal(as_of)
    changed = materialize(transitions(outbox, results, max_attempts))
    moved = F.col("new_status").isNotNull()
    state = outbox.join(changed.drop("target_adapter"), "id", "left").withColumns(
        {
            "status": F.coalesce("new_status", "status"),
            "attempts": F.coalesce("new_attempts", "attempts"),
            "next_attempt_at": F.when(moved, F.col("new_next")).otherwise(F.col("next_attempt_at")),
            "error_log": F.when(moved, F.col("new_error")).otherwise(F.col("error_log")),
            "updated_at": F.when(moved, when).otherwise(F.col("updated_at")),
        }
    )
    dead = changed.where("to_dlq").join(outbox.select("id", "aggregate_id", "payload"), "id").select(
        F.col("id").alias("outbox_id"),
        "aggregate_id",
        "target_adapter",
        F.col("new_attempts").alias("attempts"),
        F.col("new_error").alias("error"),
        "payload",
    )
    pushes = changed.select("id", (F.size("applied") + F.col("success").isNotNull().cast("int")).cast("long").alias("pushes"))
    return Applied(state.select(*OUTBOX.fieldNames()), dead, _attempt_outcomes(changed), pushes)


def _attempt_outcomes(changed: DataFrame) -> DataFrame:
    """``ts, target_adapter, outcome, duration_seconds`` per applied result."""
    last = F.size("applied") - 1

    def outcome(result: Column, name: Column) -> Column:
        return F.struct(result["ts"].alias("ts"), name.alias("outcome"), result["duration_seconds"].alias("duration_seconds"))

    failed = F.transform(
        "applied", lambda x, i: outcome(x, F.when(F.col("to_dlq") & (i == last), "dlq").otherwise("retry"))
    )
    succeeded = F.filter(F.array(outcome(F.col("success"), F.lit("done"))), lambda x: F.col("success").isNotNull())
    return changed.select("target_adapter", F.explode(F.concat(failed, succeeded)).alias("x")).select(
        "x.ts", "target_adapter", "x.outcome", "x.duration_seconds"
    )


def drain(outbox: DataFrame, results: DataFrame, as_of: dt.datetime | str, max_attempts: int = MAX_ATTEMPTS) -> Applied:
    """Push every pending row until it is done, dead-lettered or has no reply left.

    The n-th push of a row gets its n-th result, and a retry always comes due in the end, so
    the cycles of a worker collapse into one pass over the results. Rows that can never be
    pushed fail every attempt whatever was logged for them, and end as dead letters.
    """
    judged = materialize(with_push_fault(outbox, "_fault"))
    applied = apply_attempts(judged.where(F.col("_fault").isNull()), results, as_of, max_attempts)
    faulty = judged.where(F.col("_fault").isNotNull())
    stuck = F.col("status") == "pending"
    failing = F.greatest(F.lit(max_attempts) - F.col("attempts"), F.lit(1)).cast("long")
    pushes = faulty.where(stuck).select("id", failing.alias("pushes"))
    dead = faulty.where(stuck).select(
        F.col("id").alias("outbox_id"),
        "aggregate_id",
        "target_adapter",
        (F.col("attempts") + failing).alias("attempts"),
        F.col("_fault").alias("error"),
        "payload",
    )
    state = faulty.select(
        *[c for c in OUTBOX.fieldNames() if c not in ("status", "attempts", "error_log", "updated_at")],
        F.when(stuck, "dlq").otherwise(F.col("status")).alias("status"),
        F.when(stuck, F.col("attempts") + failing).otherwise(F.col("attempts")).alias("attempts"),
        F.when(stuck, F.col("_fault")).otherwise(F.col("error_log")).alias("error_log"),
        F.when(stuck, utc_literal(as_of)).otherwise(F.col("updated_at")).alias("updated_at"),
    )
    return Applied(
        applied.state.unionByName(state),
        applied.dead_letters.unionByName(dead),
        applied.attempts,
        applied.pushes.unionByName(pushes),
    )


def dead_letter_records(applied: Applied) -> DataFrame:
    """Dead letters of the rows that reached ``dlq`` in this application, with the tipping error."""
    return applied.dead_letters.select("outbox_id", "aggregate_id", "target_adapter", "attempts", "error", "payload")


def dead_letter_messages(dead_letters: DataFrame) -> DataFrame:
    """Dead letters as published to the failed-sync topic: ``outbox_id, aggregate_id, target_adapter, message``.

    The message nests the payload as JSON with every number as it was written, which Spark's
    own JSON types do not keep, so the text is built by a small Python helper in Arrow batches.
    """

    @F.pandas_udf("string")
    def message(outbox_id: pd.Series, aggregate_id: pd.Series, target: pd.Series, attempts: pd.Series,
                error: pd.Series, payload: pd.Series) -> pd.Series:
        rows = zip(outbox_id, aggregate_id, target, attempts, error, payload)
        return pd.Series(
            [
                sorted_json(
                    {
                        "outbox_id": JsonText(number),
                        "aggregate_id": aggregate,
                        "target_adapter": to,
                        "attempts": JsonText(tries),
                        "error": reason,
                        "payload": canonical_json(text),
                    }
                )
                for number, aggregate, to, tries, reason, text in rows
            ],
            dtype=object,
        )

    return dead_letters.select(
        "outbox_id",
        "aggregate_id",
        "target_adapter",
        message(
            F.col("outbox_id").cast("string"), "aggregate_id", "target_adapter", F.col("attempts").cast("string"), "error", "payload"
        ).alias("message"),
    )


def order_sync_status(
    erp_orders: DataFrame, erp_lines: DataFrame, outbox: DataFrame, order_state: DataFrame
) -> DataFrame:
    """How far the sync of each confirmed ERP order got, per marketplace.

    Returns ``odoo_order_id, target_adapter, stage, error_log, marketplace_status``. ``stage``
    is the status of the order's newest outbox row, or why there is none: ``no_items``,
    ``invalid_document`` or ``not_enqueued``.
    """
    confirmed = confirmed_orders(erp_orders).select("order_id")
    lines = erp_lines.where(F.col("product_id").isNotNull()).groupBy("order_id").agg(
        F.min(F.col("product_uom_qty").cast("long")).alias("lowest")
    )
    queued = outbox.groupBy("aggregate_id", "target_adapter").agg(
        F.max_by(F.struct("status", "error_log"), "id").alias("queued")
    )
    reported = order_state.where(F.col("odoo_order_id").isNotNull()).groupBy(
        F.col("odoo_order_id").alias("order_id"), F.col("marketplace").alias("target_adapter")
    ).agg(F.max_by("status", F.struct("updated_at", "internal_id")).alias("marketplace_status"))
    unqueued = (
        F.when(F.col("lowest").isNull(), "no_items").when(F.col("lowest") < 1, "invalid_document").otherwise("not_enqueued")
    )
    return (
        confirmed.join(lines, "order_id", "left")
        .withColumn("target_adapter", F.explode(F.array(*[F.lit(m) for m in MARKETPLACE_NAMES])))
        .withColumn("aggregate_id", F.col("order_id").cast("string"))
        .join(queued, ["aggregate_id", "target_adapter"], "left")
        .join(reported, ["order_id", "target_adapter"], "left")
        .select(
            F.col("order_id").alias("odoo_order_id"),
            "target_adapter",
            F.coalesce("queued.status", unqueued).alias("stage"),
            F.col("queued.error_log").alias("error_log"),
            "marketplace_status",
        )
    )
