"""Operator lookups and repairs, run in bulk over tables of requests.

Operators ask about orders, outbox rows and webhooks through tool calls. Every lookup
and repair here takes a table of requests, so one job serves one request or millions
with the same joins. Repairs return new table state; they never modify their input.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderflow.config import MARKETPLACE_NAMES
from orderflow.functions import json as J
from orderflow.functions.text import ascii_digits, is_decimal_digits, is_py_int, lstrip_underscores, py_int
from orderflow.functions.timefmt import parse_lookback, to_utc, utc_literal
from orderflow.operators import outbox as ob
from orderflow.sources.tables import materialize

ORDER_LOOKUP_TOOLS = ("get_order_status", "trace_order", "retry_failed_sync")


# ---------------------------------------------------------------- requests


def params_map(params: Column) -> Column:
    return F.from_json(params, "map<string,string>")


def tool_requests(calls: DataFrame, tools: tuple[str, ...], param: str) -> DataFrame:
    """Distinct values of ``params[param]`` in calls to ``tools`` (leading ``_`` ignored)."""
    return (
        calls.where(lstrip_underscores(F.col("tool")).isin(*tools))
        .select(F.try_element_at(params_map(F.col("params")), F.lit(param)).alias("requested"))
        .where(F.col("requested").isNotNull())
        .distinct()
    )


# ---------------------------------------------------------------- lookups


def lookup_orders(order_state: DataFrame, requests: DataFrame) -> DataFrame:
    """The order behind each requested identifier.

    All-digit identifiers match ``internal_id``; anything else matches
    ``marketplace_order_id`` exactly in either marketplace. With several matches the
    lowest ``internal_id`` wins; misses keep NULL columns. Two equi-joins and a union
    replace an OR join. Returns ``requested`` plus the order-state columns.
    """
    digits = is_decimal_digits(F.col("requested"))
    by_internal = requests.where(digits).select(
        "requested", ascii_digits(F.col("requested")).try_cast("bigint").alias("internal_id")
    ).join(order_state, "internal_id")
    by_marketplace = requests.where(~digits).join(
        order_state.where(F.col("marketplace_order_id").isNotNull()),
        F.col("requested") == F.col("marketplace_order_id"),
    ).select("requested", *order_state.columns)
    hits = by_internal.select("requested", *order_state.columns).unionByName(by_marketplace)
    best = hits.groupBy("requested").agg(
        F.min_by(F.struct(*order_state.columns), F.col("internal_id")).alias("o")
    )
    return requests.join(best, "requested", "left").select("requested", *[F.col("o." + c).alias(c) for c in order_state.columns])


def failed_orders(
    order_state: DataFrame,
    as_of: dt.datetime | str,
    since: str = "24h",
    marketplace: str | None = None,
    limit: int = 100,
) -> DataFrame:
    """The newest never-synced orders created within the look-back, any status."""
    start = to_utc(as_of) - parse_lookback(since)
    rows = order_state.where(F.col("last_sync_at").isNull() & (F.col("created_at") >= utc_literal(start)))
    if marketplace:
        rows = rows.where(F.col("marketplace") == marketplace)
    return (
        rows.select("internal_id", "marketplace", "marketplace_order_id", "status", "created_at")
        .orderBy(F.col("created_at").desc(), F.col("internal_id").desc())
        .limit(limit)
    )


def recent_webhooks(log: DataFrame, event_id: str = "", source: str = "", limit: int = 20) -> DataFrame:
    """The newest log rows; filters are ANDed and an empty string means no filter."""
    rows = log
    if event_id:
        rows = rows.where(F.col("event_id") == event_id)
    if source:
        rows = rows.where(F.col("source") == source)
    return (
        rows.select("id", "event_id", "source", "received_at")
        .orderBy(F.col("received_at").desc(), F.col("id").desc())
        .limit(limit)
    )


def outbox_entries(outbox: DataFrame, aggregate_ids: DataFrame) -> DataFrame:
    """All outbox rows of the given aggregates, oldest first."""
    return (
        outbox.join(aggregate_ids.select("aggregate_id"), "aggregate_id", "left_semi")
        .select("id", "aggregate_id", "target_adapter", "status", "attempts", "created_at")
        .orderBy("created_at", "id")
    )


def outbox_depth(outbox: DataFrame) -> DataFrame:
    """``dlq_depth, outbox_pending`` in one row; zeros for an empty table."""
    return outbox.agg(
        F.count_if(F.col("status") == "dlq").cast("long").alias("dlq_depth"),
        F.count_if(F.col("status") == "pending").cast("long").alias("outbox_pending"),
    )


def trace_orders(
    orders: DataFrame,
    events: DataFrame,
    outbox: DataFrame,
    webhooks_per_order: int = 20,
    outbox_key: str = "odoo_order_id",
    webhook_key: str = "order",
) -> DataFrame:
    """A time-ordered timeline per order: webhooks, outbox rows and creation.

    ``events`` are log rows with the order they name (``normalize.order_index`` or
    ``named_orders``). They are matched on marketplace and order id (the newest
    ``webhooks_per_order`` per order, cut with a window limit that runs before the
    shuffle, so an order with a huge share of all webhooks stays cheap). Outbox rows
    are matched on the ERP id as text. Equal timestamps keep the order bronze,
    outbox, silver. Returns ``internal_id, ts, layer, event, ref, in_dlq``.

    ``outbox_key="internal_id"`` matches outbox rows on the internal id instead, and
    ``webhook_key="event_id"`` takes plain log rows as ``events`` and matches those whose event
    id equals the marketplace order id in any source; both reproduce the older operator tool's lookups.
    """
    keys = orders.select(
        "internal_id", "marketplace", "marketplace_order_id", F.col(outbox_key).alias("odoo_order_id"), "created_at"
    )
    if webhook_key == "event_id":
        events = events.select("id", F.col("event_id").alias("marketplace_order_id"), "received_at")
        keys_for_events = keys.select("internal_id", "marketplace_order_id")
        newest = Window.partitionBy("marketplace_order_id").orderBy(F.col("received_at").desc(), F.col("id").desc())
        bronze = (
            events.join(keys_for_events.select("marketplace_order_id"), "marketplace_order_id", "left_semi")
            .withColumn("_n", F.row_number().over(newest))
            .where(F.col("_n") <= webhooks_per_order)
            .join(keys_for_events, "marketplace_order_id")
        )
        return _timeline(bronze, keys, outbox)
    newest = Window.partitionBy("marketplace", "marketplace_order_id").orderBy(
        F.col("received_at").desc(), F.col("id").desc()
    )
    bronze = (
        events.join(keys.select("marketplace", "marketplace_order_id"), ["marketplace", "marketplace_order_id"], "left_semi")
        .withColumn("_n", F.row_number().over(newest))
        .where(F.col("_n") <= webhooks_per_order)
        .join(keys, ["marketplace", "marketplace_order_id"])
    )
    return _timeline(bronze, keys, outbox)


def _timeline(matched_webhooks: DataFrame, keys: DataFrame, outbox: DataFrame) -> DataFrame:
    bronze = (
        matched_webhooks.select(
            "internal_id",
            F.col("received_at").alias("ts"),
            F.lit("bronze").alias("layer"),
            F.lit("webhook_received").alias("event"),
            F.concat(F.lit("webhook_log:"), F.col("id").cast("string")).alias("ref"),
            F.lit(False).alias("in_dlq"),
            F.lit(0).alias("_rank"),
        )
    )
    queued = outbox.join(
        keys.where(F.col("odoo_order_id").isNotNull()).select("internal_id", F.col("odoo_order_id").cast("string").alias("aggregate_id")),
        "aggregate_id",
    ).select(
        "internal_id",
        F.col("created_at").alias("ts"),
        F.lit("outbox").alias("layer"),
        F.lit("outbox_enqueued").alias("event"),
        F.concat(F.lit("outbox:"), F.col("id").cast("string")).alias("ref"),
        (F.col("status") == "dlq").alias("in_dlq"),
        F.lit(1).alias("_rank"),
    )
    created = keys.select(
        "internal_id",
        F.col("created_at").alias("ts"),
        F.lit("silver").alias("layer"),
        F.lit("order_created").alias("event"),
        F.concat(F.lit("order:"), F.col("internal_id").cast("string")).alias("ref"),
        F.lit(False).alias("in_dlq"),
        F.lit(2).alias("_rank"),
    )
    return (
        bronze.unionByName(queued)
        .unionByName(created)
        .orderBy("internal_id", "ts", "_rank", "ref")
        .drop("_rank")
    )


# ---------------------------------------------------------------- repairs


def reset_columns(flag: Column, as_of: dt.datetime | str) -> dict[str, Column]:
    """Column updates that reset an outbox row where ``flag`` holds."""
    when = utc_literal(as_of)
    return {
        "status": F.when(flag, F.lit("pending")).otherwise(F.col("status")),
        "attempts": F.when(flag, F.lit(0).cast("long")).otherwise(F.col("attempts")),
        "next_attempt_at": F.when(flag, when).otherwise(F.col("next_attempt_at")),
        "error_log": F.when(flag, F.lit(None).cast("string")).otherwise(F.col("error_log")),
        "updated_at": F.when(flag, when).otherwise(F.col("updated_at")),
    }


def reset_rows(outbox: DataFrame, ids: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """The outbox with the rows whose ``id`` is in ``ids`` reset."""
    flagged = ids.select("id").distinct().withColumn("_reset", F.lit(True))
    joined = outbox.join(flagged, "id", "left")
    return joined.withColumns(reset_columns(F.coalesce(F.col("_reset"), F.lit(False)), as_of)).select(*outbox.columns)


def replay_dlq(outbox: DataFrame, requests: DataFrame, as_of: dt.datetime | str) -> tuple[DataFrame, DataFrame]:
    """Replay the dead-lettered rows named by ``requested`` outbox ids.

    Returns ``(results, new_outbox)``. A request is ``invalid`` unless it reads as a
    Python integer, ``not_found`` without a matching row, ``wrong_status`` when that
    row is not in ``dlq``, else ``replayed``. Requests apply together.
    """
    parsed = requests.select(
        "requested", is_py_int(F.col("requested")).alias("_valid"), py_int(F.col("requested")).alias("_oid")
    )
    rows = outbox.select(F.col("id").alias("_oid"), F.col("status").alias("_status"))
    judged = parsed.join(rows, "_oid", "left").select(
        "requested",
        "_oid",
        F.when(~F.col("_valid"), "invalid")
        .when(F.col("_status").isNull(), "not_found")
        .when(F.col("_status") != "dlq", "wrong_status")
        .otherwise("replayed")
        .alias("result"),
    )
    replayed = judged.where(F.col("result") == "replayed").select(F.col("_oid").alias("id"))
    return judged.select("requested", "result"), reset_rows(outbox, replayed, as_of)


def retry_failed_sync(
    outbox: DataFrame,
    order_state: DataFrame,
    requests: DataFrame,
    as_of: dt.datetime | str,
    outbox_key: str = "odoo_order_id",
) -> tuple[DataFrame, DataFrame]:
    """Reset the ``dlq`` and ``pending`` rows of the requested orders.

    Orders are found as in ``lookup_orders`` and matched to outbox rows by ERP id
    (``outbox_key="internal_id"`` matches on the internal id, as the older operator
    tool did). Returns ``(results, new_outbox)`` where results are ``requested, found,
    entries_reset``. No outbox row is created.
    """
    found = lookup_orders(order_state, requests).select(
        "requested",
        F.col("internal_id").isNotNull().alias("found"),
        F.col(outbox_key).cast("string").alias("aggregate_id"),
    )
    open_rows = outbox.where(F.col("status").isin("dlq", "pending")).select("id", "aggregate_id")
    matched = found.where(F.col("aggregate_id").isNotNull()).join(open_rows, "aggregate_id")
    counts = matched.groupBy("requested").agg(F.count(F.lit(1)).alias("entries_reset"))
    results = found.join(counts, "requested", "left").select(
        "requested", "found", F.coalesce("entries_reset", F.lit(0)).cast("long").alias("entries_reset")
    )
    return results, reset_rows(outbox, matched.select("id"), as_of)


def drain_dlq(outbox: DataFrame, as_of: dt.datetime | str, dry_run: bool = True) -> tuple[DataFrame, DataFrame]:
    """List every ``dlq`` row before reset; reset them all unless ``dry_run``.

    Returns ``(listing, new_outbox)``; on a dry run the new outbox is the input.
    """
    listing = outbox.where(F.col("status") == "dlq").select(
        "id", "aggregate_id", "target_adapter", "attempts", "error_log"
    )
    if dry_run:
        return listing, outbox
    flag = F.col("status") == "dlq"
    return listing, outbox.withColumns(reset_columns(flag, as_of)).select(*outbox.columns)


def triage_dead_letters(outbox: DataFrame, responses: DataFrame, as_of: dt.datetime | str) -> tuple[DataFrame, DataFrame]:
    """Requeue the dead letters that another push may deliver.

    Returns ``(decisions, new_outbox)``. ``decision`` is the first that fits: the target is
    unknown, the payload is invalid, the marketplace accepted the order after all, its last reply
    refused it for good, else the row is requeued.
    """
    dead = outbox.where(F.col("status") == "dlq")
    replies = ob.classify_responses(responses.join(dead.select(F.col("id").alias("outbox_id")), "outbox_id", "left_semi"))
    verdicts = replies.groupBy(F.col("outbox_id").alias("id")).agg(
        F.max("ok").alias("_accepted"), F.max_by("permanent", "seq").alias("_rejected")
    )
    judged = dead.select("id", "aggregate_id", "target_adapter", "error_log", "payload").join(verdicts, "id", "left")
    decisions = judged.select(
        "id",
        "aggregate_id",
        "target_adapter",
        F.when(~F.col("target_adapter").isin(*MARKETPLACE_NAMES), "unknown_target")
        .when(~ob.document_valid(J.parse_object(F.col("payload"))), "invalid_payload")
        .when(F.col("_accepted"), "accepted")
        .when(F.col("_rejected"), "rejected")
        .otherwise("requeued")
        .alias("decision"),
        "error_log",
    )
    decisions = materialize(decisions)
    return decisions, reset_rows(outbox, decisions.where(F.col("decision") == "requeued"), as_of)


def requeue_forecast(outbox: DataFrame) -> DataFrame:
    """``minute, target_adapter, due_rows``: the pending rows that come due in each minute."""
    pending = outbox.where(F.col("status") == "pending")
    return pending.groupBy(F.date_trunc("minute", "next_attempt_at").alias("minute"), "target_adapter").agg(
        F.count(F.lit(1)).alias("due_rows")
    )


# ---------------------------------------------------------------- audit


def audit_records(calls: DataFrame) -> DataFrame:
    """Audit rows from the tool-call log, one per call.

    The caller is ``token:`` and the first 16 hex characters of the token's SHA-256
    (``token:anonymous`` without a token); the token never reaches the parameters.
    """
    token = F.col("api_token")
    anonymous = token.isNull() | (token == "")
    params = F.map_filter(params_map(F.col("params")), lambda k, v: k != "api_token")
    return calls.select(
        "ts",
        F.when(anonymous, F.lit("token:anonymous"))
        .otherwise(F.concat(F.lit("token:"), F.substring(F.sha2(token, 256), 1, 16)))
        .alias("user_id"),
        lstrip_underscores(F.col("tool")).alias("tool_name"),
        F.to_json(params).alias("params_json"),
        F.col("scope").alias("scope_used"),
        F.when(F.col("error_class") == "PermissionError", "denied")
        .when(F.col("error_class").isNotNull(), "error")
        .otherwise("ok")
        .alias("result_status"),
        "error_message",
        (F.col("elapsed_seconds") * 1000).cast("long").alias("latency_ms"),
    )


def audit_failures(audit: DataFrame, limit: int = 50) -> DataFrame:
    """The most recent ``denied`` or ``error`` calls."""
    return (
        audit.where(F.col("result_status").isin("denied", "error"))
        .select("ts", "user_id", "tool_name", "result_status", "error_message")
        .orderBy(F.col("ts").desc())
        .limit(limit)
    )


def request_audit_rows(
    results: DataFrame, calls: DataFrame, tool: str, param: str, as_of: dt.datetime | str, error: Column
) -> DataFrame:
    """One audit row per request that a repair job handled, in the name of its latest caller.

    ``error`` says over ``results`` why a request changed nothing; NULL means that it was carried out.
    """
    given = F.try_element_at(F.from_json("params_json", "map<string,string>"), F.lit(param))
    callers = audit_records(calls).where(F.col("tool_name") == tool).groupBy(given.alias("requested")).agg(
        F.max_by(F.struct("user_id", "scope_used", "latency_ms"), "ts").alias("caller")
    )
    return results.withColumn("error_message", error).join(callers, "requested").select(
        utc_literal(as_of).alias("ts"),
        "caller.user_id",
        F.lit(tool).alias("tool_name"),
        F.to_json(F.create_map(F.lit(param), F.col("requested"))).alias("params_json"),
        "caller.scope_used",
        F.when(F.col("error_message").isNull(), "ok").otherwise("error").alias("result_status"),
        "error_message",
        "caller.latency_ms",
    )
