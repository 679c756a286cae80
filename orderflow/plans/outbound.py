"""Outbound jobs: assemble, enqueue, render, apply replies, reconcile the ERP."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.operators import outbox as ob
from orderflow.operators import reconcile as drift_ops
from orderflow.session import apply_required_conf
from orderflow.sources.tables import Workspace, read_table

AS_OF = dt.datetime(2024, 4, 2, tzinfo=dt.timezone.utc)
STATE_COLUMNS = ["id", "status", "attempts", "next_attempt_at", "error_log"]


def _documents(spark: SparkSession, root: str) -> DataFrame:
    return ob.assemble_orders(
        read_table(spark, root, "erp_orders"),
        read_table(spark, root, "erp_lines"),
        read_table(spark, root, "erp_products"),
    )


def assemble_orders_job(spark: SparkSession, root: str) -> DataFrame:
    """One order document per confirmed ERP order."""
    apply_required_conf(spark)
    return _documents(spark, root)


def enqueue(ws: Workspace, documents: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Append new outbox rows for valid documents and list invalid documents."""
    ws.overwrite(documents.where(~F.col("valid")).select("odoo_order_id", "external_ref"), "invalid_documents")
    fresh = ws.overwrite(ob.enqueue_outbox(ws.read("outbox"), documents, as_of), "_enqueued")
    ws.append(fresh, "outbox")
    return fresh


def enqueue_outbox_job(spark: SparkSession, root: str) -> DataFrame:
    """New pending outbox rows for every assembled order and target."""
    apply_required_conf(spark)
    ws = Workspace.fresh(spark, root, "enqueue-outbox")
    fresh = enqueue(ws, _documents(spark, root), AS_OF)
    return fresh.select(
        "id", "aggregate_type", "aggregate_id", "target_adapter", "status", "attempts", "next_attempt_at", "payload"
    )


def validate_payloads_job(spark: SparkSession, root: str) -> DataFrame:
    """Validity of every outbox payload."""
    apply_required_conf(spark)
    return ob.validate_payloads(read_table(spark, root, "outbox", ["id", "payload"]))


def render_requests_job(spark: SparkSession, root: str) -> DataFrame:
    """Marketplace request bodies for every valid outbox payload."""
    apply_required_conf(spark)
    return ob.render_requests(read_table(spark, root, "outbox", ["id", "target_adapter", "payload"]))


def due_entries_job(spark: SparkSession, root: str) -> DataFrame:
    """The next 50 due outbox rows."""
    apply_required_conf(spark)
    return ob.due_entries(read_table(spark, root, "outbox"), AS_OF, limit=50)


def outbound_sync_cycle_job(spark: SparkSession, root: str) -> DataFrame:
    """One outbound poll: enqueue, pick every due row, render requests, list unsendable rows."""
    apply_required_conf(spark)
    ws = Workspace.fresh(spark, root, "outbound-cycle")
    enqueue(ws, _documents(spark, root), AS_OF)
    due = ob.due(ws.read("outbox"), AS_OF)
    ws.overwrite(ob.unsendable(due), "unsendable")
    return ws.overwrite(ob.render_requests(due), "requests")


def rejected_skus_job(spark: SparkSession, root: str) -> DataFrame:
    """Products whose orders a marketplace refuses for good."""
    apply_required_conf(spark)
    return ob.rejected_skus(read_table(spark, root, "outbox"), read_table(spark, root, "responses"))


def classify_responses_job(spark: SparkSession, root: str) -> DataFrame:
    """Push results from every logged reply."""
    apply_required_conf(spark)
    results = ob.classify_responses(read_table(spark, root, "responses"))
    return results.select("outbox_id", "seq", "ok", "permanent", "marketplace_order_id", "status")


def apply_results(ws: Workspace, outbox: DataFrame, responses: DataFrame, as_of: dt.datetime) -> ob.Applied:
    """Apply logged replies to the outbox; write the new state and the dead letters."""
    applied = ob.apply_attempts(outbox, ob.classify_responses(responses), as_of)
    state = ws.overwrite(applied.state, "outbox_state")
    dead = ws.overwrite(applied.dead_letters, "failed_syncs")
    ws.overwrite(ob.dead_letter_messages(dead), "failed_sync_messages")
    return ob.Applied(state, dead, applied.attempts, applied.pushes)


def apply_attempts_job(spark: SparkSession, root: str) -> DataFrame:
    """Outbox state after applying every logged reply."""
    apply_required_conf(spark)
    ws = Workspace.fresh(spark, root, "apply-attempts")
    applied = apply_results(ws, read_table(spark, root, "outbox"), read_table(spark, root, "responses"), AS_OF)
    return applied.state.select(*STATE_COLUMNS)


def dead_letter_records_job(spark: SparkSession, root: str) -> DataFrame:
    """Dead letters of the rows that reach the DLQ when every logged reply is applied."""
    apply_required_conf(spark)
    ws = Workspace.fresh(spark, root, "dead-letters")
    applied = apply_results(ws, read_table(spark, root, "outbox"), read_table(spark, root, "responses"), AS_OF)
    return ob.dead_letter_records(applied)


def dead_letter_messages_job(spark: SparkSession, root: str) -> DataFrame:
    """Failed-sync message of every row that reaches the DLQ, as written to the topic's table."""
    apply_required_conf(spark)
    ws = Workspace.fresh(spark, root, "dead-letter-messages")
    apply_results(ws, read_table(spark, root, "outbox"), read_table(spark, root, "responses"), AS_OF)
    return ws.read_written("failed_sync_messages")


def invalid_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """Confirmed orders that cannot be enqueued, with the lines to correct."""
    apply_required_conf(spark)
    tables = [read_table(spark, root, name) for name in ("erp_orders", "erp_lines", "erp_products")]
    return ob.invalid_documents(*tables)


def order_sync_status_job(spark: SparkSession, root: str) -> DataFrame:
    """How far the sync of every confirmed order got, per marketplace."""
    apply_required_conf(spark)
    tables = [read_table(spark, root, name) for name in ("erp_orders", "erp_lines", "outbox", "order_state")]
    return ob.order_sync_status(*tables)


def drain_outbox(
    ws: Workspace, outbox: DataFrame, fresh: DataFrame, responses: DataFrame, push_replies: DataFrame, as_of: dt.datetime
) -> DataFrame:
    """Push all pending rows until only rows without a further reply are pending.

    Replies to the rows of ``outbox`` come from ``responses`` by outbox id, those to the
    newly enqueued rows ``fresh`` from ``push_replies`` by ERP id and target. Writes the final
    ``outbox_state``, its ``failed_syncs`` and their messages. Returns ``aggregate_id,
    target_adapter, status, attempts, pushes`` for every row.
    """
    ids = fresh.select(F.col("id").alias("outbox_id"), "aggregate_id", "target_adapter")
    new_replies = push_replies.withColumn("aggregate_id", F.col("order_id").cast("string")).join(
        ids, ["aggregate_id", "target_adapter"]
    )
    old = ob.drain(outbox, ob.classify_responses(responses), as_of)
    new = ob.drain(fresh, ob.classify_responses(new_replies), as_of)
    dead = ws.overwrite(old.dead_letters.unionByName(new.dead_letters), "failed_syncs")
    ws.overwrite(ob.dead_letter_messages(dead), "failed_sync_messages")
    state = ws.overwrite(old.state.unionByName(new.state), "outbox_state")
    return state.join(old.pushes.unionByName(new.pushes), "id", "left").select(
        "aggregate_id", "target_adapter", "status", "attempts", F.coalesce("pushes", F.lit(0).cast("long")).alias("pushes")
    )


def drain_outbox_until_quiet_job(spark: SparkSession, root: str) -> DataFrame:
    """Enqueue, then push and apply replies until no row can be pushed any more."""
    apply_required_conf(spark)
    ws = Workspace.fresh(spark, root, "drain-outbox")
    fresh = enqueue(ws, _documents(spark, root), AS_OF)
    tables = [read_table(spark, root, name) for name in ("responses", "push_replies")]
    return drain_outbox(ws, read_table(spark, root, "outbox"), fresh, *tables, AS_OF)


def detect_drift_job(spark: SparkSession, root: str) -> DataFrame:
    """Delivered orders whose ERP note lacks the delivered marker."""
    apply_required_conf(spark)
    return drift_ops.detect_drift(read_table(spark, root, "order_state"), read_table(spark, root, "erp_orders"))


def reconcile_erp(ws: Workspace, order_state: DataFrame, erp_orders: DataFrame) -> tuple[DataFrame, int]:
    """Write the corrected ERP table to the workspace; return it and the number fixed."""
    drift = ws.overwrite(drift_ops.detect_drift(order_state, erp_orders), "drift")
    fixed = drift.count()
    return ws.overwrite(drift_ops.apply_reconciliation(erp_orders, drift), "erp_orders"), fixed


def apply_reconciliation_job(spark: SparkSession, root: str) -> DataFrame:
    """The ERP table with the marker written into every drifted order's note."""
    apply_required_conf(spark)
    ws = Workspace.fresh(spark, root, "apply-reconciliation")
    corrected, _ = reconcile_erp(ws, read_table(spark, root, "order_state"), read_table(spark, root, "erp_orders"))
    return corrected


def reconcile_erp_job(spark: SparkSession, root: str) -> DataFrame:
    """The periodic reconciler: repair drift and report how many orders were fixed."""
    apply_required_conf(spark)
    ws = Workspace.fresh(spark, root, "reconcile-erp")
    _, fixed = reconcile_erp(ws, read_table(spark, root, "order_state"), read_table(spark, root, "erp_orders"))
    return spark.createDataFrame([(fixed,)], "drift_fixed bigint")
