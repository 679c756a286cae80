"""Operations jobs: the operator lookups and repairs, fed by the tool-call log.

Requests come from the ``calls`` table: each call to a tool carries its argument in
``params``. Lookups answer every distinct request at once; repairs write the new
outbox to a fresh workspace and return a result per request.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.operators import operations as ops
from orderflow.operators import repairs
from orderflow.operators.normalize import order_index
from orderflow.session import apply_required_conf
from orderflow.sources.schemas import AUDIT_LOG
from orderflow.sources.tables import Workspace, read_table

AS_OF = dt.datetime(2024, 4, 2, tzinfo=dt.timezone.utc)
FAILED_LOOKBACK = "7d"
RECENT_SOURCE = "mercadolibre"
TRACE_STATUS = "cancelled"
ENTRIES_STATUS = "delivered"


def lookup_orders_job(spark: SparkSession, root: str) -> DataFrame:
    """The order behind every identifier operators asked about."""
    apply_required_conf(spark)
    requests = ops.tool_requests(read_table(spark, root, "calls"), ops.ORDER_LOOKUP_TOOLS, "order_id")
    found = ops.lookup_orders(read_table(spark, root, "order_state"), requests)
    return found.select("requested", "internal_id", "marketplace", "marketplace_order_id", "status", "last_sync_at")


def failed_orders_job(spark: SparkSession, root: str) -> DataFrame:
    """Newest never-synced orders of the last seven days."""
    apply_required_conf(spark)
    return ops.failed_orders(read_table(spark, root, "order_state"), AS_OF, since=FAILED_LOOKBACK)


def recent_webhooks_job(spark: SparkSession, root: str) -> DataFrame:
    """The twenty newest logged MercadoLibre webhooks."""
    apply_required_conf(spark)
    return ops.recent_webhooks(read_table(spark, root, "webhook_log"), source=RECENT_SOURCE)


def outbox_entries_job(spark: SparkSession, root: str) -> DataFrame:
    """Outbox rows of every delivered order, oldest first."""
    apply_required_conf(spark)
    state = read_table(spark, root, "order_state")
    ids = state.where((F.col("status") == ENTRIES_STATUS) & F.col("odoo_order_id").isNotNull()).select(
        F.col("odoo_order_id").cast("string").alias("aggregate_id")
    )
    return ops.outbox_entries(read_table(spark, root, "outbox"), ids)


def outbox_depth_job(spark: SparkSession, root: str) -> DataFrame:
    """Dead-letter depth and pending backlog."""
    apply_required_conf(spark)
    return ops.outbox_depth(read_table(spark, root, "outbox", ["status"]))


def trace_orders_job(spark: SparkSession, root: str, home: str | None = None) -> DataFrame:
    """Timeline of every cancelled order.

    Webhooks come from the stored index of the log by order, which is first extended by what
    was logged since. It lies with the published marts, below ``home`` if given.
    """
    apply_required_conf(spark)
    ws = Workspace.at(spark, root, "trace-orders", home)
    cancelled = read_table(spark, root, "order_state").where(F.col("status") == TRACE_STATUS)
    return ops.trace_orders(cancelled, order_index(ws), read_table(spark, root, "outbox"))


def replay_dlq_job(spark: SparkSession, root: str) -> DataFrame:
    """Replay the dead-lettered rows operators asked for; audit every request."""
    apply_required_conf(spark)
    ws = Workspace.fresh(spark, root, "replay-dlq")
    calls = read_table(spark, root, "calls")
    requests = ops.tool_requests(calls, (repairs.REPLAY,), "outbox_id")
    results, new_outbox = ops.replay_dlq(read_table(spark, root, "outbox"), requests, AS_OF)
    results = ws.overwrite(results, "replay_results")
    ws.overwrite(new_outbox, "outbox")
    refused = F.when(F.col("result") != "replayed", F.col("result"))
    ws.append(ops.request_audit_rows(results, calls, repairs.REPLAY, "outbox_id", AS_OF, refused), "audit_log")
    return results


def retry_failed_sync_job(spark: SparkSession, root: str) -> DataFrame:
    """Reset the open outbox rows of the orders operators asked to retry."""
    apply_required_conf(spark)
    ws = Workspace.fresh(spark, root, "retry-failed-sync")
    calls = read_table(spark, root, "calls")
    requests = ops.tool_requests(calls, (repairs.RETRY,), "order_id")
    results, new_outbox = ops.retry_failed_sync(
        read_table(spark, root, "outbox"), read_table(spark, root, "order_state"), requests, AS_OF
    )
    results = ws.overwrite(results, "retry_results")
    ws.overwrite(new_outbox, "outbox")
    refused = F.when(~F.col("found"), "order not found")
    ws.append(ops.request_audit_rows(results, calls, repairs.RETRY, "order_id", AS_OF, refused), "audit_log")
    return results


def drain_dlq_job(spark: SparkSession, root: str, dry_run: bool = True) -> DataFrame:
    """List every dead-lettered row; reset them all unless it is a dry run."""
    apply_required_conf(spark)
    listing, new_outbox = ops.drain_dlq(read_table(spark, root, "outbox"), AS_OF, dry_run=dry_run)
    if dry_run:
        return listing
    ws = Workspace.fresh(spark, root, "drain-dlq")
    listing = ws.overwrite(listing, "drained")
    ws.overwrite(new_outbox, "outbox")
    return listing


def triage_dead_letters_job(spark: SparkSession, root: str) -> DataFrame:
    """Requeue the dead letters worth another push; say of each other one what is in the way."""
    apply_required_conf(spark)
    ws = Workspace.fresh(spark, root, "triage-dead-letters")
    decisions, new_outbox = ops.triage_dead_letters(read_table(spark, root, "outbox"), read_table(spark, root, "responses"), AS_OF)
    ws.overwrite(new_outbox, "outbox")
    return decisions


def requeue_forecast_job(spark: SparkSession, root: str) -> DataFrame:
    """When the pending outbox rows come due, per minute and target."""
    apply_required_conf(spark)
    return ops.requeue_forecast(read_table(spark, root, "outbox", ["status", "next_attempt_at", "target_adapter"]))


def audited_repairs_job(spark: SparkSession, root: str) -> DataFrame:
    """Carry out every logged repair call in time order; audit each with the rows it reset."""
    apply_required_conf(spark)
    ws = Workspace.fresh(spark, root, "audited-repairs")
    audited, new_outbox = repairs.audited_repairs(
        read_table(spark, root, "calls"), read_table(spark, root, "outbox"), read_table(spark, root, "order_state")
    )
    audited = ws.overwrite(audited, "repairs")
    ws.overwrite(new_outbox, "outbox")
    ws.append(audited.select(*AUDIT_LOG.fieldNames()), "audit_log")
    return audited.select("ts", "user_id", "tool_name", "scope_used", "result_status", "rows_reset")


def audit_records_job(spark: SparkSession, root: str) -> DataFrame:
    """Audit rows for every tool call, appended to the audit log."""
    apply_required_conf(spark)
    ws = Workspace.fresh(spark, root, "audit")
    ws.append(ops.audit_records(read_table(spark, root, "calls")), "audit_log")
    return ws.read("audit_log")


def audit_failures_job(spark: SparkSession, root: str) -> DataFrame:
    """The 50 most recent denied or failed tool calls."""
    apply_required_conf(spark)
    return ops.audit_failures(ops.audit_records(read_table(spark, root, "calls")))
