"""Inbound jobs: webhook admission, normalization and order state.

``*_job(spark, root)`` functions read the tables under ``root``. Jobs with side effects
write to a fresh workspace under the shared checkpoint folder and return what they
wrote, read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.operators import admission, normalize, orders, reconcile
from orderflow.operators.seen_keys import logged_keys
from orderflow.session import apply_required_conf
from orderflow.sources.derived import is_followed
from orderflow.sources.ids import assign_ids, max_id
from orderflow.sources.schemas import WEBHOOK_LOG
from orderflow.sources.tables import Workspace, read_table


def _deliveries(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "deliveries")


def _log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "webhook_log")


def verify_signatures_job(spark: SparkSession, root: str) -> DataFrame:
    """Signature verdict of every delivery."""
    apply_required_conf(spark)
    return admission.verify_signatures(_deliveries(spark, root))


def extract_event_ids_job(spark: SparkSession, root: str) -> DataFrame:
    """Idempotency key of every delivery of a known source."""
    apply_required_conf(spark)
    return admission.extract_event_ids(_deliveries(spark, root))


def classify_deliveries_job(spark: SparkSession, root: str) -> DataFrame:
    """HTTP answer for every delivery; nothing is written."""
    apply_required_conf(spark)
    verdicts = admission.classify_deliveries(_deliveries(spark, root), _log(spark, root).select("source", "event_id"))
    return verdicts.select("seq", "status_code", "outcome")


def dedup_first_seen_job(spark: SparkSession, root: str) -> DataFrame:
    """First accepted delivery of every key not yet logged."""
    apply_required_conf(spark)
    return admission.dedup_first_seen(_deliveries(spark, root), _log(spark, root).select("source", "event_id"))


def build_envelopes_job(spark: SparkSession, root: str) -> DataFrame:
    """Envelope of every logged event."""
    apply_required_conf(spark)
    return admission.build_envelopes(_log(spark, root))


def admit(ws: Workspace, deliveries: DataFrame, seen: DataFrame | None = None) -> DataFrame:
    """Admit a batch of deliveries against the workspace's log.

    Writes the verdicts (rejections included) as ``admissions``, appends one log row per
    new event with the body and headers unchanged, and announces the appended rows. A
    workspace that has an index of its log by order gets it extended. New log ids continue
    after the largest existing id in arrival order. Returns ``seq, source, event_id, outcome, log_id``.
    Rerunning on the same input adds nothing, since every key is then already logged.
    ``seen`` is a filter of the keys in the workspace's log, if it keeps one.
    """
    log = ws.read("webhook_log")
    verdicts = ws.overwrite(
        admission.classify_deliveries(deliveries, log.select("source", "event_id"), seen=seen), "_verdicts"
    )
    fresh = verdicts.where(F.col("outcome") == admission.OUTCOME_NEW).select("seq", "event_id")
    bodies = deliveries.select("seq", "source", "received_at", F.col("body").cast("string").alias("raw_body"), "headers")
    numbered = assign_ids(fresh.join(bodies, "seq"), ["seq"], max_id(log, "id"), "id")
    numbered = ws.overwrite(numbered, "_new_log")
    ws.append(numbered.select(*WEBHOOK_LOG.fieldNames()), "webhook_log")
    announce(ws)
    if is_followed(ws, normalize.ORDER_INDEX):
        normalize.order_index(ws)
    ids = numbered.select("seq", F.col("id").alias("log_id"))
    result = verdicts.join(ids, "seq", "left").select("seq", "source", "event_id", "outcome", "log_id")
    return ws.overwrite(result, "admissions")


def announce(ws: Workspace) -> int:
    """Write an envelope for every row appended to the log that has none; returns their number.

    The written log decides, not the batch at hand. So a run that stopped after logging its
    events is made good by the next one.
    """
    appended = ws.appended("webhook_log", ["id", "event_id", "source", "received_at"])
    if ws.exists("envelopes"):
        appended = appended.join(ws.appended("envelopes", ["id"]), "id", "left_anti")
    return ws.append(admission.build_envelopes(appended), "envelopes")


def ingest_webhooks_job(spark: SparkSession, root: str, home: str | None = None) -> DataFrame:
    """Verify, deduplicate, log and announce a batch of deliveries.

    With a ``home``, the log goes on from what earlier runs appended there, and a stored filter
    of its keys spares new events the search in the log.
    """
    apply_required_conf(spark)
    if home:
        ws = Workspace(spark, home, root)
        return admit(ws, _deliveries(spark, root), logged_keys(ws))
    return admit(Workspace.fresh(spark, root, "ingest-webhooks"), _deliveries(spark, root))


def resolve_envelopes_job(spark: SparkSession, root: str) -> DataFrame:
    """Logged body of each announced event, with misses kept for poison routing."""
    apply_required_conf(spark)
    keyed = admission.judge(_deliveries(spark, root)).where(F.col("valid") & F.col("event_id").isNotNull())
    return normalize.resolve_envelopes(keyed, _log(spark, root))


def lost_webhooks_job(spark: SparkSession, root: str) -> DataFrame:
    """Events refused for their signature that never got in otherwise."""
    apply_required_conf(spark)
    return normalize.lost_webhooks(_deliveries(spark, root), _log(spark, root))


def normalize_paris_job(spark: SparkSession, root: str) -> DataFrame:
    """Logged Paris events in the common order shape."""
    apply_required_conf(spark)
    return normalize.normalize_paris(_log(spark, root))


def normalize_mercadolibre_job(spark: SparkSession, root: str) -> DataFrame:
    """Logged MercadoLibre events in the common order shape."""
    apply_required_conf(spark)
    return normalize.normalize_mercadolibre(_log(spark, root))


def route_poison_job(spark: SparkSession, root: str) -> DataFrame:
    """Logged events that cannot become order updates, with reasons; written to the poison table."""
    apply_required_conf(spark)
    ws = Workspace.fresh(spark, root, "route-poison")
    return ws.overwrite(normalize.route_poison(normalize.normalize_events(_log(spark, root))), "poison")


def upsert_orders_job(spark: SparkSession, root: str) -> DataFrame:
    """Order state after folding in every logged event; written to a new location."""
    apply_required_conf(spark)
    ws = Workspace.fresh(spark, root, "upsert-orders")
    changes = normalize.order_changes(normalize.normalize_events(_log(spark, root)))
    state = orders.upsert_orders(read_table(spark, root, "order_state"), changes)
    return ws.overwrite(state, "order_state")


def process_events(ws: Workspace, log_rows: DataFrame, state: DataFrame, erp_orders: DataFrame) -> DataFrame:
    """The subscriber step over a set of logged events.

    Normalizes the events, writes poison rows, upserts order state into a new
    location, writes the corrected ERP notes of orders now delivered (only the changed
    rows, ``id, note``, so a large ERP table is not rewritten), and counts upserts per
    marketplace. Returns the new order state.
    """
    events = normalize.normalize_events(log_rows)
    ws.overwrite(normalize.route_poison(events), "poison")
    changes = normalize.order_changes(events)
    new_state = ws.overwrite(orders.upsert_orders(state, changes), "order_state")
    drift = reconcile.detect_drift(new_state, erp_orders)
    ws.overwrite(reconcile.note_updates(drift), "erp_note_updates")
    ws.overwrite(orders.upsert_counts(changes), "upsert_counts")
    return new_state


def process_order_events_job(spark: SparkSession, root: str) -> DataFrame:
    """Subscriber job in batch over every logged event."""
    apply_required_conf(spark)
    ws = Workspace.fresh(spark, root, "process-order-events")
    return process_events(
        ws, _log(spark, root), read_table(spark, root, "order_state"), read_table(spark, root, "erp_orders")
    )


def inbound_end_to_end_job(spark: SparkSession, root: str) -> DataFrame:
    """Raw deliveries to updated order state, poison rows and ERP notes in one job.

    Only events logged by this run are processed; earlier log rows are already
    reflected in the order state.
    """
    apply_required_conf(spark)
    ws = Workspace.fresh(spark, root, "inbound")
    admit(ws, _deliveries(spark, root))
    new_rows = ws.read_written("_new_log").select(*WEBHOOK_LOG.fieldNames())
    state = process_events(ws, new_rows, read_table(spark, root, "order_state"), read_table(spark, root, "erp_orders"))
    return state

