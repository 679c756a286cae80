"""Structured Streaming versions of admission, order state, outbox state and metrics.

Order and outbox state take two streams each: the first judges or parses what arrives, the
second keeps, in Spark's state store, what has to be known per order or outbox row. What is
kept does not depend on the order of arrival. Progress is checkpointed, so a stopped
stream restarts where it left off. After a stream has consumed its input, the final result
equals the batch job over the whole table, however the input was cut into files and batches.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderflow.operators import admission, metrics, normalize, reconcile
from orderflow.operators import outbox as ob
from orderflow.operators.orders import apply_latest, latest_changes, merge_latest
from orderflow.session import apply_required_conf
from orderflow.sources.ids import assign_ids
from orderflow.sources.schemas import DELIVERIES, OUTBOX, RESPONSES, WEBHOOK_LOG
from orderflow.sources.tables import Workspace, read_table
from orderflow.streaming.state import (
    earlier,
    everything,
    latest_batch,
    run_available,
    stream_table,
    write_batch,
    written_stream,
)

ADMISSIONS = "seq bigint, source string, received_at timestamp, event_id string, outcome string, log_id bigint"


def _max(df: DataFrame, column: str) -> int:
    value = df.agg(F.max(column)).first()[0]
    return int(value) if value is not None else 0


# ---------------------------------------------------------------- admission


def admit_batch(ws: Workspace, base_log: DataFrame, batch: DataFrame, batch_id: int) -> None:
    """Admit one micro-batch of deliveries against the log as of earlier batches."""
    log = base_log.unionByName(earlier(ws, "log", batch_id, WEBHOOK_LOG))
    verdicts = admission.classify_deliveries(batch, log.select("source", "event_id"), reduce_log=True)
    verdicts = write_batch(ws, "_verdicts", verdicts, batch_id)
    fresh = verdicts.where(F.col("outcome") == admission.OUTCOME_NEW).select("seq", "event_id")
    bodies = batch.select("seq", "source", "received_at", F.col("body").cast("string").alias("raw_body"), "headers")
    numbered = assign_ids(fresh.join(bodies, "seq"), ["seq"], _max(log, "id"), "id")
    numbered = write_batch(ws, "_numbered", numbered, batch_id)
    written = write_batch(ws, "log", numbered.select(*WEBHOOK_LOG.fieldNames()), batch_id)
    write_batch(ws, "envelopes", admission.build_envelopes(written), batch_id)
    result = verdicts.join(numbered.select("seq", F.col("id").alias("log_id")), "seq", "left")
    write_batch(ws, "admissions", result.select("seq", "source", "received_at", "event_id", "outcome", "log_id"), batch_id)


def start_ingest(spark: SparkSession, root: str, ws: Workspace, max_files: int | None = None, source_root: str | None = None):
    """Start the admission stream over ``deliveries``; returns the running query."""
    base_log = read_table(spark, root, "webhook_log")
    source = stream_table(spark, source_root or root, "deliveries", DELIVERIES, max_files)
    return (
        source.writeStream.foreachBatch(lambda batch, batch_id: admit_batch(ws, base_log, batch, batch_id))
        .option("checkpointLocation", ws.path("_checkpoints/ingest"))
        .trigger(availableNow=True)
        .start()
    )


def admissions(ws: Workspace) -> DataFrame:
    """Every verdict of the admission stream, settled over all batches.

    Batches may arrive out of order, so the first delivery of an event that the stream
    logged is the one with the lowest ``seq`` of all, not the one that was read first. It
    gets the ``log_id``; the log row itself keeps the body that was read first.
    """
    found = everything(ws, "admissions", _schema(ADMISSIONS)).drop("batch_id")
    accepted = F.col("outcome").isin(admission.OUTCOME_NEW, admission.OUTCOME_DUPLICATE)
    first = found.where(accepted).groupBy("source", "event_id").agg(F.min("seq").alias("seq"), F.max("log_id").alias("_log_id"))
    first = first.where(F.col("_log_id").isNotNull()).select("seq", "_log_id")
    outcome = F.when(F.col("_log_id").isNotNull(), admission.OUTCOME_NEW).otherwise(admission.OUTCOME_DUPLICATE)
    settled = found.join(first, "seq", "left").withColumn("outcome", F.when(accepted, outcome).otherwise(F.col("outcome")))
    return settled.withColumn("log_id", F.col("_log_id")).select(*found.columns)


def stream_ingest_webhooks_job(spark: SparkSession, root: str) -> DataFrame:
    """Admit deliveries as a stream; returns ``seq, source, event_id, outcome``."""
    apply_required_conf(spark)
    ws = Workspace.fresh(spark, root, "stream-ingest")
    run_available(start_ingest(spark, root, ws))
    return admissions(ws).select("seq", "source", "event_id", "outcome")


# ---------------------------------------------------------------- order state


EVENTS = (
    "marketplace string, marketplace_order_id string, odoo_order_id bigint, status string, seq bigint,"
    " processed_at timestamp"
)
ORDER_CHANGES = (
    "marketplace string, marketplace_order_id string,"
    " last struct<status:string,odoo_order_id:bigint,processed_at:timestamp>, last_seq bigint,"
    " first_processed_at timestamp, first_seq bigint"
)


def event_batch(ws: Workspace, batch: DataFrame, batch_id: int) -> None:
    """Normalize one micro-batch of logged events and set its poison aside."""
    events = normalize.normalize_events(batch)
    write_batch(ws, "poison", normalize.route_poison(events), batch_id)
    write_batch(ws, "events", normalize.order_changes(events), batch_id)


def start_events(spark: SparkSession, root: str, ws: Workspace, max_files: int | None = None, source_root: str | None = None):
    """Start the stream that parses ``webhook_log``; returns the running query."""
    source = stream_table(spark, source_root or root, "webhook_log", WEBHOOK_LOG, max_files)
    return (
        source.writeStream.foreachBatch(lambda batch, batch_id: event_batch(ws, batch, batch_id))
        .option("checkpointLocation", ws.path("_checkpoints/events"))
        .trigger(availableNow=True)
        .start()
    )


def start_order_changes(ws: Workspace):
    """Start the stream that keeps the summary of every order's changes; returns the running query.

    Spark's state store holds one summary per order. A micro-batch updates and writes only the
    orders it has events of. The summaries say which log id they rest on, so events may arrive in
    any order, and more than once.
    """
    return (
        latest_changes(written_stream(ws, "events", _schema(EVENTS)))
        .writeStream.outputMode("update")
        .foreachBatch(lambda changed, batch_id: write_batch(ws, "order_changes", changed, batch_id) and None)
        .option("checkpointLocation", ws.path("_checkpoints/order_changes"))
        .trigger(availableNow=True)
        .start()
    )


def run_order_state(spark: SparkSession, root: str, ws: Workspace, max_files: int | None = None, source_root: str | None = None) -> None:
    """Bring order state up to date with every logged event that has arrived."""
    run_available(start_events(spark, root, ws, max_files, source_root))
    run_available(start_order_changes(ws))


def final_order_state(ws: Workspace, base_state: DataFrame) -> DataFrame:
    """Order state after every event read so far."""
    return apply_latest(base_state, merge_latest(everything(ws, "order_changes", _schema(ORDER_CHANGES))))


def stream_order_state_job(spark: SparkSession, root: str) -> DataFrame:
    """Maintain order state from the log as a stream; returns the final state.

    Once the stream has caught up, the state is stored, and so are the notes that orders
    delivered by then lack in the ERP.
    """
    apply_required_conf(spark)
    ws = Workspace.fresh(spark, root, "stream-order-state")
    run_order_state(spark, root, ws)
    state = ws.overwrite(final_order_state(ws, read_table(spark, root, "order_state")), "order_state")
    drift = reconcile.detect_drift(state, read_table(spark, root, "erp_orders"))
    ws.overwrite(reconcile.note_updates(drift), "erp_note_updates")
    return state


# ---------------------------------------------------------------- outbox state


RESULTS = "outbox_id bigint, seq bigint, ts timestamp, duration_seconds double, ok boolean, error string"
DEAD_LETTERS = "outbox_id bigint, aggregate_id string, target_adapter string, attempts bigint, error string, payload string"
_RESULT = ["seq", "ts", "duration_seconds", "ok", "error"]


def result_batch(ws: Workspace, batch: DataFrame, batch_id: int, kept: int) -> None:
    """Judge one micro-batch of replies; of each outbox row only those that may count go on."""
    order = Window.partitionBy("outbox_id", "ok").orderBy("seq")
    results = ob.classify_responses(batch).withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= kept)
    write_batch(ws, "results", results.select("outbox_id", *_RESULT), batch_id)


def results_so_far(results: DataFrame) -> DataFrame:
    """``outbox_id, found``: all that is known of an outbox row's results, however and how often they came."""
    return results.groupBy("outbox_id").agg(F.collect_set(F.struct(*_RESULT)).alias("found"))


def outbox_batch(ws: Workspace, base_outbox: DataFrame, changed: DataFrame, batch_id: int, as_of: dt.datetime) -> None:
    """New state and dead letters of the outbox rows that have new results."""
    # Copies of a result count once, also if they differ.
    ordered = changed.withColumn("found", F.array_sort("found"))
    first = F.filter("found", lambda x, i: (i == 0) | (x["seq"] != F.get("found", i - 1)["seq"]))
    known = write_batch(ws, "known_results", ordered.select("outbox_id", first.alias("found")), batch_id)
    rows = base_outbox.join(known.select(F.col("outbox_id").alias("id")), "id", "left_semi")
    applied = ob.apply_attempts(rows, known.select("outbox_id", F.inline("found")), as_of)
    write_batch(ws, "outbox_state", applied.state, batch_id)
    write_batch(ws, "failed_syncs", applied.dead_letters, batch_id)


def start_results(spark: SparkSession, root: str, ws: Workspace, max_files: int | None = None, source_root: str | None = None, kept: int = ob.MAX_ATTEMPTS):
    """Start the stream that judges ``responses``; returns the running query."""
    source = stream_table(spark, source_root or root, "responses", RESPONSES, max_files)
    return (
        source.writeStream.foreachBatch(lambda batch, batch_id: result_batch(ws, batch, batch_id, kept))
        .option("checkpointLocation", ws.path("_checkpoints/results"))
        .trigger(availableNow=True)
        .start()
    )


def start_outbox_state(ws: Workspace, base_outbox: DataFrame, as_of: dt.datetime):
    """Start the stream that applies results to the outbox; returns the running query.

    Spark's state store holds the results of every outbox row, of each micro-batch of replies
    only the few that may count.
    """
    return (
        results_so_far(written_stream(ws, "results", _schema(RESULTS)))
        .writeStream.outputMode("update")
        .foreachBatch(lambda changed, batch_id: outbox_batch(ws, base_outbox, changed, batch_id, as_of))
        .option("checkpointLocation", ws.path("_checkpoints/outbox_state"))
        .trigger(availableNow=True)
        .start()
    )


def run_outbox_state(
    spark: SparkSession, root: str, ws: Workspace, as_of: dt.datetime, max_files: int | None = None, source_root: str | None = None
) -> None:
    """Bring the outbox up to date with every reply that has arrived."""
    base = read_table(spark, root, "outbox")
    # A row with negative attempts may fail more often before it is given up.
    kept = ob.MAX_ATTEMPTS - min(0, base.agg(F.min("attempts")).first()[0] or 0)
    run_available(start_results(spark, root, ws, max_files, source_root, kept))
    run_available(start_outbox_state(ws, base, as_of))


def final_outbox_state(ws: Workspace, base_outbox: DataFrame) -> DataFrame:
    """Outbox state after every reply read so far."""
    changed = latest_batch(everything(ws, "outbox_state", OUTBOX), "id")
    return base_outbox.join(changed.select("id"), "id", "left_anti").unionByName(changed)


def final_dead_letters(ws: Workspace) -> DataFrame:
    """Dead letters of the rows that are dead after every reply read so far.

    An earlier reply that arrives late can bring a row back; its dead letter then no longer counts.
    A dead row that gets more replies has its dead letter written again; the newest one counts.
    """
    dead = latest_batch(everything(ws, "outbox_state", OUTBOX), "id").where("status = 'dlq'").select(F.col("id").alias("outbox_id"))
    return latest_batch(everything(ws, "failed_syncs", _schema(DEAD_LETTERS)), "outbox_id").join(dead, "outbox_id", "left_semi")


def stream_outbox_state_job(spark: SparkSession, root: str) -> DataFrame:
    """Fold logged replies into the outbox as a stream; returns the final state."""
    apply_required_conf(spark)
    ws = Workspace.fresh(spark, root, "stream-outbox")
    run_outbox_state(spark, root, ws, dt.datetime(2024, 4, 2, tzinfo=dt.timezone.utc))
    state = final_outbox_state(ws, read_table(spark, root, "outbox"))
    return state.select("id", "status", "attempts", "next_attempt_at", "error_log")


# ---------------------------------------------------------------- live metrics


def start_webhook_rate(spark: SparkSession, ws: Workspace, lateness: str = "10 minutes", minutes: int = 5):
    """Windowed accepted-webhook rates over the admission stream's verdicts.

    Event time is ``received_at`` with a watermark of ``lateness``; each window is
    emitted once, when the watermark passes its end (append mode).
    """
    verdicts = spark.readStream.schema(_schema(ADMISSIONS + ", batch_id bigint")).parquet(ws.path("admissions"))
    accepted = verdicts.where(F.col("outcome").isin("new", "duplicate")).withWatermark("received_at", lateness)
    counts = accepted.groupBy(
        F.window("received_at", f"{minutes} minutes", "1 minute"), "source", F.col("outcome").alias("dedup_status")
    ).count()
    rates = counts.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "source",
        "dedup_status",
        (F.col("count") / F.lit(float(minutes))).alias("per_minute"),
    )
    return (
        rates.writeStream.outputMode("append")
        .format("parquet")
        .option("path", ws.path("webhook_rate"))
        .option("checkpointLocation", ws.path("_checkpoints/webhook_rate"))
        .trigger(availableNow=True)
        .start()
    )


def finish_webhook_rate(spark: SparkSession, ws: Workspace) -> DataFrame:
    """Run the windowed-rate stream over the admissions written so far and return every window.

    The stream's sink holds each window as it stood when the watermark passed it. Deliveries
    read later than that still count here, so the windows come from the settled verdicts.
    """
    run_available(start_webhook_rate(spark, ws))
    return metrics.webhook_rate(admissions(ws))


def stream_metrics_job(spark: SparkSession, root: str) -> DataFrame:
    """Live webhook rates from the delivery stream, ten-minute lateness bound."""
    apply_required_conf(spark)
    ws = Workspace.fresh(spark, root, "stream-metrics")
    run_available(start_ingest(spark, root, ws))
    return finish_webhook_rate(spark, ws)


# ---------------------------------------------------------------- live push outcomes


PANES = "pane timestamp, target_adapter string, outcome string, " + ", ".join(f"{b} bigint" for b in metrics.BUCKETS)


def _horizon(ws: Workspace, batch_id: int, lateness: dt.timedelta) -> Column:
    """The time up to which windows are final after the batches before ``batch_id``; NULL at first."""
    latest = earlier(ws, "reply_times", batch_id, _schema("latest timestamp")).agg(F.unix_micros(F.max("latest"))).first()[0]
    if latest is None:
        return F.lit(None).cast("timestamp")
    return F.timestamp_micros(F.lit(latest - lateness // dt.timedelta(microseconds=1)))


def _windows(ws: Workspace, batch_id: int, after: Column) -> DataFrame:
    """Windows that end later than ``after``, from the panes of the batches before ``batch_id``."""
    panes = earlier(ws, "reply_panes", batch_id, _schema(PANES))
    # Older panes only reach windows that are final already.
    open_panes = panes.where(after.isNull() | (F.col("pane") > after - F.make_dt_interval(mins=F.lit(10))))
    return metrics.sync_metrics(open_panes).where(after.isNull() | (F.col("window_end") > after))


def reply_batch(ws: Workspace, batch: DataFrame, batch_id: int, lateness: dt.timedelta) -> None:
    """Count one micro-batch of replies per minute, and emit the windows that it makes final."""
    write_batch(ws, "reply_panes", metrics.reply_panes(ob.classify_responses(batch)), batch_id)
    write_batch(ws, "reply_times", batch.agg(F.max("ts").alias("latest")), batch_id)
    before, now = _horizon(ws, batch_id, lateness), _horizon(ws, batch_id + 1, lateness)
    final = _windows(ws, batch_id + 1, before).where(F.col("window_end") <= now)
    write_batch(ws, "sync_metrics", final, batch_id)


def start_sync_metrics(
    spark: SparkSession,
    root: str,
    ws: Workspace,
    lateness: dt.timedelta = dt.timedelta(minutes=10),
    max_files: int | None = None,
):
    """Start the stream of push outcomes over ``responses``; returns the running query.

    A window is emitted once, when a reply more than ``lateness`` after its end has been read.
    Replies that come later still count in windows that are open, and in
    ``final_sync_metrics``.
    """
    source = stream_table(spark, root, "responses", RESPONSES, max_files)
    return (
        source.writeStream.foreachBatch(lambda batch, batch_id: reply_batch(ws, batch, batch_id, lateness))
        .option("checkpointLocation", ws.path("_checkpoints/sync_metrics"))
        .trigger(availableNow=True)
        .start()
    )


def final_sync_metrics(ws: Workspace) -> DataFrame:
    """Every window as it stands after the last reply, in whatever order replies were read."""
    return _windows(ws, 1 << 62, F.lit(None).cast("timestamp"))


def stream_sync_metrics_job(spark: SparkSession, root: str) -> DataFrame:
    """Live outcome rates, dead-letter ratio and latency buckets of marketplace pushes."""
    apply_required_conf(spark)
    ws = Workspace.fresh(spark, root, "stream-sync-metrics")
    run_available(start_sync_metrics(spark, root, ws))
    return final_sync_metrics(ws)


def _schema(ddl: str):
    from pyspark.sql.types import StructType

    return StructType.fromDDL(ddl)

