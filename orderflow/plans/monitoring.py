"""Monitoring jobs: dashboard panels, application counters and alert episodes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.operators import admission, metrics, normalize, operations, orders, reconcile
from orderflow.operators import outbox as ob
from orderflow.session import apply_required_conf
from orderflow.sources.tables import read_table

AS_OF = dt.datetime(2024, 4, 2, tzinfo=dt.timezone.utc)

# Latency panels: name prefix, histogram metric, grouping label, quantiles shown.
QUANTILE_PANELS = (
    ("latency_", "order_sync_duration_seconds_bucket", "target_adapter", (0.5, 0.95, 0.99)),
    ("http_client_latency_", "http_client_duration_milliseconds_bucket", "http_host", (0.5, 0.95)),
    ("http_server_latency_", "http_server_duration_milliseconds_bucket", "http_route", (0.95,)),
)


def _verdicts(spark: SparkSession, root: str) -> DataFrame:
    return admission.classify_deliveries(
        read_table(spark, root, "deliveries"), read_table(spark, root, "webhook_log", ["source", "event_id"])
    )


def webhook_rate_job(spark: SparkSession, root: str) -> DataFrame:
    """Accepted webhooks per minute by source and dedup status, 5-minute windows."""
    apply_required_conf(spark)
    return metrics.webhook_rate(_verdicts(spark, root))


def sync_outcome_rate_job(spark: SparkSession, root: str) -> DataFrame:
    """Push attempts per minute by target and outcome, from the sampled counter."""
    apply_required_conf(spark)
    return metrics.sync_outcome_rate(read_table(spark, root, "samples"))


def sync_error_ratio_job(spark: SparkSession, root: str) -> DataFrame:
    """Share of attempts dead-lettered per 5-minute window."""
    apply_required_conf(spark)
    return metrics.sync_error_ratio(read_table(spark, root, "samples"))


def latency_histogram_job(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative push-duration histogram per target and success."""
    apply_required_conf(spark)
    return metrics.latency_histogram(ob.classify_responses(read_table(spark, root, "responses")))


def histogram_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    """Interpolated p50, p95 and p99 push duration per target, 5-minute windows."""
    apply_required_conf(spark)
    return metrics.histogram_quantiles(read_table(spark, root, "samples"))


def counter_rate_job(spark: SparkSession, root: str) -> DataFrame:
    """Per-second collector and HTTP counter rates over one-minute windows."""
    apply_required_conf(spark)
    return metrics.counter_rate(read_table(spark, root, "samples"))


def oncall_status_job(spark: SparkSession, root: str) -> DataFrame:
    """The on-call board: gauges, their bands and the alerts that fire now."""
    apply_required_conf(spark)
    return metrics.oncall_status(read_table(spark, root, "samples"))


def gauge_status_job(spark: SparkSession, root: str) -> DataFrame:
    """Current DLQ depth, backlog and up state with their bands."""
    apply_required_conf(spark)
    return metrics.gauge_status(read_table(spark, root, "samples"))


def sustained_alerts_job(spark: SparkSession, root: str) -> DataFrame:
    """Alert episodes that lasted long enough to fire."""
    apply_required_conf(spark)
    return metrics.sustained_alerts(read_table(spark, root, "samples"))


def _labelled(df: DataFrame, counter: str, labels: list[str], value: str) -> DataFrame:
    return df.select(
        F.lit(counter).alias("counter"),
        F.to_json(F.struct(*[F.col(c) for c in labels])).alias("labels"),
        F.col(value).cast("long").alias("value"),
    )


def operational_counters_job(spark: SparkSession, root: str) -> DataFrame:
    """Totals of the application counters over the given tables.

    Webhooks by source and dedup status (rejections excluded), push attempts by target
    and outcome when every logged reply is applied, order upserts by marketplace, and
    the number of drifted ERP orders the reconciler fixes. Returns ``counter, labels,
    value`` with labels as JSON text.
    """
    apply_required_conf(spark)
    hooks = (
        _verdicts(spark, root)
        .where(F.col("outcome").isin("new", "duplicate"))
        .groupBy("source", F.col("outcome").alias("dedup_status"))
        .count()
    )
    applied = ob.apply_attempts(
        read_table(spark, root, "outbox"), ob.classify_responses(read_table(spark, root, "responses")), AS_OF
    )
    attempts = applied.attempts.groupBy("target_adapter", F.col("outcome").alias("status")).count()
    changes = normalize.order_changes(normalize.normalize_events(read_table(spark, root, "webhook_log")))
    upserts = orders.upsert_counts(changes)
    drift = reconcile.detect_drift(read_table(spark, root, "order_state"), read_table(spark, root, "erp_orders"))
    fixed = drift.agg(F.count(F.lit(1)).alias("n"))
    return (
        _labelled(hooks, "webhook_received_total", ["source", "dedup_status"], "count")
        .unionByName(_labelled(attempts, "order_sync_total", ["target_adapter", "status"], "count"))
        .unionByName(_labelled(upserts, "silver_orders_total", ["marketplace"], "upserts"))
        .unionByName(_labelled(fixed, "reconcile_drift_fixed_total", [], "n"))
    )


def ops_dashboard_job(spark: SparkSession, root: str) -> DataFrame:
    """Every panel of the operations dashboard in one long table.

    Returns ``panel, window_start, labels, value``: webhook rates from the deliveries,
    outcome rates, error ratio and latency quantiles (push duration per target, outbound
    HTTP per host, inbound HTTP per route) from the samples, the gauges, and the live
    outbox depth from the outbox table.
    """
    apply_required_conf(spark)
    samples = read_table(spark, root, "samples")
    rates = metrics.webhook_rate(_verdicts(spark, root)).select(
        F.lit("webhook_rate").alias("panel"),
        "window_start",
        F.to_json(F.struct("source", "dedup_status")).alias("labels"),
        F.col("per_minute").alias("value"),
    )
    outcomes = metrics.sync_outcome_rate(samples).select(
        F.lit("sync_outcome_rate").alias("panel"),
        "window_start",
        F.to_json(F.struct("target_adapter", "status")).alias("labels"),
        F.col("per_minute").alias("value"),
    )
    ratio = metrics.sync_error_ratio(samples).select(
        F.lit("sync_error_ratio").alias("panel"), "window_start", F.lit("{}").alias("labels"), F.col("ratio").alias("value")
    )
    qs = None
    for prefix, metric, by, wanted in QUANTILE_PANELS:
        table = metrics.histogram_quantiles(samples, qs=wanted, metric=metric, by=by)
        names = [f"p{int(round(q * 100))}" for q in wanted]
        panel = table.select(
            "window_start",
            by,
            F.explode(F.array(*[F.struct(F.lit(n).alias("q"), F.col(n).alias("v")) for n in names])).alias("x"),
        ).select(
            F.concat(F.lit(prefix), F.col("x.q")).alias("panel"),
            "window_start",
            F.to_json(F.struct(by)).alias("labels"),
            F.col("x.v").alias("value"),
        )
        qs = panel if qs is None else qs.unionByName(panel)
    gauges = metrics.gauge_status(samples).select(
        F.concat(F.lit("gauge_"), F.col("panel")).alias("panel"),
        F.lit(None).cast("timestamp").alias("window_start"),
        "labels",
        "value",
    )
    depth = operations.outbox_depth(read_table(spark, root, "outbox", ["status"]))
    live = depth.select(
        F.explode(
            F.array(
                F.struct(F.lit("outbox_dlq_depth").alias("panel"), F.col("dlq_depth").cast("double").alias("value")),
                F.struct(F.lit("outbox_pending").alias("panel"), F.col("outbox_pending").cast("double").alias("value")),
            )
        ).alias("x")
    ).select("x.panel", F.lit(None).cast("timestamp").alias("window_start"), F.lit("{}").alias("labels"), "x.value")
    return rates.unionByName(outcomes).unionByName(ratio).unionByName(qs).unionByName(gauges).unionByName(live)
