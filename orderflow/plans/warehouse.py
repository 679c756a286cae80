"""Warehouse jobs: bronze loads, silver and gold models, data tests.

Each ``*_job(spark, root)`` reads the tables under ``root`` and returns its result.
Jobs that write (loads, refreshes) take a ``home``, the folder in which they go on from
earlier runs. Without one they start a fresh workspace under the shared checkpoint folder,
but replace the published marts in place. They never write over their inputs. ``AS_OF`` stands in for the wall
clock, so reruns are reproducible.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.operators import gold, quality, resync, silver
from orderflow.operators.normalize import normalize_events
from orderflow.session import apply_required_conf
from orderflow.sources import bronze
from orderflow.sources.tables import Workspace, read_table

AS_OF = dt.datetime(2024, 4, 2, tzinfo=dt.timezone.utc)
BACKFILL_FROM = dt.date(2024, 3, 15)
SLA_MARKETPLACE = "paris"


def _orders(spark: SparkSession, root: str) -> DataFrame:
    return silver.orders_normalized(read_table(spark, root, "raw_orders"))


def _events(spark: SparkSession, root: str) -> DataFrame:
    return silver.events_normalized(read_table(spark, root, "raw_webhooks"))


def orders_normalized_job(spark: SparkSession, root: str) -> DataFrame:
    """Silver orders: the latest bronze snapshot of each order."""
    apply_required_conf(spark)
    return _orders(spark, root)


def events_normalized_job(spark: SparkSession, root: str) -> DataFrame:
    """Silver webhook events: the latest bronze row per source and event id."""
    apply_required_conf(spark)
    return _events(spark, root)


def sla_by_marketplace_job(spark: SparkSession, root: str, home: str | None = None) -> DataFrame:
    """SLA mart with sketch quantiles, published as a gold table once it meets its contract."""
    apply_required_conf(spark)
    ws = Workspace.at(spark, root, "sla-by-marketplace", home)
    return quality.publish(ws, "sla_by_marketplace", gold.sla_by_marketplace(_orders(spark, root), exact=False))


def sla_by_marketplace_exact_job(spark: SparkSession, root: str) -> DataFrame:
    """SLA mart with exact quantiles."""
    apply_required_conf(spark)
    return gold.sla_by_marketplace(_orders(spark, root), exact=True)


def sla_lookup_job(spark: SparkSession, root: str) -> DataFrame:
    """One marketplace's all-time SLA figures."""
    apply_required_conf(spark)
    orders = _orders(spark, root).where(F.col("marketplace") == SLA_MARKETPLACE)
    return gold.sla_lookup(gold.sla_by_marketplace(orders, exact=True), SLA_MARKETPLACE)


def error_trends_job(spark: SparkSession, root: str) -> DataFrame:
    """Daily cancellations per marketplace."""
    apply_required_conf(spark)
    return gold.error_trends(_orders(spark, root))


def daily_throughput_job(spark: SparkSession, root: str) -> DataFrame:
    """Daily webhooks and new orders per marketplace."""
    apply_required_conf(spark)
    return gold.daily_throughput(_events(spark, root), _orders(spark, root))


def dlq_root_causes_job(spark: SparkSession, root: str) -> DataFrame:
    """Orders stuck without a sync, per marketplace and status."""
    apply_required_conf(spark)
    return gold.dlq_root_causes(_orders(spark, root), AS_OF)


def order_status_history_job(spark: SparkSession, root: str) -> DataFrame:
    """The periods each order spent in every status."""
    apply_required_conf(spark)
    return silver.order_status_history(read_table(spark, root, "raw_orders"))


def order_timeline_latency_job(spark: SparkSession, root: str) -> DataFrame:
    """Seconds from first webhook to creation and from creation to last sync, per order."""
    apply_required_conf(spark)
    events = normalize_events(read_table(spark, root, "raw_webhooks"))
    return gold.order_latency(read_table(spark, root, "raw_orders"), events)


def check_relationships_job(spark: SparkSession, root: str) -> DataFrame:
    """References between the tables that lead nowhere."""
    apply_required_conf(spark)
    names = {name for reference in quality.REFERENCES for name in (reference[0], reference[2])}
    return quality.check_relationships({name: read_table(spark, root, name) for name in names})


def high_watermark_job(spark: SparkSession, root: str) -> DataFrame:
    """Latest loaded timestamp of each bronze table."""
    apply_required_conf(spark)
    return bronze.high_watermarks(
        read_table(spark, root, "raw_webhooks", ["received_at"]),
        read_table(spark, root, "raw_orders", ["updated_at"]),
    )


def _reported(ws: Workspace, load: bronze.Load) -> DataFrame:
    """Write how many rows a load appended to ``load_report`` and return the rows."""
    ws.overwrite(ws.spark.createDataFrame([(load.table, load.written)], "table string, rows bigint"), "load_report")
    return load.rows


def load_bronze_webhooks_job(spark: SparkSession, root: str, home: str | None = None) -> DataFrame:
    """Incremental copy of new log rows into bronze; returns the appended rows."""
    apply_required_conf(spark)
    ws = Workspace.at(spark, root, "load-bronze-webhooks", home)
    return _reported(ws, bronze.load_webhooks(ws, AS_OF))


def load_bronze_orders_job(spark: SparkSession, root: str, home: str | None = None) -> DataFrame:
    """Incremental append of changed order snapshots; returns the appended rows."""
    apply_required_conf(spark)
    ws = Workspace.at(spark, root, "load-bronze-orders", home)
    return _reported(ws, bronze.load_orders(ws, AS_OF))


def backfill_bronze_job(spark: SparkSession, root: str, home: str | None = None) -> DataFrame:
    """Reload both bronze tables from a date; returns rows appended per table."""
    apply_required_conf(spark)
    ws = Workspace.at(spark, root, "backfill-bronze", home)
    return bronze.backfill(ws, BACKFILL_FROM, AS_OF)


def refresh_marts_job(spark: SparkSession, root: str, home: str | None = None) -> DataFrame:
    """Rebuild silver and gold under their contracts; returns rows per table."""
    apply_required_conf(spark)
    ws = Workspace.at(spark, root, "refresh-marts", home)
    return quality.refresh_marts(ws, AS_OF)


def warehouse_refresh_job(spark: SparkSession, root: str, home: str | None = None) -> DataFrame:
    """Load bronze incrementally, then refresh silver and gold and test them."""
    apply_required_conf(spark)
    ws = Workspace.at(spark, root, "warehouse-refresh", home)
    loaded = [(x.table, x.written) for x in (bronze.load_webhooks(ws, AS_OF), bronze.load_orders(ws, AS_OF))]
    models = quality.refresh_marts(ws, AS_OF)
    appended = spark.createDataFrame(loaded, "table string, rows bigint")
    return appended.unionByName(models)


def resync_warehouse_job(spark: SparkSession, root: str, home: str | None = None) -> DataFrame:
    """Load all that bronze lacks, rebuild the marts and return the figures that changed."""
    apply_required_conf(spark)
    return resync.resync_warehouse(Workspace.at(spark, root, "resync-warehouse", home), AS_OF)


def check_not_null_job(spark: SparkSession, root: str) -> DataFrame:
    """Nulls in required bronze columns."""
    apply_required_conf(spark)
    return quality.bronze_not_null(read_table(spark, root, "raw_webhooks"), read_table(spark, root, "raw_orders"))


def check_unique_job(spark: SparkSession, root: str) -> DataFrame:
    """Repeated bronze webhook ids and repeated SLA marketplaces."""
    apply_required_conf(spark)
    sla = gold.sla_by_marketplace(_orders(spark, root), exact=True)
    return quality.unique_keys(read_table(spark, root, "raw_webhooks", ["id"]), sla)


def check_accepted_values_job(spark: SparkSession, root: str) -> DataFrame:
    """Marketplaces, sources and statuses outside their accepted sets."""
    apply_required_conf(spark)
    raw_orders = read_table(spark, root, "raw_orders")
    return quality.accepted_values(raw_orders, read_table(spark, root, "raw_webhooks"), silver.orders_normalized(raw_orders))


def check_non_negative_job(spark: SparkSession, root: str) -> DataFrame:
    """Negative SLA medians and daily counts."""
    apply_required_conf(spark)
    orders = _orders(spark, root)
    return quality.non_negative(
        gold.sla_by_marketplace(orders, exact=True), gold.daily_throughput(_events(spark, root), orders)
    )


def check_contract_job(spark: SparkSession, root: str) -> DataFrame:
    """Contract violations of the six models."""
    apply_required_conf(spark)
    models = quality.build_models(read_table(spark, root, "raw_orders"), read_table(spark, root, "raw_webhooks"), AS_OF)
    return quality.check_contracts(models)


def quality_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Every data test over bronze, silver and gold, with pass or fail."""
    apply_required_conf(spark)
    raw_orders = read_table(spark, root, "raw_orders")
    raw_webhooks = read_table(spark, root, "raw_webhooks")
    models = quality.build_models(raw_orders, raw_webhooks, AS_OF)
    return quality.report(raw_orders, raw_webhooks, models)

