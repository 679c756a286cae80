"""Each job with reference SQL returns exactly what DuckDB computes over the same tables."""

import datetime as dt
import os

import duckdb
import pytest

from orderflow.plans import inbound, monitoring, operations, outbound, warehouse
from orderflow.reference_sql import QUERIES

JOBS = {
    "orders_normalized": warehouse.orders_normalized_job,
    "events_normalized": warehouse.events_normalized_job,
    "sla_by_marketplace_exact": warehouse.sla_by_marketplace_exact_job,
    "sla_lookup": warehouse.sla_lookup_job,
    "error_trends": warehouse.error_trends_job,
    "daily_throughput": warehouse.daily_throughput_job,
    "dlq_root_causes": warehouse.dlq_root_causes_job,
    "high_watermark": warehouse.high_watermark_job,
    "check_not_null": warehouse.check_not_null_job,
    "check_unique": warehouse.check_unique_job,
    "check_accepted_values": warehouse.check_accepted_values_job,
    "order_status_history": warehouse.order_status_history_job,
    "check_relationships": warehouse.check_relationships_job,
    "order_sync_status": outbound.order_sync_status_job,
    "outbox_depth": operations.outbox_depth_job,
    "due_entries": outbound.due_entries_job,
    "failed_orders": operations.failed_orders_job,
    "recent_webhooks": operations.recent_webhooks_job,
    "outbox_entries": operations.outbox_entries_job,
    "detect_drift": outbound.detect_drift_job,
    "apply_reconciliation": outbound.apply_reconciliation_job,
    "reconcile_erp": outbound.reconcile_erp_job,
    "drain_dlq": operations.drain_dlq_job,
    "gauge_status": monitoring.gauge_status_job,
    "counter_rate": monitoring.counter_rate_job,
    "sync_outcome_rate": monitoring.sync_outcome_rate_job,
    "sync_error_ratio": monitoring.sync_error_ratio_job,
    "histogram_quantiles": monitoring.histogram_quantiles_job,
    "latency_histogram": monitoring.latency_histogram_job,
    "lookup_orders": operations.lookup_orders_job,
    "enqueue_outbox": outbound.enqueue_outbox_job,
    "replay_dlq": operations.replay_dlq_job,
    "retry_failed_sync": operations.retry_failed_sync_job,
    "audit_records": operations.audit_records_job,
    "verify_signatures": inbound.verify_signatures_job,
    "extract_event_ids": inbound.extract_event_ids_job,
    "classify_deliveries": inbound.classify_deliveries_job,
    "dedup_first_seen": inbound.dedup_first_seen_job,
    "normalize_paris": inbound.normalize_paris_job,
    "normalize_mercadolibre": inbound.normalize_mercadolibre_job,
    "upsert_orders": inbound.upsert_orders_job,
    "process_order_events": inbound.process_order_events_job,
}
assert set(JOBS) == set(QUERIES)


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return round(v, 9)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    root = os.path.join(data_dir, request.param)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in os.listdir(root):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{root}/{name}')")
    return root, con


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_reference_sql(spark, tables, name):
    root, con = tables
    got = _rows(JOBS[name](spark, root).collect())
    expected = _rows(con.execute(QUERIES[name]).fetchall())
    assert got == expected
