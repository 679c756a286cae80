"""Declared schemas of every table the pipeline reads or writes.

Schemas are fixed, never inferred. Parquet reads every column back as nullable, so
NOT NULL constraints are checked as data (see ``operators.quality``).
"""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(spec: str) -> StructType:
    types = {
        "bigint": LongType(),
        "string": StringType(),
        "timestamp": TimestampType(),
        "binary": BinaryType(),
        "double": DoubleType(),
        "date": DateType(),
        "boolean": BooleanType(),
    }
    fields = []
    for part in spec.split(","):
        name, typ = part.split()
        fields.append(StructField(name, types[typ], True))
    return StructType(fields)


DELIVERIES = _schema("seq bigint, source string, received_at timestamp, body binary, headers string")
WEBHOOK_LOG = _schema(
    "id bigint, event_id string, source string, received_at timestamp, raw_body string, headers string"
)
RAW_WEBHOOKS = _schema(
    "id bigint, event_id string, source string, received_at timestamp, raw_body string, headers string, "
    "ingested_at timestamp"
)
ORDER_STATE = _schema(
    "internal_id bigint, odoo_order_id bigint, marketplace string, marketplace_order_id string, status string, "
    "last_sync_at timestamp, created_at timestamp, updated_at timestamp"
)
RAW_ORDERS = StructType(ORDER_STATE.fields + [StructField("ingested_at", TimestampType(), True)])
OUTBOX = _schema(
    "id bigint, aggregate_type string, aggregate_id string, payload string, target_adapter string, status string, "
    "attempts bigint, next_attempt_at timestamp, error_log string, created_at timestamp, updated_at timestamp"
)
ERP_ORDERS = _schema("id bigint, state string, partner_name string, note string")
ERP_LINES = _schema("order_id bigint, position bigint, product_id bigint, product_uom_qty double")
ERP_PRODUCTS = _schema("id bigint, default_code string, name string, list_price double")
RESPONSES = _schema(
    "outbox_id bigint, seq bigint, target_adapter string, ts timestamp, duration_seconds double, "
    "status_code bigint, body string, transport_error string"
)
PUSH_REPLIES = _schema(
    "order_id bigint, target_adapter string, seq bigint, ts timestamp, duration_seconds double, "
    "status_code bigint, body string, transport_error string"
)
CALLS = _schema(
    "ts timestamp, api_token string, tool string, params string, scope string, error_class string, "
    "error_message string, elapsed_seconds double"
)
SAMPLES = _schema("ts timestamp, metric string, labels string, value double")

AUDIT_LOG = _schema(
    "ts timestamp, user_id string, tool_name string, params_json string, scope_used string, "
    "result_status string, error_message string, latency_ms bigint"
)

TABLES: dict[str, StructType] = {
    "deliveries": DELIVERIES,
    "webhook_log": WEBHOOK_LOG,
    "raw_webhooks": RAW_WEBHOOKS,
    "order_state": ORDER_STATE,
    "raw_orders": RAW_ORDERS,
    "outbox": OUTBOX,
    "erp_orders": ERP_ORDERS,
    "erp_lines": ERP_LINES,
    "erp_products": ERP_PRODUCTS,
    "responses": RESPONSES,
    "push_replies": PUSH_REPLIES,
    "calls": CALLS,
    "samples": SAMPLES,
    "audit_log": AUDIT_LOG,
}

# Model contracts: column names and types in order, and the columns that may not be null.
MODEL_CONTRACTS: dict[str, tuple[StructType, tuple[str, ...]]] = {
    "orders_normalized": (
        RAW_ORDERS,
        ("internal_id", "marketplace", "status", "created_at", "updated_at", "ingested_at"),
    ),
    "events_normalized": (
        _schema("id bigint, event_id string, source string, received_at timestamp, ingested_at timestamp"),
        ("id", "event_id", "source", "received_at", "ingested_at"),
    ),
    "sla_by_marketplace": (
        _schema(
            "marketplace string, total_synced bigint, avg_sync_seconds double, p50_sync_seconds double, "
            "p95_sync_seconds double, max_sync_seconds double"
        ),
        ("marketplace", "total_synced"),
    ),
    "error_trends": (
        _schema(
            "order_date date, marketplace string, total_orders bigint, cancelled bigint, "
            "cancellation_rate_pct double"
        ),
        ("order_date", "marketplace", "total_orders"),
    ),
    "daily_throughput": (
        _schema("date date, marketplace string, webhooks_received bigint, orders_created bigint"),
        ("date", "marketplace", "webhooks_received", "orders_created"),
    ),
    "dlq_root_causes": (
        _schema(
            "marketplace string, status string, stuck_orders bigint, oldest_stuck_at timestamp, "
            "newest_stuck_at timestamp, max_age_hours bigint"
        ),
        ("marketplace", "status", "stuck_orders"),
    ),
}
