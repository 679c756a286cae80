"""Silver models: the latest bronze snapshot of each order and each webhook event.

Bronze tables are append-only and repeat rows (double loads, backfills, history), so
silver keeps one row per entity. "Latest" is a top-1 per key; it is written as a
``max`` over a struct whose leading fields are the ordering, which Spark aggregates
partially before the shuffle. A key that holds a third of all rows therefore never
lands whole in one task, unlike a ``row_number`` window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ORDER_COLUMNS = [
    "internal_id",
    "odoo_order_id",
    "marketplace",
    "marketplace_order_id",
    "status",
    "last_sync_at",
    "created_at",
    "updated_at",
    "ingested_at",
]
EVENT_COLUMNS = ["id", "event_id", "source", "received_at", "ingested_at"]


def _latest(df: DataFrame, keys: list, order: list[str], payload: list[str]) -> DataFrame:
    rest = [c for c in payload if c not in order]
    best = F.max(F.struct(*[F.col(c) for c in order + rest])).alias("_best")
    # Grouping columns come from the grouping itself, so that filters on them reach the scan.
    return df.groupBy(*keys).agg(best).select(*[F.col(c) if c in keys else F.col("_best." + c).alias(c) for c in payload])


def orders_normalized(raw_orders: DataFrame) -> DataFrame:
    """One row per ``(marketplace, coalesce(marketplace_order_id, internal_id text))``.

    The winner has the latest ``updated_at``, then ``ingested_at``, then the highest
    ``internal_id``, then the latest sync; exact repeats count once. The fallback key can merge an order
    without marketplace id into one whose marketplace id is the same digits; that is
    intended.
    """
    return _latest(
        raw_orders.select(*ORDER_COLUMNS, order_key().alias("_key")),
        ["marketplace", "_key"],
        ["updated_at", "ingested_at", "internal_id", "last_sync_at"],
        ORDER_COLUMNS,
    )


def order_key() -> Column:
    """What identifies an order within its marketplace: its id there, else the internal id."""
    return F.coalesce(F.col("marketplace_order_id"), F.col("internal_id").cast("string"))


def order_status_history(raw_orders: DataFrame) -> DataFrame:
    """The periods in which each order kept one status.

    Returns ``marketplace, order_key, status, valid_from, valid_to``; the last period of an order
    is open. Of several snapshots of one ``updated_at`` the latest load counts, then the highest
    ``internal_id``. Repeats are merged before the shuffle that orders the snapshots.
    """
    key = ["marketplace", "order_key"]
    snapshots = raw_orders.groupBy("marketplace", order_key().alias("order_key"), "updated_at").agg(
        F.max(F.struct("ingested_at", "internal_id", "status"))["status"].alias("status")
    )
    in_time = Window.partitionBy(*key).orderBy("updated_at")
    changed = snapshots.withColumn("_before", F.lag("status").over(in_time)).where(
        F.col("_before").isNull() | (F.col("_before") != F.col("status"))
    )
    return changed.select(
        *key, "status", F.col("updated_at").alias("valid_from"), F.lead("updated_at").over(in_time).alias("valid_to")
    )


def events_normalized(raw_webhooks: DataFrame) -> DataFrame:
    """One row per ``(source, event_id)``: latest ``received_at``, then ``ingested_at``, then id."""
    return _latest(
        raw_webhooks.select(*EVENT_COLUMNS),
        ["source", "event_id"],
        ["received_at", "ingested_at", "id"],
        EVENT_COLUMNS,
    )
