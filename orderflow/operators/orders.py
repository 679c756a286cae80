"""Order state: fold normalized changes into one row per marketplace order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.sources.ids import assign_ids, max_id

KEY = ["marketplace", "marketplace_order_id"]
STATE_COLUMNS = [
    "internal_id",
    "odoo_order_id",
    "marketplace",
    "marketplace_order_id",
    "status",
    "last_sync_at",
    "created_at",
    "updated_at",
]


def latest_changes(changes: DataFrame) -> DataFrame:
    """Summary of the changes per order key: the last one by ``seq`` and the first one's time.

    ``max_by``/``min_by`` aggregate map-side, so an order with a huge share of all
    events still costs one partial row per task before the shuffle. It does not matter in
    which order the changes are read, nor whether some are read twice.
    """
    return changes.groupBy(*KEY).agg(
        F.max_by(F.struct("status", "odoo_order_id", "processed_at"), F.col("seq")).alias("last"),
        F.max("seq").alias("last_seq"),
        F.min_by(F.col("processed_at"), F.col("seq")).alias("first_processed_at"),
        F.min("seq").alias("first_seq"),
    )


def merge_latest(summaries: DataFrame) -> DataFrame:
    """One summary per order key from several of ``latest_changes``, which may overlap."""
    return summaries.groupBy(*KEY).agg(
        F.max_by("last", "last_seq").alias("last"),
        F.max("last_seq").alias("last_seq"),
        F.min_by("first_processed_at", "first_seq").alias("first_processed_at"),
        F.min("first_seq").alias("first_seq"),
    )


def upsert_orders(state: DataFrame, changes: DataFrame) -> DataFrame:
    """New order state after applying ``changes``; see ``apply_latest`` for the rules.

    ``changes`` has ``marketplace, marketplace_order_id, odoo_order_id, status, seq,
    processed_at``.
    """
    return apply_latest(state, latest_changes(changes))


def apply_latest(state: DataFrame, latest: DataFrame) -> DataFrame:
    """New order state after the changes that ``latest`` sums up.

    The change with the highest ``seq`` sets status, ERP id (a NULL
    erases a known one), ``last_sync_at`` and ``updated_at``. Existing orders keep
    ``internal_id`` and ``created_at``; state rows without a marketplace id never match.
    New keys get ``created_at`` from their first change and fresh serial ids.
    Applying the same changes twice gives the same state.
    """
    keyed = state.where(F.col("marketplace_order_id").isNotNull())
    unkeyed = state.where(F.col("marketplace_order_id").isNull()).select(*STATE_COLUMNS)

    has_change = F.col("last").isNotNull()
    updated = keyed.join(latest, KEY, "left").select(
        "internal_id",
        F.when(has_change, F.col("last.odoo_order_id")).otherwise(F.col("odoo_order_id")).alias("odoo_order_id"),
        *KEY,
        F.when(has_change, F.col("last.status")).otherwise(F.col("status")).alias("status"),
        F.when(has_change, F.col("last.processed_at")).otherwise(F.col("last_sync_at")).alias("last_sync_at"),
        "created_at",
        F.when(has_change, F.col("last.processed_at")).otherwise(F.col("updated_at")).alias("updated_at"),
    )
    # The changes are the smaller side: they find their known keys first, so that the
    # anti-join never moves the state, and both joins can broadcast a small batch.
    known = keyed.select(*KEY).join(latest.select(*KEY), KEY, "left_semi")
    fresh = latest.join(known, KEY, "left_anti").select(
        F.col("last.odoo_order_id").alias("odoo_order_id"),
        *KEY,
        F.col("last.status").alias("status"),
        F.col("last.processed_at").alias("last_sync_at"),
        F.col("first_processed_at").alias("created_at"),
        F.col("last.processed_at").alias("updated_at"),
        "first_seq",
    )
    fresh = assign_ids(fresh, ["first_seq"], max_id(state, "internal_id"), "internal_id").select(*STATE_COLUMNS)
    return updated.unionByName(fresh).unionByName(unkeyed)


def upsert_counts(changes: DataFrame) -> DataFrame:
    """Upserts by marketplace (one per applied change), the subscriber's counter."""
    return changes.groupBy("marketplace").agg(F.count(F.lit(1)).alias("upserts"))
