"""Drift between order state and the ERP, and its repair.

An order delivered on its marketplace must carry the delivered marker in its ERP
note. Detection is a semi-join of the ERP table against delivered orders; repair is a
left join that rewrites the note of drifted rows and leaves everything else as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.config import DELIVERED_MARKER


def delivered_erp_ids(order_state: DataFrame) -> DataFrame:
    """ERP ids of orders whose status is exactly ``delivered``."""
    return order_state.where((F.col("status") == "delivered") & F.col("odoo_order_id").isNotNull()).select(
        F.col("odoo_order_id").alias("id")
    )


def detect_drift(order_state: DataFrame, erp_orders: DataFrame) -> DataFrame:
    """``odoo_order_id, note`` of ERP orders of delivered orders lacking the exact marker.

    A NULL note is drift; ERP ids missing from the ERP table are skipped.
    """
    return (
        erp_orders.join(delivered_erp_ids(order_state), "id", "left_semi")
        .where(~F.col("note").eqNullSafe(F.lit(DELIVERED_MARKER)))
        .select(F.col("id").alias("odoo_order_id"), "note")
    )


def apply_reconciliation(erp_orders: DataFrame, drift: DataFrame) -> DataFrame:
    """The ERP table with the marker written into the note of every drifted order."""
    fixed = drift.select(F.col("odoo_order_id").alias("id"), F.lit(True).alias("_fix")).dropDuplicates(["id"])
    return erp_orders.join(fixed, "id", "left").select(
        "id",
        "state",
        "partner_name",
        F.when(F.col("_fix"), F.lit(DELIVERED_MARKER)).otherwise(F.col("note")).alias("note"),
    )


def note_updates(drift: DataFrame) -> DataFrame:
    """``id, note`` rows that set the marker on drifted ERP orders, for a keyed update."""
    return drift.select(F.col("odoo_order_id").alias("id"), F.lit(DELIVERED_MARKER).alias("note")).dropDuplicates(["id"])
