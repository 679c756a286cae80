"""Bring the warehouse level with the operational tables, and say which figures that changed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.operators import gold, quality, silver
from orderflow.sources import bronze
from orderflow.sources.schemas import ORDER_STATE, RAW_WEBHOOKS
from orderflow.sources.tables import Workspace

# Each mart with its published table, the columns of its key (day and status where it has them) and its figures.
MARTS = {
    "sla_by_marketplace_exact": (
        "sla_by_marketplace", None, None,
        ["total_synced", "avg_sync_seconds", "p50_sync_seconds", "p95_sync_seconds", "max_sync_seconds"],
    ),
    "error_trends": ("error_trends", "order_date", None, ["total_orders", "cancelled", "cancellation_rate_pct"]),
    "daily_throughput": ("daily_throughput", "date", None, ["webhooks_received", "orders_created"]),
    "dlq_root_causes": ("dlq_root_causes", None, "status", ["stuck_orders", "max_age_hours"]),
}
KEY = ["mart", "marketplace", "day", "status", "figure"]


def missing_rows(ws: Workspace) -> dict[str, DataFrame]:
    """What bronze lacks: logged webhooks by id, and order states that no snapshot equals in all columns."""
    hooks = ws.read("webhook_log").join(ws.read("raw_webhooks").select("id"), "id", "left_anti")
    states = ws.read("order_state").subtract(ws.read("raw_orders").select(*ORDER_STATE.fieldNames()))
    return {"raw_webhooks": hooks.select(*[c for c in RAW_WEBHOOKS.fieldNames() if c != "ingested_at"]), "raw_orders": states}


def figures(marts: dict[str, DataFrame]) -> DataFrame:
    """One row per figure of every mart: ``KEY, value``."""
    found = None
    for mart, (_, day, status, names) in MARTS.items():
        cells = F.array(*[F.struct(F.lit(n).alias("figure"), F.col(n).cast("double").alias("value")) for n in names])
        part = marts[mart].select(
            F.lit(mart).alias("mart"),
            "marketplace",
            (F.col(day) if day else F.lit(None)).cast("date").alias("day"),
            (F.col(status) if status else F.lit(None)).cast("string").alias("status"),
            F.inline(cells),
        )
        found = part if found is None else found.unionByName(part)
    return found


def changed_figures(before: DataFrame, after: DataFrame) -> DataFrame:
    """``KEY, before, after`` of every figure that differs; NULL where a side lacks it."""
    both = before.withColumn("_new", F.lit(False)).unionByName(after.withColumn("_new", F.lit(True)))
    sides = both.groupBy(*KEY).agg(
        F.max(F.when(~F.col("_new"), F.col("value"))).alias("before"), F.max(F.when(F.col("_new"), F.col("value"))).alias("after")
    )
    return sides.where("NOT before <=> after")


def resync_warehouse(ws: Workspace, as_of: dt.datetime | str) -> DataFrame:
    """Load everything that bronze lacks, whatever its age, and rebuild the marts in place.

    Returns the figures that changed. A mart whose new version breaks its contract keeps the
    old one, so its figures count as they were. Running it again finds nothing.
    """
    orders, events = silver.orders_normalized(ws.read("raw_orders")), silver.events_normalized(ws.read("raw_webhooks"))
    old = {
        "sla_by_marketplace_exact": gold.sla_by_marketplace(orders, exact=True),
        "error_trends": gold.error_trends(orders),
        "daily_throughput": gold.daily_throughput(events, orders),
        "dlq_root_causes": gold.dlq_root_causes(orders, as_of),
    }
    before = ws.overwrite(figures(old), "figures_before")
    missing = missing_rows(ws)
    # Both are written before either is appended, as appending changes what is missing.
    for table, rows in [(t, ws.overwrite(rows, f"missing_{t}")) for t, rows in missing.items()]:
        bronze.append_load(ws, table, rows, as_of)
    written = {r["table"] for r in quality.refresh_marts(ws, as_of, exact=True).collect() if r["rows"] is not None}
    kept = [mart for mart, (table, *_) in MARTS.items() if table not in written]
    new = {mart: old[mart].limit(0) if mart in kept else ws.marts.read(table) for mart, (table, *_) in MARTS.items()}
    return ws.overwrite(changed_figures(before.where(~F.col("mart").isin(kept)), figures(new)), "changed_figures")
