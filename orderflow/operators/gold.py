"""Gold marts over silver: sync latency, cancellations, throughput and stuck orders.

All marts aggregate first and join (if at all) only the small aggregated sides.
Rounded figures are computed from integers, so they do not depend on how a
floating-point mean happens to round.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderflow.config import STUCK_STATUSES, SYNCED_STATUSES
from orderflow.functions.timefmt import hours_between, seconds_between, utc_literal
from orderflow.operators.silver import order_key, orders_normalized


def _round_ratio(numerator: Column, denominator: Column, scale: int) -> Column:
    """``numerator / denominator`` rounded half away from zero to ``scale`` decimals, exactly."""
    factor = 10**scale
    scaled = F.call_function("div", F.abs(numerator) * F.lit(2 * factor) + denominator, denominator * F.lit(2))
    return (F.signum(numerator) * scaled / F.lit(factor)).cast("double")


def synced_orders(orders: DataFrame) -> DataFrame:
    """Synced orders with whole seconds from creation to last sync (truncated, may be negative)."""
    return orders.where(
        F.col("last_sync_at").isNotNull() & F.col("status").isin(*SYNCED_STATUSES)
    ).select("marketplace", seconds_between(F.col("created_at"), F.col("last_sync_at")).alias("sync_seconds"))


QUANTILES = {"p50": (1, 2), "p95": (19, 20)}
RANGE_SECONDS = 3600


def exact_quantiles(counts: DataFrame) -> DataFrame:
    """``marketplace, p50, p95``: the smallest values whose cumulative share reaches the quantile.

    ``counts`` has ``marketplace, sync_seconds, n``. Values are first counted in ranges of an
    hour, which tell the range that each quantile lies in; only the values of that range are
    then put in order. So no task holds all values of a marketplace.
    """
    in_range = F.floor(F.col("sync_seconds") / RANGE_SECONDS)
    ranges = counts.groupBy("marketplace", in_range.alias("range")).agg(F.sum("n").alias("n"))
    up_to = Window.partitionBy("marketplace").orderBy("range")
    placed = ranges.select(
        F.col("marketplace").alias("_marketplace"),
        F.col("range").alias("_range"),
        (F.sum("n").over(up_to) - F.col("n")).alias("before"),
        F.sum("n").over(up_to).alias("after"),
        F.sum("n").over(Window.partitionBy("marketplace")).alias("total"),
    )
    wanted = F.array(*[F.struct(F.lit(q).alias("quantile"), F.lit(a).alias("part"), F.lit(b).alias("of")) for q, (a, b) in QUANTILES.items()])
    placed = placed.select("*", F.inline(wanted)).where("before * of < total * part AND after * of >= total * part")
    near = counts.join(placed, F.col("marketplace").eqNullSafe(F.col("_marketplace")) & (in_range == F.col("_range")))
    in_order = Window.partitionBy("marketplace", "quantile").orderBy("sync_seconds")
    reached = near.withColumn("_sum", F.col("before") + F.sum("n").over(in_order)).where("_sum * of >= total * part")
    return reached.groupBy("marketplace").agg(
        *[F.min(F.when(F.col("quantile") == q, F.col("sync_seconds"))).alias(q) for q in QUANTILES]
    )


def sla_by_marketplace(orders: DataFrame, exact: bool = False) -> DataFrame:
    """Per marketplace: count, mean (1 decimal), p50, p95 and max of sync seconds.

    With ``exact`` the quantiles are those of ``exact_quantiles``; otherwise they come from the
    ``percentile_approx`` sketch, whose rank error is far below 1% of the count.
    """
    s, n = F.col("sync_seconds"), F.col("n")
    synced = synced_orders(orders).withColumn("n", F.lit(1).cast("long"))
    if exact:
        synced = counts = synced.groupBy("marketplace", "sync_seconds").agg(F.sum("n").alias("n"))
    sketch = [] if exact else [F.percentile_approx(s, [0.5, 0.95], 10000).alias("_q")]
    found = synced.groupBy("marketplace").agg(F.sum("n").alias("total_synced"), F.sum(s * n).alias("_sum"), F.max(s).alias("_max"), *sketch)
    if exact:
        quantiles = exact_quantiles(counts).withColumnRenamed("marketplace", "_marketplace")
        found = found.join(quantiles, F.col("marketplace").eqNullSafe(F.col("_marketplace")))
    else:
        found = found.withColumns({"p50": F.col("_q")[0], "p95": F.col("_q")[1]})
    return found.select(
        "marketplace",
        "total_synced",
        _round_ratio(F.col("_sum"), F.col("total_synced"), 1).alias("avg_sync_seconds"),
        F.col("p50").cast("double").alias("p50_sync_seconds"),
        F.col("p95").cast("double").alias("p95_sync_seconds"),
        F.col("_max").cast("double").alias("max_sync_seconds"),
    )


def sla_lookup(sla: DataFrame, marketplace: str) -> DataFrame:
    """One marketplace's SLA row without the maximum. All-time figures; no window applies."""
    return sla.where(F.col("marketplace") == marketplace).select(
        "marketplace", "total_synced", "avg_sync_seconds", "p50_sync_seconds", "p95_sync_seconds"
    )


def error_trends(orders: DataFrame) -> DataFrame:
    """Orders, cancellations and cancellation rate (2 decimals) per UTC creation date and marketplace."""
    agg = orders.groupBy(F.to_date("created_at").alias("order_date"), "marketplace").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_if(F.col("status") == "cancelled").alias("cancelled"),
    )
    return agg.select(
        "order_date",
        "marketplace",
        "total_orders",
        "cancelled",
        _round_ratio(F.col("cancelled") * 100, F.col("total_orders"), 2).alias("cancellation_rate_pct"),
    ).orderBy(F.col("order_date").desc(), "marketplace")


def daily_throughput(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Webhooks received and orders created per UTC date and marketplace; a missing side is 0."""
    hooks = events.groupBy(F.to_date("received_at").alias("date"), F.col("source").alias("marketplace")).agg(
        F.count(F.lit(1)).alias("webhooks_received")
    )
    made = orders.groupBy(F.to_date("created_at").alias("date"), "marketplace").agg(
        F.count(F.lit(1)).alias("orders_created")
    )
    return (
        hooks.join(made, ["date", "marketplace"], "full")
        .select(
            "date",
            "marketplace",
            F.coalesce("webhooks_received", F.lit(0)).cast("long").alias("webhooks_received"),
            F.coalesce("orders_created", F.lit(0)).cast("long").alias("orders_created"),
        )
        .orderBy(F.col("date").desc(), "marketplace")
    )


def dlq_root_causes(orders: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Never-synced pending or cancelled orders per marketplace and status, largest count first."""
    stuck = orders.where(F.col("last_sync_at").isNull() & F.col("status").isin(*STUCK_STATUSES))
    agg = stuck.groupBy("marketplace", "status").agg(
        F.count(F.lit(1)).alias("stuck_orders"),
        F.min("created_at").alias("oldest_stuck_at"),
        F.max("created_at").alias("newest_stuck_at"),
    )
    return agg.withColumn(
        "max_age_hours", hours_between(F.col("oldest_stuck_at"), utc_literal(as_of))
    ).orderBy(F.col("stuck_orders").desc(), "marketplace", "status")


def order_latency(raw_orders: DataFrame, events: DataFrame) -> DataFrame:
    """Per order, the seconds from its first webhook to its creation and on to its last sync.

    ``events`` are the normalized events of the bronze webhooks. Returns ``marketplace,
    order_key, status, first_webhook_at, webhook_to_creation_seconds, creation_to_sync_seconds``;
    seconds are truncated toward zero and NULL where an end is missing.
    """
    first = events.where(F.col("reason").isNull()).groupBy("marketplace", "marketplace_order_id").agg(
        F.min("received_at").alias("first_webhook_at")
    )
    return orders_normalized(raw_orders).join(first, ["marketplace", "marketplace_order_id"], "left").select(
        "marketplace",
        order_key().alias("order_key"),
        "status",
        "first_webhook_at",
        seconds_between(F.col("first_webhook_at"), F.col("created_at")).alias("webhook_to_creation_seconds"),
        seconds_between(F.col("created_at"), F.col("last_sync_at")).alias("creation_to_sync_seconds"),
    )
