"""Master-data merge by business key (ERP products, partners).

A feed row whose key matches a target row updates that row in place and keeps its id;
with several matching target rows only the lowest id is updated. Unknown keys are
inserted with fresh serial ids. Several feed rows for one key apply in feed order, so
the last one wins. Supplied NULLs are written as NULLs (a presence flag, not
``coalesce``, decides what changes).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.sources.ids import assign_ids, max_id


def upsert_by_key(
    target: DataFrame, feed: DataFrame, key: str, columns: list[str], order: str, id_col: str = "id"
) -> DataFrame:
    """Merge ``feed`` into ``target`` on ``key``; ``order`` ranks feed rows (last wins)."""
    last = feed.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.max_by(F.struct(*columns), F.col(order)).alias("_new"), F.max(order).alias("_order")
    )
    lowest = target.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(id_col).alias("_match"))
    joined = last.join(lowest, key, "left")
    updates = joined.where(F.col("_match").isNotNull()).select(F.col("_match").alias(id_col), "_new")
    inserts = joined.where(F.col("_match").isNull()).select(key, "_order", *[F.col("_new." + c).alias(c) for c in columns])
    inserts = assign_ids(inserts, ["_order", key], max_id(target, id_col), id_col).drop("_order")
    merged = target.join(updates, id_col, "left").select(
        id_col,
        *[
            F.when(F.col("_new").isNotNull(), F.col("_new." + c)).otherwise(F.col(c)).alias(c) if c in columns else F.col(c)
            for c in target.columns
            if c != id_col
        ],
    )
    return merged.select(*target.columns).unionByName(inserts.select(*target.columns))
