"""Serial ids for new rows, assigned in parallel.

Operational tables use serial ids (outbox, log, internal order ids), and the outbox
worker picks rows in id order. New rows therefore get ``start + 1, start + 2, ...`` in
the order of a key. A global ``row_number`` would pull every row into one task, so the
rows are range-partitioned on the key, numbered inside each partition, and shifted by
the row count of all earlier partitions. Only one count per partition reaches the
driver-side plan, a table whose size is bounded by the partition count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderflow.sources.tables import materialize


def max_id(df: DataFrame, column: str) -> int:
    """Largest existing id, or 0 for an empty table (one scalar aggregate)."""
    value = df.agg(F.max(column)).first()[0]
    return int(value) if value is not None else 0


def assign_ids(df: DataFrame, order_by: list[str | Column], start: int, id_col: str) -> DataFrame:
    """Add ``id_col`` = ``start`` + 1-based rank of each row in ``order_by`` order.

    The key in ``order_by`` should be unique so the numbering is deterministic. The
    partition and position of every row are written out once, so every later read sees
    the same numbers, even after a lost executor forces recomputation.
    """
    ranged = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
    )
    per_part = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = per_part.select(
        "_part",
        F.coalesce(
            F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    local = F.col("_pos") - F.shiftleft(F.col("_part").cast("long"), 33)
    return (
        ranged.join(F.broadcast(offsets), "_part")
        .withColumn(id_col, F.lit(start) + F.col("_offset") + local + 1)
        .drop("_part", "_pos", "_offset")
    )
