"""Mix sources to target weights by systematic sampling.

A source's documents all get the same expected number of copies: its target over its size.
Adding these up along the source and starting from one random offset, a document is taken
once for every whole number its interval crosses. Documents are lined up by size, so that
every size is taken in proportion and the words taken come close to the target.

The running count needs no task that sees a whole source: rows are range-partitioned and
numbered per partition, and a small table of partition counts shifts the numbers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderflow.sources.scratch import Scratch

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST = 2.0
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str | Column) -> Column:
    """Runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def share_out(sizes: Sequence[int], weights: Sequence[float], share: float = SHARE, most: float = MOST) -> list[float]:
    """Targets that add up to ``share`` of all sizes in proportion to ``weights``.

    None exceeds ``most`` times its size; what is over goes to the others by weight.
    """
    targets = [0.0] * len(sizes)
    open_ones = [k for k, size in enumerate(sizes) if size > 0]
    left = min(share, most) * sum(sizes)
    while open_ones:
        unit = left / sum(weights[k] for k in open_ones)
        full = [k for k in open_ones if unit * weights[k] >= most * sizes[k]]
        for k in full or open_ones:
            targets[k] = most * sizes[k] if full else unit * weights[k]
        if not full:
            break
        left -= sum(targets[k] for k in full)
        open_ones = [k for k in open_ones if k not in set(full)]
    return targets


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    share: float = SHARE,
    most: float = MOST,
    seed: int = 0,
    size: Column | None = None,
    key: str = "doc_id",
    source: str = "source",
) -> DataFrame:
    """``docs`` with ``size`` in words, ``source_size``, ``target`` and ``copies``.

    Sources take ``weights`` in turn, in code point order with null last; one row per source
    reaches the driver. ``size`` defaults to the words of ``text``; null texts have none. Copies never exceed ``most`` rounded up, and
    a rerun takes the same. Rows that are equal in every way may differ in their copies.
    Columns of these names are replaced.
    """
    scratch = Scratch(docs.sparkSession, "mixing")
    sized = docs.withColumn("size", word_count("text") if size is None else size)
    order = [F.col(source), F.col("size"), F.xxhash64(F.lit(seed), key), F.col(key)]
    lined_up = scratch.store(
        sized.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_place", F.monotonically_increasing_id()),
        "lined-up",
    )
    counts = lined_up.groupBy(F.col(source).alias("_source"), "_part").agg(
        F.count(F.lit(1)).alias("_rows"), F.min("_place").alias("_first"), F.sum("size").alias("_words")
    )
    counts = scratch.store(counts, "counts")
    totals = counts.groupBy("_source").agg(F.sum("_words")).collect()
    totals.sort(key=lambda r: (r[0] is None, r[0] or ""))
    turn = [weights[k % len(weights)] for k in range(len(totals))]
    goals = share_out([r[1] for r in totals], turn, share, most)
    plan = docs.sparkSession.createDataFrame(
        [(r[0], r[1], goal) for r, goal in zip(totals, goals, strict=True)],
        f"_source {dict(docs.dtypes)[source]}, source_size long, target double",
    )
    before = F.sum("_rows").over(Window.partitionBy("_source").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    # One row per source and partition that holds it: as few as sources and partitions together.
    starts = (
        counts.withColumn("_before", F.coalesce(before, F.lit(0)) - F.col("_first"))
        .join(F.broadcast(plan.withColumnRenamed("_source", "_s")), F.col("_source").eqNullSafe(F.col("_s")))
        .select("_source", F.col("_part").alias("_p"), "_before", "source_size", "target")
    )
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    offset = F.pmod(F.xxhash64(F.lit(seed + 1), source), F.lit(1 << 40)) / F.lit(float(1 << 40))
    rank = F.col("_place") + F.col("_before")
    return (
        lined_up.drop("source_size", "target", "copies")
        .join(F.broadcast(starts), F.col(source).eqNullSafe(F.col("_source")) & (F.col("_part") == F.col("_p")))
        .withColumn("copies", F.floor((rank + 1) * rate + offset) - F.floor(rank * rate + offset))
        .drop("_part", "_place", "_source", "_p", "_before")
    )


def mixing_job(spark: SparkSession, root: str) -> DataFrame:
    """How many words the mix takes of every row of ``documents``."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "source", word_count("text").alias("size"))
    taken = (F.col("size") * F.col("copies")).alias("taken")
    return mix_sources(docs, size=F.col("size")).select("doc_id", "size", "source_size", "target", taken)
