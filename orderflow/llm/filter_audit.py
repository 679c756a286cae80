"""What each filter of a chain really removes, for every order the filters could run in.

Five filters judge every document once. Documents that fail the same filters form a cell of
a few counts, so the audit of all orders never touches a text again. A recursive query then
extends chains of filters by every letter not used yet; each level of it says which cells the
new filter removes and which ones an earlier filter had removed before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from orderflow.sources.scratch import Scratch

FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")

_STEPS = """
WITH RECURSIVE chains (filter_order, step, applied, mask, removed, redundant) AS (
    SELECT '', 0, 0, mask, false, false FROM (SELECT DISTINCT mask FROM {cells})
    UNION ALL
    SELECT
        concat(filter_order, substring('{filters}', place + 1, 1)),
        step + 1,
        applied | shiftleft(1, place),
        mask,
        mask & shiftleft(1, place) <> 0 AND mask & applied = 0,
        mask & shiftleft(1, place) <> 0 AND mask & applied <> 0
    FROM chains LATERAL VIEW explode(sequence(0, {last})) AS place
    WHERE applied & shiftleft(1, place) = 0
)
SELECT * FROM chains WHERE step > 0
"""


def failures(text: Column) -> Column:
    """Bits of the filters A to D that a text fails; null counts as empty.

    A: fewer than 200 words. B: under half of the words are different. C: over 3% of the
    characters are capitals A-Z. D: holds one of ``#$%&*|``.
    """
    body = F.coalesce(text.cast("string"), F.lit(""))
    words = F.array_remove(F.split(body, r"[\x20\x09-\x0D]+"), "")
    size = F.size(words)
    capitals = F.length(body) - F.length(F.regexp_replace(body, "[A-Z]+", ""))
    failed = [
        size < 200,
        100 * F.size(F.array_distinct(words)) < 50 * size,
        100 * capitals.cast("long") > 3 * F.length(body),
        body.rlike("[#$%&*|]"),
    ]
    return sum((f.cast("int") * (1 << k) for k, f in enumerate(failed)), F.lit(0))


def filter_cells(
    docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", part: str = "lang"
) -> DataFrame:
    """Documents per ``part`` and set of failed filters: ``part, mask, docs, good, toxic``.

    Filter E fails for every copy of a text but the one with the smallest id; rows without an
    id come last, and of rows that repeat an id and text one passes. Copies are counted before
    they meet, so a text in a third of all rows costs no task more than others. Repeated
    labels of a document count once.
    """
    marks = labels.groupBy(F.col(key).alias("_id")).agg(
        F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).cast("long").alias("_good"),
        F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).cast("long").alias("_toxic"),
    )
    judged = docs.select(
        F.col(key).alias("_id"),
        F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
        failures(F.col(text)).alias("mask"),
        F.sha2(F.coalesce(F.col(text).cast("string"), F.lit("")).cast("binary"), 256).alias("_digest"),
    ).join(marks, "_id", "left")
    good, toxic = F.coalesce("_good", F.lit(0)), F.coalesce("_toxic", F.lit(0))
    first = F.coalesce(F.col("_id").cast("long"), F.lit(2**63 - 1))
    alike = judged.groupBy("_digest", "part", "mask", good.alias("_good"), toxic.alias("_toxic")).agg(
        F.count(F.lit(1)).alias("_rows"), F.min(first).alias("_first")
    )
    order = Window.partitionBy("_digest").orderBy("_first", "part", "_good", "_toxic")
    original = (F.row_number().over(order) == 1).cast("long")
    split = alike.withColumn("_own", original).select(
        "part",
        "_good",
        "_toxic",
        F.inline(
            F.array(
                F.struct(F.col("mask"), F.col("_own").alias("n")),
                F.struct(F.col("mask").bitwiseOR(F.lit(COPY)).alias("mask"), (F.col("_rows") - F.col("_own")).alias("n")),
            )
        ),
    )
    return split.where("n > 0").groupBy("part", "mask").agg(
        F.sum("n").alias("docs"), F.sum(F.expr("n * _good")).alias("good"), F.sum(F.expr("n * _toxic")).alias("toxic")
    )


def audit_orders(cells: DataFrame) -> DataFrame:
    """Every step of every order of the filters, per ``part`` of ``filter_cells``.

    ``kept`` documents remain after the step and ``removed`` ones go in it; ``redundant`` ones
    fail its filter too, but had gone before. ``unique_fails`` fail no other filter.
    ``good_lost`` and ``toxic_lost`` are the labelled ones among the removed. ``shapley`` adds
    up what the filter removes over all orders. ``cells`` is read several times, so it should
    be stored.
    """
    spark = cells.sparkSession
    steps = spark.sql(_STEPS.replace("{filters}", FILTERS).replace("{last}", str(len(FILTERS) - 1)), cells=cells)

    def count(which: str, of: str = "docs") -> Column:
        return F.sum(F.expr(f"CASE WHEN {which} THEN {of} ELSE 0 END")).alias

    metrics = steps.join(cells, "mask").groupBy("part", F.col("filter_order").alias("_chain"), "step").agg(
        count("mask & applied = 0")("kept"),
        count("removed")("removed"),
        count("redundant")("redundant"),
        count(f"mask = shiftleft(1, instr('{FILTERS}', right(filter_order, 1)) - 1)")("unique_fails"),
        count("removed", "good")("good_lost"),
        count("removed", "toxic")("toxic_lost"),
    )
    orders = steps.where(F.col("step") == len(FILTERS)).select("filter_order").distinct()
    chains = orders.select("filter_order", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))).alias("_step"))
    chains = chains.withColumn("_chain", F.expr("left(filter_order, _step)")).drop("_step")
    same_filter = Window.partitionBy("part", F.expr("right(_chain, 1)"))
    return metrics.join(chains, "_chain").withColumn("shapley", F.sum("removed").over(same_filter)).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"
    )


def filter_audit_job(spark: SparkSession, root: str) -> DataFrame:
    """Audit of the five filters over ``documents``, per language."""
    docs, labels = (spark.read.parquet(f"{root}/{name}.parquet") for name in ("documents", "labels"))
    return audit_orders(Scratch(spark, "filter-audit").store(filter_cells(docs, labels), "cells"))
