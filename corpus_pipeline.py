"""From raw documents to packed training sequences, in five stages.

``STAGES`` lists the stages in order. Each takes ``(spark, docs, root)``, where ``docs`` is
what the stage before kept and ``root`` the folder of the input tables, and returns a
DataFrame. All but the last return the columns they got. ``run`` writes every stage as
Parquet before the next one reads it, so a failure costs one stage at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm import mixing, ngram_join, packing, quality_model, secret_scan
from orderflow.sources.scratch import Scratch


def _beside_own_columns(docs: DataFrame, stage: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Run ``stage`` and return the columns of ``docs``, whatever columns the stage adds.

    Columns that the stages do not work on get private names meanwhile, so that an operator's
    column of the same name does not replace them.
    """
    private = {c: f"_own_{k}" for k, c in enumerate(docs.columns) if c not in ("doc_id", "text", "lang", "source")}
    own = docs.withColumnsRenamed(private)
    return stage(own).select(*own.columns).withColumnsRenamed({p: c for c, p in private.items()})


def keep_good_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that read unlike trusted ones."""
    trusted = quality_model.trusted_documents(spark.read.parquet(f"{root}/labels.parquet"))
    return _beside_own_columns(docs, lambda own: quality_model.judge_quality(own, trusted).where("keep"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of every group of near copies: the one with the smallest id.

    Texts that share an id are documents of their own. Rows without an id come last. Of rows
    that repeat both id and text one stays.
    """
    scratch = Scratch(spark, "near-duplicates")
    keyed = docs.withColumn("_key", F.xxhash64("doc_id", "text"))
    ids = keyed.select("_key", F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("_id"))
    groups = ngram_join.similar_documents(keyed, key="_key")
    # Only groups of several documents, which the smallest key of each is part of.
    linked = scratch.store(groups.where("component_id != _key").select("_key", "component_id"), "linked")
    members = linked.union(linked.select(F.col("component_id").alias("_key"), "component_id")).distinct()
    first = members.join(ids, "_key").groupBy("component_id").agg(F.min(F.struct("_id", "_key"))["_key"].alias("_first"))
    extra = members.join(first, "component_id").where("_key != _first").select("_key")
    repeated = scratch.store(ids.groupBy("_key").count().where("count > 1").select("_key"), "repeated")
    left = keyed.join(scratch.store(extra, "extra"), "_key", "left_anti")
    once = left.join(repeated, "_key", "left_semi").dropDuplicates(["_key"])
    return left.join(repeated, "_key", "left_anti").unionByName(once).select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace every credential found by a placeholder; ``n_chars``, where there is one, follows."""

    def redact(own: DataFrame) -> DataFrame:
        found = secret_scan.scan_secrets(own)
        return found.withColumn("text", secret_scan.redact(F.col("text"), F.col("secret_spans")))

    clean = _beside_own_columns(docs, redact)
    return clean.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else clean


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights."""
    copies = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    return _beside_own_columns(docs, lambda own: mixing.mix_sources(own).select(*own.columns, copies))


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Tokenize and pack into training sequences."""
    return packing.pack_documents(docs, packing.default_tokenizer())


STAGES = [
    ("quality", keep_good_text),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table below ``root``."""
    scratch = Scratch(spark, "pipeline")
    docs, before = spark.read.parquet(f"{root}/documents.parquet"), None
    for name, stage in STAGES:
        docs = scratch.store(stage(spark, docs, root), name)
        if before:
            scratch.drop(before)
        before = name
    return docs
