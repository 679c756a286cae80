"""Orders and order lines from the ERP's JSON exports.

An export has one record per text line, as the ERP's own interface returns it: ``false``
stands for a missing value, and references are ``[id, label]`` pairs. Records are read by
their JSON types, so the text "false" stays text. A line that is no such record is damaged:
it is kept as it came, and never stops the import.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.functions import json as J

LINES = "array<struct<product_id:bigint,product_uom_qty:double>>"


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """The records of an export as text, ``record``."""
    return spark.read.option("lineSep", "\n").schema("record string").text(path)


def _parsed(export: DataFrame) -> DataFrame:
    """``record, doc, id``; ``id`` is NULL exactly for damaged records."""
    parsed = export.select("record", J.parse_object(F.col("record")).alias("doc"))
    number = J.field(F.col("doc"), "id")
    return parsed.withColumn("id", F.when(J.is_integer(number), F.try_variant_get(number, "$", "bigint")))


def _text(name: str) -> Column:
    value = F.try_variant_get("doc", f"$.{name}", "variant")
    return F.when(J.is_string(value), F.try_variant_get(value, "$", "string"))


def import_orders(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per undamaged order with its lines: ``id, state, partner_name, note, lines``.

    An order lists the ids of its lines by position; lines that no order lists appear nowhere.
    A missing product is NULL, and an order without lines has an empty list.
    """
    heads = _parsed(orders).where("id IS NOT NULL").select(
        "id",
        _text("state").alias("state"),
        _text("partner_id[1]").alias("partner_name"),
        _text("note").alias("note"),
        F.try_variant_get("doc", "$.order_line", "array<bigint>").alias("_lines"),
    )
    items = _parsed(lines).where("id IS NOT NULL").select(
        F.col("id").alias("_line"),
        F.struct(
            F.try_variant_get("doc", "$.product_id[0]", "bigint").alias("product_id"),
            F.try_variant_get("doc", "$.product_uom_qty", "double").alias("product_uom_qty"),
        ).alias("_item"),
    )
    listed = heads.select("id", F.posexplode("_lines").alias("_place", "_line")).join(items, "_line")
    found = listed.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("_place", "_item"))).alias("_found"))
    return heads.join(found, "id", "left").select(
        "id", "state", "partner_name", "note",
        F.coalesce(F.transform("_found", lambda x: x["_item"]), F.array()).cast(LINES).alias("lines"),
    )


def damaged_records(**exports: DataFrame) -> DataFrame:
    """``export, record`` of every damaged record of the named exports."""
    parts = [_parsed(df).where("id IS NULL").select(F.lit(name).alias("export"), "record") for name, df in exports.items()]
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    return found
