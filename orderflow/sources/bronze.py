"""Incremental bronze loads from the operational tables into the warehouse.

Bronze is append-only. A load reads the table's high watermark (one scalar), copies
the operational rows strictly after it and stamps them with one load time. Rows at
or before the watermark are skipped even if they were never loaded; silver absorbs
the repeats a backfill creates. Appends are partitioned by the load date, so later
reads prune whole days.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.functions.timefmt import to_utc, utc_literal
from orderflow.sources.schemas import RAW_ORDERS, RAW_WEBHOOKS
from orderflow.sources.tables import Workspace

PARTITION = "ingest_date"


@dataclass
class Load:
    """Rows a load appended (as a DataFrame over its inputs) and how many were written."""

    table: str
    rows: DataFrame
    written: int


def watermark_value(df: DataFrame, column: str) -> dt.datetime | None:
    """Latest value of ``column`` in UTC; None for an empty table.

    Fetched as microseconds: a timestamp would arrive in the driver's own time zone.
    """
    micros = df.agg(F.unix_micros(F.max(column))).first()[0]
    return None if micros is None else dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=micros)


def high_watermarks(raw_webhooks: DataFrame, raw_orders: DataFrame) -> DataFrame:
    """``table, watermark``: max ``received_at`` of raw_webhooks and max ``updated_at`` of raw_orders."""
    hooks = raw_webhooks.agg(F.max("received_at").alias("watermark")).select(
        F.lit("raw_webhooks").alias("table"), "watermark"
    )
    orders = raw_orders.agg(F.max("updated_at").alias("watermark")).select(
        F.lit("raw_orders").alias("table"), "watermark"
    )
    return hooks.unionByName(orders)


def _after(df: DataFrame, column: str, cutoff: dt.datetime | None) -> DataFrame:
    return df if cutoff is None else df.where(F.col(column) > utc_literal(cutoff))


def append_load(ws: Workspace, table: str, rows: DataFrame, as_of: dt.datetime) -> Load:
    """Append rows to a bronze table, stamped with the load time."""
    stamped = rows.withColumn("ingested_at", utc_literal(as_of))
    written = ws.append(stamped.withColumn(PARTITION, F.to_date("ingested_at")), table, [PARTITION])
    return Load(table, stamped, written)


def load_webhooks(ws: Workspace, as_of: dt.datetime | str, since: dt.datetime | None = None) -> Load:
    """Copy log rows received after the watermark (or ``since``) into raw_webhooks."""
    as_of = to_utc(as_of)
    cutoff = since if since is not None else watermark_value(ws.read("raw_webhooks", missing_ok=True), "received_at")
    rows = _after(ws.read("webhook_log"), "received_at", cutoff).select(
        *[c for c in RAW_WEBHOOKS.fieldNames() if c != "ingested_at"]
    )
    return append_load(ws, "raw_webhooks", rows, as_of)


def load_orders(ws: Workspace, as_of: dt.datetime | str, since: dt.datetime | None = None) -> Load:
    """Append order snapshots updated after the watermark (or ``since``) to raw_orders."""
    as_of = to_utc(as_of)
    cutoff = since if since is not None else watermark_value(ws.read("raw_orders", missing_ok=True), "updated_at")
    rows = _after(ws.read("order_state"), "updated_at", cutoff).select(
        *[c for c in RAW_ORDERS.fieldNames() if c != "ingested_at"]
    )
    return append_load(ws, "raw_orders", rows, as_of)


def backfill(ws: Workspace, from_date: dt.date, as_of: dt.datetime | str) -> DataFrame:
    """Reload both bronze tables from UTC midnight of ``from_date`` (exclusive).

    Stored watermarks are ignored and nothing is deleted, so rows already loaded are
    appended again. Returns ``table, rows`` appended per table.
    """
    cutoff = dt.datetime(from_date.year, from_date.month, from_date.day, tzinfo=dt.timezone.utc)
    loads = [load_webhooks(ws, as_of, since=cutoff), load_orders(ws, as_of, since=cutoff)]
    return ws.spark.createDataFrame([(x.table, x.written) for x in loads], "table string, rows bigint")
