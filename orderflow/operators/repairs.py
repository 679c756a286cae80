"""Applying the logged repair calls of operators to the outbox, in time order.

Calls change only the status of outbox rows, and a row that was reset stays open from then
on. So no call has to be replayed one after the other: what a call resets follows from the
time of the first call that reached each dead-lettered row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderflow.functions.text import py_int
from orderflow.operators.operations import audit_records, lookup_orders
from orderflow.sources.tables import materialize

REPLAY, RETRY, DRAIN = "replay_dlq_message", "retry_failed_sync", "drain_dlq"


def next_time(rows: DataFrame, since: str, times: DataFrame, found: str) -> DataFrame:
    """Add to each row the first ``ts`` of ``times`` at or after its ``since``, as ``found``.

    A bulk update gives very many rows one time, so the search runs over different times only.
    They are cut into hours, so that no task holds more than an hour of them. An hour without a
    later time takes the first one of the following hours, found over one row per hour. A row
    without a time finds none.
    """
    asked = rows.select(F.col(since).alias("_at"), F.lit(None).cast("timestamp").alias("_ts")).distinct()
    given = times.select(F.col("ts").alias("_at"), F.col("ts").alias("_ts")).distinct()
    both = asked.unionByName(given).withColumn("_hour", F.date_trunc("hour", "_at"))
    # Ordered backwards, a running minimum over the times so far covers all later times.
    inside = Window.partitionBy("_hour").orderBy(F.col("_at").desc()).rangeBetween(Window.unboundedPreceding, 0)
    following = Window.orderBy(F.col("_hour").desc()).rowsBetween(Window.unboundedPreceding, -1)
    hours = both.groupBy("_hour").agg(F.min("_ts").alias("_first")).select("_hour", F.min("_first").over(following).alias("_later"))
    answers = (
        both.withColumn("_same", F.min("_ts").over(inside))
        .where(F.col("_ts").isNull())
        .join(hours, "_hour")
        .select(F.col("_at").alias(since), F.coalesce("_same", "_later").alias(found))
    )
    return rows.join(answers, since, "left").select(*rows.columns, found)


def audited_repairs(calls: DataFrame, outbox: DataFrame, order_state: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Carry out the replay, retry and drain calls of the tool-call log.

    Returns ``(audit, new_outbox)``. ``audit`` has one audit row per call, refused and failed
    ones included, and ``rows_reset``. A call sees the rows last updated at or before its time,
    as earlier calls left them; calls of the same time see the same rows. Only successful calls
    reset rows: a replay its row if that is dead-lettered, a retry the dead-lettered and pending
    rows of its order, a drain all dead letters unless it is a dry run (the default).
    """
    audit = audit_records(calls).where(F.col("tool_name").isin(REPLAY, RETRY, DRAIN))
    given = F.from_json("params_json", "map<string,string>")

    def given_value(name: str):
        return F.try_element_at(given, F.lit(name))

    target = (
        F.when(F.col("tool_name") == REPLAY, py_int(given_value("outbox_id")).cast("string"))
        .when(F.col("tool_name") == RETRY, given_value("order_id"))
        .when(given_value("dry_run") == "false", "all")
    )
    audit = materialize(audit.withColumn("target", F.when(F.col("result_status") == "ok", target)))
    acts = audit.where(F.col("target").isNotNull()).select("tool_name", "target", "ts").distinct()
    rows = outbox.where(F.col("status").isin("dlq", "pending")).select("id", "aggregate_id", "status", "updated_at")

    replays = acts.where(F.col("tool_name") == REPLAY).withColumn("id", F.col("target").cast("long"))
    replays = replays.join(rows.where(F.col("status") == "dlq"), "id")
    retries = acts.where(F.col("tool_name") == RETRY)
    orders = lookup_orders(order_state, retries.select(F.col("target").alias("requested")).distinct()).select(
        F.col("requested").alias("target"), F.col("odoo_order_id").cast("string").alias("aggregate_id")
    )
    retries = retries.join(orders, "target").join(rows, "aggregate_id")
    columns = ["tool_name", "target", "ts", "id", "status"]
    hits = replays.where(F.col("updated_at") <= F.col("ts")).select(columns).unionByName(
        retries.where(F.col("updated_at") <= F.col("ts")).select(columns)
    )
    hits = materialize(hits)

    named = hits.groupBy("id").agg(F.min("ts").alias("_named"), F.max(F.when(F.col("tool_name") == RETRY, F.col("ts"))).alias("_retried"))
    drains = acts.where(F.col("tool_name") == DRAIN).select("ts")
    dead = next_time(rows.where(F.col("status") == "dlq").select("id", "updated_at"), "updated_at", drains, "_drained")
    revived = materialize(
        dead.join(named, "id", "left").select("id", F.least("_named", "_drained").alias("revived_at"), "_drained")
    )

    # A retry resets open rows at any time; the others only what is still dead-lettered.
    reached = hits.join(revived.select("id", "revived_at"), "id", "left").where(
        (F.col("tool_name") == RETRY) | (F.col("ts") == F.col("revived_at"))
    )
    drained = revived.where(F.col("_drained") == F.col("revived_at")).select(
        F.lit(DRAIN).alias("tool_name"), F.lit("all").alias("target"), F.col("revived_at").alias("ts")
    )
    counts = reached.select("tool_name", "target", "ts").unionByName(drained).groupBy("tool_name", "target", "ts").count()
    audited = audit.join(counts, ["tool_name", "target", "ts"], "left").select(
        *[c for c in audit.columns if c != "target"], F.coalesce("count", F.lit(0).cast("long")).alias("rows_reset")
    )

    last = revived.select("id", "revived_at").join(named.select("id", "_retried"), "id", "full").select(
        "id", F.greatest("revived_at", "_retried").alias("_reset_at")
    )
    reset = F.col("_reset_at").isNotNull()
    new_outbox = outbox.join(last, "id", "left").withColumns(
        {
            "status": F.when(reset, "pending").otherwise(F.col("status")),
            "attempts": F.when(reset, F.lit(0).cast("long")).otherwise(F.col("attempts")),
            "next_attempt_at": F.coalesce("_reset_at", "next_attempt_at"),
            "error_log": F.when(~reset, F.col("error_log")),
            "updated_at": F.coalesce("_reset_at", "updated_at"),
        }
    )
    return audited, new_outbox.select(*outbox.columns)
