"""Data tests and model contracts for bronze, silver and gold.

Every check returns its violations, so an empty result is a pass. Checks over one
table evaluate all of their columns in a single aggregate pass.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from orderflow.config import MARKETPLACE_NAMES, ORDER_STATUSES
from orderflow.operators import gold, silver
from orderflow.sources.schemas import MODEL_CONTRACTS, TABLES
from orderflow.sources.tables import Workspace, materialize

BRONZE_REQUIRED = {
    "raw_webhooks": ["id", "event_id", "source", "received_at", "ingested_at"],
    "raw_orders": ["internal_id", "marketplace", "status", "created_at", "updated_at", "ingested_at"],
}
MODEL_ORDER = [
    "orders_normalized",
    "events_normalized",
    "sla_by_marketplace",
    "error_trends",
    "daily_throughput",
    "dlq_root_causes",
]


def null_counts(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """``table, column, nulls`` for each column with at least one NULL (one pass)."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stacked = counts.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("nulls")) for c in columns])).alias("x")
    )
    return stacked.select(F.lit(table).alias("table"), "x.column", "x.nulls").where(F.col("nulls") > 0)


def bronze_not_null(raw_webhooks: DataFrame, raw_orders: DataFrame) -> DataFrame:
    """NULLs in the required columns of both bronze tables."""
    return null_counts(raw_webhooks, "raw_webhooks", BRONZE_REQUIRED["raw_webhooks"]).unionByName(
        null_counts(raw_orders, "raw_orders", BRONZE_REQUIRED["raw_orders"])
    )


def repeated(df: DataFrame, table: str, column: str) -> DataFrame:
    """``table, value, occurrences`` for each non-null value seen more than once."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
        .select(F.lit(table).alias("table"), F.col(column).cast("string").alias("value"), "occurrences")
    )


def unique_keys(raw_webhooks: DataFrame, sla: DataFrame) -> DataFrame:
    """Repeated bronze webhook ids and repeated SLA marketplaces."""
    return repeated(raw_webhooks, "raw_webhooks", "id").unionByName(
        repeated(sla, "sla_by_marketplace", "marketplace")
    )


def outside(df: DataFrame, table: str, accepted: dict[str, tuple[str, ...]]) -> DataFrame:
    """``table, column, value, rows`` for non-null values outside the sets of their columns (case-sensitive).

    All columns are checked in one pass over the table.
    """
    cells = [
        F.when(~F.col(c).isin(*values), F.struct(F.lit(c).alias("column"), F.col(c).alias("value")))
        for c, values in accepted.items()
    ]
    found = df.select(F.explode(F.array_compact(F.array(*cells))).alias("x")).groupBy("x.column", "x.value")
    return found.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(table).alias("table"), "column", "value", "rows")


def accepted_values(raw_orders: DataFrame, raw_webhooks: DataFrame, orders: DataFrame) -> DataFrame:
    """Marketplaces, sources and statuses outside their sets in bronze and silver orders."""
    of_orders = {"marketplace": MARKETPLACE_NAMES, "status": ORDER_STATUSES}
    return (
        outside(raw_orders, "raw_orders", of_orders)
        .unionByName(outside(raw_webhooks, "raw_webhooks", {"source": MARKETPLACE_NAMES}))
        .unionByName(outside(orders, "orders_normalized", of_orders))
    )


def non_negative(sla: DataFrame, throughput: DataFrame) -> DataFrame:
    """Negative SLA medians and daily counts; NULL passes."""
    bad_sla = sla.where(F.col("p50_sync_seconds") < 0).select(
        F.lit("sla_by_marketplace").alias("table"), F.col("marketplace").alias("key")
    )
    bad_days = throughput.where((F.col("webhooks_received") < 0) | (F.col("orders_created") < 0)).select(
        F.lit("daily_throughput").alias("table"),
        F.concat_ws("|", F.col("date").cast("string"), F.col("marketplace")).alias("key"),
    )
    return bad_sla.unionByName(bad_days)


def build_models(raw_orders: DataFrame, raw_webhooks: DataFrame, as_of: dt.datetime | str) -> dict[str, DataFrame]:
    """The two silver and four gold models over bronze. Silver is stored once, as all gold reads it."""
    orders = materialize(silver.orders_normalized(raw_orders))
    events = materialize(silver.events_normalized(raw_webhooks))
    return _gold_models(orders, events, as_of)


def _gold_models(orders: DataFrame, events: DataFrame, as_of: dt.datetime | str, exact: bool = False) -> dict[str, DataFrame]:
    return {
        "orders_normalized": orders,
        "events_normalized": events,
        "sla_by_marketplace": gold.sla_by_marketplace(orders, exact),
        "error_trends": gold.error_trends(orders),
        "daily_throughput": gold.daily_throughput(events, orders),
        "dlq_root_causes": gold.dlq_root_causes(orders, as_of),
    }


def _schema_violations(model: str, df: DataFrame) -> list[tuple[str, str, str]]:
    expected, _ = MODEL_CONTRACTS[model]
    actual = {f.name: f.dataType for f in df.schema.fields}
    wanted = {f.name: f.dataType for f in expected.fields}
    rows = [(model, name, "missing") for name in wanted if name not in actual]
    rows += [(model, name, "extra") for name in actual if name not in wanted]
    rows += [(model, name, "type") for name, t in wanted.items() if name in actual and actual[name] != t]
    return rows


def check_model(model: str, df: DataFrame) -> tuple[list[tuple[str, str, str]], int]:
    """Contract violations of one model and its row count, from one aggregate pass."""
    rows = _schema_violations(model, df)
    _, required = MODEL_CONTRACTS[model]
    present = [c for c in required if c in df.columns]
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in present]
    ).first()
    rows += [(model, c, "null") for c in present if counts[c] > 0]
    return rows, int(counts["_rows"])


def stage_checked(ws: Workspace, model: str, df: DataFrame) -> tuple[list[tuple[str, str, str]], int, str, DataFrame]:
    """Write a new version of a model and check its contract while writing.

    The row count and the NULL counts of the required columns are observed during the
    write itself, so checking costs no extra pass over the data. Returns the violations, the
    number of rows, the version and the written table.
    """
    _, required = MODEL_CONTRACTS[model]
    present = [c for c in required if c in df.columns]
    observation = Observation(f"contract-{model}-{uuid.uuid4().hex[:8]}")
    observed = df.observe(
        observation, F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in present]
    )
    version, staged = ws.marts.stage(model, observed)
    counts = observation.get
    violations = _schema_violations(model, staged) + [(model, c, "null") for c in present if counts[c] > 0]
    return violations, int(counts["_rows"]), version, staged


def contract_violations(model: str, df: DataFrame) -> list[tuple[str, str, str]]:
    """Violations of one model's contract: names and types, then NOT NULL (one pass)."""
    return check_model(model, df)[0]


def check_contracts(models: dict[str, DataFrame]) -> DataFrame:
    """``model, column, kind`` for every contract violation; empty means all models pass."""
    spark = next(iter(models.values())).sparkSession
    rows = [v for name in MODEL_ORDER for v in contract_violations(name, models[name])]
    return spark.createDataFrame(rows, "model string, column string, kind string")


def publish(ws: Workspace, name: str, df: DataFrame) -> DataFrame:
    """Replace one model by a new version under its contract; a violation raises and keeps the old one."""
    violations, _, version, written = stage_checked(ws, name, df)
    if violations:
        raise ValueError(f"{name} breaks its contract: {violations}")
    ws.marts.publish(name, version)
    return written


def _silver(ws: Workspace, name: str, bronze: str, latest: Callable[[DataFrame], DataFrame]) -> tuple[DataFrame, DataFrame]:
    """A silver model over its bronze table, and the bronze files that it covers.

    The latest row per key of a union is the latest of the latest. So the current version only
    has to meet the bronze files that have come since, and history is not read again. Where a
    file it covers has changed or gone, the model is built from all of bronze.
    """
    files = ws.files(bronze)
    if ws.marts.exists(name) and ws.marts.exists(f"{name}_files"):
        covered = ws.marts.read(f"{name}_files")
        if covered.join(files, files.columns, "left_anti").isEmpty():
            new = [r["path"] for r in files.join(covered, files.columns, "left_anti").select("path").collect()]
            old = ws.marts.read(name)
            if not new:
                return old, files
            added = ws.spark.read.schema(TABLES[bronze]).parquet(*new)
            return latest(added.select(*old.columns).unionByName(old)), files
    return latest(ws.read(bronze)), files


def refresh_marts(ws: Workspace, as_of: dt.datetime | str, exact: bool = False) -> DataFrame:
    """Replace the six models by what follows from the workspace's bronze tables.

    Each model is written as a new version and its contract is checked on the way; only then
    do readers get it. A model that fails keeps its old version and reports NULL rows. Silver comes first and is read
    back, so the four gold models share it instead of recomputing it. The data tests
    run after publishing and are published as ``quality_report``. ``exact`` takes exact
    quantiles for the SLA mart. Returns ``table, rows``.
    """
    results: list[tuple[str, int | None]] = []
    current: dict[str, DataFrame] = {}

    def replace(name: str, df: DataFrame) -> bool:
        violations, count, version, current[name] = stage_checked(ws, name, df)
        results.append((name, None if violations else count))
        if not violations:
            ws.marts.publish(name, version)
        return not violations

    for name, bronze, latest in (
        ("orders_normalized", "raw_orders", silver.orders_normalized),
        ("events_normalized", "raw_webhooks", silver.events_normalized),
    ):
        model, files = _silver(ws, name, bronze, latest)
        if replace(name, model):
            ws.marts.publish(f"{name}_files", ws.marts.stage(f"{name}_files", files)[0])
    for name, df in _gold_models(current["orders_normalized"], current["events_normalized"], as_of, exact).items():
        if name not in current:
            replace(name, df)
    failed = sum(1 for _, n in results if n is None)
    tested = report(ws.read("raw_orders"), ws.read("raw_webhooks"), current, failed)
    ws.marts.publish("quality_report", ws.marts.stage("quality_report", tested)[0])
    return ws.spark.createDataFrame(results, "table string, rows bigint")


def report(
    raw_orders: DataFrame,
    raw_webhooks: DataFrame,
    models: dict[str, DataFrame],
    contract_failures: int | None = None,
) -> DataFrame:
    """One row per data test: ``test, violations, status`` (``pass`` or ``fail``).

    All row-level checks are counted in one job: their violations are tagged with the
    test name, unioned and counted per test. ``contract_failures`` reuses a contract
    check already made; otherwise the contracts are checked here.
    """
    spark: SparkSession = raw_orders.sparkSession
    orders = models["orders_normalized"]
    checks = {
        "not_null_bronze": bronze_not_null(raw_webhooks, raw_orders),
        "unique_keys": unique_keys(raw_webhooks.select("id"), models["sla_by_marketplace"]),
        "accepted_values": accepted_values(raw_orders, raw_webhooks, orders),
        "non_negative": non_negative(models["sla_by_marketplace"], models["daily_throughput"]),
    }
    tagged = None
    for name, df in checks.items():
        part = df.select(F.lit(name).alias("test"))
        tagged = part if tagged is None else tagged.unionByName(part)
    found = {r["test"]: r["count"] for r in tagged.groupBy("test").count().collect()}
    rows = [(name, int(found.get(name, 0))) for name in checks]
    if contract_failures is None:
        contract_failures = len([v for name in MODEL_ORDER for v in contract_violations(name, models[name])])
    rows.append(("contracts", contract_failures))
    return spark.createDataFrame(
        [(name, n, "pass" if n == 0 else "fail") for name, n in rows],
        "test string, violations bigint, status string",
    )


# Each reference: referring table and column, and the table and column it must be found in.
REFERENCES = (
    ("erp_lines", "order_id", "erp_orders", "id"),
    ("order_state", "odoo_order_id", "erp_orders", "id"),
    ("outbox", "aggregate_id", "erp_orders", "id"),
    ("erp_lines", "product_id", "erp_products", "id"),
    ("responses", "outbox_id", "outbox", "id"),
    ("raw_orders", "internal_id", "order_state", "internal_id"),
    ("raw_webhooks", "id", "webhook_log", "id"),
)


def check_relationships(tables: dict[str, DataFrame]) -> DataFrame:
    """``reference, value, row_count`` for every value that the table it refers to lacks.

    Rows are counted per value before the join, so a value in very many rows costs one row.
    """
    found = None
    for table, column, target, target_column in REFERENCES:
        # Text columns are compared with the exact decimal text of the id.
        kind = tables[table].schema[column].dataType
        known = tables[target].select(F.col(target_column).cast(kind).alias("value"))
        used = tables[table].where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(
            F.count(F.lit(1)).alias("row_count")
        )
        lost = used.join(known, "value", "left_anti").select(
            F.lit(f"{table}.{column}").alias("reference"), F.col("value").cast("string").alias("value"), "row_count"
        )
        found = lost if found is None else found.unionByName(lost)
    return found
