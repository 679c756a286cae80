"""Plans stay JVM-side and free of all-pairs joins; scans read only the columns they need."""

import os

import pytest

from orderflow.plans import inbound, monitoring, operations, outbound, warehouse

JOBS = [
    inbound.classify_deliveries_job,
    inbound.normalize_mercadolibre_job,
    inbound.resolve_envelopes_job,
    outbound.validate_payloads_job,
    outbound.classify_responses_job,
    warehouse.sla_by_marketplace_exact_job,
    warehouse.daily_throughput_job,
    warehouse.dlq_root_causes_job,
    operations.lookup_orders_job,
    operations.trace_orders_job,
    outbound.assemble_orders_job,
    monitoring.webhook_rate_job,
    monitoring.histogram_quantiles_job,
    monitoring.sustained_alerts_job,
]
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_or_all_pairs(spark, data_dir, job):
    plan = _plan(job(spark, os.path.join(data_dir, "sf0.01")))
    assert not [f for f in FORBIDDEN if f in plan]


def test_scan_prunes_columns(spark, data_dir):
    plan = _plan(operations.outbox_depth_job(spark, os.path.join(data_dir, "sf0.01")))
    assert "ReadSchema: struct<status:string>" in plan


def test_top_k_per_key_is_limited_before_the_shuffle(spark, data_dir):
    from orderflow.operators import outbox as ob
    from orderflow.sources.tables import read_table

    root = os.path.join(data_dir, "sf0.01")
    trace = _plan(operations.trace_orders_job(spark, root))
    changes = ob.transitions(read_table(spark, root, "outbox"), ob.classify_responses(read_table(spark, root, "responses")))
    for plan in (trace, _plan(changes)):
        assert plan.count("WindowGroupLimit") >= 2


def test_upsert_moves_no_state_through_a_full_outer_join(spark, data_dir):
    from orderflow.operators import normalize, orders
    from orderflow.sources.tables import read_table

    root = os.path.join(data_dir, "sf0.01")
    changes = normalize.order_changes(normalize.normalize_events(read_table(spark, root, "webhook_log")))
    assert "FullOuter" not in _plan(orders.upsert_orders(read_table(spark, root, "order_state"), changes))


def test_latest_per_key_aggregates_map_side(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    for job in (warehouse.orders_normalized_job, warehouse.events_normalized_job):
        plan = _plan(job(spark, root))
        assert "partial_max" in plan and "Window" not in plan
