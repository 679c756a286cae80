"""The stored index of the webhook log by order: extended by new log files only, never stale."""

import datetime as dt

import pytest

from orderflow.operators import normalize
from orderflow.plans import inbound, operations
from orderflow.sources import derived
from orderflow.sources.schemas import WEBHOOK_LOG
from orderflow.sources.tables import Workspace

T0 = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)


def event(i, order, source="paris"):
    """A made-up log row; without an order its body is damaged."""
    body = f'{{"order_id": "{order}", "status": "shipped"}}' if order else "{damaged"
    return (i, f"E-{i}", source, T0 + dt.timedelta(minutes=i), body, "{}")


@pytest.fixture
def ws(spark, tmp_path):
    return Workspace(spark, str(tmp_path / "home"))


@pytest.fixture
def parsed(monkeypatch):
    """Ids of the log rows whose bodies were parsed, per call."""
    calls, parse = [], normalize.normalize_events

    def counted(log):
        calls.append(sorted(r.id for r in log.select("id").collect()))
        return parse(log)

    monkeypatch.setattr(normalize, "normalize_events", counted)
    return calls


def log(ws, *rows):
    ws.append(ws.spark.createDataFrame(rows, WEBHOOK_LOG).coalesce(1), "webhook_log")


def index(ws):
    return sorted((r.id, r.marketplace, r.marketplace_order_id) for r in normalize.order_index(ws).collect())


def test_only_new_log_rows_are_parsed(ws, parsed):
    log(ws, event(1, "A"), event(2, None), event(3, "B", "mercadolibre"))
    first = [(1, "paris", "A"), (3, "mercadolibre", "B")]
    assert index(ws) == first and index(ws) == first
    assert parsed == [[1, 2, 3]]
    log(ws, event(4, "A"), event(5, "A"))
    assert index(ws) == sorted([*first, (4, "paris", "A"), (5, "paris", "A")])
    assert parsed == [[1, 2, 3], [4, 5]]


def test_many_segments_become_one_without_parsing_again(ws, parsed, monkeypatch):
    monkeypatch.setattr(derived, "MOST_SEGMENTS", 2)
    for i in range(1, 5):
        log(ws, event(i, "A"))
        assert [r[0] for r in index(ws)] == list(range(1, i + 1))
    assert parsed == [[1], [2], [3], [4]]
    assert ws.marts.read("order_events_files").select("segment").distinct().count() == 2


def test_a_run_that_stops_before_the_list_is_published_changes_nothing(ws, monkeypatch):
    log(ws, event(1, "A"))
    index(ws)
    log(ws, event(2, "B"))
    with monkeypatch.context() as patched:
        patched.setattr(type(ws.marts), "publish", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt))
        with pytest.raises(KeyboardInterrupt):
            index(ws)
    assert index(ws) == [(1, "paris", "A"), (2, "paris", "B")]


def test_a_replaced_log_file_is_indexed_anew(spark, tmp_path):
    inputs, home = str(tmp_path / "in"), str(tmp_path / "home")
    for order in ("A", "LONGER"):
        spark.createDataFrame([event(1, order)], WEBHOOK_LOG).write.mode("overwrite").parquet(f"{inputs}/webhook_log")
        assert index(Workspace(spark, home, inputs)) == [(1, "paris", order)]


def test_an_empty_log_has_an_empty_index(spark, tmp_path):
    inputs = str(tmp_path / "in")
    spark.createDataFrame([], WEBHOOK_LOG).write.parquet(f"{inputs}/webhook_log")
    for _ in range(2):
        assert index(Workspace(spark, str(tmp_path / "home"), inputs)) == []


def test_admission_extends_the_index_and_timelines_read_no_body(spark, data_dir, tmp_path, parsed):
    root, home = f"{data_dir}/odd", str(tmp_path / "home")
    before = operations.trace_orders_job(spark, root, home).collect()
    assert inbound.ingest_webhooks_job(spark, root, home).where("outcome = 'new'").count() > 0
    assert len(parsed) == 2 and not set(parsed[0]) & set(parsed[1])
    after = operations.trace_orders_job(spark, root, home)
    assert len(parsed) == 2
    assert "raw_body" not in after._jdf.queryExecution().toString()
    assert after.count() >= len(before)
    whole = normalize.named_orders(Workspace(spark, home, root).read("webhook_log"))
    assert index(Workspace(spark, home, root)) == sorted((r.id, r.marketplace, r.marketplace_order_id) for r in whole.collect())
