import datetime as dt

from orderflow.operators import metrics

T0 = dt.datetime(2024, 3, 30, 0, 0, tzinfo=dt.timezone.utc)
SAMPLES = "ts timestamp, metric string, labels string, value double"


def at(s):
    return T0 + dt.timedelta(seconds=s)


def test_counter_reset_and_copies(spark):
    rows = [(at(0), "c", "{}", 10.0), (at(10), "c", "{}", 15.0), (at(10), "c", "{}", 15.0), (at(20), "c", "{}", 3.0), (at(30), "c", "{}", None)]
    inc = metrics.increases(spark.createDataFrame(rows, SAMPLES), ["c"]).orderBy("ts").collect()
    assert [r.increase for r in inc] == [None, 5.0, 3.0]
    rate = metrics.counter_rate(spark.createDataFrame(rows, SAMPLES), ["c"]).first()
    assert abs(rate.rate - 8.0 / 60) < 1e-12


def test_quantile_interpolation_and_inf_bucket(spark):
    lab = '{{"le":"{}","target_adapter":"paris"}}'
    rows = []
    for le, v0, v1 in [("0.1", 0, 10), ("1", 0, 30), ("+Inf", 0, 40)]:
        rows += [(at(0), "h", lab.format(le), float(v0)), (at(30), "h", lab.format(le), float(v1))]
    q = metrics.histogram_quantiles(spark.createDataFrame(rows, SAMPLES), metric="h")
    r = q.where(q.window_start == T0.replace(tzinfo=None)).first() or q.orderBy("window_start").collect()[-1]
    assert abs(r.p50 - (0.1 + 0.9 * (20 - 10) / 20)) < 1e-9
    assert r.p95 == 1.0


def test_alert_fires_and_threshold_is_strict(spark):
    rows = [(at(10 * i), "dlq_depth", "{}", 11.0) for i in range(8)]
    rows += [(at(80), "dlq_depth", "{}", 10.0)]
    rows += [(at(200 + 10 * i), "dlq_depth", "{}", 12.0) for i in range(6)]
    found = metrics.sustained_alerts(spark.createDataFrame(rows, SAMPLES)).collect()
    dlq = [r for r in found if r.alert == "DLQDepthHigh"]
    assert len(dlq) == 1
    assert dlq[0].started_at.replace(tzinfo=dt.timezone.utc) == at(0)
    assert dlq[0].firing_at.replace(tzinfo=dt.timezone.utc) == at(60)
    assert dlq[0].ended_at.replace(tzinfo=dt.timezone.utc) == at(70)


def test_gauge_bands(spark):
    rows = [(at(0), "dlq_depth", '{"i":"a"}', 12.0), (at(5), "dlq_depth", '{"i":"b"}', 3.0),
            (at(0), "outbox_pending", '{"i":"a"}', 20.0), (at(0), "up", '{"i":"a"}', 0.0), (at(9), "up", '{"i":"a"}', None)]
    got = {(r.panel, r.labels): (r.value, r.band) for r in metrics.gauge_status(spark.createDataFrame(rows, SAMPLES)).collect()}
    assert got == {("dlq_depth", "{}"): (12.0, "red"), ("outbox_pending", '{"i":"a"}'): (20.0, "orange"), ("up", '{"i":"a"}'): (0.0, "DOWN")}


def test_increases_match_brute_force_across_buckets(spark, data_dir):
    from orderflow.sources.tables import read_table

    samples = read_table(spark, f"{data_dir}/odd", "samples")
    names = [r.metric for r in samples.select("metric").distinct().collect()]
    # Minute buckets force many bucket boundaries, gaps and carried predecessors.
    got = {(r.metric, r.labels, r.ts): r.increase for r in metrics.increases(samples, names, bucket="minute").collect()}
    by_series = {}
    for r in samples.where("value IS NOT NULL").collect():
        by_series.setdefault((r.metric, r.labels), {})[r.ts] = r.value
    expected = {}
    for (metric, labels), points in by_series.items():
        prev = None
        for ts in sorted(points):
            value = points[ts]
            expected[(metric, labels, ts)] = None if prev is None else (value if value < prev else value - prev)
            prev = value
    assert got == expected


def test_episodes_match_brute_force_across_buckets(spark, data_dir):
    from orderflow.sources.tables import read_table

    samples = read_table(spark, f"{data_dir}/odd", "samples").where("metric = 'outbox_pending'")
    threshold = float(samples.approxQuantile("value", [0.5], 0.0)[0])
    evals = samples.select("labels", "ts", (samples.value > threshold).alias("cond")).dropDuplicates(["labels", "ts"])
    got = {tuple(r) for r in metrics.episodes(evals, ["labels"], 30, 20).collect()}
    expected = set()
    by_series = {}
    for r in evals.collect():
        by_series.setdefault(r.labels, []).append((r.ts, bool(r.cond)))
    for labels, points in by_series.items():
        run = []
        prev = None
        for ts, cond in sorted(points) + [(None, False)]:
            gap_ok = prev is not None and ts is not None and (ts - prev).total_seconds() <= 20
            if cond and run and gap_ok:
                run.append(ts)
            else:
                if run and (run[-1] - run[0]).total_seconds() >= 30:
                    fire = min(t for t in run if (t - run[0]).total_seconds() >= 30)
                    expected.add((labels, run[0], fire, run[-1]))
                run = [ts] if cond else []
            prev = ts
    assert expected and got == expected


def test_oncall_board_names_the_alert_that_fires_now(spark):
    # Made-up samples: one backlog above its limit until the end, another that recovered.
    rows = [(at(s), "outbox_pending", "a", 60.0) for s in range(0, 401, 10)]
    rows += [(at(s), "outbox_pending", "b", 60.0 if s < 390 else 1.0) for s in range(0, 401, 10)]
    rows += [(at(s), "dlq_depth", i, v) for s in range(0, 401, 10) for i, v in (("a", 11.0), ("b", 3.0))]
    counter = '{{"status":"{}","target_adapter":"paris"}}'
    rows += [(at(s), "order_sync_total", counter.format(k), s * f) for s in range(0, 901, 10) for k, f in (("done", 0.97), ("dlq", 0.03))]
    board = {(r.panel, r.labels): r for r in metrics.oncall_status(spark.createDataFrame(rows, SAMPLES)).collect()}
    assert {k: (r.band, r.alert) for k, r in board.items()} == {
        ("outbox_pending", "a"): ("red", "OutboxBacklogHigh"),
        ("outbox_pending", "b"): ("green", None),
        ("dlq_depth", "{}"): ("red", "DLQDepthHigh"),
        ("sync_error_ratio", "{}"): ("orange", None),
    }
    assert abs(board[("sync_error_ratio", "{}")].value - 0.03) < 1e-9


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_long_and_broken_runs_across_hours(spark):
    # Made-up: a run of three hours with a hold of 90 minutes, a run that a gap at the hour ends, and one too short.
    minutes = [*range(0, 181), 182, *range(239, 241), *range(243, 400)]
    rows = [("s", at(60 * m), m != 182) for m in minutes]
    evaluations = spark.createDataFrame(rows, "series string, ts timestamp, cond boolean")
    episodes = metrics.episodes(evaluations, ["series"], 5400, 60)
    found = [tuple(t.replace(tzinfo=dt.timezone.utc) for t in r[1:]) for r in episodes.collect()]
    assert sorted(found) == [(at(0), at(5400), at(10800)), (at(60 * 243), at(60 * 333), at(60 * 399))]
    assert "Join" not in _plan(episodes)


def test_webhook_rates_equal_counts_per_window(spark, data_dir):
    from collections import Counter

    from orderflow.operators import admission
    from orderflow.sources.tables import read_table

    root = f"{data_dir}/odd"
    verdicts = admission.classify_deliveries(read_table(spark, root, "deliveries"), read_table(spark, root, "webhook_log"))
    expected = Counter()
    for r in verdicts.collect():
        if r.outcome in ("new", "duplicate"):
            minute = r.received_at.replace(second=0, microsecond=0)
            for back in range(5):
                expected[minute - dt.timedelta(minutes=back), r.source, r.outcome] += 1
    found = {(r.window_start, r.source, r.dedup_status): r.per_minute for r in metrics.webhook_rate(verdicts).collect()}
    assert expected and found == {k: n / 5 for k, n in expected.items()}
