"""Time-series metrics and alerts over event tables and scraped samples.

Samples are ``(ts, metric, labels, value)`` rows; a series is one metric with one
labels text. Counters are cumulative, so the work starts from per-sample increases
(reset-aware). Sliding windows are never built by copying each row into every window
it belongs to: rows are first summed into one-minute panes, and only the small pane
table is fanned out to the windows (5 copies of a pane instead of 5 copies of every
row, and far fewer panes than rows).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderflow.config import MAX_ATTEMPTS
from orderflow.sources.tables import materialize


# ---------------------------------------------------------------- building blocks


def label(name: str) -> Column:
    """A label value from the labels JSON text."""
    return F.try_element_at(F.from_json(F.col("labels"), "map<string,string>"), F.lit(name))


def increases(samples: DataFrame, metrics: list[str], bucket: str = "hour") -> DataFrame:
    """Per-sample increases of counter series.

    Returns every non-null sample as ``metric, labels, ts, value, increase``; the first
    sample of a series has a NULL increase. A drop is a counter reset and the increase
    is the new value. Copies of a sample (same series and ts) are dropped.

    A series is cut into time buckets so that one busy series is spread over many
    tasks: increases inside a bucket come from ``lag`` within the bucket, and the first
    sample of a bucket takes its predecessor from the last sample of the series' latest
    earlier bucket. That carry is found over a per-bucket summary table, one row per
    series and bucket, which stays small however many samples a series has.
    """
    rows = samples.where(F.col("metric").isin(*metrics) & F.col("value").isNotNull()).withColumn(
        "_bucket", F.date_trunc(bucket, "ts")
    )
    keys = ["metric", "labels", "_bucket"]
    inside = Window.partitionBy(*keys).orderBy("ts")
    local = rows.select(
        *keys, "ts", "value", F.lag("value").over(inside).alias("_prev"), F.lag("ts").over(inside).alias("_prev_ts")
    )
    tails = rows.groupBy(*keys).agg(F.max_by("value", "ts").alias("_last"), F.max("ts").alias("_last_ts"))
    carry = tails.select(
        *keys,
        F.lag("_last").over(Window.partitionBy("metric", "labels").orderBy("_bucket")).alias("_carry"),
        F.lag("_last_ts").over(Window.partitionBy("metric", "labels").orderBy("_bucket")).alias("_carry_ts"),
    )
    joined = local.join(carry, keys, "left")
    prev_value = F.when(F.col("_prev_ts").isNull(), F.col("_carry")).otherwise(F.col("_prev"))
    prev_ts = F.when(F.col("_prev_ts").isNull(), F.col("_carry_ts")).otherwise(F.col("_prev_ts"))
    inc = F.when(prev_value.isNull(), F.lit(None).cast("double")).when(
        F.col("value") < prev_value, F.col("value")
    ).otherwise(F.col("value") - prev_value)
    return (
        joined.select("metric", "labels", "ts", "value", inc.alias("increase"), prev_ts.alias("_p"))
        .where(F.col("_p").isNull() | (F.col("_p") != F.col("ts")))
        .drop("_p")
    )


def pane(ts: Column) -> Column:
    return F.date_trunc("minute", ts)


def slide(panes: DataFrame, keys: list[str], sums: list[str], minutes: int = 5) -> DataFrame:
    """Sum one-minute panes into windows of ``minutes`` starting every minute.

    ``panes`` has ``pane`` plus ``keys`` and the columns in ``sums``. A window
    ``[start, start + minutes)`` holds the panes ``start .. start + minutes - 1``.
    """
    offsets = F.array(*[F.lit(i) for i in range(minutes)])
    spread = panes.select(
        *keys,
        *sums,
        F.explode(F.transform(offsets, lambda i: F.col("pane") - F.make_dt_interval(mins=i))).alias("window_start"),
    )
    out = spread.groupBy("window_start", *keys).agg(*[F.sum(c).alias(c) for c in sums])
    return out.withColumn("window_end", F.col("window_start") + F.make_dt_interval(mins=F.lit(minutes)))


# ---------------------------------------------------------------- webhook and outcome rates


def webhook_rate(verdicts: DataFrame, minutes: int = 5) -> DataFrame:
    """Accepted webhooks per minute by source and dedup status over sliding windows."""
    accepted = verdicts.where(F.col("outcome").isin("new", "duplicate"))
    panes = accepted.groupBy(pane(F.col("received_at")).alias("pane"), "source", F.col("outcome").alias("dedup_status")).agg(
        F.count(F.lit(1)).alias("n")
    )
    out = slide(panes, ["source", "dedup_status"], ["n"], minutes)
    return out.select(
        "window_start", "window_end", "source", "dedup_status", (F.col("n") / F.lit(float(minutes))).alias("per_minute")
    )


def sync_outcome_rate(samples: DataFrame, minutes: int = 5) -> DataFrame:
    """Push attempts per minute by target and outcome from the sampled outcome counter."""
    inc = increases(samples, ["order_sync_total"])
    panes = inc.groupBy(
        pane(F.col("ts")).alias("pane"), label("target_adapter").alias("target_adapter"), label("status").alias("status")
    ).agg(F.coalesce(F.sum("increase"), F.lit(0.0)).alias("inc"))
    out = slide(panes, ["target_adapter", "status"], ["inc"], minutes)
    return out.select(
        "window_start", "window_end", "target_adapter", "status", (F.col("inc") / F.lit(float(minutes))).alias("per_minute")
    )


def sync_error_ratio(samples: DataFrame, minutes: int = 5) -> DataFrame:
    """Share of attempts that were dead-lettered: ``(dlq/s) / max(all/s, 0.0001)`` per window."""
    inc = increases(samples, ["order_sync_total"])
    is_dlq = label("status") == "dlq"
    panes = inc.groupBy(pane(F.col("ts")).alias("pane")).agg(
        F.coalesce(F.sum(F.when(is_dlq, F.col("increase"))), F.lit(0.0)).alias("dlq"),
        F.coalesce(F.sum("increase"), F.lit(0.0)).alias("total"),
    )
    seconds = float(minutes * 60)
    out = slide(panes, [], ["dlq", "total"], minutes)
    ratio = (F.col("dlq") / F.lit(seconds)) / F.greatest(F.col("total") / F.lit(seconds), F.lit(0.0001))
    return out.select("window_start", "window_end", ratio.alias("ratio"))


# ---------------------------------------------------------------- latency


LATENCY_BOUNDS: tuple[tuple[str, float | None], ...] = (
    ("0.05", 0.05),
    ("0.1", 0.1),
    ("0.25", 0.25),
    ("0.5", 0.5),
    ("1", 1.0),
    ("2.5", 2.5),
    ("5", 5.0),
    ("10", 10.0),
    ("+Inf", None),
)


def latency_histogram(results: DataFrame, bounds=LATENCY_BOUNDS) -> DataFrame:
    """Cumulative bucket counts of push duration per target and success, one pass."""
    d = F.col("duration_seconds")
    counts = results.groupBy("target_adapter", "ok").agg(
        *[
            (F.count(F.lit(1)) if b is None else F.count_if(d <= F.lit(b))).alias(f"b{i}")
            for i, (_, b) in enumerate(bounds)
        ]
    )
    stacked = F.explode(
        F.array(*[F.struct(F.lit(le).alias("le"), F.col(f"b{i}").alias("count")) for i, (le, _) in enumerate(bounds)])
    )
    return counts.select("target_adapter", "ok", stacked.alias("x")).select(
        "target_adapter", "ok", "x.le", F.col("x.count").cast("long").alias("count")
    )


def _bound(le: Column) -> Column:
    return F.when(le == "+Inf", F.lit(float("inf"))).otherwise(le.try_cast("double"))


def histogram_quantiles(
    samples: DataFrame,
    qs: tuple[float, ...] = (0.5, 0.95, 0.99),
    metric: str = "order_sync_duration_seconds_bucket",
    by: str = "target_adapter",
    minutes: int = 5,
) -> DataFrame:
    """Interpolated quantiles per window and ``by`` label from cumulative histogram buckets.

    For each q: ``rank = q * total`` (the ``+Inf`` bucket); the first bound whose
    cumulative count reaches the rank gives ``lo + (hi - lo) * (rank - below) / bucket``
    with ``lo`` the previous bound (0 for the first). In ``+Inf`` the highest finite
    bound is returned; a zero total gives NULL.
    """
    inc = increases(samples, [metric])
    panes = inc.groupBy(pane(F.col("ts")).alias("pane"), label(by).alias(by), label("le").alias("le")).agg(
        F.coalesce(F.sum("increase"), F.lit(0.0)).alias("inc")
    )
    buckets = slide(panes, [by, "le"], ["inc"], minutes).withColumn("bound", _bound(F.col("le")))
    per_window = Window.partitionBy("window_start", by).orderBy("bound")
    ranked = buckets.select(
        "window_start",
        by,
        "bound",
        F.col("inc").alias("cum"),
        F.coalesce(F.lag("bound").over(per_window), F.lit(0.0)).alias("lo"),
        F.coalesce(F.lag("inc").over(per_window), F.lit(0.0)).alias("below"),
        F.max(F.when(F.col("le") == "+Inf", F.col("inc"))).over(Window.partitionBy("window_start", by)).alias("total"),
        F.max(F.when(F.col("le") != "+Inf", F.col("bound"))).over(Window.partitionBy("window_start", by)).alias("top"),
    )
    aggs = []
    for q in qs:
        rank = F.lit(q) * F.col("total")
        width = F.col("cum") - F.col("below")
        value = F.when(F.col("bound") == float("inf"), F.col("top")).when(
            width <= 0, F.col("bound")
        ).otherwise(F.col("lo") + (F.col("bound") - F.col("lo")) * (rank - F.col("below")) / width)
        reached = (F.col("total") > 0) & (F.col("cum") >= rank)
        aggs.append(F.min_by(value, F.when(reached, F.col("bound"))).alias(f"p{int(round(q * 100))}"))
    return ranked.groupBy("window_start", by).agg(*aggs)


# ---------------------------------------------------------------- counters, gauges, alerts


COLLECTOR_COUNTERS = [
    "otelcol_receiver_accepted_spans_total",
    "otelcol_receiver_refused_spans_total",
    "otelcol_exporter_sent_metric_points_total",
    "otelcol_exporter_send_failed_metric_points_total",
    "http_server_duration_milliseconds_count",
]


def counter_rate(samples: DataFrame, metrics: list[str] = COLLECTOR_COUNTERS, seconds: int = 60) -> DataFrame:
    """Per-second rate of each counter series over tumbling windows, reset-aware."""
    inc = increases(samples, metrics).where(F.col("increase").isNotNull())
    start = F.timestamp_seconds(F.floor(F.unix_seconds(F.col("ts")) / seconds) * seconds)
    return inc.groupBy("metric", "labels", start.alias("window_start")).agg(
        (F.sum("increase") / F.lit(float(seconds))).alias("rate")
    )


def last_values(samples: DataFrame, metrics: list[str]) -> DataFrame:
    """Last non-null value of each series by ts."""
    rows = samples.where(F.col("metric").isin(*metrics) & F.col("value").isNotNull())
    return rows.groupBy("metric", "labels").agg(F.max_by("value", "ts").alias("value"))


def _band(value: Column, orange: float, red: float) -> Column:
    return F.when(value >= red, "red").when(value >= orange, "orange").otherwise("green")


def gauge_status(samples: DataFrame) -> DataFrame:
    """Current value and band of DLQ depth (max over series), backlog and service up state."""
    last = last_values(samples, ["dlq_depth", "outbox_pending", "up"])
    dlq = last.where(F.col("metric") == "dlq_depth").agg(F.max("value").alias("value")).where(F.col("value").isNotNull())
    dlq = dlq.select(F.lit("dlq_depth").alias("panel"), F.lit("{}").alias("labels"), "value", _band(F.col("value"), 5, 10).alias("band"))
    backlog = last.where(F.col("metric") == "outbox_pending").select(
        F.lit("outbox_pending").alias("panel"), "labels", "value", _band(F.col("value"), 20, 50).alias("band")
    )
    up = last.where(F.col("metric") == "up").select(
        F.lit("up").alias("panel"), "labels", "value", F.when(F.col("value") == 1, "UP").otherwise("DOWN").alias("band")
    )
    return dlq.unionByName(backlog).unionByName(up)


def episodes(
    evaluations: DataFrame, keys: list[str], hold_seconds: int | str, max_gap_seconds: int | str
) -> DataFrame:
    """Runs of consecutive true evaluations that last at least the hold.

    ``evaluations`` has ``keys``, ``ts`` and a boolean ``cond`` (NULL is false). A
    false evaluation, or a gap over ``max_gap_seconds``, ends a run. Returns ``keys,
    started_at, firing_at, ended_at``. The hold and the gap are numbers of seconds, or
    names of columns that carry them per row (constant within a series), so several
    rules can be evaluated in one pass.

    A series is cut into hourly buckets so that a long series spreads over many tasks.
    Each bucket sums up its runs: first and last time, and the times within the hold of the
    first. Only these summaries meet per series, where runs that go on in the next bucket are
    joined. The evaluation at which a run fires lies within the hold of the part it falls into,
    so no evaluation has to be looked up again.
    """
    bucket = ["_bucket", *keys]
    hold_col = F.col(hold_seconds) if isinstance(hold_seconds, str) else F.lit(hold_seconds)
    gap_col = F.col(max_gap_seconds) if isinstance(max_gap_seconds, str) else F.lit(max_gap_seconds)
    rows = evaluations.select(
        *keys,
        F.unix_micros("ts").alias("_ts"),
        F.coalesce(F.col("cond"), F.lit(False)).alias("_c"),
        F.date_trunc("hour", "ts").alias("_bucket"),
        (hold_col.cast("long") * 1_000_000).alias("_hold"),
        (gap_col.cast("long") * 1_000_000).alias("_gap"),
    )
    inside = Window.partitionBy(*bucket).orderBy("_ts")
    goes_on = (F.lag("_c").over(inside) == F.col("_c")) & (F.col("_ts") - F.lag("_ts").over(inside) <= F.col("_gap"))
    turn = F.coalesce(~goes_on, F.lit(True)).cast("int")
    parts = (
        rows.withColumn("_turn", turn)
        .withColumn("_part", F.sum("_turn").over(inside))
        .groupBy(*bucket, "_part", "_c", "_hold", "_gap")
        .agg(F.min("_ts").alias("_from"), F.max("_ts").alias("_to"), F.array_sort(F.collect_list(F.when(F.col("_c"), F.col("_ts")))).alias("_times"))
    )
    within = F.size(F.filter("_times", lambda t: t < F.col("_from") + F.col("_hold")))
    parts = parts.withColumn("_early", F.slice("_times", F.lit(1), within + 1)).drop("_times")
    across = Window.partitionBy(*keys).orderBy("_from")
    linked = F.coalesce(F.lag("_c").over(across) & (F.col("_from") - F.lag("_to").over(across) <= F.col("_gap")), F.lit(False))
    begun = parts.withColumn("_begins", F.when(F.col("_c") & ~linked, F.col("_from")))
    runs = begun.withColumn("_started", F.last("_begins", ignorenulls=True).over(across)).where("_c")
    fires = F.get(F.filter("_early", lambda t: t >= F.col("_started") + F.col("_hold")), F.lit(0))
    found = runs.withColumn("_fires", fires).groupBy(*keys, "_started").agg(F.min("_fires").alias("_fires"), F.max("_to").alias("_to"))
    return found.where("_fires IS NOT NULL").select(
        *keys,
        F.timestamp_micros("_started").alias("started_at"),
        F.timestamp_micros("_fires").alias("firing_at"),
        F.timestamp_micros("_to").alias("ended_at"),
    )


ALERT_RULES = (
    ("DLQDepthHigh", "dlq_depth", 10.0, 60, "warning"),
    ("OutboxBacklogHigh", "outbox_pending", 50.0, 300, "warning"),
)


def sustained_alerts(samples: DataFrame, ratios: DataFrame | None = None) -> DataFrame:
    """Alert episodes for DLQ depth, outbox backlog (per series) and the sync error ratio.

    All rules are evaluated in one pass: every evaluation carries its rule, hold and
    allowed gap, and runs are found per rule and series together. ``ratios`` is the result of
    ``sync_error_ratio`` where the caller has it already.
    """
    rules = None
    for alert, metric, threshold, hold, severity in ALERT_RULES:
        evals = samples.where(F.col("metric") == metric).select(
            F.lit(alert).alias("alert"),
            F.lit(severity).alias("severity"),
            "labels",
            "ts",
            (F.col("value") > threshold).alias("cond"),
            F.lit(hold).alias("hold"),
            F.lit(20).alias("gap"),
        )
        rules = evals if rules is None else rules.unionByName(evals)
    ratio = (sync_error_ratio(samples) if ratios is None else ratios).select(
        F.lit("SyncErrorRateHigh").alias("alert"),
        F.lit("critical").alias("severity"),
        F.lit("{}").alias("labels"),
        F.col("window_start").alias("ts"),
        (F.col("ratio") > 0.05).alias("cond"),
        F.lit(300).alias("hold"),
        F.lit(60).alias("gap"),
    )
    evaluations = rules.unionByName(ratio).dropDuplicates(["alert", "labels", "ts"])
    found = episodes(evaluations, ["alert", "severity", "labels"], "hold", "gap")
    return found.select("alert", "severity", "labels", "started_at", "firing_at", "ended_at")


def oncall_status(samples: DataFrame) -> DataFrame:
    """Every operational gauge with its value, band and the alert that fires on it now.

    Returns ``panel, labels, value, band, alert``. To the gauges of ``gauge_status`` comes the
    sync error ratio of the latest window that had ended at the last outcome sample. "Now" is
    the time of a series' last sample, NULLs included; for the ratio, the start of its window.
    """
    ratios = materialize(sync_error_ratio(samples))
    last_sample = samples.where(F.col("metric") == "order_sync_total").agg(F.max("ts").alias("last"))
    ended = ratios.join(F.broadcast(last_sample), F.col("window_end") <= F.col("last"))
    shown = ended.agg(F.max_by("ratio", "window_start").alias("value"), F.max("window_start").alias("now")).where(
        F.col("now").isNotNull()
    )
    ratio = shown.select(
        F.lit("sync_error_ratio").alias("panel"), F.lit("{}").alias("labels"), "value", _band(F.col("value"), 0.02, 0.05).alias("band")
    )
    series = samples.where(F.col("metric").isin(*[rule[1] for rule in ALERT_RULES])).groupBy(
        F.col("metric").alias("panel"), "labels"
    ).agg(F.max("ts").alias("now"))
    now = series.unionByName(shown.select(F.lit("sync_error_ratio").alias("panel"), F.lit("{}").alias("labels"), "now"))
    panel = F.lit("sync_error_ratio")
    for alert, metric, *_ in ALERT_RULES:
        panel = F.when(F.col("alert") == alert, metric).otherwise(panel)
    firing = (
        sustained_alerts(samples, ratios)
        .withColumn("panel", panel)
        .join(now, ["panel", "labels"])
        .where(F.col("now").between(F.col("firing_at"), F.col("ended_at")))
        # The board shows one row for the dead-letter depth of all series.
        .select("panel", F.when(F.col("panel") == "dlq_depth", "{}").otherwise(F.col("labels")).alias("labels"), "alert")
        .distinct()
    )
    return gauge_status(samples).unionByName(ratio).join(firing, ["panel", "labels"], "left").select(
        "panel", "labels", "value", "band", "alert"
    )


# ---------------------------------------------------------------- push outcomes from replies


BUCKETS = [f"b{i}" for i in range(len(LATENCY_BOUNDS))]


def reply_panes(results: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Classified replies counted per minute, target and outcome, with cumulative latency buckets.

    A failed push is a ``retry``, or ``dlq`` from the ``max_attempts``-th push of its row on.
    """
    outcome = F.when(F.col("ok"), "done").when(F.col("seq") < max_attempts, "retry").otherwise("dlq")
    d = F.col("duration_seconds")
    return results.groupBy(pane(F.col("ts")).alias("pane"), "target_adapter", outcome.alias("outcome")).agg(
        *[
            (F.count(F.lit(1)) if bound is None else F.count_if(d <= bound)).alias(name)
            for name, (_, bound) in zip(BUCKETS, LATENCY_BOUNDS)
        ]
    )


def sync_metrics(panes: DataFrame, minutes: int = 5) -> DataFrame:
    """Outcome rates, dead-letter ratio and latency buckets over sliding windows of reply panes.

    The last bucket holds every reply. The ratio is over all targets of a window, which has one
    row per target and outcome.
    """
    windows = slide(panes, ["target_adapter", "outcome"], BUCKETS, minutes)
    replies = F.col(BUCKETS[-1])
    whole = Window.partitionBy("window_start")
    dead = F.sum(F.when(F.col("outcome") == "dlq", replies).otherwise(0)).over(whole)
    return windows.select(
        "window_start",
        "window_end",
        "target_adapter",
        "outcome",
        (replies / F.lit(float(minutes))).alias("per_minute"),
        (dead / F.sum(replies).over(whole)).alias("dlq_ratio"),
        F.array(*BUCKETS).alias("buckets"),
    )
