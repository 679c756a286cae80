"""Reference SQL (DuckDB dialect) for queries whose result is fully determined.

Each statement runs over the tables registered as views under their own names and
must return what the Spark job of the same name returns. The tests compare the two.
Seconds and ratios are computed from integers in both engines, so they agree exactly.
"""

from __future__ import annotations

_ORDERS = """
(SELECT internal_id, odoo_order_id, marketplace, marketplace_order_id, status, last_sync_at, created_at,
        updated_at, ingested_at
   FROM (SELECT *, row_number() OVER (
                   PARTITION BY marketplace, coalesce(marketplace_order_id, CAST(internal_id AS VARCHAR))
                   ORDER BY updated_at DESC, ingested_at DESC, internal_id DESC) AS rn
           FROM raw_orders)
  WHERE rn = 1)
"""

_EVENTS = """
(SELECT id, event_id, source, received_at, ingested_at
   FROM (SELECT *, row_number() OVER (PARTITION BY source, event_id
                                      ORDER BY received_at DESC, ingested_at DESC, id DESC) AS rn
           FROM raw_webhooks)
  WHERE rn = 1)
"""

_SECONDS = "CAST(trunc((epoch_us(last_sync_at) - epoch_us(created_at)) / 1000000.0) AS BIGINT)"

SLA_EXACT = f"""
WITH s AS (
  SELECT marketplace, {_SECONDS} AS x
    FROM {_ORDERS} o
   WHERE last_sync_at IS NOT NULL AND status IN ('confirmed', 'shipped', 'delivered')),
r AS (
  SELECT marketplace, x, row_number() OVER (PARTITION BY marketplace ORDER BY x) AS rn,
         count(*) OVER (PARTITION BY marketplace) AS n
    FROM s)
SELECT marketplace,
       CAST(count(*) AS BIGINT) AS total_synced,
       sign(sum(x)) * ((abs(sum(x)) * 20 + count(*)) // (2 * count(*))) / 10.0 AS avg_sync_seconds,
       CAST(min(x) FILTER (WHERE rn >= ceil(n * 0.5)) AS DOUBLE) AS p50_sync_seconds,
       CAST(min(x) FILTER (WHERE rn >= ceil(n * 0.95)) AS DOUBLE) AS p95_sync_seconds,
       CAST(max(x) AS DOUBLE) AS max_sync_seconds
  FROM r
 GROUP BY marketplace
"""

def _increases(metric: str) -> str:
    """Per-sample counter increases of one metric (reset-aware), with the sample's minute."""
    return f"""
    (SELECT labels, ts, time_bucket(INTERVAL 1 MINUTE, ts) AS pane,
            CASE WHEN prev IS NULL THEN 0 WHEN value < prev THEN value ELSE value - prev END AS inc
       FROM (SELECT labels, ts, value, lag(value) OVER (PARTITION BY labels ORDER BY ts) AS prev
               FROM (SELECT DISTINCT labels, ts, value FROM samples
                      WHERE metric = '{metric}' AND value IS NOT NULL)))"""


_WINDOWS = "UNNEST([0, 1, 2, 3, 4]) AS k(k)"

_OK = """(transport_error IS NULL AND status_code IS NOT NULL AND status_code < 400
          AND coalesce(CASE WHEN json_valid(body) THEN
                json_type(body) = 'OBJECT'
                AND coalesce(json_type(json_extract(body, '$.id')), 'NULL') <> 'NULL'
                AND (target_adapter <> 'paris'
                     OR coalesce(json_type(json_extract(body, '$.status')), 'NULL') <> 'NULL') END, false))"""

_LATENCY_BOUNDS = [("0.05", "0.05"), ("0.1", "0.1"), ("0.25", "0.25"), ("0.5", "0.5"), ("1", "1"),
                   ("2.5", "2.5"), ("5", "5"), ("10", "10"), ("+Inf", None)]

def _hmac_sql(secret: str, body: str) -> str:
    """HMAC-SHA256 hex of ``body`` (a BLOB expression) in DuckDB, from the key's pads."""
    key = secret.encode().ljust(64, b"\0")
    inner = bytes(b ^ 0x36 for b in key).hex()
    outer = bytes(b ^ 0x5C for b in key).hex()
    return f"sha256(unhex('{outer}') || unhex(sha256(unhex('{inner}') || {body})))"


def _verify_sql() -> str:
    from orderflow.config import MARKETPLACES

    names = " ".join(f"WHEN '{m.name}' THEN '{m.signature_header.lower()}'" for m in MARKETPLACES)
    checks = " ".join(f"WHEN '{m.name}' THEN sig = {_hmac_sql(m.secret, 'body')}" for m in MARKETPLACES)
    return f"""
        WITH h AS (SELECT seq, source, body, headers, CASE source {names} END AS hname FROM deliveries),
        s AS (SELECT seq, source, body,
                     (SELECT json_extract_string(headers, '$."' || k || '"')
                        FROM (SELECT unnest(json_keys(headers)) AS k) WHERE lower(k) = hname LIMIT 1) AS sig
                FROM h)
        SELECT seq, coalesce(CASE source {checks} END, false) AS valid FROM s"""


# Event id of every paris or mercadolibre delivery: strict UTF-8 JSON object with no
# repeated top-level key, Python truthiness for ``_id``, ``resource:sent`` fallback.
_EXTRACT = """
WITH t AS (
  SELECT seq, source, try(decode(body)) AS txt FROM deliveries WHERE source IN ('paris', 'mercadolibre')),
d AS (
  SELECT seq, source,
         CASE WHEN txt IS NOT NULL AND coalesce(json_valid(txt), false) THEN
              CASE WHEN json_type(txt) = 'OBJECT' AND len(json_keys(txt)) = len(list_distinct(json_keys(txt))) THEN txt END END AS doc
    FROM t),
f AS (
  SELECT seq, source, doc,
         json_type(doc, '$.event_id') AS te, json_type(doc, '$._id') AS ti,
         json_type(doc, '$.resource') AS tr, json_type(doc, '$.sent') AS ts
    FROM d)
SELECT seq, source,
  CASE WHEN doc IS NULL THEN NULL
       WHEN source = 'paris' THEN
         CASE WHEN te IS NULL OR te = 'NULL' THEN NULL
              WHEN te = 'BOOLEAN' THEN CASE WHEN json_extract_string(doc, '$.event_id') = 'true' THEN 'True' ELSE 'False' END
              ELSE json_extract_string(doc, '$.event_id') END
       ELSE
         CASE WHEN coalesce(CASE
                WHEN ti IS NULL OR ti = 'NULL' THEN false
                WHEN ti = 'BOOLEAN' THEN json_extract_string(doc, '$._id') = 'true'
                WHEN ti IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract_string(doc, '$._id') AS DOUBLE) <> 0
                WHEN ti = 'VARCHAR' THEN json_extract_string(doc, '$._id') <> ''
                WHEN ti = 'ARRAY' THEN json_array_length(doc, '$._id') > 0
                WHEN ti = 'OBJECT' THEN len(json_keys(doc, '$._id')) > 0
                ELSE true END, false)
              THEN CASE WHEN ti = 'BOOLEAN' THEN 'True' ELSE json_extract_string(doc, '$._id') END
              ELSE coalesce(CASE WHEN tr = 'NULL' THEN NULL ELSE json_extract_string(doc, '$.resource') END, '') || ':' ||
                   coalesce(CASE WHEN ts = 'NULL' THEN NULL ELSE json_extract_string(doc, '$.sent') END, '')
         END
  END AS event_id
FROM f
"""

_VERDICTS = f"""
        WITH v AS ({_verify_sql()}),
        e AS ({_EXTRACT}),
        j AS (SELECT d.seq, d.source, d.received_at, v.valid, e.event_id
                FROM deliveries d JOIN v USING (seq) LEFT JOIN e USING (seq)),
        acc AS (SELECT source, event_id, min(seq) AS first_seq FROM j
                 WHERE valid AND event_id IS NOT NULL GROUP BY 1, 2),
        fresh AS (SELECT a.* FROM acc a WHERE NOT EXISTS (
                    SELECT 1 FROM webhook_log l WHERE l.source = a.source AND l.event_id = a.event_id))
        SELECT j.*, CASE WHEN NOT valid THEN 'invalid_signature' WHEN event_id IS NULL THEN 'malformed'
                         WHEN seq IN (SELECT first_seq FROM fresh) THEN 'new' ELSE 'duplicate' END AS outcome
          FROM j"""


# Logged bodies that normalize into order changes (both marketplaces): strict JSON
# object, Python truthiness for the MercadoLibre order id, resource-path fallback, and
# the ERP id after a leading "odoo-" when it reads as a Python integer.
_NORMALIZED = """
WITH d AS (
  SELECT id, source,
         CASE WHEN coalesce(json_valid(raw_body), false) THEN
              CASE WHEN json_type(raw_body) = 'OBJECT' AND len(json_keys(raw_body)) = len(list_distinct(json_keys(raw_body)))
                   THEN raw_body END END AS doc
    FROM webhook_log),
f AS (
  SELECT id, source, doc,
         json_type(doc, '$.order_id') AS t_o, json_type(doc, '$.status') AS t_s, json_type(doc, '$.resource') AS t_r,
         CASE WHEN source = 'paris' THEN json_type(doc, '$.external_ref') ELSE json_type(doc, '$.external_reference') END AS t_ref,
         CASE WHEN source = 'paris' THEN json_extract_string(doc, '$.external_ref')
              ELSE json_extract_string(doc, '$.external_reference') END AS ref
    FROM d WHERE doc IS NOT NULL),
x AS (
  SELECT id, source,
         CASE WHEN t_o IS NULL OR t_o = 'NULL' THEN NULL WHEN t_o = 'BOOLEAN'
              THEN CASE WHEN json_extract_string(doc, '$.order_id') = 'true' THEN 'True' ELSE 'False' END
              ELSE json_extract_string(doc, '$.order_id') END AS o_text,
         coalesce(CASE WHEN t_o IS NULL OR t_o = 'NULL' THEN false
              WHEN t_o = 'BOOLEAN' THEN json_extract_string(doc, '$.order_id') = 'true'
              WHEN t_o IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract_string(doc, '$.order_id') AS DOUBLE) <> 0
              WHEN t_o = 'VARCHAR' THEN json_extract_string(doc, '$.order_id') <> ''
              WHEN t_o = 'ARRAY' THEN json_array_length(doc, '$.order_id') > 0
              WHEN t_o = 'OBJECT' THEN len(json_keys(doc, '$.order_id')) > 0 ELSE true END, false) AS o_truthy,
         CASE WHEN t_s IS NULL OR t_s = 'NULL' THEN NULL WHEN t_s = 'BOOLEAN'
              THEN CASE WHEN json_extract_string(doc, '$.status') = 'true' THEN 'True' ELSE 'False' END
              ELSE json_extract_string(doc, '$.status') END AS s_text,
         CASE WHEN t_r IS NULL OR t_r = 'NULL' THEN NULL ELSE regexp_extract(json_extract_string(doc, '$.resource'), '[^/]*$') END AS tail,
         CASE WHEN t_ref = 'VARCHAR' AND starts_with(ref, 'odoo-')
                   AND regexp_full_match(trim(substr(ref, 6)), '[+-]?[0-9]+(_[0-9]+)*')
              THEN TRY_CAST(replace(trim(substr(ref, 6)), '_', '') AS BIGINT) END AS odoo_order_id
    FROM f)
SELECT id, source AS marketplace,
       CASE WHEN source = 'paris' THEN o_text WHEN o_truthy THEN o_text ELSE tail END AS marketplace_order_id,
       odoo_order_id,
       CASE WHEN source = 'paris' THEN s_text ELSE coalesce(s_text, 'unknown') END AS status
  FROM x
 WHERE (source = 'paris' AND o_text IS NOT NULL AND s_text IS NOT NULL)
    OR (source = 'mercadolibre' AND coalesce(CASE WHEN o_truthy THEN o_text ELSE tail END, '') <> '')
"""

_UPSERT = f"""
        WITH c AS (SELECT n.*, l.received_at FROM ({_NORMALIZED}) n JOIN webhook_log l USING (id)),
        r AS (SELECT *, row_number() OVER (PARTITION BY marketplace, marketplace_order_id ORDER BY id DESC) AS rn,
                     first_value(received_at) OVER (PARTITION BY marketplace, marketplace_order_id ORDER BY id) AS first_at,
                     min(id) OVER (PARTITION BY marketplace, marketplace_order_id) AS first_id
                FROM c),
        last AS (SELECT marketplace, marketplace_order_id, status, odoo_order_id, received_at AS last_at, first_at, first_id
                   FROM r WHERE rn = 1),
        kept AS (
          SELECT s.internal_id,
                 CASE WHEN l.last_at IS NULL THEN s.odoo_order_id ELSE l.odoo_order_id END AS odoo_order_id,
                 s.marketplace, s.marketplace_order_id,
                 coalesce(l.status, s.status) AS status,
                 CASE WHEN l.last_at IS NULL THEN s.last_sync_at ELSE l.last_at END AS last_sync_at,
                 s.created_at,
                 CASE WHEN l.last_at IS NULL THEN s.updated_at ELSE l.last_at END AS updated_at
            FROM order_state s LEFT JOIN last l
              ON s.marketplace = l.marketplace AND s.marketplace_order_id = l.marketplace_order_id),
        fresh AS (
          SELECT (SELECT coalesce(max(internal_id), 0) FROM order_state) + row_number() OVER (ORDER BY first_id) AS internal_id,
                 odoo_order_id, marketplace, marketplace_order_id, status, last_at AS last_sync_at, first_at AS created_at,
                 last_at AS updated_at
            FROM last l WHERE NOT EXISTS (
              SELECT 1 FROM order_state s WHERE s.marketplace = l.marketplace AND s.marketplace_order_id = l.marketplace_order_id))
        SELECT * FROM kept UNION ALL SELECT * FROM fresh"""


QUERIES: dict[str, str] = {
    "orders_normalized": f"SELECT * FROM {_ORDERS}",
    "events_normalized": f"SELECT * FROM {_EVENTS}",
    "sla_by_marketplace_exact": SLA_EXACT,
    "sla_lookup": f"""
        SELECT marketplace, total_synced, avg_sync_seconds, p50_sync_seconds, p95_sync_seconds
          FROM ({SLA_EXACT}) WHERE marketplace = 'paris'""",
    "error_trends": f"""
        SELECT CAST(created_at AS DATE) AS order_date, marketplace,
               CAST(count(*) AS BIGINT) AS total_orders,
               CAST(count(*) FILTER (WHERE status = 'cancelled') AS BIGINT) AS cancelled,
               ((count(*) FILTER (WHERE status = 'cancelled')) * 20000 + count(*)) // (2 * count(*)) / 100.0
                 AS cancellation_rate_pct
          FROM {_ORDERS} o
         GROUP BY 1, 2
         ORDER BY order_date DESC, marketplace""",
    "daily_throughput": f"""
        WITH w AS (SELECT CAST(received_at AS DATE) AS date, source AS marketplace, count(*) AS n
                     FROM {_EVENTS} e GROUP BY 1, 2),
             o AS (SELECT CAST(created_at AS DATE) AS date, marketplace, count(*) AS n
                     FROM {_ORDERS} x GROUP BY 1, 2)
        SELECT coalesce(w.date, o.date) AS date, coalesce(w.marketplace, o.marketplace) AS marketplace,
               CAST(coalesce(w.n, 0) AS BIGINT) AS webhooks_received,
               CAST(coalesce(o.n, 0) AS BIGINT) AS orders_created
          FROM w FULL OUTER JOIN o ON w.date = o.date AND w.marketplace = o.marketplace
         ORDER BY date DESC, marketplace""",
    "dlq_root_causes": f"""
        SELECT marketplace, status, CAST(count(*) AS BIGINT) AS stuck_orders,
               min(created_at) AS oldest_stuck_at, max(created_at) AS newest_stuck_at,
               CAST(trunc((epoch_us(TIMESTAMPTZ '2024-04-02 00:00:00+00') - epoch_us(min(created_at)))
                          / 3600000000.0) AS BIGINT) AS max_age_hours
          FROM {_ORDERS} o
         WHERE last_sync_at IS NULL AND status IN ('pending', 'cancelled')
         GROUP BY 1, 2
         ORDER BY stuck_orders DESC, marketplace, status""",
    "high_watermark": """
        SELECT 'raw_webhooks' AS "table", (SELECT max(received_at) FROM raw_webhooks) AS watermark
        UNION ALL
        SELECT 'raw_orders', (SELECT max(updated_at) FROM raw_orders)""",
    "check_not_null": """
        SELECT * FROM (
          SELECT 'raw_webhooks' AS "table", c AS "column", CAST(n AS BIGINT) AS nulls FROM (
            SELECT 'id' AS c, count(*) FILTER (WHERE id IS NULL) AS n FROM raw_webhooks UNION ALL
            SELECT 'event_id', count(*) FILTER (WHERE event_id IS NULL) FROM raw_webhooks UNION ALL
            SELECT 'source', count(*) FILTER (WHERE source IS NULL) FROM raw_webhooks UNION ALL
            SELECT 'received_at', count(*) FILTER (WHERE received_at IS NULL) FROM raw_webhooks UNION ALL
            SELECT 'ingested_at', count(*) FILTER (WHERE ingested_at IS NULL) FROM raw_webhooks)
          UNION ALL
          SELECT 'raw_orders', c, CAST(n AS BIGINT) FROM (
            SELECT 'internal_id' AS c, count(*) FILTER (WHERE internal_id IS NULL) AS n FROM raw_orders UNION ALL
            SELECT 'marketplace', count(*) FILTER (WHERE marketplace IS NULL) FROM raw_orders UNION ALL
            SELECT 'status', count(*) FILTER (WHERE status IS NULL) FROM raw_orders UNION ALL
            SELECT 'created_at', count(*) FILTER (WHERE created_at IS NULL) FROM raw_orders UNION ALL
            SELECT 'updated_at', count(*) FILTER (WHERE updated_at IS NULL) FROM raw_orders UNION ALL
            SELECT 'ingested_at', count(*) FILTER (WHERE ingested_at IS NULL) FROM raw_orders))
         WHERE nulls > 0""",
    "check_unique": f"""
        SELECT 'raw_webhooks' AS "table", CAST(id AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS occurrences
          FROM raw_webhooks WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
        UNION ALL
        SELECT 'sla_by_marketplace', marketplace, CAST(count(*) AS BIGINT)
          FROM ({SLA_EXACT}) GROUP BY marketplace HAVING count(*) > 1""",
    "check_accepted_values": f"""
        SELECT 'raw_orders' AS "table", 'marketplace' AS "column", marketplace AS value, CAST(count(*) AS BIGINT) AS "rows"
          FROM raw_orders WHERE marketplace NOT IN ('mercadolibre', 'paris') GROUP BY 3
        UNION ALL
        SELECT 'raw_orders', 'status', status, CAST(count(*) AS BIGINT) FROM raw_orders
         WHERE status NOT IN ('pending', 'confirmed', 'shipped', 'delivered', 'cancelled') GROUP BY 3
        UNION ALL
        SELECT 'raw_webhooks', 'source', source, CAST(count(*) AS BIGINT) FROM raw_webhooks
         WHERE source NOT IN ('mercadolibre', 'paris') GROUP BY 3
        UNION ALL
        SELECT 'orders_normalized', 'marketplace', marketplace, CAST(count(*) AS BIGINT) FROM {_ORDERS} a
         WHERE marketplace NOT IN ('mercadolibre', 'paris') GROUP BY 3
        UNION ALL
        SELECT 'orders_normalized', 'status', status, CAST(count(*) AS BIGINT) FROM {_ORDERS} b
         WHERE status NOT IN ('pending', 'confirmed', 'shipped', 'delivered', 'cancelled') GROUP BY 3""",
    "outbox_depth": """
        SELECT CAST(count(*) FILTER (WHERE status = 'dlq') AS BIGINT) AS dlq_depth,
               CAST(count(*) FILTER (WHERE status = 'pending') AS BIGINT) AS outbox_pending
          FROM outbox""",
    "due_entries": """
        SELECT id, aggregate_id, target_adapter, attempts, next_attempt_at, payload
          FROM outbox
         WHERE status = 'pending' AND next_attempt_at <= TIMESTAMPTZ '2024-04-02 00:00:00+00'
         ORDER BY id LIMIT 50""",
    "failed_orders": """
        SELECT internal_id, marketplace, marketplace_order_id, status, created_at
          FROM order_state
         WHERE last_sync_at IS NULL AND created_at >= TIMESTAMPTZ '2024-03-26 00:00:00+00'
         ORDER BY created_at DESC, internal_id DESC LIMIT 100""",
    "recent_webhooks": """
        SELECT id, event_id, source, received_at FROM webhook_log
         WHERE source = 'mercadolibre' ORDER BY received_at DESC, id DESC LIMIT 20""",
    "outbox_entries": """
        SELECT id, aggregate_id, target_adapter, status, attempts, created_at FROM outbox
         WHERE aggregate_id IN (SELECT CAST(odoo_order_id AS VARCHAR) FROM order_state
                                 WHERE status = 'delivered' AND odoo_order_id IS NOT NULL)
         ORDER BY created_at, id""",
    "detect_drift": """
        SELECT id AS odoo_order_id, note FROM erp_orders
         WHERE id IN (SELECT odoo_order_id FROM order_state WHERE status = 'delivered')
           AND note IS DISTINCT FROM '[sync] marketplace status: delivered'""",
    "apply_reconciliation": """
        SELECT id, state, partner_name,
               CASE WHEN id IN (SELECT odoo_order_id FROM order_state WHERE status = 'delivered')
                    THEN '[sync] marketplace status: delivered' ELSE note END AS note
          FROM erp_orders""",
    "reconcile_erp": """
        SELECT CAST(count(*) AS BIGINT) AS drift_fixed FROM erp_orders
         WHERE id IN (SELECT odoo_order_id FROM order_state WHERE status = 'delivered')
           AND note IS DISTINCT FROM '[sync] marketplace status: delivered'""",
    "drain_dlq": """
        SELECT id, aggregate_id, target_adapter, attempts, error_log FROM outbox WHERE status = 'dlq'""",
    "gauge_status": """
        WITH last AS (
          SELECT metric, labels, arg_max(value, ts) AS value
            FROM samples WHERE value IS NOT NULL AND metric IN ('dlq_depth', 'outbox_pending', 'up')
           GROUP BY metric, labels)
        SELECT 'dlq_depth' AS panel, '{}' AS labels, max(value) AS value,
               CASE WHEN max(value) >= 10 THEN 'red' WHEN max(value) >= 5 THEN 'orange' ELSE 'green' END AS band
          FROM last WHERE metric = 'dlq_depth' HAVING count(*) > 0
        UNION ALL
        SELECT 'outbox_pending', labels, value,
               CASE WHEN value >= 50 THEN 'red' WHEN value >= 20 THEN 'orange' ELSE 'green' END
          FROM last WHERE metric = 'outbox_pending'
        UNION ALL
        SELECT 'up', labels, value, CASE WHEN value = 1 THEN 'UP' ELSE 'DOWN' END
          FROM last WHERE metric = 'up'""",
    "counter_rate": """
        WITH s AS (
          SELECT DISTINCT metric, labels, ts, value FROM samples
           WHERE value IS NOT NULL AND metric IN (
             'otelcol_receiver_accepted_spans_total', 'otelcol_receiver_refused_spans_total',
             'otelcol_exporter_sent_metric_points_total', 'otelcol_exporter_send_failed_metric_points_total',
             'http_server_duration_milliseconds_count')),
        d AS (
          SELECT metric, labels, ts, value, lag(value) OVER (PARTITION BY metric, labels ORDER BY ts) AS prev FROM s)
        SELECT metric, labels, time_bucket(INTERVAL 1 MINUTE, ts) AS window_start,
               sum(CASE WHEN value < prev THEN value ELSE value - prev END) / 60.0 AS rate
          FROM d WHERE prev IS NOT NULL
         GROUP BY 1, 2, 3""",
    "sync_outcome_rate": f"""
        WITH i AS (SELECT json_extract_string(labels, '$.target_adapter') AS target_adapter,
                          json_extract_string(labels, '$.status') AS status, pane, inc
                     FROM {_increases('order_sync_total')} x)
        SELECT pane - to_minutes(k) AS window_start, pane - to_minutes(k) + INTERVAL 5 MINUTE AS window_end,
               target_adapter, status, sum(inc) / 5.0 AS per_minute
          FROM i, {_WINDOWS}
         GROUP BY 1, 2, 3, 4""",
    "sync_error_ratio": f"""
        WITH i AS (SELECT json_extract_string(labels, '$.status') AS status, pane, inc
                     FROM {_increases('order_sync_total')} x),
             w AS (SELECT pane - to_minutes(k) AS window_start,
                          sum(inc) FILTER (WHERE status = 'dlq') AS dlq, sum(inc) AS total
                     FROM i, {_WINDOWS} GROUP BY 1)
        SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end,
               (coalesce(dlq, 0) / 300.0) / greatest(total / 300.0, 0.0001) AS ratio
          FROM w""",
    "histogram_quantiles": f"""
        WITH i AS (SELECT json_extract_string(labels, '$.target_adapter') AS t,
                          json_extract_string(labels, '$.le') AS le, pane, inc
                     FROM {_increases('order_sync_duration_seconds_bucket')} x),
             b AS (SELECT pane - to_minutes(k) AS ws, t, le,
                          CASE WHEN le = '+Inf' THEN 'inf'::DOUBLE ELSE TRY_CAST(le AS DOUBLE) END AS bound,
                          sum(inc) AS cum
                     FROM i, {_WINDOWS} GROUP BY 1, 2, 3),
             r AS (SELECT *,
                          coalesce(lag(bound) OVER (PARTITION BY ws, t ORDER BY bound), 0) AS lo,
                          coalesce(lag(cum) OVER (PARTITION BY ws, t ORDER BY bound), 0) AS below,
                          max(CASE WHEN le = '+Inf' THEN cum END) OVER (PARTITION BY ws, t) AS total,
                          max(CASE WHEN le <> '+Inf' THEN bound END) OVER (PARTITION BY ws, t) AS top
                     FROM b),
             v AS (SELECT ws, t, bound, total, cum,
                          CASE WHEN bound = 'inf'::DOUBLE THEN top WHEN cum - below <= 0 THEN bound ELSE lo + (bound - lo) * (0.5 * total - below) / (cum - below) END AS v50,
                          CASE WHEN bound = 'inf'::DOUBLE THEN top WHEN cum - below <= 0 THEN bound ELSE lo + (bound - lo) * (0.95 * total - below) / (cum - below) END AS v95,
                          CASE WHEN bound = 'inf'::DOUBLE THEN top WHEN cum - below <= 0 THEN bound ELSE lo + (bound - lo) * (0.99 * total - below) / (cum - below) END AS v99
                     FROM r)
        SELECT ws AS window_start, t AS target_adapter,
               arg_min(v50, bound) FILTER (WHERE total > 0 AND cum >= 0.5 * total) AS p50,
               arg_min(v95, bound) FILTER (WHERE total > 0 AND cum >= 0.95 * total) AS p95,
               arg_min(v99, bound) FILTER (WHERE total > 0 AND cum >= 0.99 * total) AS p99
          FROM v
         GROUP BY 1, 2""",
    "latency_histogram": "\nUNION ALL\n".join(
        f"""SELECT target_adapter, {_OK} AS ok, '{le}' AS le,
                   CAST(count(*) FILTER (WHERE {'true' if b is None else f'duration_seconds <= {b}'}) AS BIGINT) AS count
              FROM responses GROUP BY 1, 2"""
        for le, b in _LATENCY_BOUNDS
    ),
    "lookup_orders": """
        WITH req AS (
          SELECT DISTINCT json_extract_string(params, '$.order_id') AS requested FROM calls
           WHERE regexp_replace(tool, '^_+', '') IN ('get_order_status', 'trace_order', 'retry_failed_sync')
             AND json_extract_string(params, '$.order_id') IS NOT NULL),
        hit AS (
          SELECT requested, o.internal_id FROM req JOIN order_state o
              ON regexp_full_match(requested, '[0-9]+') AND o.internal_id = TRY_CAST(requested AS BIGINT)
          UNION ALL
          SELECT requested, o.internal_id FROM req JOIN order_state o
              ON NOT regexp_full_match(requested, '[0-9]+') AND o.marketplace_order_id = requested),
        best AS (SELECT requested, min(internal_id) AS internal_id FROM hit GROUP BY requested)
        SELECT req.requested, o.internal_id, o.marketplace, o.marketplace_order_id, o.status, o.last_sync_at
          FROM req LEFT JOIN best USING (requested) LEFT JOIN order_state o ON o.internal_id = best.internal_id""",
    "enqueue_outbox": """
        WITH conf AS (SELECT id, partner_name FROM erp_orders WHERE state IN ('sale', 'done')),
        l AS (SELECT DISTINCT order_id, position, product_id, product_uom_qty FROM erp_lines
               WHERE product_id IS NOT NULL AND order_id IN (SELECT id FROM conf)),
        li AS (SELECT l.order_id, l.position,
                      CASE WHEN p.default_code IS NOT NULL AND p.default_code <> '' THEN p.default_code
                           ELSE 'PID-' || CAST(l.product_id AS VARCHAR) END AS sku,
                      CAST(trunc(l.product_uom_qty) AS BIGINT) AS qty
                 FROM l LEFT JOIN erp_products p ON p.id = l.product_id),
        docs AS (SELECT c.id AS odoo_order_id, coalesce(c.partner_name, 'unknown') AS buyer,
                        list({'sku': sku, 'qty': qty} ORDER BY position, sku, qty) AS items,
                        'odoo-' || CAST(c.id AS VARCHAR) AS external_ref, bool_and(qty >= 1) AS valid
                   FROM conf c JOIN li ON li.order_id = c.id GROUP BY c.id, c.partner_name),
        pairs AS (SELECT *, 'paris' AS target_adapter, 0 AS i FROM docs WHERE valid
                  UNION ALL SELECT *, 'mercadolibre', 1 FROM docs WHERE valid),
        fresh AS (SELECT * FROM pairs p WHERE NOT EXISTS (
                    SELECT 1 FROM outbox o
                     WHERE o.aggregate_id = CAST(p.odoo_order_id AS VARCHAR) AND o.target_adapter = p.target_adapter))
        SELECT (SELECT coalesce(max(id), 0) FROM outbox) + row_number() OVER (ORDER BY odoo_order_id, i) AS id,
               'order' AS aggregate_type, CAST(odoo_order_id AS VARCHAR) AS aggregate_id, target_adapter,
               'pending' AS status, CAST(0 AS BIGINT) AS attempts,
               TIMESTAMPTZ '2024-04-02 00:00:00+00' AS next_attempt_at,
               CAST(to_json({'odoo_order_id': odoo_order_id, 'buyer': buyer, 'items': items,
                             'external_ref': external_ref}) AS VARCHAR) AS payload
          FROM fresh""",
    "replay_dlq": """
        WITH req AS (
          SELECT DISTINCT json_extract_string(params, '$.outbox_id') AS requested FROM calls
           WHERE regexp_replace(tool, '^_+', '') = 'replay_dlq_message'
             AND json_extract_string(params, '$.outbox_id') IS NOT NULL),
        p AS (SELECT requested,
                     CASE WHEN regexp_full_match(trim(requested), '[+-]?[0-9]+(_[0-9]+)*')
                          THEN TRY_CAST(replace(trim(requested), '_', '') AS BIGINT) END AS oid
                FROM req)
        SELECT requested,
               CASE WHEN oid IS NULL THEN 'invalid' WHEN o.id IS NULL THEN 'not_found'
                    WHEN o.status <> 'dlq' THEN 'wrong_status' ELSE 'replayed' END AS result
          FROM p LEFT JOIN outbox o ON o.id = p.oid""",
    "retry_failed_sync": """
        WITH req AS (
          SELECT DISTINCT json_extract_string(params, '$.order_id') AS requested FROM calls
           WHERE regexp_replace(tool, '^_+', '') = 'retry_failed_sync'
             AND json_extract_string(params, '$.order_id') IS NOT NULL),
        hit AS (
          SELECT requested, o.internal_id FROM req JOIN order_state o
              ON regexp_full_match(requested, '[0-9]+') AND o.internal_id = TRY_CAST(requested AS BIGINT)
          UNION ALL
          SELECT requested, o.internal_id FROM req JOIN order_state o
              ON NOT regexp_full_match(requested, '[0-9]+') AND o.marketplace_order_id = requested),
        best AS (SELECT requested, min(internal_id) AS iid FROM hit GROUP BY requested),
        f AS (SELECT req.requested, best.iid IS NOT NULL AS found, CAST(o.odoo_order_id AS VARCHAR) AS agg
                FROM req LEFT JOIN best USING (requested) LEFT JOIN order_state o ON o.internal_id = best.iid)
        SELECT requested, found,
               CAST((SELECT count(*) FROM outbox x WHERE x.status IN ('dlq', 'pending') AND x.aggregate_id = f.agg)
                    AS BIGINT) AS entries_reset
          FROM f""",
    "audit_records": """
        SELECT ts,
               CASE WHEN api_token IS NULL OR api_token = '' THEN 'token:anonymous'
                    ELSE 'token:' || substr(sha256(api_token), 1, 16) END AS user_id,
               regexp_replace(tool, '^_+', '') AS tool_name,
               CAST(json_remove(params, '$.api_token') AS VARCHAR) AS params_json,
               scope AS scope_used,
               CASE WHEN error_class = 'PermissionError' THEN 'denied'
                    WHEN error_class IS NOT NULL THEN 'error' ELSE 'ok' END AS result_status,
               error_message,
               CAST(trunc(elapsed_seconds * 1000) AS BIGINT) AS latency_ms
          FROM calls""",
    "verify_signatures": _verify_sql(),
    "extract_event_ids": f"SELECT seq, source, event_id FROM ({_EXTRACT})",
    "classify_deliveries": f"""
        SELECT seq, CAST(CASE outcome WHEN 'invalid_signature' THEN 401 WHEN 'malformed' THEN 400 ELSE 200 END AS BIGINT)
               AS status_code, outcome
          FROM ({_VERDICTS})""",
    "dedup_first_seen": f"""
        SELECT source, event_id, seq, received_at FROM ({_VERDICTS}) WHERE outcome = 'new'""",
    "normalize_paris": f"SELECT * FROM ({_NORMALIZED}) WHERE marketplace = 'paris'",
    "normalize_mercadolibre": f"SELECT * FROM ({_NORMALIZED}) WHERE marketplace = 'mercadolibre'",
    "upsert_orders": _UPSERT,
    "process_order_events": _UPSERT,
    "order_status_history": """
        WITH snapshots AS (
            SELECT marketplace, coalesce(marketplace_order_id, CAST(internal_id AS VARCHAR)) AS order_key, updated_at, status
            FROM raw_orders
            QUALIFY row_number() OVER (
                PARTITION BY marketplace, order_key, updated_at ORDER BY ingested_at DESC, internal_id DESC, status DESC) = 1),
        starts AS (
            SELECT * FROM snapshots
            QUALIFY lag(status) OVER (PARTITION BY marketplace, order_key ORDER BY updated_at) IS DISTINCT FROM status)
        SELECT marketplace, order_key, status, updated_at,
               lead(updated_at) OVER (PARTITION BY marketplace, order_key ORDER BY updated_at)
        FROM starts
    """,
    "check_relationships": """
        WITH used AS (
            SELECT 'erp_lines.order_id' AS reference, CAST(order_id AS VARCHAR) AS value FROM erp_lines
            UNION ALL SELECT 'order_state.odoo_order_id', CAST(odoo_order_id AS VARCHAR) FROM order_state
            UNION ALL SELECT 'outbox.aggregate_id', aggregate_id FROM outbox
            UNION ALL SELECT 'erp_lines.product_id', CAST(product_id AS VARCHAR) FROM erp_lines
            UNION ALL SELECT 'responses.outbox_id', CAST(outbox_id AS VARCHAR) FROM responses
            UNION ALL SELECT 'raw_orders.internal_id', CAST(internal_id AS VARCHAR) FROM raw_orders
            UNION ALL SELECT 'raw_webhooks.id', CAST(id AS VARCHAR) FROM raw_webhooks),
        known AS (
            SELECT unnest(['erp_lines.order_id', 'order_state.odoo_order_id', 'outbox.aggregate_id']) AS reference,
                   CAST(id AS VARCHAR) AS value FROM erp_orders
            UNION ALL SELECT 'erp_lines.product_id', CAST(id AS VARCHAR) FROM erp_products
            UNION ALL SELECT 'responses.outbox_id', CAST(id AS VARCHAR) FROM outbox
            UNION ALL SELECT 'raw_orders.internal_id', CAST(internal_id AS VARCHAR) FROM order_state
            UNION ALL SELECT 'raw_webhooks.id', CAST(id AS VARCHAR) FROM webhook_log)
        SELECT reference, value, count(*) FROM used
        WHERE value IS NOT NULL AND (reference, value) NOT IN (SELECT (reference, value) FROM known)
        GROUP BY ALL
    """,
    "order_sync_status": """
        SELECT o.id, t.target,
               coalesce(b.status, CASE WHEN l.lowest IS NULL THEN 'no_items' WHEN l.lowest < 1 THEN 'invalid_document'
                                       ELSE 'not_enqueued' END),
               b.error_log, s.status
        FROM erp_orders o
        CROSS JOIN (SELECT unnest(['paris', 'mercadolibre']) AS target) t
        LEFT JOIN (SELECT order_id, min(trunc(product_uom_qty)) AS lowest FROM erp_lines
                   WHERE product_id IS NOT NULL GROUP BY ALL) l ON l.order_id = o.id
        LEFT JOIN (SELECT * FROM outbox QUALIFY row_number() OVER (
                       PARTITION BY aggregate_id, target_adapter ORDER BY id DESC) = 1) b
            ON b.aggregate_id = CAST(o.id AS VARCHAR) AND b.target_adapter = t.target
        LEFT JOIN (SELECT * FROM order_state QUALIFY row_number() OVER (
                       PARTITION BY marketplace, odoo_order_id ORDER BY updated_at DESC, internal_id DESC) = 1) s
            ON s.odoo_order_id = o.id AND s.marketplace = t.target
        WHERE o.state IN ('sale', 'done')
    """,
}
