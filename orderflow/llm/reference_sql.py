"""The answers of some corpus operators as DuckDB SQL over the tables, computed the plain way."""

RANKED_SEARCH = r"""
WITH words AS (
    SELECT doc_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM documents
),
counted AS (SELECT doc_id, term, count(*) AS tf FROM words GROUP BY ALL),
sizes AS (SELECT doc_id, sum(tf)::BIGINT AS n FROM counted GROUP BY ALL),
totals AS (SELECT count(*) AS docs, sum(n)::BIGINT AS terms FROM sizes),
weights AS (
    SELECT term, floor(1000 * ln((2 * any_value(docs) + 2) / (2 * count(*) + 1)))::BIGINT AS w
    FROM counted, totals GROUP BY term
),
asked AS (
    SELECT DISTINCT item_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM benchmark
),
scores AS (
    SELECT item_id, doc_id,
        sum(w * ((1000000000 * tf) // (1000 * tf + 8 * (10 + (90 * n * docs) // terms))))::BIGINT AS score
    FROM asked JOIN counted USING (term) JOIN weights USING (term) JOIN sizes USING (doc_id), totals
    GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INTEGER AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""

FILTER_AUDIT = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS body,
        list_filter(regexp_split_to_array(coalesce(text, ''), '[\x20\x09-\x0D]+'), lambda w: w <> '') AS words
    FROM documents
),
judged AS (
    SELECT part, coalesce(quality = 1, false) AS good, coalesce(toxic = 1, false) AS toxic, [
        len(words) < 200,
        100 * len(list_distinct(words)) < 50 * len(words),
        100 * len(regexp_replace(body, '[^A-Z]', '', 'g')) > 3 * len(body),
        regexp_matches(body, '[#$%&*|]'),
        doc_id > min(doc_id) OVER (PARTITION BY body)
    ] AS failed
    FROM texts LEFT JOIN labels USING (doc_id)
),
orders AS (
    SELECT '' AS filter_order
    UNION ALL
    SELECT filter_order || letter FROM orders, unnest(['A', 'B', 'C', 'D', 'E']) AS l (letter)
    WHERE NOT contains(filter_order, letter)
),
steps AS (
    SELECT filter_order, step, [ascii(c) - 64 for c in string_split(filter_order[:step - 1], '') if c <> ''] AS earlier,
        ascii(filter_order[step]) - 64 AS own
    FROM orders, range(1, 6) AS r (step) WHERE length(filter_order) = 5
),
fates AS (
    SELECT part, filter_order, step, good, toxic, failed[own] AS fails,
        coalesce(list_bool_or([failed[k] for k in earlier]), false) AS gone,
        len(list_filter(failed, lambda f: f)) = 1 AS once, own
    FROM judged, steps
),
counts AS (
    SELECT part, filter_order, step::INTEGER AS step, own,
        count(*) FILTER (NOT fails AND NOT gone) AS kept,
        count(*) FILTER (fails AND NOT gone) AS removed,
        count(*) FILTER (fails AND gone) AS redundant,
        count(*) FILTER (fails AND once) AS unique_fails,
        count(*) FILTER (fails AND NOT gone AND good) AS good_lost,
        count(*) FILTER (fails AND NOT gone AND toxic) AS toxic_lost
    FROM fates GROUP BY ALL
)
SELECT * EXCLUDE (own), (sum(removed) OVER (PARTITION BY part, own))::BIGINT AS shapley FROM counts
"""
