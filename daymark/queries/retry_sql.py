"""DuckDB SQL equivalents of the queries in :mod:`daymark.queries.retry`."""

from daymark.plans.retry import NO_NEARBY_SAMPLE_ERROR
from daymark.queries.common_sql import (
    CHART_SAMPLES,
    MIDNIGHT_DISTANCE_EXPR,
    LATEST_RESPONSE_ORDER,
    QUEUE_KEYS,
    appended_rows_sql,
    nearest_samples_sql,
)
from daymark.sources.charts import NO_RESPONSE

RETRY_ATTEMPTS = f"""{CHART_SAMPLES}, {QUEUE_KEYS},
latest_retry AS (
    SELECT * FROM responses WHERE job = 'retry' AND fetched_on = DATE '2026-01-15'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY {LATEST_RESPONSE_ORDER}) = 1),
tries AS (
    SELECT p.*, payload_id, usable IS TRUE AS filled, coalesce(failure, '{NO_RESPONSE}') AS failure,
           TIMESTAMPTZ '2026-01-15 19:00:00Z' AS last_run_utc
    FROM pending p LEFT JOIN latest_retry USING (id))"""

_FIFO_ORDER = "first_seen_utc NULLS LAST, date, id"

RETRY_DRAIN = f"""
WITH {RETRY_ATTEMPTS}, {appended_rows_sql("tries")}"""

RETURNS_CHAINED_FILL = f"""
SELECT * EXCLUDE (symbol, name, market_cap, total_volume, last_run_utc) FROM ({RETRY_DRAIN})"""

QUEUE_AFTER_DRAIN = f"""
WITH {RETRY_ATTEMPTS}
SELECT id, symbol, name, date, 'error' AS status, coalesce(attempts, 0) + 1 AS attempts,
       failure AS last_error, first_seen_utc, last_run_utc AS last_attempt_utc
FROM tries WHERE NOT filled"""

QUEUE_MARK_FAILED = f"""
WITH {RETRY_ATTEMPTS}
SELECT id, symbol, name, date, 'error' AS status, coalesce(attempts, 0) + 1 AS attempts,
       if(filled, '{NO_NEARBY_SAMPLE_ERROR}', failure) AS last_error,
       first_seen_utc, last_run_utc AS last_attempt_utc
FROM tries t
WHERE NOT EXISTS (FROM samples s WHERE s.payload_id = t.payload_id AND {MIDNIGHT_DISTANCE_EXPR} <= 43200000)"""

DEQUEUE_RESOLVED = f"""
WITH {RETRY_ATTEMPTS}
SELECT id, date, 'already_have' AS reason FROM queue_keys WHERE resolved
UNION ALL SELECT id, date, 'filled' FROM tries WHERE filled"""

RUN_TOTALS = f"""
WITH {RETRY_ATTEMPTS}
SELECT count(*) FILTER (t.filled) AS filled,
       count(*) FILTER (t.filled) + (SELECT count(*) FROM queue_keys WHERE resolved) AS removed,
       count(*) FILTER (NOT t.filled) AS remaining, remaining AS failed
FROM tries t"""

RETRY_UNTIL_SETTLED = f"""
WITH {CHART_SAMPLES}, {QUEUE_KEYS},
answers AS (
    SELECT *, time_bucket(INTERVAL 12 HOUR, fetched_at) AS run FROM responses WHERE job = 'retry'
    QUALIFY row_number() OVER (PARTITION BY id, run ORDER BY {LATEST_RESPONSE_ORDER}) = 1),
runs AS (SELECT DISTINCT run FROM answers),
fates AS (
    SELECT p.id, date, attempts, min(run) AS filled_in, arg_min(payload_id, run) AS payload_id
    FROM pending p LEFT JOIN answers a ON a.id = p.id AND usable AND date <= run::DATE
    GROUP BY ALL)
SELECT id, date, f.filled_in, current_price,
       coalesce(f.attempts, 0) + (SELECT count(*) FROM runs WHERE f.date <= run::DATE
                                  AND (run < f.filled_in OR f.filled_in IS NULL)) AS attempts
FROM fates f LEFT JOIN ({nearest_samples_sql("fates")}) USING (id, date)"""

RETRY_PLAN = f"""
WITH {QUEUE_KEYS},
heads AS (
    SELECT *, count(*) OVER (PARTITION BY id) AS pending_days,
           min(date) OVER (PARTITION BY id) AS oldest_date
    FROM pending QUALIFY row_number() OVER (PARTITION BY id ORDER BY {_FIFO_ORDER}) = 1)
SELECT id, symbol, name, pending_days, oldest_date,
       greatest(2, least(90, DATE '2026-01-15' - oldest_date + 2)) AS lookback_days,
       row_number() OVER (ORDER BY {_FIFO_ORDER}) AS visit_order
FROM heads"""

SPLIT_QUEUE = f"""
WITH {QUEUE_KEYS}
SELECT id, date, row_id, status, attempts, first_seen_utc, copies, resolved,
       row_number() OVER (ORDER BY {_FIFO_ORDER}) AS queue_position
FROM queue_keys"""

QUEUE_AGING = f"""
WITH {QUEUE_KEYS}
SELECT date, DATE '2026-01-15' - date AS age_days, count(*) AS pending,
       count(*) FILTER (status = 'error') AS in_error,
       sum(coalesce(attempts, 0))::BIGINT AS total_attempts,
       max(coalesce(attempts, 0)) AS max_attempts, min(first_seen_utc) AS waiting_since
FROM pending GROUP BY date"""

DEDUP_LATEST_ATTEMPT = (
    f"WITH {QUEUE_KEYS} SELECT * EXCLUDE (copies, resolved) FROM queue_keys"
)

QUEUE_OLDEST_FIRST = f"""
WITH {QUEUE_KEYS}
SELECT id, date, first_seen_utc, row_number() OVER (ORDER BY {_FIFO_ORDER}) AS queue_position
FROM pending"""

FILL_FIRST_SEEN = """
SELECT * REPLACE (coalesce(first_seen_utc, TIMESTAMPTZ '2026-01-15 12:00:00Z') AS first_seen_utc)
FROM retry_queue"""

LOOKBACK_DAYS = f"""
WITH {QUEUE_KEYS}
SELECT id, date, greatest(2, least(90, DATE '2026-01-15' - date + 2)) AS lookback_days,
       DATE '2026-01-15' - date <= 90 AS reachable
FROM pending"""

DATE_OFFSETS = f"""
WITH {QUEUE_KEYS}
SELECT id, date, DATE '2026-01-15' - date AS age_days,
       date - 1 AS base_date_1, date - 7 AS base_date_7, date - 30 AS base_date_30
FROM pending"""
