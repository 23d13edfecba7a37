"""DuckDB SQL equivalents of the queries in :mod:`daymark.queries.streams`."""

from daymark.queries.common_sql import (
    CHART_SAMPLES,
    MIDNIGHT_DISTANCE_EXPR,
    FIRST_DELIVERIES,
    LATEST_RESPONSE_ORDER,
    QUEUE_KEYS,
    appended_rows_sql,
    calendar_returns_sql,
)

_WINDOWED_DELIVERIES = (
    "(SELECT *, epoch_ms(timestamp_ms + 43200000)::DATE AS date FROM deliveries)"
)
_IS_NEAREST = f"""
row_number() OVER (PARTITION BY id, date ORDER BY {MIDNIGHT_DISTANCE_EXPR}, timestamp_ms, sample_id) = 1"""

STREAM_DAILY_INGEST = f"""
WITH {CHART_SAMPLES},
first_usable AS (
    SELECT id, symbol, name, fetched_on AS date, fetched_at AS last_run_utc, payload_id
    FROM responses JOIN universe USING (id) WHERE job = 'daily' AND usable
    QUALIFY row_number() OVER (PARTITION BY id, fetched_on ORDER BY fetched_at, payload_id) = 1),
{appended_rows_sql("(FROM first_usable ANTI JOIN daily_markets USING (id, date))")}"""

STREAM_LATE_FILL = f"""
WITH {CHART_SAMPLES}, {QUEUE_KEYS},
fills AS (
    SELECT id, date, payload_id, price AS current_price, market_cap, total_volume
    FROM pending JOIN responses USING (id) JOIN samples USING (payload_id)
    WHERE job = 'retry' AND {MIDNIGHT_DISTANCE_EXPR} <= 43200000
    QUALIFY row_number() OVER (
        PARTITION BY id, date ORDER BY fetched_at, payload_id, {MIDNIGHT_DISTANCE_EXPR}, sample_no) = 1)
SELECT id, date,
       CASE WHEN resolved THEN 'already_have' WHEN payload_id IS NULL THEN 'queued'
            ELSE 'filled' END AS outcome,
       payload_id, current_price, market_cap, total_volume
FROM queue_keys LEFT JOIN fills USING (id, date)"""

STREAM_QUEUE_STATE = f"""
WITH {CHART_SAMPLES},
failed AS (
    SELECT id, fetched_on AS date, count(*) AS failures, min(fetched_at) AS first_seen_utc,
           max(fetched_at) AS last_attempt_utc,
           first(http_status ORDER BY {LATEST_RESPONSE_ORDER}) AS last_http_status
    FROM responses WHERE job = 'daily' GROUP BY id, date HAVING NOT bool_or(usable))
SELECT * FROM failed f
WHERE NOT EXISTS (FROM responses r JOIN samples USING (payload_id)
                  WHERE job = 'retry' AND r.id = f.id AND {MIDNIGHT_DISTANCE_EXPR} <= 43200000)"""

STREAM_FETCH_HEALTH = f"""
WITH {CHART_SAMPLES}
SELECT time_bucket(INTERVAL 5 MINUTE, fetched_at) AS window_start, job, count(*) AS requests,
       count(error) AS fetch_errors, count(error) FILTER (http_status = 429) AS rate_limited,
       count(*) FILTER (error IS NULL AND NOT usable) AS unusable_bodies,
       (fetch_errors + unusable_bodies) / requests AS failure_rate
FROM responses GROUP BY window_start, job"""

STREAM_SAMPLE_DEDUP = f"""
WITH {FIRST_DELIVERIES}
SELECT id, timestamp_ms, epoch_ms(timestamp_ms)::TIMESTAMPTZ AS timestamp_utc, sample_id,
       price, market_cap, total_volume, received_at
FROM first_deliveries"""

STREAM_MIDNIGHT_SNAPSHOT = f"""
WITH {FIRST_DELIVERIES}
SELECT id, date, timestamp_ms, {MIDNIGHT_DISTANCE_EXPR} AS distance_ms, price, market_cap, total_volume
FROM {_WINDOWED_DELIVERIES} WHERE received_at <= date + INTERVAL 13 HOUR QUALIFY {_IS_NEAREST}"""

STREAM_DAILY_RETURNS = f"""
WITH {FIRST_DELIVERIES},
prices AS (SELECT id, date, price AS current_price FROM {_WINDOWED_DELIVERIES} QUALIFY {_IS_NEAREST})
{calendar_returns_sql("prices", "prices")}"""
