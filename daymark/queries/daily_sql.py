"""DuckDB SQL equivalents of the queries in :mod:`daymark.queries.daily`."""

from daymark.queries.common_sql import (
    CHART_SAMPLES,
    CURRENT_ROWS,
    FINITE_MEASURES,
    LATEST_RESPONSE_ORDER,
    appended_rows_sql,
    nearest_samples_sql,
)
from daymark.sources.charts import NO_RESPONSE

DAILY_PASSES = f"""{CHART_SAMPLES},
latest_daily AS (
    SELECT * FROM responses WHERE job = 'daily'
    QUALIFY row_number() OVER (PARTITION BY id, fetched_on, pass_no ORDER BY {LATEST_RESPONSE_ORDER}) = 1),
run_days AS (
    SELECT fetched_on AS date FROM latest_daily
    UNION SELECT DATE '2026-01-11' + n::INT FROM range(5) t(n)),
passes AS (
    SELECT u.id, symbol, name, date, date::TIMESTAMPTZ + INTERVAL 12 HOUR AS last_run_utc, held,
           CASE WHEN NOT held AND a.usable IS NOT TRUE
                THEN coalesce(a.failure, '{NO_RESPONSE}') END AS first_error,
           CASE WHEN NOT held AND a.usable IS NOT TRUE AND b.usable IS NOT TRUE
                THEN coalesce(b.failure, '{NO_RESPONSE}') END AS second_error,
           CASE WHEN held THEN NULL WHEN a.usable THEN a.payload_id
                WHEN b.usable THEN b.payload_id END AS payload_id
    FROM (SELECT *, EXISTS (FROM daily_markets d WHERE d.id = t.id AND d.date = r.date) AS held
          FROM universe t, run_days r) u
    LEFT JOIN latest_daily a ON a.id = u.id AND a.fetched_on = date AND a.pass_no = 1
    LEFT JOIN latest_daily b ON b.id = u.id AND b.fetched_on = date AND b.pass_no = 2),
today AS (SELECT * FROM passes WHERE date = DATE '2026-01-15')"""

DAILY_UPDATE = f"WITH {DAILY_PASSES}, {appended_rows_sql('today')}"

PROJECT_DAILY = DAILY_UPDATE

DAILY_CATCH_UP = f"""
WITH {DAILY_PASSES},
backlog AS (SELECT * FROM passes WHERE date BETWEEN '2026-01-11' AND '2026-01-15'),
{appended_rows_sql("backlog")}"""

FAILURES_TO_QUEUE = f"""
WITH {DAILY_PASSES}
SELECT id, symbol, name, date, 'queued' AS status, 1 AS attempts, second_error AS last_error,
       last_run_utc AS first_seen_utc, last_run_utc AS last_attempt_utc
FROM today WHERE second_error IS NOT NULL"""

QUEUE_UPSERT = f"""
SELECT * EXCLUDE (row_id)
         REPLACE (coalesce(first_seen_utc, TIMESTAMPTZ '2026-01-15 12:00:00Z') AS first_seen_utc)
FROM (FROM retry_queue UNION ALL BY NAME FROM ({FAILURES_TO_QUEUE}))
QUALIFY row_number() OVER (
    PARTITION BY id, date ORDER BY last_attempt_utc DESC NULLS LAST, row_id DESC NULLS FIRST) = 1"""

KEY_OUTCOMES = f"""{DAILY_PASSES}, {CURRENT_ROWS},
latest_retry AS (
    SELECT * FROM responses WHERE job = 'retry' AND fetched_on = DATE '2026-01-15'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY {LATEST_RESPONSE_ORDER}) = 1),
fates AS (
    SELECT id, date, c.current_price AS stored_price,
           CASE WHEN c.row_id IS NOT NULL THEN 'already_have'
                WHEN t.payload_id IS NOT NULL THEN 'daily'
                WHEN r.usable THEN 'retry' ELSE 'queued' END AS outcome,
           CASE outcome WHEN 'daily' THEN t.payload_id WHEN 'retry' THEN r.payload_id END
               AS payload_id
    FROM (SELECT id, date FROM retry_queue UNION SELECT id, date FROM today)
    LEFT JOIN current_rows c USING (id, date)
    LEFT JOIN today t USING (id, date)
    LEFT JOIN latest_retry r USING (id))"""

DAILY_THEN_RETRY = f"""
WITH {KEY_OUTCOMES}
SELECT id, date, f.outcome, coalesce(f.stored_price, n.current_price) AS current_price
FROM fates f LEFT JOIN ({nearest_samples_sql("fates")}) n USING (id, date)"""

ATTEMPT_LOG = f"""
WITH {DAILY_PASSES}
SELECT id, symbol, name,
       CASE WHEN held THEN 'already_have' WHEN first_error IS NULL THEN 'ok'
            ELSE 'error_first_pass' END AS status,
       (status = 'ok')::BIGINT AS "rows", coalesce(first_error, '') AS error
FROM today
UNION ALL
SELECT id, symbol, name, if(second_error IS NULL, 'ok_second_pass', 'error_second_pass'),
       (second_error IS NULL)::BIGINT, coalesce(second_error, '')
FROM today WHERE first_error IS NOT NULL"""

RUN_HEALTH = f"""
WITH {DAILY_PASSES}
SELECT date AS run_date, count(id) AS assets, count(*) FILTER (held) AS already_have,
       count(*) FILTER (NOT held AND first_error IS NULL) AS ok_first_pass,
       count(first_error) AS failed_first_pass,
       count(first_error) - count(second_error) AS ok_second_pass, count(second_error) AS queued,
       already_have + ok_first_pass + ok_second_pass > 0 AS healthy
FROM (SELECT DISTINCT fetched_on AS date FROM latest_daily) LEFT JOIN passes USING (date)
GROUP BY date"""

ENQUEUE_MISSED_DAYS = """
SELECT id, symbol, name, date, 'queued' AS status, 0 AS attempts, '' AS last_error,
       TIMESTAMPTZ '2026-01-15 12:00:00Z' AS first_seen_utc, first_seen_utc AS last_attempt_utc
FROM (SELECT *, DATE '2025-12-01' + n::INT AS date FROM universe, range(45) t(n))
ANTI JOIN (SELECT id, date FROM daily_markets UNION SELECT id, date FROM retry_queue)
USING (id, date)"""

PENDING_KEYS = """
SELECT id, symbol, name, DATE '2026-01-15' AS date FROM universe
WHERE id NOT IN (SELECT id FROM daily_markets WHERE date = DATE '2026-01-15')"""

SECOND_PASS = f"""
WITH {DAILY_PASSES}
SELECT id, t.symbol, t.name, t.second_error IS NULL AS recovered, current_price
FROM today t LEFT JOIN ({nearest_samples_sql("today")}) USING (id) WHERE t.first_error IS NOT NULL"""

PRIOR_PRICES = f"""
WITH {CURRENT_ROWS}
SELECT n.id, n.date, n.current_price,
       a.current_price AS base_1, b.current_price AS base_7, c.current_price AS base_30
FROM ({DAILY_UPDATE}) n
LEFT JOIN current_rows a ON a.id = n.id AND a.date = n.date - 1
LEFT JOIN current_rows b ON b.id = n.id AND b.date = n.date - 7
LEFT JOIN current_rows c ON c.id = n.id AND c.date = n.date - 30"""

SINK_APPEND = f"""
SELECT * FROM ({DAILY_UPDATE})
UNION ALL BY NAME SELECT * EXCLUDE (row_id) REPLACE ({FINITE_MEASURES}) FROM daily_markets"""

RUN_STAMP = """
SELECT strftime(last_run_utc, '%Y-%m-%dT%H:%M:%S.%f+00:00') AS stamp,
       last_run_utc::DATE AS run_date, count(*) AS "rows",
       min(date) AS first_date, max(date) AS last_date
FROM daily_markets WHERE last_run_utc IS NOT NULL GROUP BY ALL"""
