"""DuckDB SQL equivalents of the queries in :mod:`daymark.queries.upkeep`."""

from daymark.queries.common_sql import (
    CHART_SAMPLES,
    CLOSES,
    CURRENT_ROWS,
    DAILY_SELECT_LIST,
    MIDNIGHT_DISTANCE_EXPR,
    FINITE_MEASURES,
    LATEST_RESPONSE_ORDER,
    calendar_returns_sql,
    finite_sql,
)
from daymark.queries.landing_sql import CONSOLIDATE_PAYLOADS

REBUILD_DAILY_TABLE = f"""
WITH kept AS ({CONSOLIDATE_PAYLOADS}),
picked AS (
    SELECT id, symbol, name, date, price AS current_price, market_cap, total_volume,
           TIMESTAMPTZ '2026-01-15 20:00:00Z' AS last_run_utc
    FROM (SELECT DISTINCT id, epoch_ms(timestamp_ms)::DATE AS date FROM kept)
    JOIN kept USING (id) JOIN universe USING (id)
    QUALIFY row_number() OVER (PARTITION BY id, date ORDER BY {MIDNIGHT_DISTANCE_EXPR}, timestamp_ms) = 1)
SELECT {DAILY_SELECT_LIST} FROM ({calendar_returns_sql("picked", "picked")})"""

REPAIR_GAPS = f"""
WITH {CHART_SAMPLES}, {CURRENT_ROWS},
gaps AS (
    SELECT id, first + unnest(range(DATE '2026-01-16' - first))::INT AS date
    FROM (SELECT id, min(date) AS first FROM daily_markets JOIN universe USING (id) GROUP BY id)
    EXCEPT SELECT id, date FROM daily_markets),
candidates AS (
    SELECT id, 'payload' AS source, 1 AS rank,
           row_number() OVER (ORDER BY {LATEST_RESPONSE_ORDER}, sample_no) AS place,
           timestamp_ms, price AS current_price, market_cap, total_volume
    FROM samples JOIN responses USING (payload_id)
    UNION ALL
    SELECT id, 'history', 2, row_id, epoch_us(timestamp_utc) // 1000, current_price, market_cap,
           total_volume
    FROM price_history
    UNION ALL
    SELECT id, 'feed', 3, sample_id, timestamp_ms, price, market_cap, total_volume
    FROM price_samples),
picked AS (
    SELECT g.id, date, source, {MIDNIGHT_DISTANCE_EXPR} AS distance_ms, {FINITE_MEASURES}
    FROM gaps g LEFT JOIN candidates c ON c.id = g.id AND {MIDNIGHT_DISTANCE_EXPR} <= 43200000
    QUALIFY row_number() OVER (
        PARTITION BY g.id, date ORDER BY distance_ms, timestamp_ms, rank, place) = 1),
prices AS (SELECT id, date, current_price FROM current_rows
           UNION ALL SELECT id, date, current_price FROM picked)
{calendar_returns_sql("picked", "prices")}"""

DISTINCT_KEYS = "SELECT id, date, count(*) AS copies FROM daily_markets GROUP BY ALL"

COMPACT_DAILY_TABLE = f"""
WITH {CURRENT_ROWS}
SELECT * EXCLUDE (row_id, copies), row_id, copies
FROM current_rows JOIN ({DISTINCT_KEYS}) USING (id, date)"""

RESTATE_RETURNS = f"""
WITH {CURRENT_ROWS}
SELECT r.id, r.date, horizon_days,
       (r.current_price / nullif(old.current_price, 0) - 1) * 100 AS old_return,
       (r.current_price / nullif(b.current_price, 0) - 1) * 100 AS new_return
FROM (SELECT *, unnest([1, 7, 30]) AS horizon_days FROM current_rows) r
JOIN current_rows b ON b.id = r.id AND b.date = r.date - horizon_days AND b.row_id > r.row_id
LEFT JOIN (SELECT id, date, row_id, {finite_sql("current_price")} FROM daily_markets) old
       ON old.id = b.id AND old.date = b.date AND old.row_id < r.row_id
QUALIFY row_number() OVER (PARTITION BY r.row_id, horizon_days ORDER BY old.row_id DESC) = 1"""

UNION_EVOLVING = f"""
SELECT source, row_id, id, symbol, name, market_cap_rank, timestamp_utc, timestamp_ms, date,
       {FINITE_MEASURES}, note, last_run_utc
FROM (SELECT 'history' AS source, * FROM price_history
      UNION ALL BY NAME SELECT 'daily' AS source, * FROM daily_markets)"""

LAST_PRICE_PER_DAY = (
    f"WITH {CURRENT_ROWS} SELECT id, date, current_price FROM current_rows"
)

RETURNS_BY_CALENDAR = f"""
WITH prices AS ({LAST_PRICE_PER_DAY}) {calendar_returns_sql("prices", "prices")}"""

SAFE_PCT_CHANGE = f"""
SELECT id, date, count(*) AS copies, first(current_price ORDER BY row_id) AS first_price,
       last(current_price ORDER BY row_id) AS last_price,
       (last_price / nullif(first_price, 0) - 1) * 100 AS revision_pct
FROM (SELECT id, date, row_id, {finite_sql("current_price")} FROM daily_markets)
GROUP BY id, date HAVING copies > 1"""

COVERAGE_BY_ASSET = """
WITH expected AS (
    SELECT id, EXISTS (FROM daily_markets d WHERE d.id = e.id AND d.date = e.date) AS held,
           EXISTS (FROM retry_queue q WHERE q.id = e.id AND q.date = e.date) AS queued
    FROM (SELECT id, DATE '2025-12-01' + n::INT AS date FROM universe, range(46) t(n)) e),
spans AS (
    SELECT id, min(date) AS first_date, max(date) AS last_date,
           count(*) - count(DISTINCT date) AS surplus
    FROM daily_markets GROUP BY id)
SELECT id, count(*) FILTER (held) AS stored_days,
       count(*) FILTER (queued AND NOT held) AS queued_days,
       count(*) FILTER (NOT queued AND NOT held) AS lost_days,
       first_date, last_date, coalesce(surplus, 0) AS surplus_rows
FROM expected LEFT JOIN spans USING (id) GROUP BY ALL"""

MISSING_DAY_SPANS = """
WITH calendar AS (
    SELECT id, unnest(generate_series(min(date), DATE '2026-01-15', INTERVAL 1 DAY))::DATE AS date
    FROM daily_markets GROUP BY id),
missing AS (
    SELECT id, date, date - (row_number() OVER (PARTITION BY id ORDER BY date))::INT AS run,
           EXISTS (FROM retry_queue q WHERE q.id = c.id AND q.date = c.date) AS queued
    FROM calendar c ANTI JOIN daily_markets USING (id, date))
SELECT id, min(date) AS gap_start, max(date) AS gap_end, count(*) AS gap_days,
       count(*) FILTER (queued) AS queued_days,
       count(*) FILTER (DATE '2026-01-15' - date > 90) AS unreachable_days
FROM missing GROUP BY id, run"""

FILL_LATENCY = """
SELECT date, count(*) AS assets, count(*) FILTER (delay <= 0) AS same_day,
       count(*) FILTER (delay BETWEEN 1 AND 7) AS within_week,
       count(*) FILTER (delay > 7) AS later, count(*) - count(delay) AS unstamped,
       avg(delay) AS mean_delay_days, max(delay) AS max_delay_days
FROM (SELECT date, min(last_run_utc)::DATE - date AS delay FROM daily_markets GROUP BY id, date)
GROUP BY date"""

SUSPECT_PRICES = f"""
WITH {CLOSES}
SELECT r.id, r.date,
       CASE WHEN current_price IS NULL THEN 'missing'
            WHEN current_price <= 0 THEN 'not_positive'
            WHEN current_price >= 2 * a.close AND current_price >= 2 * z.close
              OR current_price <= a.close / 2 AND current_price <= z.close / 2 THEN 'spike'
            WHEN current_price = a.close AND a.close = b.close THEN 'frozen' END AS reason,
       current_price
FROM current_rows r
LEFT JOIN closes a ON a.id = r.id AND a.date = r.date - 1
LEFT JOIN closes b ON b.id = r.id AND b.date = r.date - 2
LEFT JOIN closes z ON z.id = r.id AND z.date = r.date + 1
WHERE reason IS NOT NULL"""
