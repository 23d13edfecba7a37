"""DuckDB SQL equivalents of the queries in :mod:`daymark.queries.history`."""

from daymark.queries.common_sql import (
    CHART_SAMPLES,
    DAILY_SELECT_LIST,
    FINITE_MEASURES,
    HISTORY_SELECT_LIST,
    LISTINGS,
    LATEST_RESPONSE_ORDER,
    calendar_returns_sql,
    row_returns_sql,
)
from daymark.queries.landing_sql import ALIGN_SERIES
from daymark.sources.charts import NO_RESPONSE

_LATEST_BACKFILLS = f"""{CHART_SAMPLES},
backfills AS (
    SELECT * FROM responses WHERE job = 'backfill'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY {LATEST_RESPONSE_ORDER}) = 1)"""

_STORED_HISTORY = f"""
history AS (
    SELECT * REPLACE ({FINITE_MEASURES}) FROM price_history)"""

_SKIPPED_SYMBOL_FILTER = (
    "symbol IN (SELECT symbol FROM universe ANTI JOIN price_history USING (id))"
)


def _loaded_history_sql(assets_sql: str) -> str:
    return f"""{_LATEST_BACKFILLS}, {LISTINGS},
labelled AS (
    SELECT id, symbol, name, market_cap_rank, epoch_ms(timestamp_ms)::TIMESTAMPTZ AS timestamp_utc,
           price AS current_price, s.market_cap, total_volume, timestamp_ms, sample_no
    FROM ({assets_sql}) JOIN backfills USING (id) JOIN samples s USING (payload_id)),
loaded AS ({row_returns_sql("labelled", "sample_no")})"""


BACKFILL_FULL = f"""
WITH {_loaded_history_sql("FROM listed WHERE cap_rank <= 50")} SELECT {HISTORY_SELECT_LIST} FROM loaded"""

PROJECT_HISTORY = f"WITH {_loaded_history_sql('FROM listed')} SELECT {HISTORY_SELECT_LIST} FROM loaded"

BACKFILL_UNIVERSE = f"""
WITH {_loaded_history_sql("SELECT *, rank_on_2025_12_01 AS market_cap_rank FROM universe")}
SELECT {HISTORY_SELECT_LIST} FROM loaded"""

BACKFILL_TARGETED = f"""
WITH {_loaded_history_sql(f"FROM listed WHERE cap_rank <= 100 AND {_SKIPPED_SYMBOL_FILTER}")}, {_STORED_HISTORY}
SELECT {HISTORY_SELECT_LIST}, note FROM (FROM history UNION ALL BY NAME FROM loaded)
QUALIFY row_number() OVER (
    PARTITION BY id, timestamp_utc ORDER BY row_id NULLS LAST, sample_no) = 1"""

BACKFILL_SUMMARY = f"""
WITH {_LATEST_BACKFILLS}
SELECT id, symbol, name, rank_on_2025_12_01 AS market_cap_rank, if(sound, 'ok', 'error') AS status,
       (SELECT count(*) FROM samples s WHERE s.payload_id = b.payload_id) AS "rows",
       if(sound, '', coalesce(failure, '{NO_RESPONSE}')) AS error
FROM universe LEFT JOIN backfills b USING (id)"""

UNION_HISTORIES = f"""
WITH {_LATEST_BACKFILLS}
SELECT * FROM ({ALIGN_SERIES}) SEMI JOIN backfills USING (payload_id)"""

FILTER_SYMBOLS = f"WITH {LISTINGS} SELECT * EXCLUDE (cap_rank) FROM listed WHERE {_SKIPPED_SYMBOL_FILTER}"

HISTORY_TO_DAILY = f"""
WITH {_STORED_HISTORY},
picked AS (
    SELECT id, symbol, name, date, current_price, market_cap, total_volume,
           TIMESTAMPTZ '2026-01-15 12:00:00Z' AS last_run_utc
    FROM (SELECT DISTINCT id, timestamp_utc::DATE AS date FROM history) JOIN history USING (id)
    QUALIFY row_number() OVER (
        PARTITION BY id, date
        ORDER BY abs(epoch_us(timestamp_utc) - epoch_us(date::TIMESTAMP)),
                 timestamp_utc, row_id) = 1)
SELECT {DAILY_SELECT_LIST} FROM ({calendar_returns_sql("picked", "picked")})"""

SINK_REPLACE = f"""
WITH {_STORED_HISTORY}
SELECT row_id, {HISTORY_SELECT_LIST}, note FROM ({row_returns_sql("history", "timestamp_utc, row_id")})"""

RETURNS_BY_ROWS = f"""
SELECT row_id, id, timestamp_utc, current_price, COLUMNS('^price_change') FROM ({SINK_REPLACE})"""

SORT_SERIES = """
SELECT id, timestamp_utc, row_id,
       row_number() OVER (PARTITION BY id ORDER BY timestamp_utc, row_id) - 1 AS sample_no
FROM price_history"""

RETURNS_OFFSET_AUDIT = f"""
WITH series AS ({SORT_SERIES}),
spans AS (
    SELECT a.id, horizon, a.timestamp_utc::DATE - b.timestamp_utc::DATE AS span
    FROM (SELECT *, unnest([1, 7, 30]) AS horizon FROM series) a
    LEFT JOIN series b ON b.id = a.id AND b.sample_no = a.sample_no - horizon)
SELECT id, horizon, count(span) AS compared, count(*) FILTER (span < horizon) AS too_short,
       count(*) FILTER (span > horizon) AS too_long, max(span) AS longest_span_days
FROM spans GROUP BY ALL"""

DEDUP_KEEP_FIRST = f"""
WITH {_STORED_HISTORY}
SELECT row_id, id, symbol, name, timestamp_utc, current_price, market_cap, total_volume,
       count(*) OVER (PARTITION BY id, timestamp_utc) AS copies
FROM history QUALIFY row_id = min(row_id) OVER (PARTITION BY id, timestamp_utc)"""
