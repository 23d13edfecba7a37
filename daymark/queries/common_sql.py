"""DuckDB CTEs shared by the ``*_sql`` modules. The session time zone must be UTC."""

from __future__ import annotations

from daymark.schemas import DAILY_COLUMNS, HISTORY_COLUMNS, MEASURES, RETURN_COLUMNS
from daymark.sources.charts import BAD_BODY, NO_SAMPLES


def finite_sql(*columns: str) -> str:
    return ", ".join(
        f"CASE WHEN isfinite({name}) THEN {name} END AS {name}" for name in columns
    )


FINITE_MEASURES = finite_sql(*MEASURES)
DAILY_SELECT_LIST = ", ".join(DAILY_COLUMNS)
HISTORY_SELECT_LIST = ", ".join(HISTORY_COLUMNS)


def calendar_returns_sql(table: str, prices: str) -> str:
    """Build SQL that adds calendar returns to ``table`` by joining the one-per-day ``prices``."""
    return_exprs = ", ".join(
        f"(r.current_price / nullif(b{days}.current_price, 0) - 1) * 100 AS {name}"
        for days, name in RETURN_COLUMNS.items()
    )
    joins = " ".join(
        f"LEFT JOIN {prices} b{days} ON b{days}.id = r.id AND b{days}.date = r.date - {days}"
        for days in RETURN_COLUMNS
    )
    return f"SELECT r.*, {return_exprs} FROM {table} r {joins}"


def row_returns_sql(table: str, order_by: str) -> str:
    """Build SQL that adds row-offset returns to ``table``, sorting each asset by ``order_by``."""
    return_exprs = ", ".join(
        f"(known / nullif(lag(known, {offset}) OVER series, 0) - 1) * 100 AS {name}"
        for offset, name in RETURN_COLUMNS.items()
    )
    return f"""
    SELECT * EXCLUDE (known), {return_exprs}
    FROM (SELECT *, last_value(current_price IGNORE NULLS)
                    OVER (PARTITION BY id ORDER BY {order_by}) AS known FROM {table})
    WINDOW series AS (PARTITION BY id ORDER BY {order_by})"""


CURRENT_ROWS = f"""
current_rows AS (
    SELECT * REPLACE ({FINITE_MEASURES}) FROM daily_markets
    QUALIFY row_number() OVER (PARTITION BY id, date ORDER BY row_id DESC) = 1)"""

CLOSES = f"""{CURRENT_ROWS},
closes AS (
    SELECT id, date, current_price AS close, market_cap, total_volume
    FROM current_rows WHERE current_price > 0),
horizons AS (SELECT unnest([1, 7, 30]) AS horizon_days),
changes AS (
    SELECT c.id, c.date, horizon_days, c.close, e.close AS earlier,
           (c.close / e.close - 1) * 100 AS return_pct
    FROM closes c, horizons, closes e WHERE e.id = c.id AND e.date = c.date - horizon_days),
daily_returns AS (SELECT * FROM changes WHERE horizon_days = 1)"""

QUEUE_KEYS = """
queue_keys AS (
    SELECT *, count(*) OVER (PARTITION BY id, date) AS copies,
           EXISTS (FROM daily_markets d WHERE d.id = q.id AND d.date = q.date) AS resolved
    FROM retry_queue q
    QUALIFY row_number() OVER (
        PARTITION BY id, date ORDER BY last_attempt_utc DESC NULLS LAST, row_id DESC) = 1),
pending AS (SELECT * FROM queue_keys WHERE NOT resolved)"""

CHART_SAMPLES = f"""
chart_lists AS (
    SELECT payload_id, series, json_extract(chart, '$.' || series) AS list
    FROM (SELECT payload_id, CASE WHEN json_valid(body) THEN body END AS chart,
                 unnest(['prices', 'market_caps', 'total_volumes']) AS series
          FROM chart_payloads WHERE error IS NULL)),
chart_items AS (
    SELECT payload_id, series, unnest(items) AS item, unnest(range(len(items))) AS pair_no
    FROM (SELECT *, json_extract(list, '$[*]') AS items FROM chart_lists)),
sound_payloads AS (
    SELECT payload_id FROM chart_lists WHERE json_type(list) = 'ARRAY'
    GROUP BY ALL HAVING count(*) = 3
    EXCEPT
    SELECT payload_id FROM chart_items
    WHERE (json_array_length(item) = 2
           AND json_type(item, '$[0]') IN ('BIGINT', 'UBIGINT')
           AND json_type(item, '$[1]') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')) IS NOT TRUE),
pairs AS (
    SELECT * REPLACE ({finite_sql("value")})
    FROM (SELECT payload_id, series, pair_no, try_cast(item ->> 0 AS BIGINT) AS timestamp_ms,
                 try_cast(item ->> 1 AS DOUBLE) AS value
          FROM chart_items JOIN sound_payloads USING (payload_id))),
samples AS (
    SELECT payload_id, timestamp_ms, p.value AS price, c.value AS market_cap,
           v.value AS total_volume,
           row_number() OVER (PARTITION BY payload_id
                              ORDER BY timestamp_ms, p.pair_no, c.pair_no, v.pair_no) - 1
               AS sample_no
    FROM (FROM pairs WHERE series = 'prices') p
    JOIN (FROM pairs WHERE series = 'market_caps') c USING (payload_id, timestamp_ms)
    JOIN (FROM pairs WHERE series = 'total_volumes') v USING (payload_id, timestamp_ms)),
responses AS (
    SELECT * EXCLUDE (body), fetched_at::DATE AS fetched_on,
           coalesce(error, CASE WHEN NOT sound THEN '{BAD_BODY}'
                                WHEN NOT usable THEN '{NO_SAMPLES}' END) AS failure
    FROM (SELECT *, payload_id IN (FROM sound_payloads) AS sound,
                 payload_id IN (SELECT payload_id FROM samples) AS usable
          FROM chart_payloads))"""

LATEST_RESPONSE_ORDER = "fetched_at DESC, payload_id DESC"
MIDNIGHT_DISTANCE_EXPR = "abs(timestamp_ms - epoch_ms(date::TIMESTAMP))"


def nearest_samples_sql(keys: str) -> str:
    """Build SQL that joins each row of ``keys`` to its response's sample nearest to midnight."""
    return f"""
    SELECT k.*, price AS current_price, market_cap, total_volume
    FROM {keys} k JOIN samples USING (payload_id)
    QUALIFY row_number() OVER (PARTITION BY id, date ORDER BY {MIDNIGHT_DISTANCE_EXPR}, sample_no) = 1"""


def appended_rows_sql(keys: str) -> str:
    """Build the final CTEs and SELECT that turn keys and their responses into rows with returns."""
    return f"""{CURRENT_ROWS},
fills AS ({nearest_samples_sql(keys)}),
prices AS (SELECT id, date, current_price FROM current_rows
           UNION ALL SELECT id, date, current_price FROM fills)
SELECT {DAILY_SELECT_LIST} FROM ({calendar_returns_sql("fills", "prices")})"""


LISTINGS = f"""
listing_objects AS (
    SELECT page_id, fetched_at, unnest(objects) AS object,
           unnest(range(len(objects))) + 1 AS entry_no
    FROM (SELECT *, json_extract(CASE WHEN json_valid(body) THEN body END, '$[*]') AS objects
          FROM listing_pages WHERE error IS NULL)),
entries AS (
    SELECT * REPLACE ({finite_sql("market_cap")})
    FROM (SELECT page_id, entry_no, fetched_at, object ->> 'id' AS id,
                 object ->> 'symbol' AS symbol, object ->> 'name' AS name,
                 (object ->> 'market_cap_rank')::INT AS market_cap_rank,
                 (object ->> 'market_cap')::DOUBLE AS market_cap
          FROM listing_objects)
    WHERE id IS NOT NULL),
listings AS (
    SELECT *, row_number() OVER (
        PARTITION BY listing_date ORDER BY market_cap DESC NULLS LAST, id) AS cap_rank
    FROM (SELECT fetched_at::DATE AS listing_date, id, symbol, name, market_cap, market_cap_rank
          FROM entries
          QUALIFY row_number() OVER (
              PARTITION BY listing_date, id ORDER BY fetched_at DESC, page_id DESC, entry_no) = 1)),
listed AS (SELECT * FROM listings WHERE listing_date = DATE '2026-01-15')"""

FIRST_DELIVERIES = f"""
deliveries AS (
    SELECT * REPLACE ({finite_sql("price", "market_cap", "total_volume")}) FROM price_samples),
first_deliveries AS (
    SELECT * FROM deliveries
    QUALIFY row_number() OVER (PARTITION BY id, timestamp_ms ORDER BY sample_id) = 1)"""
