"""DuckDB SQL equivalents of the queries in :mod:`daymark.queries.landing`.

The CSV queries have no SQL equivalent; they are tested against Python's ``csv`` module.
"""

from daymark.queries.common_sql import CHART_SAMPLES, LISTINGS, LATEST_RESPONSE_ORDER

SCAN_LISTING = f"WITH {LISTINGS} SELECT * FROM entries"

SCAN_PAYLOADS = f"""
WITH {CHART_SAMPLES},
times AS (
    SELECT payload_id, timestamp_ms, count(*) FILTER (series = 'prices') AS a,
           count(*) FILTER (series = 'market_caps') AS b,
           count(*) FILTER (series = 'total_volumes') AS c
    FROM pairs GROUP BY ALL),
sizes AS (
    SELECT payload_id, coalesce(sum(a), 0)::INT AS price_pairs,
           coalesce(sum(b), 0)::INT AS cap_pairs, coalesce(sum(c), 0)::INT AS volume_pairs,
           coalesce(sum(a * b * c), 0)::BIGINT AS samples,
           count(*) FILTER (a * b * c = 0) AS unmatched_times,
           min(timestamp_ms) FILTER (a * b * c > 0) AS first_ms,
           max(timestamp_ms) FILTER (a * b * c > 0) AS last_ms
    FROM sound_payloads LEFT JOIN times USING (payload_id) GROUP BY ALL)
SELECT payload_id, id,
       CASE WHEN error IS NOT NULL THEN 'fetch_error' WHEN NOT sound THEN 'bad_body'
            WHEN NOT usable THEN 'no_samples' ELSE 'ok' END AS verdict,
       sizes.* EXCLUDE (payload_id)
FROM responses LEFT JOIN sizes USING (payload_id)"""

EXPLODE_PAIRS = f"""
WITH {CHART_SAMPLES}
SELECT payload_id, id, series, pair_no, timestamp_ms, value
FROM pairs JOIN responses USING (payload_id)"""

ALIGN_SERIES = f"""
WITH {CHART_SAMPLES}
SELECT payload_id, sample_no, id, timestamp_ms,
       epoch_ms(timestamp_ms)::TIMESTAMPTZ AS timestamp_utc, price, market_cap, total_volume
FROM samples JOIN responses USING (payload_id)"""

CONSOLIDATE_PAYLOADS = f"""
WITH {CHART_SAMPLES}
SELECT id, timestamp_ms, price, market_cap, total_volume, payload_id,
       count(DISTINCT payload_id) OVER same_time AS payloads,
       count(DISTINCT price) OVER same_time > 1 AS revised
FROM samples JOIN responses USING (payload_id)
WINDOW same_time AS (PARTITION BY id, timestamp_ms)
QUALIFY row_number() OVER (same_time ORDER BY {LATEST_RESPONSE_ORDER}, sample_no) = 1"""
