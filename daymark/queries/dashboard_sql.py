"""DuckDB SQL equivalents of the queries in :mod:`daymark.queries.dashboard`."""

from daymark.queries.common_sql import (
    CLOSES,
    CURRENT_ROWS,
    DAILY_SELECT_LIST,
    LISTINGS,
    calendar_returns_sql,
    nearest_samples_sql,
)
from daymark.queries.daily_sql import KEY_OUTCOMES

EXPORT_DASHBOARD_CSV = f"""
WITH {CURRENT_ROWS}
SELECT * REPLACE (
    nullif(id, '') AS id, nullif(symbol, '') AS symbol, nullif(name, '') AS name,
    date::VARCHAR AS date, strftime(last_run_utc, '%Y-%m-%dT%H:%M:%S.%f+00:00') AS last_run_utc)
FROM (SELECT {DAILY_SELECT_LIST} FROM ({calendar_returns_sql("current_rows", "current_rows")}))"""

DASHBOARD_REFRESH = f"""
WITH {KEY_OUTCOMES},
published AS (
    SELECT id, date, current_price, market_cap, total_volume
    FROM (FROM current_rows UNION ALL BY NAME FROM ({nearest_samples_sql("fates")})))
SELECT * REPLACE (nullif(id, '') AS id) FROM ({calendar_returns_sql("published", "published")})"""

DASHBOARD_TOP_MOVERS = f"""
WITH {CLOSES}
SELECT date, horizon_days, if(return_pct > 0, 'gainer', 'loser') AS side,
       row_number() OVER (
           PARTITION BY date, horizon_days, side ORDER BY abs(return_pct) DESC, id) AS place,
       id, symbol, name, return_pct
FROM changes JOIN universe USING (id) WHERE return_pct != 0 QUALIFY place <= 10"""

DASHBOARD_MONTHLY = f"""
WITH {CLOSES},
months AS (
    SELECT id, date_trunc('month', date)::DATE AS month_start, count(*) AS priced_days,
           arg_min(close, date) AS first_price, arg_max(close, date) AS last_price,
           min(close) AS low_price, max(close) AS high_price,
           avg(total_volume) FILTER (total_volume >= 0) AS mean_volume
    FROM closes GROUP BY ALL)
SELECT m.* EXCLUDE (mean_volume), (m.last_price / p.last_price - 1) * 100 AS return_pct,
       m.mean_volume
FROM months m
LEFT JOIN months p ON p.id = m.id AND p.month_start = m.month_start - INTERVAL 1 MONTH"""

TOP_N_BY_MARKET_CAP = f"""
WITH {LISTINGS}
SELECT listing_date, cap_rank, id, symbol, name, market_cap, market_cap_rank
FROM listings WHERE cap_rank <= 50"""

RESOLVE_SYMBOLS = f"""
WITH {LISTINGS}
SELECT symbol, tracked_assets, count(id) AS matches,
       count(*) FILTER (id NOT IN (SELECT id FROM universe)) AS untracked_matches,
       arg_min(id, cap_rank) AS largest_id
FROM (SELECT symbol, count(*) AS tracked_assets FROM universe WHERE symbol IS NOT NULL GROUP BY ALL)
LEFT JOIN listed USING (symbol) GROUP BY ALL"""

UNIVERSE_DRIFT = f"""
WITH {LISTINGS}
SELECT id,
       CASE WHEN u.id IS NULL THEN 'entered' WHEN l.id IS NULL THEN 'unlisted'
            WHEN cap_rank <= (SELECT count(*) FROM universe) THEN 'stayed'
            ELSE 'fell_out' END AS movement,
       rank_on_2025_12_01 AS frozen_rank, cap_rank AS live_rank,
       CASE WHEN u.id = l.id
            THEN u.symbol IS DISTINCT FROM l.symbol OR u.name IS DISTINCT FROM l.name END AS renamed
FROM universe u FULL JOIN listed l USING (id)
WHERE u.id IS NOT NULL OR cap_rank <= (SELECT count(*) FROM universe)"""

DAILY_CAP_RANK = f"""
WITH {CURRENT_ROWS},
ranked AS (
    SELECT id, date, market_cap,
           row_number() OVER (PARTITION BY date ORDER BY market_cap DESC, id) AS cap_rank,
           market_cap / sum(market_cap) OVER (PARTITION BY date) AS cap_share
    FROM current_rows WHERE market_cap > 0)
SELECT r.*, p.cap_rank - r.cap_rank AS rank_gain_7d
FROM ranked r LEFT JOIN ranked p ON p.id = r.id AND p.date = r.date - 7"""

ASSET_NAME_HISTORY = f"""
WITH {CURRENT_ROWS},
runs AS (
    SELECT id, symbol, name, min(date) AS valid_from, count(*) AS stored_days
    FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY date)
                    - row_number() OVER (PARTITION BY id, symbol, name ORDER BY date) AS run
          FROM current_rows WHERE symbol IS NOT NULL AND name IS NOT NULL)
    GROUP BY id, symbol, name, run)
SELECT id, row_number() OVER in_order AS version, symbol, name, valid_from,
       lead(valid_from) OVER in_order AS valid_to, stored_days
FROM runs WINDOW in_order AS (PARTITION BY id ORDER BY valid_from)"""
