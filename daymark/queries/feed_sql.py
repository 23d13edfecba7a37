"""DuckDB SQL equivalents of the queries in :mod:`daymark.queries.feed`."""

from daymark.queries.common_sql import (
    CURRENT_ROWS,
    MIDNIGHT_DISTANCE_EXPR,
    FIRST_DELIVERIES,
    calendar_returns_sql,
)

_IS_NEAREST = f"row_number() OVER (PARTITION BY id, date ORDER BY {MIDNIGHT_DISTANCE_EXPR}, timestamp_ms) = 1"

NEAREST_MIDNIGHT = f"""
WITH {FIRST_DELIVERIES}
SELECT id, date, timestamp_ms, {MIDNIGHT_DISTANCE_EXPR} AS distance_ms, price, market_cap, total_volume
FROM first_deliveries, (SELECT DATE '2025-12-01' + n::INT AS date FROM range(46) t(n))
QUALIFY {_IS_NEAREST}"""

MIDNIGHT_RETURNS = f"""
WITH prices AS (SELECT id, date, distance_ms, price AS current_price FROM ({NEAREST_MIDNIGHT}))
{calendar_returns_sql("prices", "prices")}"""

INTRADAY_VOLATILITY = f"""
WITH {FIRST_DELIVERIES},
steps AS (
    SELECT *, epoch_ms(timestamp_ms)::DATE AS date,
           ln(price / lag(price) OVER (PARTITION BY id, date ORDER BY timestamp_ms)) AS step
    FROM first_deliveries WHERE price > 0)
SELECT id, date, count(*) AS samples, arg_min(price, timestamp_ms) AS open_price,
       max(price) AS high_price, min(price) AS low_price,
       arg_max(price, timestamp_ms) AS close_price, sqrt(sum(step * step)) AS realized_volatility
FROM steps GROUP BY ALL"""

FEED_OUTAGES = """
WITH spacings AS (
    SELECT *, lead(stopped) OVER (PARTITION BY id ORDER BY stopped) AS resumed
    FROM (SELECT DISTINCT id, timestamp_ms AS stopped FROM price_samples))
SELECT id, epoch_ms(stopped)::TIMESTAMPTZ AS stopped_utc,
       epoch_ms(resumed)::TIMESTAMPTZ AS resumed_utc,
       (coalesce(resumed, feed_end) - stopped) / 3600000 AS silent_hours,
       (SELECT avg(o.resumed - o.stopped) / 3600000 FROM spacings o
        WHERE o.id = s.id AND o.stopped != s.stopped) AS usual_hours
FROM spacings s, (SELECT epoch_us(max(received_at)) // 1000 AS feed_end FROM price_samples)
WHERE silent_hours > 24"""

FEED_MISQUOTES = f"""
WITH {FIRST_DELIVERIES}
SELECT id, timestamp_ms, price,
       market_cap / quantile_disc(market_cap / price, 0.5) OVER same_day AS implied_price
FROM first_deliveries WHERE price > 0 AND market_cap > 0
WINDOW same_day AS (PARTITION BY id, epoch_ms(timestamp_ms)::DATE)
QUALIFY count(*) OVER same_day >= 3 AND (price > 3 * implied_price OR implied_price > 3 * price)"""

RECONCILE_DAILY_PRICES = f"""
WITH {FIRST_DELIVERIES}, {CURRENT_ROWS}
SELECT id, date, current_price AS stored_price, price AS feed_price, {MIDNIGHT_DISTANCE_EXPR} AS distance_ms,
       (current_price / nullif(price, 0) - 1) * 100 AS difference_pct
FROM current_rows JOIN first_deliveries USING (id)
WHERE distance_ms <= 43200000 QUALIFY {_IS_NEAREST}"""

ATTACH_METADATA = f"""
WITH {FIRST_DELIVERIES}
SELECT * EXCLUDE (sample_id, received_at) FROM universe LEFT JOIN first_deliveries USING (id)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY timestamp_ms DESC) = 1"""

MIDNIGHT_DISTANCE = f"""
SELECT id, date, timestamp_ms, {MIDNIGHT_DISTANCE_EXPR} AS distance_ms
FROM (SELECT *, epoch_ms(timestamp_ms)::DATE + unnest([0, 1]) AS date FROM price_samples)
WHERE distance_ms <= 43200000 QUALIFY {_IS_NEAREST}"""

EPOCH_TO_UTC = """
SELECT sample_id, id, epoch_ms(timestamp_ms)::TIMESTAMPTZ AS timestamp_utc,
       timestamp_utc::DATE AS date, epoch_us(received_at) // 1000 - timestamp_ms AS delay_ms
FROM price_samples"""
