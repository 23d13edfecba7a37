"""DuckDB SQL equivalents of the queries in :mod:`daymark.queries.research`.

Estimates and fitted models have no SQL equivalent; they are tested against brute-force NumPy
implementations.
"""

from daymark.queries.common_sql import CLOSES


def _pearson_sql(x: str, y: str) -> str:
    is_defined = (
        f"count(*) >= 3 AND count(DISTINCT {x}) > 1 AND count(DISTINCT {y}) > 1"
    )
    return f"CASE WHEN {is_defined} THEN corr({x}, {y}) END"


def _average_rank_sql(order_by: str, partition_by: str) -> str:
    window = f"(PARTITION BY {partition_by} ORDER BY {order_by})"
    return f"(rank() OVER {window} + count(*) OVER {window}) / 2"


_MOMENTUM_CTES = f"""{CLOSES},
moves AS (
    SELECT c.*, l.close AS later, c.close / earlier - 1 AS past, l.close / c.close - 1 AS coming
    FROM changes c LEFT JOIN closes l ON l.id = c.id AND l.date = c.date + horizon_days),
observed AS (SELECT * FROM moves WHERE later IS NOT NULL),
regimes AS (
    SELECT date, if(avg((close > earlier)::INT) > 0.5, 'bull', 'bear') AS regime
    FROM changes WHERE horizon_days = 30 GROUP BY date),
fifths AS (
    SELECT *, count(*) OVER (PARTITION BY date) AS n,
           5 * (row_number() OVER (PARTITION BY date ORDER BY past, id) - 1) // n + 1 AS quintile
    FROM moves WHERE horizon_days = 7 QUALIFY n >= 5)"""

MARKET_INDEX = f"""
WITH {CLOSES}
SELECT *, 100 * product(1 + market_return) OVER (ORDER BY date) AS index_level
FROM (SELECT c.date, count(*) AS assets, count(*) FILTER (c.close > p.close) AS advancers,
             count(*) FILTER (c.close < p.close) AS decliners,
             sum(p.market_cap * (c.close / p.close - 1)) / sum(p.market_cap) AS market_return
      FROM closes c JOIN closes p ON p.id = c.id AND p.date = c.date - 1
      WHERE p.market_cap > 0 GROUP BY c.date)"""

MARKET_CYCLES = f"""
WITH RECURSIVE levels AS MATERIALIZED (
    SELECT date, index_level, row_number() OVER (ORDER BY date) AS n FROM ({MARKET_INDEX})),
walk AS (
    SELECT n, 1 AS phase_no, index_level AS extreme FROM levels WHERE n = 1
    UNION ALL
    SELECT n, phase_no + turned::INT,
           CASE WHEN turned THEN index_level WHEN bull THEN greatest(extreme, index_level)
                ELSE least(extreme, index_level) END
    FROM (SELECT l.n, phase_no, extreme, index_level, phase_no % 2 = 1 AS bull,
                 if(bull, index_level <= 0.8 * extreme, index_level >= 1.2 * extreme) AS turned
          FROM walk w JOIN levels l ON l.n = w.n + 1))
SELECT phase_no, if(phase_no % 2 = 1, 'bull', 'bear') AS phase, min(date) AS start_date,
       max(date) AS end_date, min(index_level) AS low_level, max(index_level) AS high_level
FROM walk JOIN levels USING (n) GROUP BY ALL"""

MARKET_BETA = f"""
WITH {CLOSES}
SELECT id, count(*) AS observations,
       CASE WHEN count(DISTINCT market) > 1
            THEN covar_samp(return_pct, market) / var_samp(market) END AS beta,
       pow({_pearson_sql("return_pct", "market")}, 2) AS r_squared,
       stddev_samp(return_pct) AS volatility
FROM (SELECT *, avg(return_pct) OVER (PARTITION BY date) AS market FROM daily_returns)
GROUP BY id HAVING observations >= 30"""

MOMENTUM_PERSISTENCE = f"""
WITH {_MOMENTUM_CTES}
SELECT id, horizon_days, count(*) AS observations, {_pearson_sql("past", "coming")} AS correlation,
       avg((sign(past) = sign(coming))::INT) FILTER (past != 0 AND coming != 0) AS hit_rate
FROM observed GROUP BY id, horizon_days"""

MOMENTUM_BY_CYCLE = f"""
WITH {_MOMENTUM_CTES}
SELECT regime, horizon_days, count(*) AS observations,
       {_pearson_sql("ln(close / earlier)", "ln(later / close)")} AS correlation,
       avg(ln(later / close)) FILTER (past > 0) AS forward_after_gain,
       avg(ln(later / close)) FILTER (past < 0) AS forward_after_loss
FROM observed JOIN regimes USING (date) GROUP BY regime, horizon_days"""

MOMENTUM_QUINTILES = f"""
WITH {_MOMENTUM_CTES}
SELECT date, quintile, count(*) AS assets, avg(past) AS mean_trailing,
       count(coming) AS followed, avg(coming) AS mean_forward
FROM fifths GROUP BY ALL"""

MOMENTUM_TRANSITIONS = f"""
WITH {_MOMENTUM_CTES}
SELECT a.quintile AS from_quintile, b.quintile AS to_quintile, count(*) AS moves,
       count(*) / sum(count(*)) OVER (PARTITION BY a.quintile) AS probability
FROM fifths a JOIN fifths b ON b.id = a.id AND b.date = a.date + 7
GROUP BY a.quintile, b.quintile"""

MOMENTUM_RANK_CORRELATION = f"""
WITH {_MOMENTUM_CTES}
SELECT date, horizon_days, count(*) AS assets, {_pearson_sql("x", "y")} AS rank_correlation
FROM (SELECT date, horizon_days, {_average_rank_sql("past", "date, horizon_days")} AS x,
             {_average_rank_sql("coming", "date, horizon_days")} AS y
      FROM observed)
GROUP BY date, horizon_days HAVING assets >= 3"""

MOMENTUM_PORTFOLIO_RETURNS = f"""
WITH {_MOMENTUM_CTES},
candidates AS (
    SELECT id, date, coalesce(coming, 0) AS earned,
           row_number() OVER (PARTITION BY date ORDER BY close / earlier DESC, id) <= ceil(n / 5)
               AS held
    FROM fifths WHERE isodow(date) = 1),
weeks AS (
    SELECT c.date, count(*) FILTER (c.held) AS holdings,
           count(*) FILTER (c.held AND p.held IS NOT TRUE) AS new_holdings,
           avg(c.earned) FILTER (c.held) AS portfolio_return, avg(c.earned) AS benchmark_return
    FROM candidates c LEFT JOIN candidates p ON p.id = c.id AND p.date = c.date - 7
    GROUP BY c.date)
SELECT *, product(1 + portfolio_return) OVER (ORDER BY date) AS portfolio_value,
       product(1 + benchmark_return) OVER (ORDER BY date) AS benchmark_value
FROM weeks"""

RETURN_STREAKS = f"""
WITH {CLOSES},
days AS (
    SELECT id, date, if(close > earlier, 'up', 'down') AS direction
    FROM daily_returns WHERE close != earlier),
starts AS (
    SELECT * FROM days d
    WHERE NOT EXISTS (
        FROM days p WHERE p.id = d.id AND p.direction = d.direction AND p.date = d.date - 1)),
runs AS (
    SELECT s.id, s.direction, count(*) AS length_days
    FROM days d ASOF JOIN starts s ON s.id = d.id AND d.date >= s.date
    GROUP BY s.id, s.direction, s.date)
SELECT direction, length_days, count(*) AS streaks, count(DISTINCT id) AS assets,
       (SELECT avg((o.length_days > r.length_days)::INT) FROM runs o
        WHERE o.direction = r.direction AND o.length_days >= r.length_days) AS continue_rate
FROM runs r GROUP BY direction, length_days"""

ROLLING_VOLATILITY = f"""
WITH {CLOSES}
SELECT r.id, r.date, r.return_pct, count(*) AS window_returns,
       CASE WHEN count(*) >= 20 THEN stddev_samp(w.return_pct) END AS volatility
FROM daily_returns r JOIN daily_returns w ON w.id = r.id AND w.date BETWEEN r.date - 29 AND r.date
GROUP BY r.id, r.date, r.return_pct"""

VOLATILITY_CONSISTENCY = f"""
SELECT *, row_number() OVER (ORDER BY variation, id) AS consistency_rank
FROM (SELECT id, count(volatility) AS windows, avg(volatility) AS mean_volatility,
             stddev_samp(volatility) / mean_volatility AS variation
      FROM ({ROLLING_VOLATILITY}) GROUP BY id HAVING windows >= 30 AND max(volatility) > 0)"""

VOLATILITY_RANK_STABILITY = f"""
WITH {CLOSES},
months AS (
    SELECT id, date_trunc('month', date)::DATE AS month_start,
           stddev_samp(return_pct ORDER BY date) AS volatility
    FROM daily_returns GROUP BY ALL HAVING count(*) >= 10)
SELECT month_start, count(*) AS assets, {_pearson_sql("x", "y")} AS rank_correlation,
       median(volatility) AS median_volatility
FROM (SELECT m.*, {_average_rank_sql("m.volatility", "m.month_start")} AS x,
             {_average_rank_sql("p.volatility", "m.month_start")} AS y
      FROM months m
      JOIN months p ON p.id = m.id AND p.month_start = m.month_start - INTERVAL 1 MONTH)
GROUP BY month_start HAVING assets >= 3"""

VOLATILITY_BY_CYCLE = f"""
WITH {_MOMENTUM_CTES}
SELECT id, count(*) FILTER (regime = 'bull') AS bull_days,
       count(*) FILTER (regime = 'bear') AS bear_days,
       stddev_samp(return_pct) FILTER (regime = 'bull') AS bull_volatility,
       stddev_samp(return_pct) FILTER (regime = 'bear') AS bear_volatility,
       bear_volatility / nullif(bull_volatility, 0) AS bear_to_bull
FROM daily_returns JOIN regimes USING (date) GROUP BY id"""

MAX_DRAWDOWN = f"""
WITH {CLOSES},
troughs AS (
    SELECT id, date, peak, 1 - close / peak AS depth
    FROM (SELECT *, max(close) OVER (PARTITION BY id ORDER BY date) AS peak FROM closes)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY depth DESC, date) = 1)
SELECT id, depth AS max_drawdown, min(c.date) FILTER (depth > 0 AND close = peak) AS peak_date,
       min(t.date) FILTER (depth > 0) AS trough_date,
       min(c.date) FILTER (depth > 0 AND close >= peak AND c.date > t.date) AS recovery_date
FROM troughs t JOIN closes c USING (id) GROUP BY id, depth"""

SURVIVORSHIP_BIAS = f"""
WITH {CLOSES},
frozen AS (SELECT id FROM universe ORDER BY rank_on_2025_12_01 NULLS LAST, id LIMIT 50),
live AS (
    SELECT id, c.date + 1 AS date FROM current_rows c WHERE market_cap > 0
    QUALIFY row_number() OVER (PARTITION BY c.date ORDER BY market_cap DESC, id) <= 50)
SELECT date, shared_assets, frozen_assets, live_assets, frozen_return, live_return,
       product((1 + frozen_return) / (1 + live_return)) OVER (ORDER BY date) AS bias_factor
FROM (SELECT date, count(*) AS frozen_assets, avg(close / earlier - 1) AS frozen_return
      FROM daily_returns JOIN frozen USING (id) GROUP BY date)
JOIN (SELECT date, count(*) FILTER (id IN (FROM frozen)) AS shared_assets,
             count(close) AS live_assets, avg(close / earlier - 1) AS live_return
      FROM live LEFT JOIN daily_returns USING (id, date) GROUP BY date) USING (date)
WHERE live_assets > 0"""
