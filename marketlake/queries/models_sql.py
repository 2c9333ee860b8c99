"""DuckDB reference SQL for ``models``; for ML queries, only the exact columns are covered."""

from marketlake.queries.common_sql import DAILY_CLOSES, DAILY_VOLUMES

_CUTOFF = "DATE '2025-02-01'"

_SECTOR_CORRELATIONS = f"""{DAILY_CLOSES},
sectored AS (SELECT * FROM moves JOIN instruments USING (ticker) WHERE log_return IS NOT NULL),
correlations AS (
    SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, sector, count(*) AS common_days,
           corr(a.log_return, b.log_return) AS correlation
    FROM sectored a JOIN sectored b USING (sector, trade_date) WHERE a.ticker < b.ticker
    GROUP BY 1, 2, 3
    HAVING count(*) >= 60 AND min(a.log_return) < max(a.log_return)
       AND min(b.log_return) < max(b.log_return))"""

SECTOR_PAIRS = (
    f"WITH {_SECTOR_CORRELATIONS} SELECT * FROM correlations WHERE correlation >= 0.8"
)

SECTOR_GROUPS = f"""
WITH RECURSIVE {_SECTOR_CORRELATIONS},
links AS (
    SELECT unnest([ticker_a, ticker_b]) AS one, unnest([ticker_b, ticker_a]) AS other
    FROM correlations WHERE correlation >= 0.7),
reach(ticker, reached) AS (
    SELECT DISTINCT ticker, ticker FROM closes
    UNION SELECT ticker, other FROM reach JOIN links ON one = reached)
SELECT ticker, min(reached) AS group_ticker, count(*) AS group_size,
       (SELECT count(*) FROM links WHERE one = ticker) AS link_count
FROM reach GROUP BY ticker"""

DAY_SCORES = f"""
WITH days AS (
    SELECT ticker, ts::DATE AS trade_date, sum(volume) AS shares,
           first(close_price ORDER BY ts DESC, close_price DESC) AS price
    FROM raw_bars WHERE isfinite(close_price) AND close_price > 0 AND volume > 0 GROUP BY ALL),
changes AS (
    SELECT ticker, trade_date, ln(price / lag(price) OVER w) AS x, ln(shares / lag(shares) OVER w) AS y
    FROM days WINDOW w AS (PARTITION BY ticker ORDER BY trade_date) QUALIFY x IS NOT NULL),
model AS (
    SELECT avg(x) AS mx, avg(y) AS my, stddev_samp(x) AS sx, stddev_samp(y) AS sy, corr(x, y) AS r
    FROM changes WHERE trade_date < {_CUTOFF}),
standard AS (
    SELECT *, (x - mx) / sx AS zx, (y - my) / sy AS zy
    FROM changes LEFT JOIN model ON sx > 0 AND sy > 0 AND r * r < 1 - 1e-12)
SELECT ticker, trade_date, x AS price_change, y AS volume_change,
       (zx * zx - 2 * r * zx * zy + zy * zy) / (1 - r * r) AS score, score > 25 AS is_unusual
FROM standard WHERE trade_date >= {_CUTOFF}"""

VOLUME_SAMPLES = f"""
WITH {DAILY_VOLUMES}
SELECT ticker, trade_date, ln(day_volume) AS actual, ln(lag(day_volume) OVER days) AS baseline
FROM volumes WINDOW days AS (PARTITION BY ticker ORDER BY trade_date)
QUALIFY row_number() OVER days > 21 AND trade_date >= {_CUTOFF}"""

VOLATILITY_SAMPLES = f"""
WITH {DAILY_CLOSES}
SELECT ticker, trade_date,
       avg(abs(log_return)) OVER (days ROWS BETWEEN 1 FOLLOWING AND 7 FOLLOWING) AS actual,
       avg(abs(log_return)) OVER (days ROWS 6 PRECEDING) AS baseline
FROM moves WINDOW days AS (PARTITION BY ticker ORDER BY trade_date)
QUALIFY day_no BETWEEN 22 AND count(*) OVER (PARTITION BY ticker) - 7 AND trade_date >= {_CUTOFF}"""

DIRECTION_SAMPLES = f"""
WITH {DAILY_CLOSES},
cases AS (SELECT ticker, trade_date, day_close > previous AS went_up FROM moves WHERE day_no > 21)
SELECT *, (SELECT coalesce(avg(went_up::INT), 0.5) FROM cases WHERE trade_date < {_CUTOFF}) AS base_rate
FROM cases WHERE trade_date >= {_CUTOFF}"""

TICKER_FEATURES = f"""
WITH {DAILY_CLOSES},
traded AS (
    SELECT ticker, ln(1 + sum(if(volume > 0, volume, 0)) / count(DISTINCT ts::DATE)) AS log_volume
    FROM raw_bars GROUP BY ticker)
SELECT ticker, ln(nullif(avg(abs(log_return)), 0)) AS log_move, log_volume,
       avg(ln(day_close)) AS log_price
FROM moves JOIN traded USING (ticker) GROUP BY ticker, log_volume
HAVING count(*) >= 22 AND count(DISTINCT day_close) > 1"""
