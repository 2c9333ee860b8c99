"""DuckDB reference queries for ``indicators``."""

from marketlake.queries.common_sql import (
    DAILY_CLOSES,
    DAILY_VOLUMES,
    REFINED_FROM_RAW,
    TYPED_PROVIDER_ROWS,
)

_OHLCV_AGGREGATES = """
       first(open_price ORDER BY ts, open_price DESC NULLS LAST) AS first_open,
       max(high_price) AS max_high, min(low_price) AS min_low,
       first(close_price ORDER BY ts DESC, close_price DESC NULLS LAST) AS last_close,
       sum(volume)::BIGINT AS total_volume, count(*) AS bar_count"""

CALENDAR_BARS = f"""
WITH {REFINED_FROM_RAW}
SELECT ticker, grain, date_trunc(grain, ts)::DATE AS period_start, {_OHLCV_AGGREGATES},
       count(DISTINCT ts::DATE) AS day_count
FROM (SELECT *, unnest(['week', 'month', 'year']) AS grain FROM clean) GROUP BY ALL"""

HALF_HOUR_BARS = f"""
WITH {REFINED_FROM_RAW},
slots AS (
    SELECT ticker, time_bucket(INTERVAL 30 MINUTE, ts) AS slot_start, {_OHLCV_AGGREGATES},
           sum(close_price * volume) FILTER (close_price > 0 AND volume > 0) AS money,
           sum(volume) FILTER (close_price > 0 AND volume > 0) AS shares
    FROM clean GROUP BY ALL)
SELECT * EXCLUDE (money, shares), sum(money) OVER day / sum(shares) OVER day AS day_vwap
FROM slots WINDOW day AS (PARTITION BY ticker, slot_start::DATE ORDER BY slot_start)"""

MOVING_AVERAGE_CROSSOVERS = f"""
WITH {REFINED_FROM_RAW}
SELECT ticker, trade_date, if(sma_7 > sma_21, 'up', 'down') AS direction, avg_close, sma_7, sma_21
FROM refined WHERE abs(sma_7 - sma_21) > 1e-9 * abs(sma_21)
QUALIFY direction <> lag(direction) OVER (PARTITION BY ticker ORDER BY trade_date)"""

EXPONENTIAL_MOVING_AVERAGES = f"""
WITH {REFINED_FROM_RAW},
histories AS (
    SELECT *, list(avg_close) OVER (PARTITION BY ticker ORDER BY trade_date) AS history
    FROM daily WHERE avg_close IS NOT NULL)
SELECT ticker, trade_date, avg_close,
       list_reduce(history, lambda mean, x: 2 / 8 * x + 6 / 8 * mean) AS ema_7,
       list_reduce(history, lambda mean, x: 2 / 22 * x + 20 / 22 * mean) AS ema_21
FROM histories"""

RELATIVE_STRENGTH_INDEX = f"""
WITH {DAILY_CLOSES},
histories AS (
    SELECT *, list(greatest(day_close - previous, 0)) OVER days AS gains,
           list(greatest(previous - day_close, 0)) OVER days AS losses
    FROM moves WHERE day_no > 1 WINDOW days AS (PARTITION BY ticker ORDER BY trade_date))
SELECT ticker, trade_date,
       list_reduce([list_avg(gains[:14])] || gains[15:], lambda mean, x: (13 * mean + x) / 14)
           AS avg_gain,
       list_reduce([list_avg(losses[:14])] || losses[15:], lambda mean, x: (13 * mean + x) / 14)
           AS avg_loss,
       coalesce(100 * avg_gain / nullif(avg_gain + avg_loss, 0), 50) AS rsi
FROM histories WHERE day_no >= 15"""

VOLATILITY_BANDS = f"""
WITH {DAILY_CLOSES}
SELECT ticker, trade_date, day_close, avg(day_close) OVER frame AS band_mid,
       band_mid - 2 * stddev_samp(day_close) OVER frame AS band_low,
       band_mid + 2 * stddev_samp(day_close) OVER frame AS band_high,
       sqrt(252) * stddev_samp(log_return) OVER frame AS volatility
FROM moves WINDOW frame AS (PARTITION BY ticker ORDER BY trade_date ROWS 20 PRECEDING)"""

HIGHS_LOWS_52W = f"""
WITH {DAILY_CLOSES}
SELECT a.ticker, a.trade_date, a.day_close, max(b.day_close) AS high_52w, min(b.day_close) AS low_52w,
       count(*) > 1 AND count(*) FILTER (b.day_close >= a.day_close) = 1 AS new_high,
       count(*) > 1 AND count(*) FILTER (b.day_close <= a.day_close) = 1 AS new_low
FROM closes a JOIN closes b
    ON a.ticker = b.ticker AND b.trade_date BETWEEN a.trade_date - 363 AND a.trade_date
GROUP BY 1, 2, 3"""

TRAILING_RETURNS = f"""
WITH {DAILY_CLOSES}
SELECT c.ticker, c.trade_date, c.day_close,
       c.day_close / m1.day_close - 1 AS return_1mo, c.day_close / m3.day_close - 1 AS return_3mo,
       c.day_close / m6.day_close - 1 AS return_6mo, c.day_close / m12.day_close - 1 AS return_1y,
       c.day_close / y.day_close - 1 AS return_ytd
FROM closes c
ASOF LEFT JOIN closes m1 ON c.ticker = m1.ticker AND c.trade_date - INTERVAL 1 MONTH >= m1.trade_date
ASOF LEFT JOIN closes m3 ON c.ticker = m3.ticker AND c.trade_date - INTERVAL 3 MONTH >= m3.trade_date
ASOF LEFT JOIN closes m6 ON c.ticker = m6.ticker AND c.trade_date - INTERVAL 6 MONTH >= m6.trade_date
ASOF LEFT JOIN closes m12 ON c.ticker = m12.ticker AND c.trade_date - INTERVAL 1 YEAR >= m12.trade_date
ASOF LEFT JOIN closes y ON c.ticker = y.ticker AND date_trunc('year', c.trade_date) > y.trade_date"""

MAX_DRAWDOWNS = f"""
WITH {DAILY_CLOSES},
peaks AS (SELECT *, max(day_close) OVER (PARTITION BY ticker ORDER BY trade_date) AS peak FROM closes),
troughs AS (
    SELECT ticker, peak, 1 - day_close / peak AS fall, if(fall > 0, trade_date, NULL) AS trough_date
    FROM peaks QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY fall DESC, trade_date) = 1)
SELECT ticker, fall AS max_drawdown,
       max(trade_date) FILTER (trade_date < trough_date AND day_close = peak) AS peak_date, trough_date,
       min(trade_date) FILTER (trade_date > trough_date AND day_close >= peak) AS recovery_date
FROM troughs JOIN closes USING (ticker) GROUP BY ticker, fall, trough_date"""

VOLUME_SPIKES = f"""
WITH {DAILY_VOLUMES}
SELECT *, quantile_disc(day_volume, 0.5) OVER earlier AS usual_volume,
       day_volume / usual_volume AS volume_ratio
FROM volumes
WINDOW earlier AS (PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN 21 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER earlier = 21 AND day_volume > 3 * usual_volume"""

_ADJUSTMENT_FACTORS = f"""{TYPED_PROVIDER_ROWS},
days AS (
    SELECT symbol, trade_date,
           first(close_price ORDER BY ts DESC, close_price DESC) FILTER (close_price > 0) AS day_close,
           coalesce(max(stock_splits) FILTER (isfinite(stock_splits) AND stock_splits > 0), 1) AS split,
           coalesce(max(dividends) FILTER (isfinite(dividends) AND dividends > 0), 0) AS dividend
    FROM readable GROUP BY ALL),
steps AS (
    SELECT *, lag(day_close IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY trade_date) AS previous,
           if(previous > dividend, 1 - dividend / previous, 1) / split AS step
    FROM days)"""

ADJUSTED_CLOSES = f"""
WITH {_ADJUSTMENT_FACTORS}
SELECT a.symbol, a.trade_date, a.day_close, coalesce(product(b.step), 1) AS adjust_factor,
       a.day_close * adjust_factor AS adjusted_close
FROM days a LEFT JOIN steps b ON a.symbol = b.symbol AND b.trade_date > a.trade_date
WHERE a.day_close IS NOT NULL GROUP BY 1, 2, 3"""

CROSSOVER_BACKTEST = f"""
WITH {_ADJUSTMENT_FACTORS},
shares AS (
    SELECT symbol, trade_date,
           day_close / product(step) OVER (PARTITION BY symbol ORDER BY trade_date) AS worth
    FROM steps QUALIFY day_close IS NOT NULL),
signals AS (
    SELECT *, worth / first(worth) OVER days AS hold_value,
           row_number() OVER days >= 21
           AND avg(worth) OVER (days ROWS 6 PRECEDING)
               > 1.000000001 * avg(worth) OVER (days ROWS 20 PRECEDING) AS signal
    FROM shares WINDOW days AS (PARTITION BY symbol ORDER BY trade_date)),
positions AS (
    SELECT *, lag(signal, 1, false) OVER days AS is_held, lag(signal, 2, false) OVER days AS was_held,
           worth / lag(worth) OVER days AS growth
    FROM signals WINDOW days AS (PARTITION BY symbol ORDER BY trade_date))
SELECT symbol, trade_date, hold_value, is_held, product(if(was_held, growth, 1)) OVER days AS strategy_value,
       count(*) FILTER (is_held AND NOT was_held) OVER days AS trade_count
FROM positions WINDOW days AS (PARTITION BY symbol ORDER BY trade_date)"""

BACKTEST_SUMMARY = f"""
SELECT * EXCLUDE is_held, (strategy_value - hold_value) / hold_value * 100 AS lead_pct
FROM ({CROSSOVER_BACKTEST}) QUALIFY trade_date = max(trade_date) OVER (PARTITION BY symbol)"""
