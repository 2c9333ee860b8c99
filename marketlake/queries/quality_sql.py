"""DuckDB reference SQL for the ``quality`` queries."""

from marketlake.queries.common_sql import (
    OHLCV_COLUMNS,
    DAILY_CLOSES,
    FINITE_PRICES,
    MERGED_BARS,
    REFINED_FROM_BARS,
    REFINED_FROM_RAW,
    TYPED_PROVIDER_ROWS,
)

_CALENDAR = (
    "calendar AS (SELECT DISTINCT ts::DATE AS day FROM raw_bars WHERE isodow(ts) <= 5)"
)

QUARANTINED_BARS = f"""
WITH priced AS (
    SELECT *, [p FOR p IN [open_price, high_price, low_price, close_price] IF isfinite(p)] AS prices
    FROM raw_bars)
SELECT ticker, ts, {OHLCV_COLUMNS}, len(prices) < 4 AS missing_price,
       len([p FOR p IN prices IF p <= 0]) > 0 AS nonpositive_price,
       len(prices) = 4 AND (high_price < list_max(prices) OR low_price > list_min(prices)) AS bad_range,
       volume IS NULL OR volume < 0 AS bad_volume
FROM priced WHERE missing_price OR nonpositive_price OR bad_range OR bad_volume"""

DEDUPLICATED_BARS = f"""
WITH variants AS (
    SELECT *, count(*) AS rows FROM (SELECT ticker, ts, {FINITE_PRICES}, volume FROM raw_bars)
    GROUP BY ALL)
SELECT ticker, ts, {OHLCV_COLUMNS}, (sum(rows) OVER bar)::BIGINT AS copies,
       count(*) OVER bar > 1 AS conflicting
FROM variants WINDOW bar AS (PARTITION BY ticker, ts)
QUALIFY row_number() OVER (bar ORDER BY list_count([{OHLCV_COLUMNS}]) DESC, volume DESC NULLS LAST,
    close_price DESC NULLS LAST, open_price DESC NULLS LAST, high_price DESC NULLS LAST,
    low_price DESC NULLS LAST) = 1"""

GAPS = f"""
WITH {_CALENDAR},
present AS (
    SELECT ticker, seen, lag(seen) OVER (PARTITION BY ticker ORDER BY seen) AS seen_before
    FROM (SELECT DISTINCT ticker, ts::DATE AS seen FROM raw_bars WHERE isodow(ts) <= 5))
SELECT ticker, min(day) AS gap_start, max(day) AS gap_end, count(*) AS missing_days
FROM present JOIN calendar ON day > seen_before AND day < seen GROUP BY ticker, seen"""

FILLED_CLOSES = f"""
WITH {DAILY_CLOSES}, {_CALENDAR},
lives AS (SELECT ticker, min(trade_date) AS born, max(trade_date) AS gone FROM closes GROUP BY ALL),
wanted AS (SELECT ticker, day FROM lives JOIN calendar ON day BETWEEN born AND gone)
SELECT w.ticker, day AS trade_date, day_close AS filled_close, c.trade_date AS source_date,
       c.trade_date < day AS is_filled
FROM wanted w ASOF JOIN closes c ON w.ticker = c.ticker AND day >= c.trade_date"""

MISMATCHED_CLOSES = f"""
WITH {DAILY_CLOSES}, {TYPED_PROVIDER_ROWS},
ours AS (
    SELECT ticker, trade_date, day_close AS lake_close FROM closes SEMI JOIN instruments USING (ticker)),
theirs AS (
    SELECT ticker, trade_date, first(close_price ORDER BY ts DESC, close_price DESC) AS provider_close
    FROM instruments JOIN readable USING (symbol) WHERE close_price > 0 GROUP BY ALL)
SELECT ticker, trade_date,
       CASE WHEN lake_close IS NULL THEN 'missing_in_lake'
            WHEN provider_close IS NULL THEN 'missing_at_provider' ELSE 'differs' END AS problem,
       lake_close, provider_close
FROM ours FULL JOIN theirs USING (ticker, trade_date)
WHERE coalesce(abs(lake_close - provider_close) > 0.005, true)"""

VERSION_HISTORY = """
WITH versions AS (
    SELECT ticker, ts::DATE AS trade_date, file_path, landed_at, count(*) AS bar_count,
           sum(volume)::BIGINT AS total_volume,
           avg(close_price) FILTER (isfinite(close_price)) AS avg_close
    FROM bar_deliveries GROUP BY ALL)
SELECT ticker, trade_date, (row_number() OVER day)::INT AS version_no, file_path, landed_at,
       lead(landed_at) OVER day AS replaced_at, bar_count, total_volume, avg_close,
       lag(avg_close) OVER day AS prev_avg_close
FROM versions WINDOW day AS (PARTITION BY ticker, trade_date ORDER BY landed_at, file_path)"""

_DAY_VALUES = (
    "(bar_count, total_volume, day_open, day_high, day_low, day_close) AS day_values"
)

PENDING_CHANGES = f"""
WITH stored AS (WITH {REFINED_FROM_RAW} SELECT *, {_DAY_VALUES} FROM daily),
corrected AS (WITH {MERGED_BARS}, {REFINED_FROM_BARS} SELECT *, {_DAY_VALUES} FROM daily)
SELECT ticker, trade_date,
       CASE WHEN s.bar_count IS NULL THEN 'added'
            WHEN s.day_values IS DISTINCT FROM c.day_values THEN 'restated'
            ELSE 'unchanged' END AS change_kind,
       coalesce(s.bar_count, 0) AS bars_before, c.bar_count AS bars_after,
       (c.day_close - s.day_close) / nullif(s.day_close, 0) * 100 AS close_change_pct
FROM (SELECT DISTINCT ticker, ts::DATE AS trade_date FROM bar_deliveries)
JOIN corrected c USING (ticker, trade_date) LEFT JOIN stored s USING (ticker, trade_date)"""

STALE_TICKERS = f"""
WITH {_CALENDAR},
ends AS (
    SELECT ticker, max(ts)::DATE AS last_date FROM instruments LEFT JOIN raw_bars USING (ticker) GROUP BY ALL)
SELECT ticker, last_date, count(*) AS days_behind
FROM ends JOIN calendar ON last_date IS NULL OR day > last_date GROUP BY ALL"""

UNREGISTERED_TICKERS = """
SELECT *, (SELECT if(count(*) = 1, min(i.ticker), NULL) FROM instruments i
           WHERE upper(trim(i.ticker, ' ')) = upper(trim(t.ticker, ' '))) AS likely_ticker
FROM (SELECT ticker, count(*) AS bar_count, max(ts) AS last_ts FROM raw_bars GROUP BY ALL) t
WHERE ticker NOT IN (SELECT ticker FROM instruments)"""

CLASSIFIED_PRICE_JUMPS = f"""
WITH {DAILY_CLOSES}, {TYPED_PROVIDER_ROWS},
splits AS (
    SELECT ticker, trade_date, max(stock_splits) AS ratio FROM instruments JOIN readable USING (symbol)
    WHERE isfinite(stock_splits) AND stock_splits > 0 GROUP BY ALL),
shares AS (
    SELECT *, day_close * (SELECT coalesce(product(ratio), 1) FROM splits s
                           WHERE s.ticker = m.ticker AND s.trade_date <= m.trade_date) AS c
    FROM moves m),
around AS (
    SELECT *, lag(c, 2) OVER days AS a, lag(c) OVER days AS b, lead(c) OVER days AS d
    FROM shares WINDOW days AS (PARTITION BY ticker ORDER BY trade_date))
SELECT ticker, trade_date, previous AS prev_close, day_close,
       CASE WHEN b <= 1.4 * c AND c <= 1.4 * b THEN 'split'
            WHEN a <= 1.4 * c AND c <= 1.4 * a AND (a > 1.4 * b OR b > 1.4 * a) THEN 'rebound'
            WHEN b <= 1.4 * d AND d <= 1.4 * b AND (c > 1.4 * d OR d > 1.4 * c) THEN 'bad_price'
            ELSE 'unexplained' END AS cause
FROM around WHERE previous > 1.4 * day_close OR day_close > 1.4 * previous"""
