"""DuckDB reference SQL for the ``market`` queries that have exact results."""

from marketlake.queries.common_sql import DAILY_CLOSES, REFINED_FROM_RAW

_DAILY_CHANGES = f"""{REFINED_FROM_RAW},
changes AS (
    SELECT ticker, trade_date, avg_close,
           if(avg_close > 0 AND prev_avg_close > 0, pct_change, NULL) AS change
    FROM refined)"""

TOP_MOVERS = f"""
WITH {_DAILY_CHANGES}
SELECT trade_date, if(change > 0, 'gain', 'loss') AS side,
       row_number() OVER (PARTITION BY trade_date, side ORDER BY abs(change) DESC, ticker)::INT AS place,
       ticker, avg_close, change AS pct_change
FROM changes WHERE abs(change) > 1e-9 QUALIFY place <= 10"""

BREADTH = f"""
WITH {_DAILY_CHANGES}
SELECT *, (sum(advancers - decliners) OVER (ORDER BY trade_date))::BIGINT AS advance_decline_line
FROM (
    SELECT trade_date, count(*) AS ticker_count, count(*) FILTER (change > 1e-9) AS advancers,
           count(*) FILTER (change < -1e-9) AS decliners,
           count(change) - advancers - decliners AS unchanged, median(change) AS median_change
    FROM changes GROUP BY trade_date)"""

TURNOVER_BY_SECTOR = """
WITH trades AS (
    SELECT ticker, coalesce(sector, 'unknown') AS sector, strftime(ts, '%Y-%m') AS month_label,
           close_price, volume, unnest(['sector_month', 'sector', 'month', 'total']) AS grain
    FROM raw_bars LEFT JOIN instruments USING (ticker)
    WHERE isfinite(close_price) AND close_price > 0 AND volume >= 0 AND ticker <> 'IXALL'),
totals AS (
    SELECT grain, if(contains(grain, 'sector'), sector, 'all') AS sector,
           if(contains(grain, 'month'), month_label, 'all') AS month_label,
           sum(close_price * volume) AS turnover, sum(volume)::BIGINT AS total_volume,
           count(DISTINCT ticker) AS ticker_count
    FROM trades GROUP BY 1, 2, 3)
SELECT *, turnover / nullif(sum(turnover) OVER (PARTITION BY grain, month_label), 0) AS turnover_share
FROM totals"""

BETAS = f"""
WITH {DAILY_CLOSES},
pairs AS (
    SELECT c.ticker, c.day_close / lag(c.day_close) OVER days - 1 AS y,
           i.day_close / lag(i.day_close) OVER days - 1 AS x
    FROM closes c JOIN closes i USING (trade_date) WHERE i.ticker = 'IXALL' AND c.ticker <> 'IXALL'
    WINDOW days AS (PARTITION BY c.ticker ORDER BY trade_date))
SELECT ticker, count(x) AS pair_count,
       if(count(DISTINCT x) > 1, regr_slope(y, x), NULL) AS beta,
       if(count(DISTINCT x) > 1, regr_intercept(y, x), NULL) AS alpha,
       if(count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, corr(y, x), NULL) AS correlation
FROM pairs GROUP BY ticker HAVING count(x) >= 21"""

BARS_WITH_INDEX_LEVEL = f"""
WITH {REFINED_FROM_RAW},
quotes AS (
    SELECT ts AS index_ts, max(close_price) AS index_close
    FROM clean WHERE ticker = 'IXALL' AND close_price > 0 GROUP BY ts)
SELECT ticker, ts, close_price, index_ts, index_close, close_price / index_close AS relative_price
FROM clean ASOF LEFT JOIN quotes ON ts >= index_ts WHERE ticker <> 'IXALL'"""

SECTOR_LEVELS = """
WITH closes AS (
    SELECT ticker, ts::DATE AS trade_date, first(close_price ORDER BY ts DESC, close_price DESC) AS day_close,
           sum(close_price * volume) FILTER (volume > 0) AS turnover
    FROM raw_bars
    WHERE 0 < low_price AND low_price <= close_price AND close_price <= high_price AND isfinite(high_price)
    GROUP BY ALL),
members AS (
    SELECT sector, ticker, last_day(trade_date) + 1 AS month, sum(turnover) AS weight,
           arg_max(day_close, trade_date) AS base
    FROM closes JOIN instruments USING (ticker) WHERE sector IS NOT NULL GROUP BY ALL HAVING weight > 0),
dates AS (
    SELECT DISTINCT sector, month, trade_date FROM members JOIN closes USING (ticker)
    WHERE trade_date BETWEEN month AND last_day(month)),
growths AS (
    SELECT m.sector, m.month, m.trade_date, count(*) AS member_count,
           sum(weight * day_close / base) / sum(weight) AS growth
    FROM (SELECT * FROM dates JOIN members USING (sector, month)) m
    ASOF JOIN closes c ON c.ticker = m.ticker AND m.trade_date >= c.trade_date GROUP BY ALL),
links AS (SELECT sector, month, arg_max(growth, trade_date) AS growth FROM growths GROUP BY ALL)
SELECT sector, trade_date, member_count,
       100 * growth * (SELECT coalesce(product(l.growth), 1) FROM links l
                       WHERE l.sector = g.sector AND l.month < g.month) AS index_level
FROM growths g"""
