"""DuckDB reference SQL for the ``raw_layer`` queries."""

from marketlake.queries.common_sql import OHLCV_COLUMNS, MERGED_BARS

DATE_PARTITIONS = """
SELECT ts::DATE AS trade_date, concat('raw/date=', ts::DATE) AS folder, count(*) AS bar_count,
       count(DISTINCT ticker) AS ticker_count, sum(volume)::BIGINT AS total_volume,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM raw_bars GROUP BY ALL"""

CORRECTED_BARS = f"WITH {MERGED_BARS} SELECT *, ts::DATE AS trade_date FROM bars"

# Includes only the columns that do not depend on how the writer splits rows into files.
RECORDS_PER_DATE = """
SELECT ts::DATE AS trade_date, count(*) AS records, count(DISTINCT ticker) AS ticker_count,
       0::BIGINT AS missing_files
FROM raw_bars GROUP BY ALL"""

EXPORTED_BARS = f"SELECT ts, {OHLCV_COLUMNS}, ticker, symbol FROM raw_bars"

UNIONED_FEEDS = "SELECT * FROM raw_bars UNION ALL BY NAME SELECT * FROM bar_deliveries"

REGISTERED_BARS_IN_RANGE = f"""
SELECT ticker, ts, {OHLCV_COLUMNS}, ts::DATE AS trade_date FROM raw_bars SEMI JOIN instruments USING (ticker)
WHERE ts >= DATE '2024-10-01' AND ts < DATE '2025-01-01'"""

SYMBOL_CONSISTENCY = """
SELECT ticker, coalesce(i.symbol, ticker) AS symbol, i.symbol IS NOT NULL AS registered,
       count(*) AS bar_count, count(*) - count(r.symbol) AS bars_without_symbol,
       count(*) FILTER (r.symbol <> coalesce(i.symbol, ticker)) AS bars_with_other_symbol
FROM raw_bars r LEFT JOIN instruments i USING (ticker) GROUP BY ticker, i.symbol"""

COVERAGE_BY_TICKER = """
SELECT ticker, count(*) AS bar_count, count(DISTINCT ts::DATE) AS day_count,
       min(ts) AS first_ts, max(ts) AS last_ts,
       (sum(count(*)) OVER ())::BIGINT AS layer_bars, count(*) OVER () AS layer_tickers,
       min(min(ts)) OVER () AS layer_first_ts, max(max(ts)) OVER () AS layer_last_ts
FROM raw_bars GROUP BY ticker"""

HEADS_AND_TAILS = f"""
WITH numbered AS (
    SELECT *, count(*) OVER (PARTITION BY ticker) AS bars, row_number() OVER (
        PARTITION BY ticker ORDER BY ts, open_price NULLS FIRST, high_price NULLS FIRST,
            low_price NULLS FIRST, close_price NULLS FIRST, volume NULLS FIRST) AS n
    FROM raw_bars)
SELECT ticker, 'head' AS side, n::INT AS place, ts, {OHLCV_COLUMNS} FROM numbered WHERE n <= 3
UNION ALL
SELECT ticker, 'tail', (bars - n + 1)::INT, ts, {OHLCV_COLUMNS} FROM numbered WHERE bars - n < 3"""
