"""DuckDB reference SQL for the ``loading`` queries."""

from marketlake.queries.common_sql import (
    OHLCV_COLUMNS,
    NOW,
    TYPED_PROVIDER_ROWS,
    PARSED_BAR_TIME,
)
from marketlake.queries.quality_sql import GAPS

LAST_MONTH_OF_BARS = f"""
WITH {TYPED_PROVIDER_ROWS},
requests AS (
    SELECT ticker, symbol FROM instruments
    UNION SELECT symbol, symbol FROM provider_bars
    WHERE symbol NOT IN (SELECT ticker FROM instruments UNION SELECT symbol FROM instruments))
SELECT ticker, ts, {OHLCV_COLUMNS}, symbol, trade_date
FROM requests JOIN readable USING (symbol) ANTI JOIN broken USING (symbol)
WHERE trade_date BETWEEN DATE '2025-03-01' AND DATE '2025-03-31'"""

# Excludes ``error_text``, whose exact wording is unspecified.
PERIOD_BACKFILL_OUTCOMES = f"""
WITH {TYPED_PROVIDER_ROWS},
spans AS (
    SELECT symbol, count(*) AS records, count(DISTINCT trade_date) AS day_count,
           min(trade_date) AS first_date, max(trade_date) AS last_date, count(volume) AS volumes
    FROM readable WHERE trade_date BETWEEN DATE '2024-04-01' AND DATE '2025-03-31' GROUP BY symbol),
failed AS (SELECT symbol FROM broken UNION SELECT symbol FROM spans WHERE volumes < records)
SELECT ticker,
       CASE WHEN symbol IN (SELECT symbol FROM failed) THEN 'FAILED'
            WHEN records IS NULL THEN 'EMPTY' ELSE 'SUCCESS' END AS outcome,
       records, day_count, first_date, last_date
FROM instruments LEFT JOIN (SELECT * FROM spans ANTI JOIN failed USING (symbol)) USING (symbol)"""

RANGE_BACKFILL_MANIFEST = f"""
WITH {TYPED_PROVIDER_ROWS},
wanted AS (
    SELECT * FROM readable ANTI JOIN broken USING (symbol)
    WHERE trade_date >= DATE '2024-07-01' AND trade_date < DATE '2025-01-01'),
written AS (
    SELECT ticker, trade_date, count(*) AS records FROM instruments JOIN wanted USING (symbol)
    WHERE symbol NOT IN (SELECT symbol FROM wanted WHERE volume IS NULL) GROUP BY ALL),
held AS (SELECT ticker, ts::DATE AS trade_date, count(*) AS bars FROM raw_bars GROUP BY ALL)
SELECT ticker, trade_date,
       concat('raw/date=', trade_date, '/', ticker, '_', trade_date, '.parquet') AS file_key,
       records, coalesce(bars, 0) AS replaced_bars, 'custom' AS period_token, {NOW} AS extracted_at
FROM written LEFT JOIN held USING (ticker, trade_date)"""

BACKFILLED_GAPS = f"""
WITH {TYPED_PROVIDER_ROWS}, gaps AS ({GAPS}),
offered AS (
    SELECT ticker, trade_date FROM instruments JOIN readable USING (symbol) ANTI JOIN broken USING (symbol)
    WHERE trade_date IN (SELECT ts::DATE FROM raw_bars WHERE isodow(ts) <= 5))
SELECT g.*, count(DISTINCT trade_date) AS filled_days
FROM gaps g LEFT JOIN offered o ON o.ticker = g.ticker AND trade_date BETWEEN gap_start AND gap_end
WHERE g.ticker IN (SELECT ticker FROM instruments) GROUP BY ALL"""

TYPED_PROVIDER_BARS = f"""
WITH {TYPED_PROVIDER_ROWS}
SELECT symbol, date_trunc('millisecond', ts) AS ts, trade_date, {OHLCV_COLUMNS} FROM readable"""

PARSED_EXTRACT_LINES = rf"""
WITH lines AS (
    SELECT file_path, line_no,
           regexp_replace(regexp_replace(line_text, '^\x{{FEFF}}', ''), '\r$', '') AS line,
           string_split(line, ',') AS f, f[1] AS bar_time
    FROM extract_lines),
judged AS (
    SELECT *, {PARSED_BAR_TIME} AS parsed,
           len(f) = 8 AND parsed IS NOT NULL AND f[7] <> ''
           AND list_bool_and([
               price = '' OR (regexp_full_match(price, '-?\d+(\.\d+)?([eE][+-]?\d+)?')
                              AND coalesce(isfinite(try_cast(price AS DOUBLE)), false))
               FOR price IN f[2:5]])
           AND (f[6] = '' OR (regexp_full_match(f[6], '-?\d+') AND try_cast(f[6] AS BIGINT) IS NOT NULL))
               AS is_valid
    FROM lines WHERE line NOT IN ('', 'ts,open,high,low,close,volume,ticker,symbol')),
kept AS (SELECT * REPLACE (if(is_valid, f, NULL) AS f) FROM judged)
SELECT file_path, line_no, is_valid, if(is_valid, parsed, NULL) AS ts,
       try_cast(f[2] AS DOUBLE) AS open_price, try_cast(f[3] AS DOUBLE) AS high_price,
       try_cast(f[4] AS DOUBLE) AS low_price, try_cast(f[5] AS DOUBLE) AS close_price,
       try_cast(f[6] AS BIGINT) AS volume, f[7] AS ticker, nullif(f[8], '') AS symbol
FROM kept"""

PERIOD_COVERAGE = f"""
WITH {TYPED_PROVIDER_ROWS},
past AS (
    SELECT symbol, trade_date, dense_rank() OVER (PARTITION BY symbol ORDER BY trade_date DESC) AS age
    FROM readable WHERE trade_date <= DATE '2025-03-31'),
periods(period_token, days, since) AS (VALUES
    ('5d', 5, NULL), ('10d', 10, NULL), ('1mo', NULL, DATE '2025-03-01'),
    ('3mo', NULL, DATE '2025-01-01'), ('6mo', NULL, DATE '2024-10-01'),
    ('1y', NULL, DATE '2024-04-01'), ('2y', NULL, DATE '2023-04-01'),
    ('5y', NULL, DATE '2020-04-01'), ('10y', NULL, DATE '2015-04-01'),
    ('ytd', NULL, DATE '2025-01-01'), ('max', NULL, DATE '0001-01-01'))
SELECT symbol, period_token, count(*) AS bar_count, count(DISTINCT trade_date) AS day_count,
       min(trade_date) AS first_date, max(trade_date) AS last_date
FROM past JOIN periods ON age <= days OR trade_date >= since GROUP BY ALL"""

LOAD_TOTALS = """
WITH once AS (SELECT DISTINCT *, outcome = 'SUCCESS' AS ok FROM load_outcomes)
SELECT load_id, count(*) AS requested, count(*) FILTER (ok) AS success_count,
       count(*) FILTER (outcome = 'EMPTY') AS empty_count,
       count(*) FILTER (outcome = 'FAILED') AS failed_count,
       (sum(records) FILTER (ok))::BIGINT AS total_records,
       (sum(file_count) FILTER (ok))::BIGINT AS total_files,
       avg(download_s) FILTER (ok AND isfinite(download_s)) AS avg_download_s,
       avg(upload_s) FILTER (ok AND isfinite(upload_s)) AS avg_upload_s,
       min(first_date) FILTER (ok) AS first_date, max(last_date) FILTER (ok) AS last_date
FROM once GROUP BY load_id"""

FAILED_LOADS = """
SELECT DISTINCT load_id, started_at, ticker, coalesce(error_text, 'unknown error') AS error_text
FROM load_outcomes WHERE outcome = 'FAILED'"""

FAILURE_STREAKS = """
WITH streaks AS (
    SELECT *, max(last_date) FILTER (outcome = 'SUCCESS') OVER (PARTITION BY ticker) AS loaded
    FROM (SELECT DISTINCT * FROM load_outcomes)
    QUALIFY bool_and(outcome = 'FAILED')
        OVER (PARTITION BY ticker ORDER BY started_at DESC, load_id DESC))
SELECT ticker, count(*) AS failures, min(started_at) AS failing_since,
       last(load_id ORDER BY started_at, load_id) AS last_load_id,
       coalesce(last(error_text ORDER BY started_at, load_id), 'unknown error') AS last_error,
       max(loaded) AS loaded_through
FROM streaks GROUP BY ticker"""
