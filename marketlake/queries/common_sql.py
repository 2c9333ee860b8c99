"""Shared CTEs and SQL fragments for the DuckDB reference queries."""

NOW = "TIMESTAMP '2025-04-01 00:00:00'"
DAY_AGO = "TIMESTAMP '2025-03-31 00:00:00'"
OHLCV_COLUMNS = "open_price, high_price, low_price, close_price, volume"

FINITE_PRICES = """
    if(isfinite(open_price), open_price, NULL) AS open_price,
    if(isfinite(high_price), high_price, NULL) AS high_price,
    if(isfinite(low_price), low_price, NULL) AS low_price,
    if(isfinite(close_price), close_price, NULL) AS close_price"""

PARSED_BAR_TIME = r"""
    CASE WHEN regexp_full_match(bar_time,
            '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?([+-]\d\d:\d\d)?)?')
        AND NOT starts_with(bar_time, '0000')
    THEN try_cast(regexp_replace(bar_time, '[+-]\d\d:\d\d$', '') AS TIMESTAMP) END"""

TYPED_PROVIDER_ROWS = f"""
answers AS (
    SELECT symbol, {PARSED_BAR_TIME} AS ts, {FINITE_PRICES},
           try_cast(trunc(volume) AS BIGINT) AS volume, dividends, stock_splits, fault
    FROM provider_bars),
readable AS (SELECT *, ts::DATE AS trade_date FROM answers WHERE fault IS NULL AND ts IS NOT NULL),
broken AS (SELECT DISTINCT symbol FROM answers WHERE fault IS NOT NULL OR ts IS NULL)"""

MERGED_BARS = f"""
winners AS (
    SELECT * FROM bar_deliveries
    QUALIFY rank() OVER (PARTITION BY ticker, ts::DATE ORDER BY landed_at DESC, file_path DESC) = 1),
bars AS (
    SELECT ticker, ts, {OHLCV_COLUMNS}, symbol FROM raw_bars r
    WHERE NOT EXISTS (SELECT 1 FROM winners w WHERE w.ticker = r.ticker AND w.ts::DATE = r.ts::DATE)
    UNION ALL SELECT ticker, ts, {OHLCV_COLUMNS}, NULL FROM winners)"""

# Requires a preceding CTE named ``bars``.
REFINED_FROM_BARS = f"""
clean AS (SELECT ticker, ts, {FINITE_PRICES}, volume FROM bars),
daily AS (
    SELECT ticker, ts::DATE AS trade_date, sum(volume)::BIGINT AS total_volume, count(*) AS bar_count,
           avg(close_price) AS avg_close, max(high_price) AS day_high, min(low_price) AS day_low,
           first(open_price ORDER BY ts, open_price DESC NULLS LAST) AS day_open,
           first(close_price ORDER BY ts DESC, close_price DESC NULLS LAST) AS day_close
    FROM clean GROUP BY ALL),
refined AS (
    SELECT *,
           avg(avg_close) OVER (days ROWS 6 PRECEDING) AS sma_7,
           avg(avg_close) OVER (days ROWS 20 PRECEDING) AS sma_21,
           lag(avg_close) OVER days AS prev_avg_close,
           if(prev_avg_close IS NULL, 0, (avg_close - prev_avg_close) / nullif(prev_avg_close, 0) * 100)
               AS pct_change,
           (trade_date - min(trade_date) OVER (PARTITION BY ticker))::INT AS days_since_start,
           year(trade_date)::INT AS year, month(trade_date)::INT AS month
    FROM daily WINDOW days AS (PARTITION BY ticker ORDER BY trade_date))"""

REFINED_FROM_RAW = f"bars AS (SELECT * FROM raw_bars), {REFINED_FROM_BARS}"

DAILY_CLOSES = """
closes AS (
    SELECT ticker, ts::DATE AS trade_date,
           first(close_price ORDER BY ts DESC, close_price DESC) AS day_close
    FROM raw_bars WHERE isfinite(close_price) AND close_price > 0 GROUP BY ALL),
moves AS (
    SELECT *, row_number() OVER days AS day_no, lag(day_close) OVER days AS previous,
           ln(day_close / previous) AS log_return
    FROM closes WINDOW days AS (PARTITION BY ticker ORDER BY trade_date))"""

DAILY_VOLUMES = """
volumes AS (
    SELECT ticker, ts::DATE AS trade_date, sum(volume)::BIGINT AS day_volume
    FROM raw_bars WHERE volume > 0 GROUP BY ALL)"""

NOTIFICATION_RECORDS = """
lists AS (
    SELECT event_id, received_at,
           json_extract(if(json_valid(payload), payload, '{}'), '$.Records[*]') AS items
    FROM arrival_events),
items AS (
    SELECT event_id, received_at, unnest(items) AS item, generate_subscripts(items, 1) AS record_no
    FROM lists),
texts AS (
    SELECT event_id, received_at, record_no,
           if(json_type(item, '$.s3.bucket.name') = 'VARCHAR', item ->> '$.s3.bucket.name', NULL)
               AS bucket,
           if(json_type(item, '$.s3.object.key') = 'VARCHAR', item ->> '$.s3.object.key', NULL)
               AS sent_key,
           if(json_type(item, '$.eventTime') = 'VARCHAR', item ->> '$.eventTime', NULL) AS event_time
    FROM items),
records AS (
    SELECT *,
           CASE WHEN contains(regexp_replace(sent_key, '%[0-9A-Fa-f]{2}', '', 'g'), '%')
                THEN sent_key ELSE url_decode(replace(sent_key, '+', ' ')) END AS file_key,
           CASE WHEN contains(file_key, 'date=') THEN regexp_extract(file_key, 'date=([^/]*)', 1)
                WHEN file_key IS NOT NULL THEN '2025-04-01' END AS partition_date
    FROM texts)"""

RANKED_RUNS = f"""
runs AS (
    SELECT * REPLACE (if(run_state = 'FAILED', error_text, NULL) AS error_text),
           coalesce(completed_at, if(run_state = 'RUNNING', {NOW}, NULL)) AS ended_at,
           (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS duration_s,
           row_number() OVER (PARTITION BY job_name ORDER BY started_at DESC, run_id)::INT AS place
    FROM job_runs)"""

LATEST_STREAMS = """
streams AS (
    SELECT source_name, first(log_stream ORDER BY epoch_ms DESC, log_stream) AS log_stream,
           make_timestamp(max(epoch_ms) * 1000) AS last_log_at
    FROM log_events GROUP BY source_name)"""

RAW_DATA_FILES = """
raw_files AS (
    SELECT * FROM lake_files WHERE starts_with(file_path, 'raw/') AND ends_with(file_path, '.parquet'))"""
