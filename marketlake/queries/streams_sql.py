"""DuckDB SQL equivalents of the final results of the ``streams`` queries."""

from marketlake.queries.common_sql import (
    MERGED_BARS,
    NOTIFICATION_RECORDS,
    RAW_DATA_FILES,
    REFINED_FROM_BARS,
    REFINED_FROM_RAW,
)

REFINED_TABLE = f"WITH {REFINED_FROM_RAW} SELECT * FROM refined"

CORRECTED_REFINED_TABLE = (
    f"WITH {MERGED_BARS}, {REFINED_FROM_BARS} SELECT * FROM refined"
)

DAILY_BARS = f"WITH {REFINED_FROM_RAW} SELECT * FROM daily"

PRICE_JUMPS = """
WITH quotes AS (
    SELECT ticker, ts, max(close_price) AS close_price
    FROM raw_bars WHERE isfinite(close_price) AND close_price > 0 GROUP BY ALL)
SELECT *, lag(ts) OVER bars AS prev_ts, lag(close_price) OVER bars AS prev_close,
       100 * (close_price - prev_close) / prev_close AS move_pct
FROM quotes WINDOW bars AS (PARTITION BY ticker ORDER BY ts)
QUALIFY 10 * abs(close_price - prev_close) > prev_close"""

NEW_RAW_FILES = f"""
WITH {RAW_DATA_FILES}
SELECT file_path,
       if(contains(file_path, 'date='), regexp_extract(file_path, 'date=([^/]*)', 1), '2025-04-01')
           AS partition_date,
       size_bytes, modified_at
FROM raw_files"""

DISTINCT_WRITES = f"""
WITH {NOTIFICATION_RECORDS}
SELECT bucket, file_key, event_time, min(received_at) AS first_received_at,
       count(DISTINCT event_id) AS notice_count
FROM records WHERE bucket IS NOT NULL AND file_key IS NOT NULL AND event_time IS NOT NULL
GROUP BY ALL"""

ARRIVAL_BURSTS = """
WITH paused AS (
    SELECT *, received_at > lag(received_at) OVER calls + INTERVAL 5 MINUTE AS opens
    FROM arrival_events WINDOW calls AS (PARTITION BY function_name ORDER BY received_at)),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY function_name ORDER BY received_at) AS burst
    FROM paused)
SELECT function_name, min(received_at) AS burst_start, max(received_at) AS burst_end,
       count(*) AS calls, min(event_id) AS first_event_id
FROM numbered GROUP BY function_name, burst"""

UPLOAD_CONFIRMATIONS = f"""
WITH {NOTIFICATION_RECORDS}
SELECT file_path, extracted_at, min(received_at) AS confirmed_at, count(received_at) = 0 AS unconfirmed
FROM upload_log LEFT JOIN records
    ON file_key = file_path AND received_at BETWEEN extracted_at AND extracted_at + INTERVAL 15 MINUTE
GROUP BY ALL"""
