"""DuckDB SQL equivalents of the ``triggers`` queries."""

from marketlake.queries.common_sql import (
    DAY_AGO,
    LATEST_STREAMS,
    NOTIFICATION_RECORDS,
    NOW,
    RANKED_RUNS,
    RAW_DATA_FILES,
)

_TRIGGER_JOB_JOIN_CONDITION = "starts_with(function_name, 'trigger-') AND job_name = 'refine-' || function_name[9:]"

# Excludes ``body``, whose wording and format are unspecified.
RECEIPTS = f"""
WITH {NOTIFICATION_RECORDS},
accepted AS (SELECT * FROM records WHERE record_no = 1 AND bucket IS NOT NULL AND file_key IS NOT NULL)
SELECT event_id, if(bucket IS NULL, 500, 200) AS status_code, bucket, file_key, partition_date
FROM arrival_events LEFT JOIN accepted USING (event_id)"""

DECODED_NOTIFICATIONS = f"""
WITH {NOTIFICATION_RECORDS}
SELECT event_id, coalesce(record_no, 0)::INT AS record_no, bucket, file_key, partition_date,
       coalesce(starts_with(file_key, 'raw/') AND ends_with(file_key, '.parquet'), false)
           AS is_raw_parquet
FROM arrival_events LEFT JOIN records USING (event_id)"""

CALLS_PER_HOUR = f"""
WITH grid AS (
    SELECT function_name, unnest(range({DAY_AGO}, {NOW}, INTERVAL 1 HOUR)) AS hour_start
    FROM (SELECT DISTINCT function_name FROM arrival_events)),
counted AS (
    SELECT g.function_name, hour_start, count(event_id) AS calls
    FROM grid g LEFT JOIN arrival_events e
        ON e.function_name = g.function_name AND date_trunc('hour', received_at) = hour_start
    GROUP BY ALL)
SELECT *, (sum(calls) OVER (PARTITION BY function_name))::BIGINT AS calls_24h, calls_24h = 0 AS stalled
FROM counted"""

TRIGGERED_FILES = f"""
WITH {NOTIFICATION_RECORDS}, {RAW_DATA_FILES}
SELECT file_path, modified_at, count(DISTINCT event_id) AS call_count,
       min(received_at) AS first_call_at, count(event_id) > 0 AS was_triggered
FROM raw_files LEFT JOIN records
    ON file_key = file_path AND received_at >= modified_at - INTERVAL 1 MINUTE
WHERE modified_at > {DAY_AGO} GROUP BY ALL"""

REFRESH_LATENCIES = f"""
SELECT event_id, run_id, completed_at AS refreshed_at,
       (epoch_us(completed_at) - epoch_us(received_at)) / 1e6 AS wait_s
FROM arrival_events LEFT JOIN (
    SELECT * FROM job_runs WHERE run_state = 'SUCCEEDED' AND completed_at >= started_at)
    ON {_TRIGGER_JOB_JOIN_CONDITION} AND started_at >= received_at
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY completed_at, run_id) = 1"""

TRIGGER_HEALTH = f"""
WITH {RANKED_RUNS}, {LATEST_STREAMS}, {RAW_DATA_FILES},
called AS (
    SELECT function_name, max(received_at) AS last_call_at,
           count(*) FILTER (received_at >= {DAY_AGO} AND received_at < {NOW}) AS calls_24h
    FROM arrival_events GROUP BY ALL)
SELECT function_name, calls_24h, calls_24h = 0 AS stalled, last_call_at,
       (SELECT count(*) FROM raw_files WHERE modified_at > {DAY_AGO}) AS recent_raw_files,
       last_log_at, run_state AS last_run_state, started_at AS last_run_at
FROM called LEFT JOIN streams ON source_name = function_name
LEFT JOIN runs ON place = 1 AND {_TRIGGER_JOB_JOIN_CONDITION}"""
