"""DuckDB reference queries for ``jobs``."""

from marketlake.queries.common_sql import LATEST_STREAMS, RANKED_RUNS

JOB_HEALTH = f"""
WITH {RANKED_RUNS}, {LATEST_STREAMS}
SELECT job_name, run_id, run_state, started_at, duration_s,
       coalesce(len(arguments) > 0, false) AS has_arguments, error_text, log_stream, last_log_at,
       (SELECT count(*) FROM lake_files WHERE starts_with(file_path, 'raw/')) AS raw_objects,
       (SELECT count(*) FROM lake_files WHERE starts_with(file_path, 'refined/')) AS refined_objects
FROM runs LEFT JOIN streams ON source_name = job_name WHERE place = 1"""

RECENT_RUNS = f"""
WITH {RANKED_RUNS}
SELECT job_name, place, run_id, run_state, started_at, duration_s,
       [a.arg_value FOR a IN arguments IF a.arg_name = '--bucket'][1] AS bucket_arg,
       [a.arg_value FOR a IN arguments IF a.arg_name = '--date'][1] AS date_arg, error_text
FROM runs WHERE place <= 3"""

DAILY_RELIABILITY = f"""
WITH {RANKED_RUNS},
errors AS (
    SELECT job_name, started_at::DATE AS run_date, split_part(error_text, chr(10), 1) AS top_error
    FROM runs WHERE error_text IS NOT NULL GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY job_name, run_date ORDER BY count(*) DESC, top_error) = 1),
totals AS (
    SELECT job_name, started_at::DATE AS run_date, count(*) AS runs,
           count(*) FILTER (run_state = 'SUCCEEDED') AS succeeded,
           count(*) FILTER (run_state = 'FAILED') AS failed,
           count(*) FILTER (run_state = 'TIMEOUT') AS timed_out,
           median(duration_s) FILTER (run_state = 'SUCCEEDED') AS median_s,
           max(duration_s) FILTER (run_state = 'SUCCEEDED') AS longest_s
    FROM runs GROUP BY 1, 2)
SELECT * FROM totals LEFT JOIN errors USING (job_name, run_date)"""

RUN_OVERLAPS = f"""
WITH {RANKED_RUNS}, active AS (SELECT * FROM runs WHERE ended_at > started_at)
SELECT a.run_id, a.job_name, a.ended_at, count(*) - 1 AS overlap_count,
       count(*) FILTER (b.started_at <= a.started_at) AS active_at_start
FROM active a JOIN active b
    ON a.job_name = b.job_name AND b.started_at < a.ended_at AND a.started_at < b.ended_at
GROUP BY ALL"""

LOG_TAILS = f"""
WITH {LATEST_STREAMS},
tails AS (
    SELECT * FROM log_events JOIN streams USING (source_name, log_stream)
    QUALIFY row_number() OVER (PARTITION BY source_name ORDER BY epoch_ms DESC, log_id DESC) <= 10)
SELECT source_name,
       row_number() OVER (PARTITION BY source_name ORDER BY epoch_ms, log_id)::INT AS place,
       log_stream, log_id,
       strftime(make_timestamp(epoch_ms * 1000), '[%Y-%m-%d %H:%M:%S] ')
           || trim(message, ' ' || chr(9) || chr(13) || chr(10)) AS log_line
FROM tails"""
