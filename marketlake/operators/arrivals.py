"""Parse file-arrival notifications, build their responses and measure their frequency."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    concat,
    count,
    count_if,
    get,
    inline,
    lag,
    lit,
    posexplode_outer,
    struct,
    to_json,
    transform,
    when,
)

from marketlake.functions import notices, paths
from marketlake.functions.times import (
    timestamp_ntz_lit,
    seconds_between,
    time_bucket_start,
)
from marketlake.operators.inventory import RECENT_WINDOW, get_recent_raw_files
from marketlake.operators.joins import join_lookup
from marketlake.operators.timeline import MIN, as_of

STATUS_ACCEPTED = 200
STATUS_REJECTED = 500

CLOCK_SKEW_TOLERANCE = timedelta(minutes=1)
CONFIRMATION_TIMEOUT = timedelta(minutes=15)
BURST_GAP_MINUTES = 5


def explode_notification_records(events: DataFrame) -> DataFrame:
    """Explode events into one row per record, numbered from 1.

    An event with no records produces a single row with ``record_no`` 0.
    """
    records = events.select(
        "event_id",
        "received_at",
        posexplode_outer(notices.parse_records("payload")).alias("position", "record"),
    )
    return records.select(
        "event_id",
        "received_at",
        coalesce(col("position") + 1, lit(0)).alias("record_no"),
        notices.bucket_of("record").alias("bucket"),
        notices.file_key_of("record").alias("file_key"),
        notices.event_time_of("record").alias("event_time"),
    )


def extract_notified_files(events: DataFrame, today: date) -> DataFrame:
    """Extract each record's bucket, file key and partition date, using ``today`` if the key has no date."""
    return explode_notification_records(events).select(
        "event_id",
        "record_no",
        "bucket",
        "file_key",
        paths.extract_partition_date("file_key", today).alias("partition_date"),
        coalesce(paths.is_raw_parquet("file_key"), lit(False)).alias("is_raw_parquet"),
    )


def build_responses(events: DataFrame, today: date) -> DataFrame:
    """Build a response for each event, accepting it if its first record has a bucket and a key.

    An accepted event's ``request_id`` is derived from its event ID, so refresh requests are idempotent.
    """
    first_records = events.withColumn(
        "record", get(notices.parse_records("payload"), 0)
    )
    parsed_events = first_records.withColumns(
        {
            "bucket": notices.bucket_of("record"),
            "file_key": notices.file_key_of("record"),
        }
    )
    is_accepted = col("bucket").isNotNull() & col("file_key").isNotNull()
    request_cols = {
        "request_id": concat(lit("refresh-"), col("event_id").cast("string")),
        "job_name": notices.get_job_name("function_name"),
        "bucket": col("bucket"),
        "file_key": col("file_key"),
        "partition_date": paths.extract_partition_date("file_key", today),
    }
    responses = parsed_events.select(
        "event_id",
        "received_at",
        when(is_accepted, STATUS_ACCEPTED)
        .otherwise(STATUS_REJECTED)
        .alias("status_code"),
        *(when(is_accepted, value).alias(name) for name, value in request_cols.items()),
    )
    success_body = struct(
        lit("refresh requested").alias("message"),
        col("request_id").alias("jobRunId"),
        "bucket",
        col("file_key").alias("file"),
        col("partition_date").alias("date"),
    )
    error_body = struct(
        lit("no refresh requested").alias("message"),
        lit("the notice has no first record with a bucket name and a key").alias(
            "error"
        ),
    )
    body = when(is_accepted, to_json(success_body)).otherwise(to_json(error_body))
    return responses.withColumn("body", body)


def deduplicate_writes(events: DataFrame) -> DataFrame:
    """Deduplicate notifications by bucket, file key and event time, with their first receipt time and count.

    Supports streaming. Duplicate records within one event are counted once.
    """
    extractors = {
        "bucket": notices.bucket_of,
        "file_key": notices.file_key_of,
        "event_time": notices.event_time_of,
    }
    writes = transform(
        notices.parse_records("payload"),
        lambda record: struct(
            *(extract(record).alias(name) for name, extract in extractors.items())
        ),
    )
    return (
        events.select("received_at", inline(array_distinct(writes)))
        .dropna(subset=list(extractors))
        .groupBy(*extractors)
        .agg(
            F.min("received_at").alias("first_received_at"),
            count("*").alias("notice_count"),
        )
    )


def count_calls_per_hour(events: DataFrame, now: datetime) -> DataFrame:
    """Count calls per function for each of the last 24 complete clock hours, including zero counts."""
    current_hour = now.replace(minute=0, second=0, microsecond=0)
    hours = [
        timestamp_ntz_lit(current_hour - timedelta(hours=offset))
        for offset in range(24, 0, -1)
    ]
    with_hour = events.withColumn("hour", time_bucket_start("received_at", 60))
    counts = with_hour.groupBy("function_name").agg(
        array(*(count_if(col("hour") == hour) for hour in hours)).alias("counts"),
        count_if(col("hour").between(hours[0], hours[-1])).alias("calls_24h"),
    )
    return counts.select(
        "function_name",
        inline(arrays_zip(array(*hours), "counts")).alias("hour_start", "calls"),
        "calls_24h",
        (col("calls_24h") == 0).alias("stalled"),
    )


def bucket_calls(events: DataFrame, gap_minutes: int = BURST_GAP_MINUTES) -> DataFrame:
    """Aggregate each function's calls into time buckets of ``gap_minutes``.

    All calls in a bucket belong to the same burst. Supports streaming.
    """
    bucket_start = time_bucket_start("received_at", gap_minutes).alias("slot_start")
    return events.groupBy("function_name", bucket_start).agg(
        F.min("received_at").alias("first_call"),
        F.max("received_at").alias("last_call"),
        count("*").alias("calls"),
        F.min("event_id").alias("first_event_id"),
    )


def sessionise_calls(
    call_buckets: DataFrame, gap_minutes: int = BURST_GAP_MINUTES
) -> DataFrame:
    """Sessionise the output of ``bucket_calls`` into bursts of calls at most ``gap_minutes`` apart.

    A function has one row per time bucket regardless of call volume, which bounds the window size.
    """
    window = Window.partitionBy("function_name").orderBy("slot_start")
    gap = col("first_call") - lag("last_call").over(window)
    return (
        call_buckets.withColumn(
            "after_pause", gap > lit(timedelta(minutes=gap_minutes))
        )
        .withColumn("burst_no", count_if("after_pause").over(window))
        .groupBy("function_name", "burst_no")
        .agg(
            F.min("first_call").alias("burst_start"),
            F.max("last_call").alias("burst_end"),
            F.sum("calls").alias("calls"),
            F.min("first_event_id").alias("first_event_id"),
        )
        .drop("burst_no")
    )


def match_files_to_events(
    files: DataFrame, events: DataFrame, now: datetime
) -> DataFrame:
    """Match raw files from the last 24 hours to the notification events for their latest write."""
    recent_files = get_recent_raw_files(files, now).select("file_path", "modified_at")
    cutoff = timestamp_ntz_lit(now - RECENT_WINDOW - CLOCK_SKEW_TOLERANCE)
    records = explode_notification_records(events.filter(col("received_at") >= cutoff))
    calls = records.select(
        "event_id", "received_at", col("file_key").alias("file_path")
    ).distinct()
    return (
        join_lookup(calls, recent_files, ["file_path"])
        .filter(col("received_at") >= col("modified_at") - lit(CLOCK_SKEW_TOLERANCE))
        .unionByName(recent_files, allowMissingColumns=True)
        .groupBy("file_path", "modified_at")
        .agg(
            count("event_id").alias("call_count"),
            F.min("received_at").alias("first_call_at"),
        )
        .withColumn("was_triggered", col("call_count") > 0)
    )


def confirm_uploads(uploads: DataFrame, records: DataFrame) -> DataFrame:
    """Match each upload to the first notification for its file within ``CONFIRMATION_TIMEOUT``."""
    distinct_uploads = uploads.select("file_path", "extracted_at").distinct()
    calls = records.select(
        col("file_key").alias("file_path"),
        col("received_at").alias("extracted_at"),
        col("received_at").alias("next_call"),
    )
    with_next_call = as_of(
        distinct_uploads,
        calls,
        ["file_path"],
        "extracted_at",
        {"next_call": MIN},
        from_end=True,
    )
    within_timeout = col("next_call") <= col("extracted_at") + lit(CONFIRMATION_TIMEOUT)
    confirmations = with_next_call.withColumn(
        "confirmed_at", when(within_timeout, col("next_call"))
    )
    return confirmations.withColumn("unconfirmed", col("confirmed_at").isNull()).drop(
        "next_call"
    )


def compute_refresh_latency(events: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute the latency from each event to the earliest successful completion of its job.

    Only runs that started after the event are considered.
    """
    is_successful = (col("run_state") == "SUCCEEDED") & (
        col("completed_at") >= col("started_at")
    )
    successful_runs = runs.filter(is_successful).select(
        "job_name",
        col("started_at").alias("at"),
        struct("completed_at", "run_id").alias("run"),
    )
    calls = events.select(
        "event_id",
        notices.get_job_name("function_name").alias("job_name"),
        col("received_at").alias("at"),
    )
    return as_of(
        calls, successful_runs, ["job_name"], "at", {"run": MIN}, from_end=True
    ).select(
        "event_id",
        "run.run_id",
        col("run.completed_at").alias("refreshed_at"),
        seconds_between("at", "run.completed_at").alias("wait_s"),
    )
