"""Health summaries with one row per refine job or trigger function."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count, count_if, zeroifnull

from marketlake.functions.notices import get_job_name
from marketlake.functions.paths import extract_layer
from marketlake.functions.times import timestamp_ntz_lit
from marketlake.operators.inventory import LAYERS, RECENT_WINDOW, get_recent_raw_files
from marketlake.operators.logs import get_latest_streams
from marketlake.operators.runs import (
    run_duration_seconds,
    failure_message,
    get_recent_runs,
)


def get_job_health(
    runs: DataFrame, logs: DataFrame, files: DataFrame, now: datetime
) -> DataFrame:
    """Return each job's latest run and log stream, with the object count for each layer."""
    latest_runs = get_recent_runs(runs, 1).select(
        "job_name",
        "run_id",
        "run_state",
        "started_at",
        run_duration_seconds(now),
        (zeroifnull(array_size("arguments")) > 0).alias("has_arguments"),
        failure_message(),
    )
    latest_streams = get_latest_streams(logs).withColumnRenamed(
        "source_name", "job_name"
    )
    object_counts = {
        f"{layer}_objects": files.agg(
            count_if(extract_layer("file_path") == layer)
        ).scalar()
        for layer in LAYERS
    }
    return latest_runs.join(latest_streams, "job_name", "left").withColumns(
        object_counts
    )


def get_trigger_health(
    events: DataFrame, files: DataFrame, logs: DataFrame, runs: DataFrame, now: datetime
) -> DataFrame:
    """Return each function's 24-hour call count, last log time and latest job run, with the new raw file count."""
    received_at = col("received_at")
    call_count = count_if(
        (received_at >= timestamp_ntz_lit(now - RECENT_WINDOW))
        & (received_at < timestamp_ntz_lit(now))
    )
    call_stats = events.groupBy("function_name").agg(
        call_count.alias("calls_24h"),
        (call_count == 0).alias("stalled"),
        F.max(received_at).alias("last_call_at"),
    )
    last_log_times = get_latest_streams(logs).select(
        col("source_name").alias("function_name"), "last_log_at"
    )
    latest_runs = get_recent_runs(runs, 1).select(
        "job_name",
        col("run_state").alias("last_run_state"),
        col("started_at").alias("last_run_at"),
    )
    recent_file_count = get_recent_raw_files(files, now).agg(count("*")).scalar()
    return (
        call_stats.withColumn("recent_raw_files", recent_file_count)
        .join(last_log_times, "function_name", "left")
        .join(latest_runs, get_job_name("function_name") == col("job_name"), "left")
        .drop("job_name")
    )
