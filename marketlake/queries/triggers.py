"""Process file-arrival notifications and monitor the health of their triggers."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from marketlake.operators import arrivals
from marketlake.operators.health import get_trigger_health
from marketlake.plans.notices import process_notifications, get_receipt_table
from marketlake.queries.defaults import NOW, TODAY
from marketlake.sources.lake import Lake
from marketlake.sources.tables import read_table


def handle_arrivals(spark: SparkSession, sf_dir: str, today: date = TODAY) -> DataFrame:
    """Process all notifications, queue a refresh for each accepted one and return the stored receipts."""
    lake = Lake.scratch(spark)
    process_notifications(lake, read_table(spark, sf_dir, "arrival_events"), today)
    return get_receipt_table(lake).read().drop("received_at")


def decode_arrivals(spark: SparkSession, sf_dir: str, today: date = TODAY) -> DataFrame:
    """Extract the bucket, file key and partition date from each stored notification record."""
    return arrivals.extract_notified_files(
        read_table(spark, sf_dir, "arrival_events"), today
    )


def hourly_activity(spark: SparkSession, sf_dir: str, now: datetime = NOW) -> DataFrame:
    """Count each trigger's calls per hour over the last day, zero-filled to reveal stalled feeds."""
    return arrivals.count_calls_per_hour(
        read_table(spark, sf_dir, "arrival_events"), now
    )


def recent_files_trigger_check(
    spark: SparkSession, sf_dir: str, now: datetime = NOW
) -> DataFrame:
    """List the raw files from the last 24 hours and whether each one fired a trigger."""
    files = read_table(spark, sf_dir, "lake_files")
    return arrivals.match_files_to_events(
        files, read_table(spark, sf_dir, "arrival_events"), now
    )


def arrival_to_refresh_latency(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the latency from each arrival to the first successful rebuild that included it."""
    events = read_table(spark, sf_dir, "arrival_events")
    return arrivals.compute_refresh_latency(
        events, read_table(spark, sf_dir, "job_runs")
    )


def trigger_health_report(
    spark: SparkSession, sf_dir: str, now: datetime = NOW
) -> DataFrame:
    """Report each trigger's recent calls versus new raw files, its latest log and its job's last run."""
    return get_trigger_health(
        read_table(spark, sf_dir, "arrival_events"),
        read_table(spark, sf_dir, "lake_files"),
        read_table(spark, sf_dir, "log_events"),
        read_table(spark, sf_dir, "job_runs"),
        now,
    )
