"""Reports on the runs and logs of the refine jobs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from marketlake.models.log_templates import count_templates
from marketlake.operators import runs
from marketlake.operators.health import get_job_health
from marketlake.operators.logs import tail_latest_streams
from marketlake.queries.defaults import NOW
from marketlake.sources.tables import read_table


def job_health_report(
    spark: SparkSession, sf_dir: str, now: datetime = NOW
) -> DataFrame:
    """Report each job's latest run and log stream, and whether raw and refined data exist."""
    return get_job_health(
        read_table(spark, sf_dir, "job_runs"),
        read_table(spark, sf_dir, "log_events"),
        read_table(spark, sf_dir, "lake_files"),
        now,
    )


def latest_runs(spark: SparkSession, sf_dir: str, now: datetime = NOW) -> DataFrame:
    """Return the three latest runs of each job, with state, duration, arguments and error."""
    return runs.describe_recent_runs(read_table(spark, sf_dir, "job_runs"), now)


def run_reliability(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarise run outcomes, durations and the most frequent error per job and day."""
    return runs.compute_daily_reliability(read_table(spark, sf_dir, "job_runs"))


def overlapping_runs(
    spark: SparkSession, sf_dir: str, now: datetime = NOW
) -> DataFrame:
    """For each run, count concurrent runs of the same job, which contend for the same output."""
    return runs.compute_run_concurrency(read_table(spark, sf_dir, "job_runs"), now)


def latest_log_tail(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the last ten lines of the most recently active log stream for each job and function."""
    return tail_latest_streams(read_table(spark, sf_dir, "log_events"))


def mine_log_templates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count log templates by source and day, flagging new and rare ones."""
    return count_templates(read_table(spark, sf_dir, "log_events"))
