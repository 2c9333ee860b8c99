"""Monitoring reports for refine job runs."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    get,
    lit,
    stack,
    struct,
    substring_index,
    to_date,
    when,
)

from marketlake.functions.times import timestamp_ntz_lit, seconds_between
from marketlake.operators.joins import join_lookup
from marketlake.operators.ranking import exact_median, top_n_per_group
from marketlake.operators.timeline import SUM, compute_running_aggregates


def get_recent_runs(runs: DataFrame, count: int) -> DataFrame:
    """Return the latest ``count`` runs per job by start time, ranked in ``place`` (1 is the latest)."""
    return top_n_per_group(runs, ["job_name"], [desc("started_at"), "run_id"], count)


def run_end_time(now: datetime) -> Column:
    """Return a run's completion time, ``now`` if it is still running, or null otherwise."""
    return coalesce("completed_at", when(_in_state("RUNNING"), timestamp_ntz_lit(now)))


def run_duration_seconds(now: datetime) -> Column:
    """Return a run's duration in seconds, or its elapsed time if it is still running."""
    return seconds_between("started_at", run_end_time(now)).alias("duration_s")


def failure_message() -> Column:
    """Return the error message of a failed run. Error text on runs in other states is ignored."""
    return when(_in_state("FAILED"), col("error_text")).alias("error_text")


def describe_recent_runs(runs: DataFrame, now: datetime, count: int = 3) -> DataFrame:
    """Return the state, duration, arguments and error of each job's latest ``count`` runs."""

    def get_argument(name: str) -> Column:
        matching_args = F.filter("arguments", lambda arg: arg["arg_name"] == name)
        return get(matching_args, 0)["arg_value"]

    return get_recent_runs(runs, count).select(
        "job_name",
        "place",
        "run_id",
        "run_state",
        "started_at",
        run_duration_seconds(now),
        get_argument("--bucket").alias("bucket_arg"),
        get_argument("--date").alias("date_arg"),
        failure_message(),
    )


def compute_daily_reliability(runs: DataFrame) -> DataFrame:
    """Compute outcome counts, successful run durations and the most frequent error per job and day."""
    keys = ["job_name", "run_date"]
    runs = runs.withColumns(
        {
            "run_date": to_date("started_at"),
            "seconds": when(
                _in_state("SUCCEEDED"), seconds_between("started_at", "completed_at")
            ),
            "error": substring_index(failure_message(), "\n", 1),
        }
    )
    counts = runs.groupBy(keys).agg(
        F.count("*").alias("runs"),
        count_if(_in_state("SUCCEEDED")).alias("succeeded"),
        count_if(_in_state("FAILED")).alias("failed"),
        count_if(_in_state("TIMEOUT")).alias("timed_out"),
        F.max("seconds").alias("longest_s"),
    )
    top_errors = (
        runs.filter(col("error").isNotNull())
        .groupBy(*keys, "error")
        .count()
        .groupBy(keys)
        .agg(F.min(struct(-col("count"), "error"))["error"].alias("top_error"))
    )
    return (
        counts.join(exact_median(runs, keys, "seconds", "median_s"), keys, "left")
        .join(top_errors, keys, "left")
        .select(
            *keys,
            "runs",
            "succeeded",
            "failed",
            "timed_out",
            "median_s",
            "longest_s",
            "top_error"
        )
    )


def compute_run_concurrency(runs: DataFrame, now: datetime) -> DataFrame:
    """For each run, count the runs of the same job that overlap it and those active at its start.

    Uses running counts instead of a self-join: the overlapping runs are those that started before
    the run ended, minus those that had already ended when it started.
    """
    intervals = runs.select(
        "run_id", "job_name", "started_at", run_end_time(now).alias("ended_at")
    )
    boundary_events = intervals.filter(col("ended_at") > col("started_at")).select(
        "*",
        stack(lit(2), "started_at", lit(1), lit(0), "ended_at", lit(0), lit(1)).alias(
            "at", "starts", "ends"
        ),
    )
    counts = compute_running_aggregates(
        boundary_events, ["job_name"], "at", {"starts": SUM, "ends": SUM}
    ).select(
        "job_name",
        "at",
        (col("running_starts") - col("starts")).alias("started_before"),
        col("running_ends").alias("ended"),
        (col("running_starts") - col("running_ends")).alias("active"),
    )

    def count_at(boundary_col: str, count_col: str) -> Column:
        return F.sum(col(boundary_col) * col(count_col))

    overlap_count = count_at("ends", "started_before") - count_at("starts", "ended") - 1
    return (
        join_lookup(boundary_events, counts, ["job_name", "at"])
        .groupBy("run_id", "job_name", "ended_at")
        .agg(
            overlap_count.alias("overlap_count"),
            count_at("starts", "active").alias("active_at_start"),
        )
    )


def _in_state(state: str) -> Column:
    return col("run_state") == state
