"""Reports on loader run outcomes. A run has one outcome per ticker; duplicates are counted once."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    max_by,
    struct,
    when,
)

from marketlake.functions.numbers import column, finite_or_null
from marketlake.operators.joins import join_lookup

SUCCESS = "SUCCESS"
EMPTY = "EMPTY"
FAILED = "FAILED"
UNKNOWN_ERROR = "unknown error"


def summarize_loads(outcomes: DataFrame) -> DataFrame:
    """Count each run's tickers by outcome, with totals and average timings for successful loads."""

    def when_successful(value: Column | str) -> Column:
        return when(_has_outcome(SUCCESS), column(value))

    deduplicated = outcomes.drop("started_at", "error_text").distinct()
    return deduplicated.groupBy("load_id").agg(
        count("*").alias("requested"),
        count_if(_has_outcome(SUCCESS)).alias("success_count"),
        count_if(_has_outcome(EMPTY)).alias("empty_count"),
        count_if(_has_outcome(FAILED)).alias("failed_count"),
        F.sum(when_successful("records")).alias("total_records"),
        F.sum(when_successful("file_count")).alias("total_files"),
        avg(when_successful(finite_or_null("download_s"))).alias("avg_download_s"),
        avg(when_successful(finite_or_null("upload_s"))).alias("avg_upload_s"),
        F.min(when_successful("first_date")).alias("first_date"),
        F.max(when_successful("last_date")).alias("last_date"),
    )


def get_failed_loads(outcomes: DataFrame) -> DataFrame:
    """Return each run's failed tickers with their error message, defaulting to ``UNKNOWN_ERROR``."""
    error = coalesce("error_text", lit(UNKNOWN_ERROR)).alias("error_text")
    return (
        outcomes.filter(_has_outcome(FAILED))
        .select("load_id", "started_at", "ticker", error)
        .distinct()
    )


def find_failure_streaks(outcomes: DataFrame) -> DataFrame:
    """Summarize the current streak of consecutive failures for each ticker whose latest load failed.

    The streak consists of all failures after the ticker's last non-failed load, so no sort is needed.
    """
    load_order = struct("started_at", "load_id")
    ticker_stats = outcomes.groupBy("ticker").agg(
        F.max(when(~_has_outcome(FAILED), load_order)).alias("last_break"),
        F.max(when(_has_outcome(SUCCESS), col("last_date"))).alias("loaded_through"),
    )
    return (
        join_lookup(get_failed_loads(outcomes), ticker_stats, ["ticker"])
        .filter(col("last_break").isNull() | (load_order > col("last_break")))
        .groupBy("ticker")
        .agg(
            count("*").alias("failures"),
            F.min("started_at").alias("failing_since"),
            max_by("load_id", load_order).alias("last_load_id"),
            max_by("error_text", load_order).alias("last_error"),
            F.max("loaded_through").alias("loaded_through"),
        )
    )


def _has_outcome(outcome: str) -> Column:
    return col("outcome") == outcome
