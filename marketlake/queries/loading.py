"""Load bars from the provider and from saved extracts, and report on earlier loads."""

from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from marketlake.operators import loads, selection
from marketlake.operators.normalize import parse_provider_bars
from marketlake.plans.backfill import backfill
from marketlake.plans.ingest import ingest
from marketlake.plans.landing import append_bars
from marketlake.plans.refill import backfill_gaps
from marketlake.plans.reports import report_loads
from marketlake.plans.screening import (
    quarantine_invalid_provider_rows,
    quarantine_invalid_extract_lines,
)
from marketlake.queries.defaults import LAST_TRADING_DAY, NOW
from marketlake.scratch import new_scratch_path
from marketlake.sources.lake import Lake
from marketlake.sources.providers import TableProvider
from marketlake.sources.tables import read_table


def ingest_recent_bars(
    spark: SparkSession,
    sf_dir: str,
    period: str = "1mo",
    as_of: date = LAST_TRADING_DAY,
    now: datetime = NOW,
) -> DataFrame:
    """Ingest a lookback period for all available tickers and return the raw layer."""
    lake = Lake.scratch(spark)
    provider_bars = read_table(spark, sf_dir, "provider_bars")
    instruments = read_table(spark, sf_dir, "instruments")
    tickers = selection.get_available_tickers(instruments, provider_bars)
    ingest(
        lake,
        TableProvider(provider_bars),
        instruments,
        tickers,
        period,
        as_of=as_of,
        run_time=now,
    )
    return lake.raw_bars()


def backfill_period(
    spark: SparkSession,
    sf_dir: str,
    period: str = "1y",
    as_of: date = LAST_TRADING_DAY,
    now: datetime = NOW,
) -> DataFrame:
    """Backfill a period with strict typing and return the outcome for each registered ticker."""
    provider = TableProvider(read_table(spark, sf_dir, "provider_bars"))
    instruments = read_table(spark, sf_dir, "instruments")
    lake = Lake.scratch(spark)
    report = backfill(
        lake, provider, instruments, period=period, as_of=as_of, run_time=now
    )
    return report.outcomes.withColumnRenamed("file_count", "day_count").select(
        "ticker",
        "outcome",
        "records",
        "day_count",
        "first_date",
        "last_date",
        "error_text",
    )


def backfill_date_range(
    spark: SparkSession,
    sf_dir: str,
    start: str = "2024-07-01",
    end: str = "2025-01-01",
    now: datetime = NOW,
) -> DataFrame:
    """Backfill a date range, overwriting existing raw bars, and return the write manifest."""
    provider = TableProvider(read_table(spark, sf_dir, "provider_bars"))
    instruments = read_table(spark, sf_dir, "instruments")
    lake = Lake.scratch(spark)
    append_bars(lake, read_table(spark, sf_dir, "raw_bars"))
    report = backfill(lake, provider, instruments, start=start, end=end, run_time=now)
    return report.manifest.drop("files", "confirmed")


def refill_missing_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill missing trading days in the raw layer and return the number filled per gap."""
    provider = TableProvider(read_table(spark, sf_dir, "provider_bars"))
    lake = Lake.scratch(spark)
    append_bars(lake, read_table(spark, sf_dir, "raw_bars"))
    return backfill_gaps(lake, provider, read_table(spark, sf_dir, "instruments"))


def normalize_provider_bars(
    spark: SparkSession, sf_dir: str, strict: bool = False
) -> DataFrame:
    """Parse the provider's full history into typed bars, quarantining malformed rows."""
    provider_bars = read_table(spark, sf_dir, "provider_bars")
    return quarantine_invalid_provider_rows(
        provider_bars, new_scratch_path(spark, "provider-bars"), strict
    ).clean


def load_csv_extracts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse each data line of the CSV extracts into a typed bar, or flag it as malformed."""
    result = quarantine_invalid_extract_lines(
        read_table(spark, sf_dir, "extract_lines"), new_scratch_path(spark, "extracts")
    )
    return result.clean.unionByName(result.quarantine.drop("line_text"))


def lookback_periods(
    spark: SparkSession,
    sf_dir: str,
    as_of: date = LAST_TRADING_DAY,
    periods: Iterable[str] = selection.PERIODS,
) -> DataFrame:
    """Return the bar count and date coverage for each symbol and lookback period."""
    bars = parse_provider_bars(read_table(spark, sf_dir, "provider_bars"))
    return selection.compute_period_coverage(bars, as_of, periods)


def load_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each load run's tickers by outcome, with totals and timings for successful loads."""
    return report_loads(
        read_table(spark, sf_dir, "load_outcomes"), new_scratch_path(spark, "failures")
    ).summary


def load_failures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the load run, ticker and error for each failure counted in ``load_summary``."""
    return loads.get_failed_loads(read_table(spark, sf_dir, "load_outcomes"))


def failing_tickers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return tickers to retry because their latest load failed, with their failure streaks."""
    return loads.find_failure_streaks(read_table(spark, sf_dir, "load_outcomes"))
