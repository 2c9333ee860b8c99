"""Data quality queries for invalid, duplicate, missing and conflicting bars."""

from pyspark.sql import DataFrame, SparkSession

from marketlake.operators import quality, trading_days
from marketlake.operators.deliveries import preview_changes, build_version_history
from marketlake.operators.profile import find_unregistered_tickers
from marketlake.plans.screening import quarantine_invalid_bars
from marketlake.scratch import new_scratch_path
from marketlake.sources.tables import read_table


def validate_bars(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate the bars and return the quarantined rows with their failure reasons."""
    result = quarantine_invalid_bars(
        read_table(spark, sf_dir, "raw_bars"), new_scratch_path(spark, "validated")
    )
    return result.quarantine.drop("symbol")


def deduplicate_bars(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate bars by ticker and timestamp, adding a copy count and a conflict flag."""
    return quality.deduplicate(read_table(spark, sf_dir, "raw_bars"))


def missing_trading_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each ticker's missing trading days as date ranges to backfill."""
    return trading_days.find_gaps(read_table(spark, sf_dir, "raw_bars"))


def fill_trading_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forward-fill closes over all trading days between each ticker's first and last close."""
    return trading_days.forward_fill_closes(read_table(spark, sf_dir, "raw_bars"))


def reconcile_provider_lake(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return daily closes that differ between the lake and provider or are missing from either."""
    return quality.reconcile_closes(
        read_table(spark, sf_dir, "raw_bars"),
        read_table(spark, sf_dir, "provider_bars"),
        read_table(spark, sf_dir, "instruments"),
    )


def delivery_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every delivered version per ticker and date, with its validity interval."""
    return build_version_history(read_table(spark, sf_dir, "bar_deliveries"))


def preview_corrections(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Dry-run pending deliveries to show which days they would add or restate, and by how much."""
    return preview_changes(
        read_table(spark, sf_dir, "raw_bars"),
        read_table(spark, sf_dir, "bar_deliveries"),
    )


def stale_tickers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return registered tickers with stale feeds and their lag in trading days."""
    bars = read_table(spark, sf_dir, "raw_bars")
    return trading_days.find_stale_tickers(
        bars, read_table(spark, sf_dir, "instruments")
    )


def unregistered_tickers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return stored tickers missing from the registry, with a likely match for misspellings."""
    bars = read_table(spark, sf_dir, "raw_bars")
    return find_unregistered_tickers(bars, read_table(spark, sf_dir, "instruments"))


def explain_price_jumps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify large jumps in the daily close as stock splits, bad prices or other causes."""
    return quality.classify_price_jumps(
        read_table(spark, sf_dir, "raw_bars"),
        read_table(spark, sf_dir, "provider_bars"),
        read_table(spark, sf_dir, "instruments"),
    )
