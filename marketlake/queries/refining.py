"""Build and update the published table of daily bars."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from marketlake.operators.deliveries import get_bars_as_of
from marketlake.operators.refine import refine
from marketlake.plans.chain import load_and_publish
from marketlake.plans.corrections import apply_refined_corrections
from marketlake.plans.landing import append_bars
from marketlake.plans.refine import rebuild_refined
from marketlake.queries.defaults import LAST_TRADING_DAY, NOW
from marketlake.sources.lake import Lake, Layout
from marketlake.sources.providers import TableProvider
from marketlake.sources.tables import read_table


def refined_bars(spark: SparkSession, sf_dir: str, now: datetime = NOW) -> DataFrame:
    """Compute daily bars, moving averages and daily change without writing to storage."""
    return refine(read_table(spark, sf_dir, "raw_bars"), now)


def refined_as_known_at(
    spark: SparkSession, sf_dir: str, now: datetime = NOW, days_ago: int = 7
) -> DataFrame:
    """Return refined rows as of ``days_ago`` days ago, to avoid look-ahead bias in backtests."""
    cutoff = now - timedelta(days=days_ago)
    deliveries = read_table(spark, sf_dir, "bar_deliveries")
    return refine(
        get_bars_as_of(read_table(spark, sf_dir, "raw_bars"), deliveries, cutoff),
        cutoff,
    )


def refine_daily_table(
    spark: SparkSession, sf_dir: str, now: datetime = NOW
) -> DataFrame:
    """Write bars partitioned by date, rebuild the refined layer and return its catalog table."""
    lake = Lake.scratch(spark)
    append_bars(lake, read_table(spark, sf_dir, "raw_bars"))
    rebuild_refined(lake, now.date(), now)
    return lake.catalog.read()


def incremental_refine(
    spark: SparkSession, sf_dir: str, now: datetime = NOW
) -> DataFrame:
    """Write the refined table, apply deliveries incrementally and return the recomputed rows."""
    lake = Lake.scratch(spark, Layout.BY_MONTH)
    lake.refined.overwrite(refined_bars(spark, sf_dir, now))
    recomputed = apply_refined_corrections(
        lake, read_table(spark, sf_dir, "bar_deliveries"), now
    )
    return recomputed.drop("processed_at")


def provider_to_refined(
    spark: SparkSession, sf_dir: str, as_of: date = LAST_TRADING_DAY
) -> DataFrame:
    """Load the registered tickers' full history into an empty lake and return the refined table."""
    lake = Lake.scratch(spark, Layout.BY_MONTH)
    provider = TableProvider(read_table(spark, sf_dir, "provider_bars"))
    instruments = read_table(spark, sf_dir, "instruments")
    return load_and_publish(lake, provider, instruments, as_of=as_of).drop(
        "processed_at"
    )
