"""Write, export, query and profile the raw layer."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from marketlake.operators import profile
from marketlake.operators.bars import stack_feeds
from marketlake.operators.compression import parquet_saving
from marketlake.operators.selection import DateRange, Tickers, select_bars
from marketlake.plans.corrections import apply_raw_corrections
from marketlake.plans.landing import append_bars, land_snapshot
from marketlake.plans.manifest import land_and_audit
from marketlake.queries.defaults import NOW
from marketlake.scratch import new_scratch_path
from marketlake.sources.lake import Lake
from marketlake.sources.snapshots import read_csv_snapshot, write_csv_snapshot
from marketlake.sources.tables import read_table


def reland_snapshot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the unpartitioned bars as full date partitions, then read back and summarize each."""
    lake = Lake.scratch(spark)
    land_snapshot(lake, f"{sf_dir}/raw_bars.parquet")
    coverage = profile.compute_coverage_by_date(lake.raw_bars())
    partition_path = concat(lit("raw/date="), col("trade_date").cast("string"))
    return coverage.select(
        "trade_date", partition_path.alias("folder"), *coverage.columns[1:]
    )


def upsert_raw_bars(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert deliveries by ticker and date, replacing whole days, and return the raw layer."""
    lake = Lake.scratch(spark)
    append_bars(lake, read_table(spark, sf_dir, "raw_bars"))
    apply_raw_corrections(lake, read_table(spark, sf_dir, "bar_deliveries"))
    return lake.raw_bars()


def inventory_written_files(
    spark: SparkSession, sf_dir: str, now: datetime = NOW
) -> DataFrame:
    """Write the bars, then audit each date partition's files against the write manifest."""
    return land_and_audit(
        Lake.scratch(spark), read_table(spark, sf_dir, "raw_bars"), now
    )


def export_csv_snapshot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export all bars as CSV for spreadsheets and read the export back."""
    path = new_scratch_path(spark, "export")
    write_csv_snapshot(read_table(spark, sf_dir, "raw_bars"), path)
    return read_csv_snapshot(spark, path)


def compression_saving(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the storage savings of Snappy Parquet over CSV for each ticker."""
    return parquet_saving(read_table(spark, sf_dir, "raw_bars"))


def union_feeds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Union stored and delivered bars by column name."""
    feeds = [read_table(spark, sf_dir, name) for name in ("raw_bars", "bar_deliveries")]
    return stack_feeds(spark, feeds)


def select_registered_range(
    spark: SparkSession,
    sf_dir: str,
    start: str = "2024-10-01",
    end: str = "2025-01-01",
    tickers: Tickers = None,
) -> DataFrame:
    """Return bars for registered tickers from ``start`` (inclusive) to ``end`` (exclusive)."""
    bars = read_table(spark, sf_dir, "raw_bars")
    instruments = read_table(spark, sf_dir, "instruments")
    return select_bars(bars, instruments, DateRange.parse(start, end), tickers)


def resolve_symbols(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resolve each ticker's provider symbol and count bars with a missing or mismatched symbol."""
    bars = read_table(spark, sf_dir, "raw_bars")
    return profile.check_symbol_consistency(
        bars, read_table(spark, sf_dir, "instruments")
    )


def ticker_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the row count, trading day count and time range per ticker, with layer totals."""
    return profile.compute_coverage_by_ticker(read_table(spark, sf_dir, "raw_bars"))


def head_tail_per_ticker(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the first three and last three bars for each ticker."""
    return profile.get_head_and_tail(read_table(spark, sf_dir, "raw_bars"))
