"""Write bars to the raw layer by upsert, partition overwrite or append."""

import logging
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from marketlake import schemas
from marketlake.functions.paths import extract_partition_date, is_parquet
from marketlake.functions.times import trade_date
from marketlake.operators.bars import collect_dates
from marketlake.sources.lake import Lake
from marketlake.sources.listing import list_files
from marketlake.sources.snapshots import read_parquet_snapshot

log = logging.getLogger(__name__)


def upsert_ticker_days(lake: Lake, bars: DataFrame) -> list[date]:
    """Upsert bars into the raw layer by ticker and date, and return the affected dates."""
    dates = sorted(
        day for (day,) in lake.raw.upsert(_to_raw_schema(bars), ["ticker", "date"])
    )
    log.info("landed bars on %d dates in %s", len(dates), lake.raw.path)
    return dates


def overwrite_date_partitions(lake: Lake, bars: DataFrame) -> None:
    """Overwrite the date partitions present in ``bars``, for all tickers. Other partitions are unchanged."""
    lake.raw.replace_partitions(_to_raw_schema(bars))


def append_bars(lake: Lake, bars: DataFrame) -> None:
    """Append bars to their date partitions without replacing existing rows."""
    lake.raw.append(_to_raw_schema(bars))


def land_snapshot(lake: Lake, snapshot_path: str) -> DataFrame:
    """Overwrite date partitions from an unpartitioned Parquet snapshot and list the files written."""
    bars = read_parquet_snapshot(lake.spark, snapshot_path)
    dates = collect_dates(bars)
    if dates:
        overwrite_date_partitions(lake, bars)
        log.info(
            "landed %s on %d dates in %s", snapshot_path, len(dates), lake.raw.path
        )
    else:
        log.warning("%s holds no bars; nothing was written", snapshot_path)
    return raw_files(lake, dates)


def raw_files(lake: Lake, dates: Collection[date] | None = None) -> DataFrame:
    """List raw Parquet files with their partition's ``trade_date``, optionally filtered to ``dates``."""
    prefix = (
        "raw/date=*" if dates is None else f"raw/date={{{','.join(map(str, dates))}}}"
    )
    files = list_files(lake.spark, lake.root, prefix).filter(is_parquet("file_path"))
    dated_files = files.withColumn(
        "trade_date", extract_partition_date("file_path").try_cast("date")
    )
    return dated_files.filter(col("trade_date").isNotNull())


def _to_raw_schema(bars: DataFrame) -> DataFrame:
    symbol = col("symbol") if "symbol" in bars.columns else lit(None).cast("string")
    return bars.select(
        *schemas.BAR_COLUMNS, symbol.alias("symbol"), trade_date().alias("date")
    )
