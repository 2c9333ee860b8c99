"""Record the files written by a load in a manifest and verify it against storage."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    equal_null,
    lit,
    struct,
    when,
    zeroifnull,
)

from marketlake.functions.paths import raw_file_key
from marketlake.functions.times import timestamp_ntz_lit, trade_date
from marketlake.operators.bars import collect_dates
from marketlake.operators.inventory import check_file_status
from marketlake.plans.landing import raw_files, upsert_ticker_days
from marketlake.schemas import TICKER_DAY_KEYS
from marketlake.scratch import staged
from marketlake.sources.lake import Lake
from marketlake.sources.listing import relative_path
from marketlake.sources.tables import empty_table

FILE_CONTENTS_SCHEMA = (
    "file_path string, trade_date date, ticker string, records bigint"
)
MANIFEST_SCHEMA = """
    ticker string, trade_date date, file_key string, records bigint, replaced_bars bigint,
    period_token string, extracted_at timestamp_ntz,
    files array<struct<file_path: string, size_bytes: bigint>>, confirmed boolean"""


class MissingFilesError(OSError):
    """Raised when the files in storage do not match what a load just wrote."""


def land_with_manifest(
    lake: Lake, bars: DataFrame, period_token: str, run_time: datetime
) -> DataFrame:
    """Upsert bars, then save and return a manifest with one row per ticker and date.

    Each row has the logical ``file_key``, the bar counts after (``records``) and before
    (``replaced_bars``) the upsert, and the physical ``files`` with their sizes from the storage listing.
    """
    input_counts = bars.groupBy("ticker", trade_date()).agg(count("*").alias("sent"))
    dates = collect_dates(bars)
    existing_groups = lake.raw.read((day,) for day in dates).groupBy(
        "ticker", col("date").alias("trade_date")
    )
    pre_upsert_counts = input_counts.join(
        existing_groups.agg(count("*").alias("replaced_bars")), TICKER_DAY_KEYS, "left"
    )

    with staged(pre_upsert_counts) as staged_counts:
        upsert_ticker_days(lake, bars)
        listed_files = raw_files(lake, dates).select("file_path", "size_bytes")
        written_stats = (
            check_file_status(file_contents(lake, dates), listed_files)
            .filter(col("verdict") == "present")
            .groupBy(TICKER_DAY_KEYS)
            .agg(
                F.sum("records").alias("records"),
                collect_list(struct("file_path", "size_bytes")).alias("files"),
            )
        )
        entries = staged_counts.join(written_stats, TICKER_DAY_KEYS, "left").select(
            *TICKER_DAY_KEYS,
            raw_file_key(*TICKER_DAY_KEYS).alias("file_key"),
            "records",
            zeroifnull("replaced_bars").alias("replaced_bars"),
            lit(period_token).alias("period_token"),
            timestamp_ntz_lit(run_time).alias("extracted_at"),
            "files",
            equal_null("records", "sent").alias("confirmed"),
        )
        manifest = lake.save_run_table("manifests", entries, run_time)
    unconfirmed_count = manifest.filter(~col("confirmed")).count()
    if unconfirmed_count:
        raise MissingFilesError(
            f"{unconfirmed_count} ticker-days are not in {lake.raw.path} as written"
        )
    return manifest


def file_contents(lake: Lake, dates: Sequence[date]) -> DataFrame:
    """Count bars per physical raw file and ticker for the given newly written dates."""
    if not dates:
        return empty_table(lake.spark, FILE_CONTENTS_SCHEMA)
    bars = lake.raw.read((day,) for day in dates)
    bars_with_path = bars.select(
        "_metadata.file_path", col("date").alias("trade_date"), "ticker"
    )
    contents = bars_with_path.groupBy(bars_with_path.columns).agg(
        count("*").alias("records")
    )
    return contents.withColumn(
        "file_path", relative_path(lake.spark, lake.root, "file_path")
    )


def land_and_audit(lake: Lake, bars: DataFrame, run_time: datetime) -> DataFrame:
    """Upsert bars, save ``file_contents`` for the affected dates and run ``audit_files`` on the result."""
    contents = file_contents(lake, upsert_ticker_days(lake, bars))
    return audit_files(lake, lake.save_run_table("file_contents", contents, run_time))


def audit_files(lake: Lake, contents: DataFrame) -> DataFrame:
    """Summarise the current files in each raw partition and count recorded files that are missing."""
    listed_files = raw_files(lake)
    is_listed = col("verdict") != "missing"
    recorded_stats = (
        check_file_status(contents, listed_files.drop("trade_date"))
        .groupBy("trade_date")
        .agg(
            F.sum(when(is_listed, col("records"))).alias("records"),
            count_distinct(when(is_listed, col("ticker"))).alias("ticker_count"),
            count_distinct(when(~is_listed, col("file_path"))).alias("missing_files"),
        )
    )
    partition_stats = listed_files.groupBy("trade_date").agg(
        count("*").alias("file_count"),
        F.sum("size_bytes").alias("total_bytes"),
        F.max("modified_at").alias("last_modified"),
    )
    return recorded_stats.join(partition_stats, "trade_date", "full").fillna(0)
