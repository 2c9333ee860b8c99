"""Handle late-arriving and corrected bars.

A file's rows for a ticker and date form a complete version of that day. Versions are ordered by
landing time, then by file path.
"""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    convert_timezone,
    count,
    lag,
    lead,
    lit,
    make_dt_interval,
    row_number,
    struct,
    when,
    zeroifnull,
)

from marketlake.functions.numbers import finite_or_null, percent_change
from marketlake.functions.times import (
    MARKET_CLOSE_HOUR,
    EXCHANGE_ZONE,
    timestamp_ntz_lit,
    trade_date,
)
from marketlake.operators.bars import aggregate_daily_bars
from marketlake.operators.joins import join_lookup
from marketlake.schemas import BAR_COLUMNS, TICKER_DAY_KEYS

VERSION_COLUMNS = ["landed_at", "file_path"]


def get_latest_versions(deliveries: DataFrame) -> DataFrame:
    """Return the ``VERSION_COLUMNS`` of the latest version for each delivered ticker and date."""
    latest_versions = deliveries.groupBy("ticker", trade_date()).agg(
        F.max(struct(VERSION_COLUMNS)).alias("last")
    )
    return latest_versions.select(*TICKER_DAY_KEYS, "last.*")


def filter_newer_versions(
    versions: DataFrame, applied_versions: DataFrame
) -> DataFrame:
    """Keep versions whose ticker and date have either an older applied version or none."""
    current_versions = applied_versions.select(
        *TICKER_DAY_KEYS, struct(VERSION_COLUMNS).alias("held")
    )
    is_newer = col("held").isNull() | (struct(VERSION_COLUMNS) > col("held"))
    return (
        versions.join(current_versions, TICKER_DAY_KEYS, "left")
        .filter(is_newer)
        .drop("held")
    )


def get_bars_for_versions(deliveries: DataFrame, versions: DataFrame) -> DataFrame:
    """Return the delivered bars that belong to the given versions."""
    with_date = deliveries.withColumn("trade_date", trade_date())
    return join_lookup(
        with_date, versions, TICKER_DAY_KEYS + VERSION_COLUMNS, "left_semi"
    ).select(*BAR_COLUMNS)


def get_bars_as_of(
    bars: DataFrame,
    deliveries: DataFrame,
    as_of_time: datetime,
    zone: str = EXCHANGE_ZONE,
) -> DataFrame:
    """Return a snapshot of the bars at ``as_of_time`` (UTC), applying only deliveries landed by then.

    A bar's ``ts`` is interpreted in the time zone ``zone``. A bar at midnight is a daily bar for the
    day starting then, so it is only available from that day's ``MARKET_CLOSE_HOUR``.
    """
    is_daily = col("ts") == trade_date().cast("timestamp_ntz")
    available_at = col("ts") + make_dt_interval(
        hours=when(is_daily, MARKET_CLOSE_HOUR).otherwise(0)
    )
    is_available = available_at <= convert_timezone(
        lit("UTC"), lit(zone), timestamp_ntz_lit(as_of_time)
    )
    landed_deliveries = deliveries.filter(
        is_available & (col("landed_at") <= timestamp_ntz_lit(as_of_time))
    )
    versions = get_latest_versions(landed_deliveries)
    unchanged_bars = join_lookup(
        bars.filter(is_available).select(*BAR_COLUMNS, trade_date()),
        versions,
        TICKER_DAY_KEYS,
        "left_anti",
    )
    return unchanged_bars.select(*BAR_COLUMNS).unionByName(
        get_bars_for_versions(landed_deliveries, versions)
    )


def preview_changes(bars: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Report how the deliveries would change each delivered day, without applying them.

    A day is ``added``, ``unchanged``, or ``restated`` if its bar count, volume, open, high, low or
    close would differ.
    """
    metrics = struct(
        "bar_count", "total_volume", "day_open", "day_high", "day_low", "day_close"
    )
    incoming_daily = aggregate_daily_bars(
        get_bars_for_versions(deliveries, get_latest_versions(deliveries))
    )
    existing_daily = aggregate_daily_bars(bars).select(
        *TICKER_DAY_KEYS, metrics.alias("old")
    )
    old_metrics = col("old")
    change_kind = (
        when(old_metrics.isNull(), "added")
        .when(old_metrics == metrics, "unchanged")
        .otherwise("restated")
    )
    return incoming_daily.join(existing_daily, TICKER_DAY_KEYS, "left").select(
        *TICKER_DAY_KEYS,
        change_kind.alias("change_kind"),
        zeroifnull(old_metrics["bar_count"]).alias("bars_before"),
        col("bar_count").alias("bars_after"),
        percent_change("day_close", old_metrics["day_close"]).alias("close_change_pct"),
    )


def build_version_history(deliveries: DataFrame) -> DataFrame:
    """List every version per ticker and date, with its aggregates and the time it was superseded."""
    versions = deliveries.groupBy("ticker", trade_date(), *VERSION_COLUMNS).agg(
        count("*").alias("bar_count"),
        F.sum("volume").alias("total_volume"),
        avg(finite_or_null("close_price")).alias("avg_close"),
    )
    window = Window.partitionBy(TICKER_DAY_KEYS).orderBy(VERSION_COLUMNS)
    return versions.select(
        *TICKER_DAY_KEYS,
        row_number().over(window).alias("version_no"),
        "file_path",
        "landed_at",
        lead("landed_at").over(window).alias("replaced_at"),
        "bar_count",
        "total_volume",
        "avg_close",
        lag("avg_close").over(window).alias("prev_avg_close"),
    )
