"""Aggregate bars to daily and other time grains.

The data may be heavily skewed towards one ticker. Everything here aggregates before the shuffle
and produces at most one row per ticker and period. A window over a ticker's daily rows is therefore
bounded by the date range, regardless of how many bars the ticker has.
"""

from collections.abc import Iterable
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    inline,
    lag,
    lit,
    log,
    max_by,
    min_by,
    struct,
    to_date,
    trunc,
    when,
)

from marketlake import schemas
from marketlake.functions.aggregates import earliest, latest
from marketlake.functions.numbers import finite_or_null, is_positive
from marketlake.functions.times import time_bucket_start, trade_date
from marketlake.sources.tables import empty_table

CALENDAR_GRAINS = ("week", "month", "year")


def by_day(key: str = "ticker") -> WindowSpec:
    """Return a window partitioned by ``key`` and ordered by trade date."""
    return Window.partitionBy(key).orderBy("trade_date")


def trailing_window(num_rows: int) -> WindowSpec:
    """Return a window over a ticker's last ``num_rows`` rows (not dates), including the current row."""
    return by_day().rowsBetween(1 - num_rows, 0)


def preceding_window(key: str = "ticker") -> WindowSpec:
    """Return a window over all rows of a series before the current row."""
    return by_day(key).rowsBetween(Window.unboundedPreceding, -1)


def collect_dates(bars: DataFrame) -> list[date]:
    """Collect the sorted distinct trade dates. The result size is bounded by the date range."""
    return sorted(day for (day,) in bars.select(trade_date()).distinct().collect())


def aggregate_daily_bars(bars: DataFrame) -> DataFrame:
    """Aggregate to one bar per ticker and date.

    Duplicates are counted and non-finite prices are treated as null. Supports streaming.
    """
    return bars.groupBy("ticker", trade_date()).agg(
        F.sum("volume").alias("total_volume"),
        count("*").alias("bar_count"),
        avg(finite_or_null("close_price")).alias("avg_close"),
        F.max(finite_or_null("high_price")).alias("day_high"),
        F.min(finite_or_null("low_price")).alias("day_low"),
        earliest(finite_or_null("open_price")).alias("day_open"),
        latest(finite_or_null("close_price")).alias("day_close"),
    )


def get_daily_closes(bars: DataFrame, key: str = "ticker") -> DataFrame:
    """Return the last finite positive close per series and date, omitting dates without one."""
    valid_bars = bars.filter(is_positive("close_price"))
    return valid_bars.groupBy(key, trade_date()).agg(
        latest("close_price").alias("day_close")
    )


def log_change(value_col: str) -> Column:
    """Compute the log ratio of a daily value to the ticker's previous value, ignoring date gaps."""
    return log(col(value_col) / lag(value_col).over(by_day()))


def compute_daily_returns(bars: DataFrame) -> DataFrame:
    """Add ``log_return`` to the output of ``get_daily_closes``. It is null on a ticker's first date."""
    return get_daily_closes(bars).withColumn("log_return", log_change("day_close"))


def aggregate_daily_volumes(bars: DataFrame) -> DataFrame:
    """Sum positive volumes per ticker and date, omitting dates without any."""
    traded_bars = bars.filter(col("volume") > 0)
    return traded_bars.groupBy("ticker", trade_date()).agg(
        F.sum("volume").alias("day_volume")
    )


def aggregate_calendar_bars(
    bars: DataFrame, grains: Iterable[str] = CALENDAR_GRAINS
) -> DataFrame:
    """Roll up weekly, monthly and yearly bars from daily bars, so the input is scanned only once."""
    periods = [
        struct(
            lit(grain).alias("grain"), trunc("trade_date", grain).alias("period_start")
        )
        for grain in grains
    ]
    daily_bars = aggregate_daily_bars(bars).select("*", inline(array(*periods)))
    return daily_bars.groupBy("ticker", "grain", "period_start").agg(
        min_by("day_open", "trade_date").alias("first_open"),
        F.max("day_high").alias("max_high"),
        F.min("day_low").alias("min_low"),
        max_by("day_close", "trade_date").alias("last_close"),
        F.sum("total_volume").alias("total_volume"),
        F.sum("bar_count").alias("bar_count"),
        count("*").alias("day_count"),
    )


def aggregate_intraday_bars(bars: DataFrame, minutes: int = 30) -> DataFrame:
    """Aggregate bars into buckets of ``minutes``, with the day's running volume-weighted average price."""
    weight = when(is_positive("close_price") & (col("volume") > 0), col("volume"))
    intraday_bars = bars.groupBy(
        "ticker", time_bucket_start("ts", minutes).alias("slot_start")
    ).agg(
        earliest(finite_or_null("open_price")).alias("first_open"),
        F.max(finite_or_null("high_price")).alias("max_high"),
        F.min(finite_or_null("low_price")).alias("min_low"),
        latest(finite_or_null("close_price")).alias("last_close"),
        F.sum("volume").alias("total_volume"),
        count("*").alias("bar_count"),
        F.sum(weight * col("close_price")).alias("turnover"),
        F.sum(weight).alias("weight"),
    )
    cumulative_window = Window.partitionBy("ticker", to_date("slot_start")).orderBy(
        "slot_start"
    )
    vwap = F.sum("turnover").over(cumulative_window) / F.sum("weight").over(
        cumulative_window
    )
    return intraday_bars.withColumn("day_vwap", vwap).drop("turnover", "weight")


def stack_feeds(spark: SparkSession, feeds: Iterable[DataFrame]) -> DataFrame:
    """Union any number of feeds by column name, filling missing columns with null.

    Empty feeds contribute no rows. If there are no feeds, return an empty bar table.
    """
    feeds = [feed for feed in feeds if feed.columns]
    if not feeds:
        return empty_table(spark, schemas.RAW_BARS)
    return reduce(
        lambda acc, feed: acc.unionByName(feed, allowMissingColumns=True), feeds
    )
