"""Detect price jumps between consecutive bars of a ticker.

Sorting all bars of a heavily traded ticker would run in a single task. To avoid this, moves between
days or hours are computed from each period's first and last quotes, its *boundary quotes*. Intraday
quotes need sorting, per hour, only in the rare case that the day's range could contain a jump.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    hour,
    inline,
    lag,
    struct,
    to_date,
)

from marketlake.functions.aggregates import earliest, latest
from marketlake.functions.numbers import column, is_positive, percent_change
from marketlake.functions.times import time_bucket_start, trade_date
from marketlake.schemas import TICKER_DAY_KEYS

MOVE_COLUMNS = ("ticker", "ts", "close_price", "prev_ts", "prev_close", "move_pct")


def extract_quotes(bars: DataFrame) -> DataFrame:
    """Select ticker, timestamp, close and date from bars with a finite positive close. Supports streaming."""
    return bars.filter(is_positive("close_price")).select(
        "ticker", "ts", "close_price", trade_date()
    )


def is_jump(
    close: Column | str = "close_price", prev_close: Column | str = "prev_close"
) -> Column:
    """Check whether a close differs from the previous close by more than 10%."""
    return 10 * F.abs(column(close) - column(prev_close)) > column(prev_close)


def get_boundary_quotes(quotes: DataFrame, period_col: str = "trade_date") -> DataFrame:
    """Return the first and last quote per ticker and period, with the period's ``low`` and ``high``."""
    boundaries = array(
        struct(F.min("ts").alias("ts"), earliest("close_price").alias("close_price")),
        struct(F.max("ts").alias("ts"), latest("close_price").alias("close_price")),
    )
    period_stats = quotes.groupBy("ticker", period_col).agg(
        boundaries.alias("edges"),
        F.min("close_price").alias("low"),
        F.max("close_price").alias("high"),
    )
    return period_stats.select(
        "ticker", inline(array_distinct("edges")), period_col, "low", "high"
    )


def find_jump_candidate_days(daily_boundaries: DataFrame) -> DataFrame:
    """Find the tickers and dates whose price range is wide enough to contain a jump.

    Additional quotes can only widen the range.
    """
    ranges = daily_boundaries.groupBy(TICKER_DAY_KEYS).agg(
        is_jump(F.max("high"), F.min("low")).alias("is_wide")
    )
    return ranges.filter("is_wide").select(TICKER_DAY_KEYS)


def compute_interday_moves(daily_boundaries: DataFrame) -> DataFrame:
    """Compute the price move to each day's first quote from the last quote before it.

    Non-boundary quotes in the input do not affect the result.
    """
    return _compute_moves(daily_boundaries).filter(to_date("prev_ts") < to_date("ts"))


def compute_intraday_moves(quotes: DataFrame) -> DataFrame:
    """Compute price moves between consecutive quotes on the same day."""
    with_hour = quotes.withColumn("hour", time_bucket_start("ts", 60))
    hourly_boundaries = get_boundary_quotes(with_hour, "hour").select("*", trade_date())
    cross_hour_moves = _compute_moves(hourly_boundaries, "trade_date").filter(
        hour("prev_ts") < hour("ts")
    )
    return _compute_moves(with_hour, "hour").unionByName(cross_hour_moves)


def _compute_moves(quotes: DataFrame, *partition_cols: str) -> DataFrame:
    """Compute moves between consecutive quotes, keeping the highest close for duplicate timestamps."""
    window = Window.partitionBy("ticker", *partition_cols).orderBy("ts")
    return (
        quotes.groupBy("ticker", *partition_cols, "ts")
        .agg(F.max("close_price").alias("close_price"))
        .withColumns(
            {
                "prev_ts": lag("ts").over(window),
                "prev_close": lag("close_price").over(window),
            }
        )
        .filter(col("prev_ts").isNotNull())
        .withColumn("move_pct", percent_change("close_price", "prev_close"))
        .select(*MOVE_COLUMNS)
    )
