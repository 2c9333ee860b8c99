"""Derive the trading calendar and detect missing trading days per ticker.

The calendar has one row per date, a few hundred a year at any data size, so it is broadcast.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    date_sub,
    explode,
    lag,
    lead,
    lit,
    row_number,
    sequence,
    size,
    to_date,
    weekday,
)

from marketlake.functions.times import trade_date
from marketlake.operators.bars import by_day, get_daily_closes

_FRIDAY = 4


def get_trading_days(bars: DataFrame) -> DataFrame:
    """Return the weekday dates on which at least one ticker has a bar."""
    return bars.select(trade_date()).distinct().filter(weekday("trade_date") <= _FRIDAY)


def find_gaps(bars: DataFrame) -> DataFrame:
    """Find ranges of consecutive missing trading days between each ticker's observed trading days."""
    date_window = Window.orderBy("trade_date")
    calendar = get_trading_days(bars).withColumns(
        {
            "day_no": row_number().over(date_window).cast("bigint"),
            "day_before": lag("trade_date").over(date_window),
            "day_after": lead("trade_date").over(date_window),
        }
    )
    observed_days = bars.select("ticker", trade_date()).distinct()
    gaps = observed_days.join(broadcast(calendar), "trade_date").select(
        "ticker",
        lag("day_after").over(by_day()).alias("gap_start"),
        col("day_before").alias("gap_end"),
        (col("day_no") - lag("day_no").over(by_day()) - 1).alias("missing_days"),
    )
    return gaps.filter(col("missing_days") > 0)


def explode_gap_days(gaps: DataFrame, bars: DataFrame) -> DataFrame:
    """Explode the output of ``find_gaps(bars)`` into one row per gap and missing ``trade_date``."""
    days = gaps.withColumn("trade_date", explode(sequence("gap_start", "gap_end")))
    return days.join(broadcast(get_trading_days(bars)), "trade_date", "left_semi")


def find_stale_tickers(bars: DataFrame, instruments: DataFrame) -> DataFrame:
    """Find registered tickers whose bars end before the latest trading day, with their lag in trading days.

    A ticker with no bars has a null ``last_date`` and lags by the entire calendar.
    """
    calendar = get_trading_days(bars).agg(collect_list("trade_date")).scalar()
    last_dates = bars.groupBy("ticker").agg(to_date(F.max("ts")).alias("last_date"))
    missing_days = F.filter(
        "calendar", lambda day: coalesce(day > col("last_date"), lit(True))
    )
    return (
        instruments.join(last_dates, "ticker", "left")
        .withColumn("calendar", calendar)
        .select(
            "ticker",
            "last_date",
            size(missing_days).cast("bigint").alias("days_behind"),
        )
        .filter(col("days_behind") > 0)
    )


def forward_fill_closes(bars: DataFrame) -> DataFrame:
    """Return a close for every trading day from each ticker's first close to its last, forward-filling gaps."""
    fill_end = coalesce(date_sub(lead("trade_date").over(by_day()), 1), "trade_date")
    fill_ranges = get_daily_closes(bars).select(
        "ticker",
        col("day_close").alias("filled_close"),
        col("trade_date").alias("source_date"),
        fill_end.alias("holds_until"),
    )
    days = fill_ranges.withColumn(
        "trade_date", explode(sequence("source_date", "holds_until"))
    )
    return days.join(
        broadcast(get_trading_days(bars)), "trade_date", "left_semi"
    ).select(
        "ticker",
        "trade_date",
        "filled_close",
        "source_date",
        (col("source_date") < col("trade_date")).alias("is_filled"),
    )
