"""Single-pass approximate aggregations using mergeable, bounded-size sketches."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    percentile_approx,
    to_date,
    trunc,
    unix_date,
)

from marketlake.functions.numbers import is_positive
from marketlake.functions.times import trade_date

QUANTILES = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}


def return_quantiles(bars: DataFrame, accuracy: int = 5_000) -> DataFrame:
    """Estimate ``QUANTILES`` of open-to-close returns per ticker, with a rank error of at most ``1 / accuracy``."""
    valid_bars = bars.filter(is_positive("open_price") & is_positive("close_price"))
    bar_return = col("close_price") / col("open_price") - 1
    ticker_stats = valid_bars.groupBy("ticker").agg(
        count("*").alias("bar_count"),
        percentile_approx(bar_return, list(QUANTILES.values()), accuracy).alias(
            "quantiles"
        ),
    )
    quantiles = [
        col("quantiles")[index].alias(name) for index, name in enumerate(QUANTILES)
    ]
    return ticker_stats.select("ticker", "bar_count", *quantiles)


def active_tickers(bars: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Estimate daily, trailing 30-day and cumulative distinct counts of traded tickers.

    Each date gets one HyperLogLog sketch, with a standard error of 0.8% at 14 bits. The windows
    merge those sketches, so they run over one row per date.
    """
    daily_sketches = (
        bars.filter(col("volume") > 0)
        .groupBy(trade_date())
        .agg(
            count("*").alias("bar_count"),
            hll_sketch_agg("ticker", precision_bits).alias("sketch"),
        )
    )
    date_window = Window.orderBy(unix_date("trade_date"))
    sketches = {
        "active_day": col("sketch"),
        "active_30d": hll_union_agg("sketch").over(date_window.rangeBetween(-29, 0)),
        "active_ever": hll_union_agg("sketch").over(date_window),
    }
    estimates = [
        hll_sketch_estimate(sketch).alias(name) for name, sketch in sketches.items()
    ]
    return daily_sketches.select("trade_date", "bar_count", *estimates)


def heavy_tickers(bars: DataFrame, share: float = 0.005) -> DataFrame:
    """Find heavy hitters (tickers with at least ``share`` of a month's bars) using a frequent-items sketch.

    The count error is at most ``share / 10`` of the month's bars, so every ticker at or above
    ``share`` is reported, and none below ``0.8 * share``.
    """
    max_error = share / 10
    # The sketch's count error is at most 3.5 * row count / max_items_tracked.
    max_items_tracked = math.ceil(3.5 / max_error)
    top_k = math.ceil(1 / (share - 2 * max_error))
    monthly_counts = bars.groupBy(
        trunc(to_date("ts"), "month").alias("month_start")
    ).agg(
        count("*").alias("month_bars"),
        expr(f"approx_top_k(ticker, {top_k}, {max_items_tracked})").alias("top"),
    )
    return (
        monthly_counts.select("*", inline("top").alias("ticker", "estimated_bars"))
        .filter(col("estimated_bars") >= (share - max_error) * col("month_bars"))
        .select("month_start", "ticker", "month_bars", "estimated_bars")
    )
