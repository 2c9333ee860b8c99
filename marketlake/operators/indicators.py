"""Per-ticker technical indicators. All windows operate on daily rows, not intraday bars."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    coalesce,
    col,
    collect_list,
    date_sub,
    desc,
    get,
    greatest,
    lag,
    last,
    least,
    lit,
    posexplode,
    product,
    row_number,
    size,
    sort_array,
    stddev_samp,
    struct,
    trunc,
    try_divide,
    unix_date,
    when,
)

from marketlake.functions.numbers import clamp, is_positive, positive_or_null
from marketlake.operators.bars import (
    by_day,
    aggregate_daily_bars,
    compute_daily_returns,
    get_daily_closes,
    aggregate_daily_volumes,
    preceding_window,
    trailing_window,
)
from marketlake.operators.normalize import parse_provider_bars
from marketlake.operators.refine import (
    LONG_WINDOW_DAYS,
    SHORT_WINDOW_DAYS,
    add_indicators,
)
from marketlake.operators.smoothing import Recurrence, solve_recurrences
from marketlake.schemas import TICKER_DAY_KEYS

TRADING_DAYS_PER_YEAR = 252
RETURN_MONTHS = {"return_1mo": 1, "return_3mo": 3, "return_6mo": 6, "return_1y": 12}


def find_moving_average_crossovers(
    bars: DataFrame, tolerance: float = 1e-9
) -> DataFrame:
    """Return the days on which the short moving average crosses the long one.

    Days on which the averages are within a relative ``tolerance`` of each other are ignored.
    """
    spread = col("sma_7") - col("sma_21")
    threshold = tolerance * F.abs("sma_21")
    direction = when(spread > threshold, "up").when(-spread > threshold, "down")
    return (
        add_indicators(aggregate_daily_bars(bars))
        .withColumn("direction", direction)
        .filter(col("direction").isNotNull())
        .withColumn("before", lag("direction").over(by_day()))
        .filter(col("direction") != col("before"))
        .select(*TICKER_DAY_KEYS, "direction", "avg_close", "sma_7", "sma_21")
    )


def compute_ema(
    bars: DataFrame, spans: tuple[int, ...] = (SHORT_WINDOW_DAYS, LONG_WINDOW_DAYS)
) -> DataFrame:
    """Compute ``ema_<span>`` of the daily average close, seeded with each ticker's first value."""
    if min(spans) < 2:
        raise ValueError("a span must be at least 2 days")
    close = col("avg_close")
    daily_bars = aggregate_daily_bars(bars).filter(close.isNotNull())
    daily_bars = daily_bars.withColumns(
        {
            "is_first": row_number().over(by_day()) == 1,
            "least": F.min(close).over(by_day()),
            "greatest": F.max(close).over(by_day()),
        }
    )
    alphas = {f"ema_{span}": 2 / (span + 1) for span in spans}
    recurrences = {
        name: Recurrence(
            when(col("is_first"), close).otherwise(alpha * close), 1 - alpha
        )
        for name, alpha in alphas.items()
    }
    # Clamp so that floating-point error cannot push an EMA outside the range of its inputs.
    ema_columns = [
        clamp(name, col("least"), col("greatest")).alias(name) for name in alphas
    ]
    return solve_recurrences(daily_bars, recurrences).select(
        *TICKER_DAY_KEYS, close, *ema_columns
    )


def compute_rsi(bars: DataFrame, days: int = 14) -> DataFrame:
    """Compute Wilder's relative strength index, seeded with the simple average of the first ``days`` changes."""
    change = col("move")
    change_index = col("move_no")
    changes = get_daily_closes(bars).withColumns(
        {
            "move": col("day_close") - lag("day_close").over(by_day()),
            "move_no": row_number().over(by_day()) - 1,
        }
    )

    def smoothing_input(signed_change: Column) -> Column:
        positive_part = greatest(signed_change, lit(0.0))
        return (
            when(change_index == days, F.sum(positive_part).over(by_day())).otherwise(
                positive_part
            )
            / days
        )

    gains_and_losses = changes.withColumns(
        {"gain": smoothing_input(change), "loss": smoothing_input(-change)}
    )
    decay = (days - 1) / days
    recurrences = {
        f"avg_{name}": Recurrence(col(name), decay) for name in ("gain", "loss")
    }
    smoothed = solve_recurrences(
        gains_and_losses.filter(change_index >= days), recurrences
    )
    gain_share = try_divide("avg_gain", col("avg_gain") + col("avg_loss"))
    rsi = coalesce(100 * gain_share, lit(50.0))
    return smoothed.select(*TICKER_DAY_KEYS, "avg_gain", "avg_loss", rsi.alias("rsi"))


def compute_bollinger_bands(
    bars: DataFrame, days: int = LONG_WINDOW_DAYS, num_std: float = 2.0
) -> DataFrame:
    """Compute bands ``num_std`` standard deviations around the rolling mean close, and annualized volatility."""
    window = trailing_window(days)
    middle_band = avg("day_close").over(window)
    band_offset = num_std * stddev_samp("day_close").over(window)
    volatility = stddev_samp("log_return").over(window) * math.sqrt(
        TRADING_DAYS_PER_YEAR
    )
    return compute_daily_returns(bars).select(
        *TICKER_DAY_KEYS,
        "day_close",
        middle_band.alias("band_mid"),
        (middle_band - band_offset).alias("band_low"),
        (middle_band + band_offset).alias("band_high"),
        volatility.alias("volatility"),
    )


def compute_52_week_extremes(bars: DataFrame) -> DataFrame:
    """Compute the rolling 52-week high and low close, and flag days that set a new high or low."""
    close = col("day_close")
    date_window = Window.partitionBy("ticker").orderBy(unix_date("trade_date"))
    lookback_window = date_window.rangeBetween(1 - 52 * 7, -1)
    daily_closes = get_daily_closes(bars).withColumns(
        {
            "high": F.max(close).over(lookback_window),
            "low": F.min(close).over(lookback_window),
        }
    )
    return daily_closes.select(
        *TICKER_DAY_KEYS,
        close,
        greatest(close, "high").alias("high_52w"),
        least(close, "low").alias("low_52w"),
        coalesce(close > col("high"), lit(False)).alias("new_high"),
        coalesce(close < col("low"), lit(False)).alias("new_low"),
    )


def compute_calendar_returns(bars: DataFrame) -> DataFrame:
    """Compute trailing 1-, 3-, 6- and 12-month and year-to-date returns for each day.

    The base price is the last close on or before the lookback date. Each day is exploded into a
    marker row per lookback date, and the ticker's closes are forward-filled onto them in one pass.
    """
    trade_date = col("trade_date")
    lookback_dates = {
        name: add_months(trade_date, -months) for name, months in RETURN_MONTHS.items()
    }
    lookback_dates["return_ytd"] = date_sub(trunc(trade_date, "year"), 1)

    # Marker 0 holds the actual close and sorts before any lookback markers on the same date.
    markers = posexplode(array(trade_date, *lookback_dates.values())).alias(
        "marker", "at"
    )
    marker_window = Window.partitionBy("ticker").orderBy("at", "marker")
    fill_window = marker_window.rowsBetween(Window.unboundedPreceding, 0)
    base_close = last(
        when(col("marker") == 0, col("day_close")), ignorenulls=True
    ).over(fill_window)
    return_columns = [
        F.max(when(col("marker") == marker, col("change"))).alias(name)
        for marker, name in enumerate(lookback_dates, start=1)
    ]
    return (
        get_daily_closes(bars)
        .select("*", markers)
        .withColumn("change", col("day_close") / base_close - 1)
        .groupBy(TICKER_DAY_KEYS)
        .agg(F.max("day_close").alias("day_close"), *return_columns)
    )


def compute_max_drawdown(bars: DataFrame) -> DataFrame:
    """Compute each ticker's maximum drawdown with its peak, trough and recovery dates."""
    close = col("day_close")
    trade_date = col("trade_date")
    date_at_peak = when(close == col("peak"), trade_date)
    reverse_window = Window.partitionBy("ticker").orderBy(trade_date.desc())
    drawdowns = (
        get_daily_closes(bars)
        .withColumn("peak", F.max(close).over(by_day()))
        .withColumns(
            {
                "drawdown": 1 - close / col("peak"),
                "peak_date": F.max(date_at_peak).over(by_day()),
                "trough_date": trade_date,
                "recovery_date": F.min(date_at_peak).over(reverse_window),
            }
        )
    )
    drawdown_struct = struct(
        -col("drawdown"), "trough_date", "peak_date", "recovery_date"
    )
    max_drawdowns = drawdowns.groupBy("ticker").agg(
        F.max("drawdown").alias("max_drawdown"),
        F.min(when(col("drawdown") > 0, drawdown_struct)).alias("fall"),
    )
    return max_drawdowns.select(
        "ticker",
        "max_drawdown",
        "fall.peak_date",
        "fall.trough_date",
        "fall.recovery_date",
    )


def find_volume_spikes(bars: DataFrame, factor: float = 3) -> DataFrame:
    """Return the days whose volume exceeds ``factor`` times the median of the previous 21 days."""
    prior_volumes = collect_list("day_volume").over(
        by_day().rowsBetween(-LONG_WINDOW_DAYS, -1)
    )
    return (
        aggregate_daily_volumes(bars)
        .withColumn("history", prior_volumes)
        .filter(size("history") == LONG_WINDOW_DAYS)
        .withColumn("usual_volume", get(sort_array("history"), LONG_WINDOW_DAYS // 2))
        .withColumn("volume_ratio", col("day_volume") / col("usual_volume"))
        .filter(col("volume_ratio") > factor)
        .drop("history")
    )


def compute_adjustment_factors(responses: DataFrame) -> DataFrame:
    """Compute the split and dividend adjustment factor (``step``) per symbol and date, with any ``day_close``."""
    quote = when(is_positive("close_price"), struct("ts", "close_price"))
    daily_bars = (
        parse_provider_bars(responses)
        .groupBy("symbol", "trade_date")
        .agg(
            F.max(quote)["close_price"].alias("day_close"),
            coalesce(F.max(positive_or_null("stock_splits")), lit(1.0)).alias("split"),
            coalesce(F.max(positive_or_null("dividends")), lit(0.0)).alias("dividend"),
        )
    )
    prev_close = last("day_close", ignorenulls=True).over(preceding_window("symbol"))
    dividend = col("dividend")
    daily_factor = when(prev_close > dividend, 1 - dividend / prev_close).otherwise(
        1.0
    ) / col("split")
    return daily_bars.select(
        "symbol", "trade_date", "day_close", daily_factor.alias("step")
    )


def adjust_closes(responses: DataFrame) -> DataFrame:
    """Back-adjust the provider's daily closes for all subsequent splits and dividends."""
    following_window = preceding_window("symbol").orderBy(desc("trade_date"))
    return (
        compute_adjustment_factors(responses)
        .withColumn(
            "adjust_factor", coalesce(product("step").over(following_window), lit(1.0))
        )
        .filter(col("day_close").isNotNull())
        .withColumn("adjusted_close", col("day_close") * col("adjust_factor"))
        .drop("step")
    )
