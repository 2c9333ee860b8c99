"""Resampled bars and technical indicators for each ticker."""

from pyspark.sql import DataFrame, SparkSession

from marketlake.operators import bars, indicators
from marketlake.plans.backtest import backtest
from marketlake.sources.lake import Lake
from marketlake.sources.tables import read_table


def resample_calendar_bars(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resample raw bars to weekly, monthly and yearly bars."""
    return bars.aggregate_calendar_bars(read_table(spark, sf_dir, "raw_bars"))


def intraday_bars_vwap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return 30-minute bars with each day's running volume-weighted average price (VWAP)."""
    return bars.aggregate_intraday_bars(read_table(spark, sf_dir, "raw_bars"))


def moving_average_crossovers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the days when the 7-day moving average crosses the 21-day moving average."""
    return indicators.find_moving_average_crossovers(
        read_table(spark, sf_dir, "raw_bars")
    )


def exponential_averages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute 7- and 21-day exponential moving averages (EMA) over the full history."""
    return indicators.compute_ema(read_table(spark, sf_dir, "raw_bars"))


def relative_strength(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the 14-day relative strength index (RSI) with Wilder's smoothing."""
    return indicators.compute_rsi(read_table(spark, sf_dir, "raw_bars"))


def rolling_volatility_bands(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute Bollinger Bands and annualised volatility from daily closes."""
    return indicators.compute_bollinger_bands(read_table(spark, sf_dir, "raw_bars"))


def year_highs_lows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the 52-week closing high and low, and flag the days that set a new one."""
    return indicators.compute_52_week_extremes(read_table(spark, sf_dir, "raw_bars"))


def trailing_returns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute trailing 1-, 3-, 6- and 12-month and year-to-date returns as of each day."""
    return indicators.compute_calendar_returns(read_table(spark, sf_dir, "raw_bars"))


def max_drawdown(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the maximum drawdown with its peak, trough and recovery dates."""
    return indicators.compute_max_drawdown(read_table(spark, sf_dir, "raw_bars"))


def volume_spikes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the days when a ticker's volume exceeds three times its trailing median."""
    return indicators.find_volume_spikes(read_table(spark, sf_dir, "raw_bars"))


def adjusted_prices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Back-adjust provider closes so that returns are continuous across splits and dividends."""
    return indicators.adjust_closes(read_table(spark, sf_dir, "provider_bars"))


def backtest_moving_averages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return daily values of a long-only 7/21-day moving average crossover strategy and of buy-and-hold."""
    return backtest(
        Lake.scratch(spark), read_table(spark, sf_dir, "provider_bars")
    ).days


def backtest_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each symbol's final value in the crossover backtest with buy-and-hold."""
    return backtest(
        Lake.scratch(spark), read_table(spark, sf_dir, "provider_bars")
    ).finals
