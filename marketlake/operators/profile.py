"""Data profiling for bar tables: ticker and date coverage, symbols, and first and last rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_distinct,
    desc,
    lit,
    struct,
    trim,
    upper,
    when,
)

from marketlake.functions.times import trade_date
from marketlake.operators.ranking import top_n_per_group
from marketlake.operators.selection import with_symbols
from marketlake.schemas import OHLCV_COLUMNS


def compute_coverage_by_ticker(bars: DataFrame) -> DataFrame:
    """Compute each ticker's bar count, day count and time range, alongside table-wide statistics."""
    daily_stats = bars.groupBy("ticker", trade_date()).agg(
        count("*").alias("bar_count"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    ticker_stats = daily_stats.groupBy("ticker").agg(
        F.sum("bar_count").alias("bar_count"),
        count("*").alias("day_count"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    )
    layer_stats = struct(
        F.sum("bar_count").alias("layer_bars"),
        count("*").alias("layer_tickers"),
        F.min("first_ts").alias("layer_first_ts"),
        F.max("last_ts").alias("layer_last_ts"),
    )
    with_layer_stats = ticker_stats.withColumn(
        "layer", ticker_stats.agg(layer_stats).scalar()
    )
    return with_layer_stats.select(*ticker_stats.columns, "layer.*")


def compute_coverage_by_date(bars: DataFrame) -> DataFrame:
    """Compute the bar count, ticker count, total volume and time range for each ``trade_date``."""
    return bars.groupBy("trade_date").agg(
        count("*").alias("bar_count"),
        count_distinct("ticker").alias("ticker_count"),
        F.sum("volume").alias("total_volume"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def get_head_and_tail(bars: DataFrame, limit: int = 3) -> DataFrame:
    """Return each ticker's first and last ``limit`` bars, breaking timestamp ties by OHLCV values."""
    columns = ["ts", *OHLCV_COLUMNS]

    def take_bars(side: str, sort_fn) -> DataFrame:
        top_bars = top_n_per_group(
            bars, ["ticker"], [sort_fn(name) for name in columns], limit
        )
        return top_bars.select("ticker", lit(side).alias("side"), "place", *columns)

    return take_bars("head", asc).unionByName(take_bars("tail", desc))


def check_symbol_consistency(bars: DataFrame, instruments: DataFrame) -> DataFrame:
    """Return each ticker's provider symbol with counts of bars whose symbol is missing or mismatched."""
    bar_symbol = col("stated")
    counts = bars.groupBy("ticker", col("symbol").alias("stated")).agg(
        count("*").alias("bars")
    )

    def count_bars_where(condition: Column) -> Column:
        return F.sum(when(condition, col("bars")).otherwise(0))

    return (
        with_symbols(counts, instruments)
        .groupBy("ticker", "symbol", "registered")
        .agg(
            F.sum("bars").alias("bar_count"),
            count_bars_where(bar_symbol.isNull()).alias("bars_without_symbol"),
            count_bars_where(bar_symbol != col("symbol")).alias(
                "bars_with_other_symbol"
            ),
        )
    )


def find_unregistered_tickers(bars: DataFrame, instruments: DataFrame) -> DataFrame:
    """Return the tickers missing from ``instruments``, with a suggested match in ``likely_ticker``.

    The suggestion is null unless exactly one registered ticker matches, ignoring case and surrounding spaces.
    """
    normalized_ticker = upper(trim("ticker")).alias("spelling")
    ticker_lookup = instruments.groupBy(normalized_ticker).agg(
        when(count("*") == 1, F.min("ticker")).alias("likely_ticker")
    )
    return (
        bars.groupBy("ticker")
        .agg(count("*").alias("bar_count"), F.max("ts").alias("last_ts"))
        .join(instruments, "ticker", "left_anti")
        .select("*", normalized_ticker)
        .join(ticker_lookup, "spelling", "left")
        .drop("spelling")
    )
