"""Find impossible, repeated and disputed bars."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lag,
    lead,
    least,
    lit,
    product,
    struct,
    when,
)

from marketlake.functions.numbers import column, finite_or_null, is_positive
from marketlake.operators.bars import by_day, get_daily_closes
from marketlake.operators.normalize import parse_provider_bars
from marketlake.schemas import OHLCV_COLUMNS, PRICE_COLUMNS, TICKER_DAY_KEYS

CHECKS = ("missing_price", "nonpositive_price", "bad_range", "bad_volume")

_TIE_BREAK_COLUMNS = ("volume", "close_price", "open_price", "high_price", "low_price")


def add_quality_flags(bars: DataFrame) -> DataFrame:
    """Add one never-null flag for each of ``CHECKS``, true where the bar fails it."""
    prices = [finite_or_null(name) for name in PRICE_COLUMNS]
    missing = reduce(operator.or_, [price.isNull() for price in prices])
    outside = (col("high_price") < greatest(*PRICE_COLUMNS)) | (
        col("low_price") > least(*PRICE_COLUMNS)
    )
    return bars.withColumns(
        {
            "missing_price": missing,
            "nonpositive_price": coalesce(least(*prices) <= 0, lit(False)),
            "bad_range": ~missing & outside,
            "bad_volume": coalesce(col("volume") < 0, lit(True)),
        }
    )


def deduplicate(bars: DataFrame) -> DataFrame:
    """One bar per ticker and time: the most complete one, then the one with the greatest values.

    ``copies`` counts the rows merged and ``conflicting`` tells whether they differed. Being an
    aggregate, it collapses a flood of copies before the shuffle.
    """
    cleaned = bars.withColumns({name: finite_or_null(name) for name in PRICE_COLUMNS})
    filled = sum(col(name).isNotNull().cast("int") for name in OHLCV_COLUMNS)
    ranked = cleaned.select(
        "ticker", "ts", struct(filled.alias("filled"), *_TIE_BREAK_COLUMNS).alias("bar")
    )
    merged = ranked.groupBy("ticker", "ts").agg(
        F.max("bar").alias("best"),
        F.min("bar").alias("worst"),
        count("*").alias("copies"),
    )
    return merged.select(
        "ticker",
        "ts",
        *(f"best.{name}" for name in OHLCV_COLUMNS),
        "copies",
        (col("best") != col("worst")).alias("conflicting"),
    )


def reconcile_closes(
    bars: DataFrame,
    answers: DataFrame,
    instruments: DataFrame,
    tolerance: float = 0.005,
) -> DataFrame:
    """The days of registered tickers whose close is missing on one side or differs between them."""
    ours = (
        get_daily_closes(bars)
        .join(instruments.select("ticker"), "ticker")
        .withColumnRenamed("day_close", "lake_close")
    )
    theirs = (
        get_daily_closes(parse_provider_bars(answers), key="symbol")
        .join(instruments, "symbol")
        .select(*TICKER_DAY_KEYS, col("day_close").alias("provider_close"))
    )
    problem = (
        when(col("lake_close").isNull(), "missing_in_lake")
        .when(col("provider_close").isNull(), "missing_at_provider")
        .when(F.abs(col("lake_close") - col("provider_close")) > tolerance, "differs")
    )
    return (
        ours.join(theirs, TICKER_DAY_KEYS, "full")
        .select(
            *TICKER_DAY_KEYS, problem.alias("problem"), "lake_close", "provider_close"
        )
        .filter(col("problem").isNotNull())
    )


def classify_price_jumps(
    bars: DataFrame, answers: DataFrame, instruments: DataFrame, factor: float = 1.4
) -> DataFrame:
    """The daily closes that are over ``factor`` times above or below the one before, with a cause.

    It is ``split`` if the splits that the provider records since that earlier close account for the move.
    Otherwise, with splits counted, a close that the next one takes back is a ``bad_price`` and that next
    one its ``rebound``. The rest are ``unexplained``.
    """

    def is_far(one: Column | str, other: Column | str) -> Column:
        return (column(one) > factor * column(other)) | (
            column(other) > factor * column(one)
        )

    splits = parse_provider_bars(answers.filter(is_positive("stock_splits"))).groupBy(
        "symbol", "trade_date"
    )
    ratios = splits.agg(F.max("stock_splits").alias("ratio")).join(
        instruments, "symbol"
    )
    # What one share from before all splits is worth, some closes earlier or later.
    worth = {offset: lead("worth", offset).over(by_day()) for offset in (-2, -1, 0, 1)}
    cause = (
        when(~is_far(worth[-1], worth[0]), "split")
        .when(~is_far(worth[-2], worth[0]) & is_far(worth[-2], worth[-1]), "rebound")
        .when(~is_far(worth[-1], worth[1]) & is_far(worth[0], worth[1]), "bad_price")
        .otherwise("unexplained")
    )
    previous = lag("day_close").over(by_day()).alias("prev_close")
    return (
        get_daily_closes(bars)
        .unionByName(ratios.select(*TICKER_DAY_KEYS, "ratio"), allowMissingColumns=True)
        .withColumn(
            "worth",
            col("day_close") * coalesce(product("ratio").over(by_day()), lit(1.0)),
        )
        .filter(col("day_close").isNotNull())
        .select(*TICKER_DAY_KEYS, previous, "day_close", cause.alias("cause"))
        .filter(is_far("prev_close", "day_close"))
    )
