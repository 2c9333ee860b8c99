"""Backtest a crossover strategy: hold a symbol while its short moving average is above its long one.

Every window ends at the current row, which avoids look-ahead bias. All windows are partitioned by
symbol and ordered by date, so they share one shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    first,
    lag,
    product,
    row_number,
    struct,
    try_divide,
    when,
)

from marketlake.functions.numbers import percent_change
from marketlake.operators.bars import by_day
from marketlake.operators.indicators import compute_adjustment_factors
from marketlake.operators.refine import LONG_WINDOW_DAYS, SHORT_WINDOW_DAYS

# The short average must exceed the long by this factor, so rounding cannot trigger a signal on a flat price.
_CROSSOVER_RATIO = 1.000000001


def backtest_crossover(
    prices: DataFrame, short: int = SHORT_WINDOW_DAYS, long: int = LONG_WINDOW_DAYS
) -> DataFrame:
    """Compute daily equity curves, starting at 1, for buy-and-hold and the crossover strategy.

    Values are split-adjusted with dividends reinvested. A signal is executed at the next close with
    no transaction costs, so ``is_held`` lags it by one row and returns accrue from the row after that.
    """
    window = by_day("symbol")

    def moving_average(num_rows: int) -> Column:
        return avg("hold_value").over(window.rowsBetween(1 - num_rows, 0))

    def lag_flag(flag_col: str) -> Column:
        return lag(flag_col, default=False).over(window)

    signal = (row_number().over(window) >= long) & (
        moving_average(short) > _CROSSOVER_RATIO * moving_average(long)
    )
    growth_factor = try_divide("hold_value", lag("hold_value").over(window))
    return (
        compute_adjustment_factors(prices)
        .withColumn("worth", try_divide("day_close", product("step").over(window)))
        .filter(col("day_close").isNotNull())
        .withColumn("hold_value", try_divide("worth", first("worth").over(window)))
        .withColumn("signals", signal)
        .withColumn("is_held", lag_flag("signals"))
        .withColumn("growth", when(lag_flag("is_held"), growth_factor).otherwise(1.0))
        .withColumn("buys", col("is_held") & ~lag_flag("is_held"))
        .select(
            "symbol",
            "trade_date",
            "hold_value",
            "is_held",
            product("growth").over(window).alias("strategy_value"),
            count_if("buys").over(window).alias("trade_count"),
        )
    )


def get_final_values(backtest: DataFrame) -> DataFrame:
    """Return each symbol's final backtest values and the strategy's percentage lead over buy-and-hold."""
    last_row = F.max(
        struct("trade_date", "hold_value", "strategy_value", "trade_count")
    ).alias("last")
    final_values = backtest.groupBy("symbol").agg(last_row).select("symbol", "last.*")
    return final_values.withColumn(
        "lead_pct", percent_change("strategy_value", "hold_value")
    )
