"""Daily sector price indices, rebalanced monthly by the previous month's turnover."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_or,
    col,
    count,
    lag,
    last_day,
    lead,
    least,
    max_by,
    posexplode,
    product,
    sequence,
    trunc,
    when,
    year,
)

from marketlake.functions.aggregates import latest
from marketlake.functions.numbers import is_positive
from marketlake.functions.times import trade_date
from marketlake.operators.bars import by_day


def compute_sector_levels(
    bars: DataFrame, instruments: DataFrame, base_level: float = 100.0
) -> DataFrame:
    """Compute each sector's ``index_level`` and ``member_count`` for dates on which a constituent has a close.

    A month's constituents are the sector's tickers with turnover in the previous month, weighted by it.
    The index is chain-linked: the sector's last level from an earlier month is multiplied by the weighted
    mean growth since that month's last close. A constituent that stops trading has its price forward-filled.
    Only bars that close within a positive, finite low-high range are used, and there is no look-ahead.
    """
    constituents = _compute_daily_growth(bars).join(
        instruments.select("ticker", "sector").dropna(), "ticker"
    )
    sector_days = constituents.groupBy("sector", "trade_date").agg(
        count("*").alias("member_count"),
        (F.sum(col("weight") * col("growth")) / F.sum("weight")).alias("growth"),
        bool_or("has_traded").alias("has_traded"),
    )
    window = by_day("sector")
    month = trunc("trade_date", "month")
    link_factor = when(
        lag(month).over(window) < month, lag("growth").over(window)
    ).otherwise(1.0)
    level = base_level * product("link").over(window) * col("growth")
    linked = sector_days.filter("has_traded").withColumn("link", link_factor)
    return linked.select(
        "sector", "trade_date", "member_count", level.alias("index_level")
    )


def _compute_daily_growth(bars: DataFrame) -> DataFrame:
    """Compute each ticker's ``weight`` and ``growth`` for every calendar day of the months it is a constituent."""
    low, close, high, volume = map(
        col, ("low_price", "close_price", "high_price", "volume")
    )
    valid_bars = bars.filter(
        is_positive(low) & is_positive(high) & close.between(low, high)
    )
    closes = valid_bars.groupBy("ticker", trade_date()).agg(
        latest(close).alias("day_close"),
        F.sum(when(volume > 0, close * volume)).alias("turnover"),
    )
    fill_end = least(
        lead("trade_date").over(by_day()) - 1, last_day(add_months("trade_date", 1))
    )
    filled = closes.withColumn("dates", sequence("trade_date", fill_end)).select(
        "ticker",
        "day_close",
        "turnover",
        posexplode("dates").alias("age", "trade_date"),
    )

    has_traded = col("age") == 0
    month_number = 12 * year("trade_date") + F.month("trade_date")
    prev_month_window = (
        Window.partitionBy("ticker").orderBy(month_number).rangeBetween(-1, -1)
    )
    return filled.select(
        "ticker",
        "trade_date",
        has_traded.alias("has_traded"),
        F.sum(when(has_traded, col("turnover")))
        .over(prev_month_window)
        .alias("weight"),
        (
            col("day_close") / max_by("day_close", "trade_date").over(prev_month_window)
        ).alias("growth"),
    ).filter(col("weight") > 0)
