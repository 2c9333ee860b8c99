"""Comparisons across tickers: movers, breadth, sectors and the market index."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    covar_pop,
    date_format,
    get,
    grouping_id,
    lag,
    lit,
    stddev_pop,
    to_date,
    trunc,
    try_divide,
    var_pop,
    when,
)

from marketlake.functions.numbers import finite_or_null, is_positive, percent_change
from marketlake.operators.bars import by_day, aggregate_daily_bars, get_daily_closes
from marketlake.operators.ranking import exact_median, top_n_per_group
from marketlake.operators.timeline import SLOT_MINUTES, join_as_of
from marketlake.schemas import TICKER_DAY_KEYS

# Percent changes below this magnitude are treated as floating-point noise.
FLAT = 1e-9


def compute_daily_changes(bars: DataFrame) -> DataFrame:
    """Compute the daily average close and its percent change, which is null unless both closes are positive."""
    close = col("avg_close")
    prev_close = lag("avg_close").over(by_day())
    change = when((close > 0) & (prev_close > 0), percent_change(close, prev_close))
    return aggregate_daily_bars(bars).select(
        *TICKER_DAY_KEYS, close, change.alias("pct_change")
    )


def get_top_movers(bars: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top ``limit`` gainers and top ``limit`` losers for each date."""
    abs_change = F.abs("pct_change")
    side = when(col("pct_change") > 0, "gain").otherwise("loss")
    movers = (
        compute_daily_changes(bars).filter(abs_change > FLAT).withColumn("side", side)
    )
    top_movers = top_n_per_group(
        movers, ["trade_date", "side"], [abs_change.desc(), "ticker"], limit
    )
    return top_movers.select(
        "trade_date", "side", "place", "ticker", "avg_close", "pct_change"
    )


def compute_market_breadth(bars: DataFrame) -> DataFrame:
    """Compute advancer and decliner counts, median change and the cumulative advance-decline line per date."""
    changes = compute_daily_changes(bars)
    change = col("pct_change")
    counts = changes.groupBy("trade_date").agg(
        count("*").alias("ticker_count"),
        count_if(change > FLAT).alias("advancers"),
        count_if(change < -FLAT).alias("decliners"),
        count_if(F.abs(change) <= FLAT).alias("unchanged"),
    )
    medians = exact_median(changes, ["trade_date"], "pct_change", "median_change")
    # The unpartitioned window is safe because the aggregation leaves only one row per date.
    ad_line = F.sum(col("advancers") - col("decliners")).over(
        Window.orderBy("trade_date")
    )
    return counts.join(medians, "trade_date", "left").withColumn(
        "advance_decline_line", ad_line
    )


def compute_sector_turnover(
    bars: DataFrame, instruments: DataFrame, index_ticker: str
) -> DataFrame:
    """Compute turnover by sector and month, with subtotals. The index has no tradable price and is excluded."""
    traded_bars = bars.filter(
        is_positive("close_price")
        & (col("volume") >= 0)
        & (col("ticker") != index_ticker)
    )
    monthly_totals = traded_bars.groupBy(
        "ticker", trunc(to_date("ts"), "month").alias("month")
    ).agg(
        F.sum(col("close_price") * col("volume")).alias("turnover"),
        F.sum("volume").alias("volume"),
    )
    enriched = monthly_totals.join(instruments, "ticker", "left").withColumns(
        {
            "sector": coalesce("sector", lit("unknown")),
            "month_label": date_format("month", "yyyy-MM"),
        }
    )
    grains = lit(["sector_month", "sector", "month", "total"])
    turnover_cube = enriched.cube("sector", "month_label").agg(
        get(grains, grouping_id().cast("int")).alias("grain"),
        F.sum("turnover").alias("turnover"),
        F.sum("volume").alias("total_volume"),
        count_distinct("ticker").alias("ticker_count"),
    )
    total_turnover = F.max(when(col("sector").isNull(), col("turnover")))
    share = try_divide(
        "turnover", total_turnover.over(Window.partitionBy("month_label"))
    )
    return turnover_cube.select(
        "grain",
        "sector",
        "month_label",
        "turnover",
        "total_volume",
        "ticker_count",
        share.alias("turnover_share"),
    ).fillna("all", ["sector", "month_label"])


def compute_index_beta(
    bars: DataFrame, index_ticker: str, min_pairs: int = 21
) -> DataFrame:
    """Fit a least-squares regression of each ticker's returns on the index returns over their common dates."""
    closes = get_daily_closes(bars)
    index_levels = closes.filter(col("ticker") == index_ticker).select(
        "trade_date", col("day_close").alias("level")
    )

    def simple_return(col_name: str) -> Column:
        return col(col_name) / lag(col_name).over(by_day()) - 1

    def has_variance(col_name: str) -> Column:
        return F.min(col_name) < F.max(col_name)

    # The index is safe to broadcast because it has only one row per date.
    return_pairs = (
        closes.filter(col("ticker") != index_ticker)
        .join(broadcast(index_levels), "trade_date")
        .select(
            "ticker",
            simple_return("day_close").alias("y"),
            simple_return("level").alias("x"),
        )
        .filter(col("x").isNotNull())
    )
    covariance = covar_pop("x", "y")
    beta = when(has_variance("x"), try_divide(covariance, var_pop("x")))
    correlation = try_divide(covariance, stddev_pop("x") * stddev_pop("y"))
    regressions = return_pairs.groupBy("ticker").agg(
        count("*").alias("pair_count"),
        beta.alias("beta"),
        (avg("y") - beta * avg("x")).alias("alpha"),
        when(has_variance("x") & has_variance("y"), correlation).alias("correlation"),
    )
    return regressions.filter(col("pair_count") >= min_pairs)


def attach_index_level(
    bars: DataFrame, index_ticker: str, slot_minutes: int = SLOT_MINUTES
) -> DataFrame:
    """As-of join each non-index bar to the latest index quote at or before its timestamp."""
    index_bars = bars.filter(
        (col("ticker") == index_ticker) & is_positive("close_price")
    )
    index_quotes = index_bars.groupBy("ts").agg(F.max("close_price").alias("level"))
    non_index_bars = bars.filter(col("ticker") != index_ticker).select(
        "ticker", "ts", finite_or_null("close_price").alias("close_price")
    )
    return join_as_of(non_index_bars, index_quotes, "ts", slot_minutes).select(
        *non_index_bars.columns,
        col("latest.ts").alias("index_ts"),
        col("latest.level").alias("index_close"),
        (col("close_price") / col("latest.level")).alias("relative_price"),
    )
