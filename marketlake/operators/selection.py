"""Select tickers from the registry, and filter dates by look-back period or explicit range."""

import re
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, timedelta

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    row_number,
    sequence,
    trunc,
    when,
)

from marketlake.functions.times import trade_date
from marketlake.operators.joins import join_lookup
from marketlake.schemas import BAR_COLUMNS

# The look-back periods that providers accept, with their lengths in observed days or in months.
DAY_PERIODS = {"5d": 5, "10d": 10}
MONTH_PERIODS = {"1mo": 1, "3mo": 3, "6mo": 6, "1y": 12, "2y": 24, "5y": 60, "10y": 120}
PERIODS = (*DAY_PERIODS, *MONTH_PERIODS, "ytd", "max")
DEFAULT_PERIOD = "1mo"

# Start date for full-history requests.
EARLIEST_DATE = date(1900, 1, 1)

Tickers = DataFrame | Iterable[str] | None


@dataclass(frozen=True)
class Period:
    """A look-back period from ``PERIODS`` that ends on ``as_of`` (inclusive)."""

    token: str
    as_of: date

    def __post_init__(self):
        if self.token not in PERIODS:
            raise ValueError(
                f"unknown period {self.token!r}; choose from {', '.join(PERIODS)}"
            )

    def requests(self, symbols: DataFrame) -> DataFrame:
        """Build provider requests, with dates relative to ``as_of`` rather than the provider's current date."""
        return _build_requests(
            symbols, self._start(), lit(self.as_of) + 1, DAY_PERIODS.get(self.token, 0)
        )

    def condition(self) -> Column:
        """Return the filter predicate on ``trade_date``. Day-based periods also require a ``recency`` column."""
        day = col("trade_date")
        if self.token in DAY_PERIODS:
            in_lookback = col("recency") <= DAY_PERIODS[self.token]
        else:
            in_lookback = lit(True) if self.token == "max" else day >= self._start()
        return in_lookback & (day <= self.as_of)

    def _start(self) -> Column:
        """Return the start date. Day-based periods are padded enough to cover a symbol that trades daily."""
        as_of = lit(self.as_of)
        if self.token in DAY_PERIODS:
            return as_of - (2 * DAY_PERIODS[self.token] + 7)
        if self.token in MONTH_PERIODS:
            return add_months(as_of, -MONTH_PERIODS[self.token]) + 1
        return trunc(as_of, "year") if self.token == "ytd" else lit(EARLIEST_DATE)

    def select(self, df: DataFrame, key: str) -> DataFrame:
        """Filter to rows whose ``trade_date`` is in the period. Observed days are counted per ``key``."""
        if self.token not in DAY_PERIODS:
            return df.filter(self.condition())
        ranked_days = _with_recency_rank(
            df.select(key, "trade_date").distinct(), key, self.as_of
        )
        selected = join_lookup(
            df, ranked_days.filter(self.condition()), [key, "trade_date"], "left_semi"
        )
        return selected.select(df.columns)


@dataclass(frozen=True)
class DateRange:
    """A date range from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: date
    end: date
    token = "custom"

    def __post_init__(self):
        if self.start >= self.end:
            raise ValueError(f"the start {self.start} is not before the end {self.end}")

    @classmethod
    def parse(cls, start: str | None, end: str | None) -> "DateRange":
        """Parse a range from two ``YYYY-MM-DD`` strings. Both are required."""
        return cls(parse_date(start), parse_date(end))

    @classmethod
    def single_day(cls, day: str) -> "DateRange":
        """Create a one-day range from a ``YYYY-MM-DD`` string."""
        start = parse_date(day)
        return cls(start, start + timedelta(days=1))

    def requests(self, symbols: DataFrame) -> DataFrame:
        """Build provider requests for this range."""
        return _build_requests(symbols, lit(self.start), lit(self.end))

    def select(self, df: DataFrame, key: str) -> DataFrame:
        """Filter to rows whose ``trade_date`` is in the range, regardless of ``key``."""
        return df.filter(
            (col("trade_date") >= self.start) & (col("trade_date") < self.end)
        )


@dataclass(frozen=True)
class SymbolRanges:
    """Per-symbol date ranges, as rows of ``symbol``, ``start`` (inclusive) and ``end`` (exclusive)."""

    ranges: DataFrame

    def requests(self, symbols: DataFrame) -> DataFrame:
        """Build provider requests, merging overlapping ranges to avoid fetching duplicate bars."""
        window = Window.partitionBy("symbol").orderBy("trade_date")
        days = self._days().join(symbols, "symbol", "left_semi")
        island_key = col("trade_date") - row_number().over(window)
        islands = days.withColumn("run", island_key).groupBy("symbol", "run")
        merged_ranges = islands.agg(
            F.min("trade_date").alias("first"), F.max("trade_date").alias("last")
        )
        return _build_requests(merged_ranges, col("first"), col("last") + 1)

    def select(self, df: DataFrame, key: str) -> DataFrame:
        """Filter to rows whose ``trade_date`` is in a range for their symbol. ``key`` is the symbol column."""
        days = self._days().withColumnRenamed("symbol", key)
        return join_lookup(df, days, days.columns, "left_semi").select(df.columns)

    def _days(self) -> DataFrame:
        dates = explode(sequence("start", col("end") - 1)).alias("trade_date")
        return self.ranges.select("symbol", dates).distinct()


Span = Period | DateRange | SymbolRanges


def parse_date(text: str | None) -> date:
    """Parse a valid ``YYYY-MM-DD`` date, raising ``ValueError`` for any other input."""
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        raise ValueError(f"expected a date as YYYY-MM-DD, got {text!r}")
    return date.fromisoformat(text)


def resolve_span(period: str, as_of: date, start: str | None, end: str | None) -> Span:
    """Return an explicit date range if either bound is given, otherwise the look-back period."""
    return (
        Period(period, as_of)
        if start is None and end is None
        else DateRange.parse(start, end)
    )


def filter_instruments(instruments: DataFrame, tickers: Tickers = None) -> DataFrame:
    """Return the registry rows for the given tickers (all by default). Unknown tickers are dropped."""
    if tickers is None:
        return instruments
    return instruments.join(
        to_ticker_df(instruments.sparkSession, tickers), "ticker", "left_semi"
    )


def resolve_requested_tickers(
    instruments: DataFrame, tickers: Tickers = None
) -> DataFrame:
    """Return the given tickers (all registered ones by default) with their provider symbols."""
    if tickers is None:
        return instruments
    return with_symbols(to_ticker_df(instruments.sparkSession, tickers), instruments)


def to_ticker_df(spark: SparkSession, tickers: DataFrame | Iterable[str]) -> DataFrame:
    """Build a DataFrame of distinct tickers from a list of names or a DataFrame with a ``ticker`` column."""
    if not isinstance(tickers, DataFrame):
        names = [tickers] if isinstance(tickers, str) else list(tickers)
        tickers = spark.createDataFrame(
            pa.table({"ticker": pa.array(names, pa.string())})
        )
    return tickers.select("ticker").distinct()


def with_symbols(df: DataFrame, instruments: DataFrame) -> DataFrame:
    """Add the provider ``symbol`` and a ``registered`` flag. If unregistered, the symbol defaults to the ticker."""
    joined = df.join(instruments.select("ticker", "symbol"), "ticker", "left")
    flagged = joined.withColumn("registered", col("symbol").isNotNull())
    return flagged.withColumn("symbol", coalesce("symbol", "ticker"))


def get_available_tickers(instruments: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the registered tickers, plus any provider symbols missing from the registry as extra tickers."""
    known_names = instruments.select(explode(array("ticker", "symbol")).alias("ticker"))
    provider_symbols = responses.select(col("symbol").alias("ticker")).distinct()
    return instruments.select("ticker").unionByName(
        provider_symbols.join(known_names, "ticker", "left_anti")
    )


def select_bars(
    bars: DataFrame, instruments: DataFrame, span: Span, tickers: Tickers = None
) -> DataFrame:
    """Return the bars for registered tickers within a span.

    Raw-layer bars already have the ``trade_date`` partition column, which enables partition pruning.
    """
    dated_bars = (
        bars
        if "trade_date" in bars.columns
        else bars.withColumn("trade_date", trade_date())
    )
    selected_instruments = filter_instruments(instruments, tickers)
    selected_bars = join_lookup(
        span.select(dated_bars, "ticker"), selected_instruments, ["ticker"], "left_semi"
    )
    return selected_bars.select(*BAR_COLUMNS, "trade_date")


def compute_period_coverage(
    bars: DataFrame, as_of: date, tokens: Iterable[str] = PERIODS
) -> DataFrame:
    """Compute the bar count, day count and date range per symbol and look-back period."""
    period_matches = [when(Period(token, as_of).condition(), token) for token in tokens]
    daily_counts = bars.groupBy("symbol", "trade_date").agg(
        count("*").alias("bar_count")
    )
    return (
        _with_recency_rank(daily_counts, "symbol", as_of)
        .withColumn("period_token", explode(array(*period_matches)))
        .filter(col("period_token").isNotNull())
        .groupBy("symbol", "period_token")
        .agg(
            F.sum("bar_count").alias("bar_count"),
            count("*").alias("day_count"),
            F.min("trade_date").alias("first_date"),
            F.max("trade_date").alias("last_date"),
        )
    )


def _build_requests(
    symbols: DataFrame, start: Column, end: Column, min_dates: int = 0
) -> DataFrame:
    min_dates_col = lit(min_dates).alias("fewest_dates")
    return symbols.select(
        "symbol", start.alias("start"), end.alias("end"), min_dates_col
    )


def _with_recency_rank(days: DataFrame, key: str, as_of: date) -> DataFrame:
    recency_window = Window.partitionBy(key).orderBy(desc("trade_date"))
    days_to_date = days.filter(col("trade_date") <= as_of)
    return days_to_date.withColumn("recency", row_number().over(recency_window))
