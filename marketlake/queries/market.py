"""Market-wide queries: movers, breadth, sectors, the index and approximate aggregates."""

from pyspark.sql import DataFrame, SparkSession

from marketlake.operators import market, sketches
from marketlake.operators.sector_indices import compute_sector_levels
from marketlake.queries.defaults import MARKET_INDEX
from marketlake.sources.tables import read_table


def top_movers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten gainers and top ten losers for each day."""
    return market.get_top_movers(read_table(spark, sf_dir, "raw_bars"))


def market_breadth(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute daily advancer and decliner counts and the cumulative advance-decline line."""
    return market.compute_market_breadth(read_table(spark, sf_dir, "raw_bars"))


def sector_turnover(
    spark: SparkSession, sf_dir: str, index: str = MARKET_INDEX
) -> DataFrame:
    """Aggregate turnover by sector and month, with subtotals and share of total."""
    bars = read_table(spark, sf_dir, "raw_bars")
    return market.compute_sector_turnover(
        bars, read_table(spark, sf_dir, "instruments"), index
    )


def sector_indices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute daily chain-linked sector price indices (base 100), reweighted monthly by turnover."""
    return compute_sector_levels(
        read_table(spark, sf_dir, "raw_bars"), read_table(spark, sf_dir, "instruments")
    )


def index_beta(
    spark: SparkSession, sf_dir: str, index: str = MARKET_INDEX
) -> DataFrame:
    """Compute each ticker's beta against the market index."""
    return market.compute_index_beta(read_table(spark, sf_dir, "raw_bars"), index)


def index_level_at_bar(
    spark: SparkSession, sf_dir: str, index: str = MARKET_INDEX
) -> DataFrame:
    """Join each bar to the latest market index level as of its timestamp."""
    return market.attach_index_level(read_table(spark, sf_dir, "raw_bars"), index)


def approx_return_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the tail quantiles and median of each ticker's per-bar returns, for risk limits."""
    return sketches.return_quantiles(read_table(spark, sf_dir, "raw_bars"))


def approx_active_tickers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate daily, trailing 30-day and cumulative distinct counts of traded tickers."""
    return sketches.active_tickers(read_table(spark, sf_dir, "raw_bars"))


def approx_heavy_tickers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find each month's heavy-hitter tickers to detect feeds that send excessive rows."""
    return sketches.heavy_tickers(read_table(spark, sf_dir, "raw_bars"))
