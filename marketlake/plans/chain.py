"""Run the end-to-end pipeline, from the provider to the published table."""

from datetime import date

from pyspark.sql import DataFrame

from marketlake.functions.times import utc_now
from marketlake.operators.selection import Period, Tickers, resolve_requested_tickers
from marketlake.plans.fetch import fetch
from marketlake.plans.landing import upsert_ticker_days
from marketlake.scratch import staged
from marketlake.sources.lake import Lake
from marketlake.sources.providers import Provider
from marketlake.streaming.refresh import refresh_on_arrival


def load_and_publish(
    lake: Lake,
    provider: Provider,
    instruments: DataFrame,
    tickers: Tickers = None,
    period: str = "max",
    *,
    as_of: date | None = None,
) -> DataFrame:
    """Load a period into the raw layer, run the refresh its new files trigger and return the published table."""
    span = Period(period, as_of or utc_now().date())
    with staged(
        fetch(provider, resolve_requested_tickers(instruments, tickers), span).bars
    ) as bars:
        upsert_ticker_days(lake, bars)
    refresh_on_arrival(lake).awaitTermination()
    return lake.catalog.read()
