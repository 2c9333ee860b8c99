"""Download bars per symbol, as of any date, without reading from or writing to a lake."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from marketlake.functions.times import utc_now
from marketlake.operators.selection import (
    DEFAULT_PERIOD,
    Period,
    Tickers,
    resolve_requested_tickers,
)
from marketlake.plans.fetch import fetch
from marketlake.sources.providers import Provider

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DownloadResult:
    """``rows`` has each ticker's bars or the reason it has none. ``succeeded`` is true if any bar was fetched."""

    succeeded: bool
    rows: DataFrame


def download(
    provider: Provider,
    instruments: DataFrame,
    tickers: Tickers = None,
    period: str = DEFAULT_PERIOD,
    as_of: date | None = None,
) -> DownloadResult:
    """Fetch the period ending on ``as_of`` for the given tickers (all registered ones by default)."""
    span = Period(period, as_of or utc_now().date())
    fetch_result = fetch(
        provider, resolve_requested_tickers(instruments, tickers), span
    )
    succeeded = not fetch_result.bars.isEmpty()
    if not succeeded:
        log.error("the provider gave no bars for %s", span)
    return DownloadResult(succeeded, fetch_result.outcomes)
