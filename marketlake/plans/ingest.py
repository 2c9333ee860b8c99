"""Routine ingestion: fetch recent bars, write snapshots and upsert the bars into the raw layer."""

import logging
from dataclasses import dataclass, field
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from marketlake.functions.times import utc_now
from marketlake.operators.selection import (
    DEFAULT_PERIOD,
    Period,
    Tickers,
    resolve_requested_tickers,
)
from marketlake.plans.fetch import fetch
from marketlake.plans.landing import upsert_ticker_days
from marketlake.scratch import staged
from marketlake.sources.lake import Lake
from marketlake.sources.providers import Provider
from marketlake.sources.snapshots import write_csv_snapshot, write_parquet_snapshot

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestReport:
    """Statistics and output locations for an ingestion run.

    ``succeeded`` is false if no bars were fetched. ``failures`` lists each ticker that was skipped
    because its provider call failed, along with the error.
    """

    succeeded: bool
    failures: DataFrame = field(repr=False)
    rows: int
    tickers: int
    first_ts: datetime | None
    last_ts: datetime | None
    snapshots: tuple[str, ...] = ()
    dates_landed: tuple[date, ...] = ()


def ingest(
    lake: Lake,
    provider: Provider,
    instruments: DataFrame,
    tickers: Tickers = None,
    period: str = DEFAULT_PERIOD,
    *,
    land: bool = True,
    as_of: date | None = None,
    run_time: datetime | None = None,
) -> IngestReport:
    """Ingest a period of bars for the given tickers (all registered ones by default).

    For unregistered tickers, the ticker is used as the provider symbol. Snapshots are written
    first, so they exist even if the raw-layer write fails or ``land`` is false. Bars are upserted
    by ticker and date, so the raw-layer write is idempotent.
    """
    run_time = run_time or utc_now()
    span = Period(period, as_of or run_time.date())
    fetch_result = fetch(
        provider, resolve_requested_tickers(instruments, tickers), span
    )
    with staged(fetch_result.bars) as bars:
        stats = bars.agg(
            count("*"), count_distinct("ticker"), F.min("ts"), F.max("ts")
        ).first()
        if not stats[0]:
            log.error("the provider gave no bars for %s; nothing was written", span)
            return IngestReport(False, fetch_result.failures, *stats)
        base_path = lake.run_path("snapshots", "bars", run_time)
        snapshot_paths = (f"{base_path}.parquet", f"{base_path}.csv")
        write_parquet_snapshot(bars, snapshot_paths[0])
        write_csv_snapshot(bars, snapshot_paths[1])
        dates_landed = upsert_ticker_days(lake, bars) if land else []
    report = IngestReport(
        True, fetch_result.failures, *stats, snapshot_paths, tuple(dates_landed)
    )
    log.info("%s", report)
    return report
