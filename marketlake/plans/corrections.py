"""Apply deliveries of late-arriving and corrected data to the raw and refined layers."""

import logging
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, to_date

from marketlake.operators.bars import aggregate_daily_bars
from marketlake.operators.deliveries import (
    get_bars_for_versions,
    get_latest_versions,
    filter_newer_versions,
)
from marketlake.operators.refine import with_year_month
from marketlake.plans.landing import upsert_ticker_days
from marketlake.plans.refine import rebuild_refined, renew_refined
from marketlake.schemas import TICKER_DAY_KEYS
from marketlake.scratch import staged
from marketlake.sources.lake import Lake

log = logging.getLogger(__name__)


def apply_raw_corrections(lake: Lake, deliveries: DataFrame) -> list[date]:
    """Upsert the latest version of each delivered ticker-day into the raw layer and return the affected dates."""
    with staged(
        get_bars_for_versions(deliveries, get_latest_versions(deliveries))
    ) as bars:
        return upsert_ticker_days(lake, bars)


def apply_refined_corrections(
    lake: Lake, deliveries: DataFrame, run_time: datetime | None = None
) -> DataFrame:
    """Upsert deliveries into the refined layer and return each ticker's rows from its earliest corrected date."""
    with staged(
        aggregate_daily_bars(
            get_bars_for_versions(deliveries, get_latest_versions(deliveries))
        )
    ) as daily_bars:
        renew_refined(lake, daily_bars, run_time)
        (min_date,) = daily_bars.agg(F.min("trade_date")).first()
    months = [
        month
        for month in lake.refined.periods()
        if min_date and month >= (min_date.year, min_date.month)
    ]
    start_dates = deliveries.groupBy("ticker").agg(
        to_date(F.min("ts")).alias("renewed_from")
    )
    refreshed = lake.refined.read(months).join(start_dates, "ticker")
    return refreshed.filter(col("trade_date") >= col("renewed_from")).drop(
        "renewed_from"
    )


def apply_deliveries(
    lake: Lake, deliveries: DataFrame, run_time: datetime | None = None
) -> None:
    """Update both layers with the delivered ticker-day versions that are newer than those already applied.

    This tolerates out-of-order and duplicate deliveries. Versions are marked as applied last, so
    retrying an interrupted run repeats every step, and each step is idempotent.
    """
    ledger = lake.applied_deliveries
    is_built = lake.refined.is_built()
    incoming_versions = with_year_month(get_latest_versions(deliveries))
    with staged(
        filter_newer_versions(
            incoming_versions, ledger.read(ledger.periods_of(incoming_versions))
        )
    ) as updates:
        if updates.isEmpty():
            log.info("no delivered day is newer than the lake's")
            return
        with staged(get_bars_for_versions(deliveries, updates)) as bars:
            upsert_ticker_days(lake, bars)
            if is_built:
                renew_refined(lake, aggregate_daily_bars(bars), run_time)
            else:
                rebuild_refined(lake, run_time=run_time)
        ledger.upsert(updates, TICKER_DAY_KEYS)
