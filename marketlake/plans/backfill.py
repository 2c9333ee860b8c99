"""Backfill registered tickers over a period or date range with strict validation, recording each outcome."""

import logging
import time
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    try_divide,
    when,
)

from marketlake import schemas
from marketlake.functions.times import timestamp_ntz_lit, utc_now
from marketlake.operators import loads
from marketlake.operators.selection import (
    DEFAULT_PERIOD,
    Tickers,
    resolve_span,
    filter_instruments,
)
from marketlake.plans.fetch import fetch
from marketlake.plans.manifest import MANIFEST_SCHEMA, land_with_manifest
from marketlake.scratch import staged
from marketlake.sources.lake import Lake
from marketlake.sources.providers import Provider
from marketlake.sources.tables import empty_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BackfillReport:
    """The result of a backfill.

    ``summary`` has the outcome counts, totals and mean timings. ``outcomes`` has one row per ticker
    and ``manifest`` has one row per ticker and date written; both are also persisted in the lake.
    """

    summary: Row | None
    outcomes: DataFrame
    manifest: DataFrame

    @property
    def succeeded(self) -> bool:
        """Whether at least one ticker was loaded or none failed."""
        return (
            self.summary is None
            or self.summary.success_count > 0
            or self.summary.failed_count == 0
        )

    @property
    def failures(self) -> DataFrame:
        """The failed tickers and their errors."""
        return loads.get_failed_loads(self.outcomes)


def backfill(
    lake: Lake,
    provider: Provider,
    instruments: DataFrame,
    tickers: Tickers = None,
    period: str = DEFAULT_PERIOD,
    *,
    start: str | None = None,
    end: str | None = None,
    as_of: date | None = None,
    run_time: datetime | None = None,
) -> BackfillReport:
    """Fetch bars in strict mode and upsert them into the raw layer by ticker and date.

    A range from ``start`` (inclusive) to ``end`` (exclusive) overrides ``period``. Unregistered
    tickers are dropped; if no tickers remain, the backfill is a no-op and returns an empty report.
    """
    run_time = run_time or utc_now()
    span = resolve_span(period, as_of or run_time.date(), start, end)
    selected_instruments = filter_instruments(instruments, tickers)
    if selected_instruments.isEmpty():
        log.warning("none of the tickers is registered; nothing to load")
        empty_dfs = (
            empty_table(lake.spark, schema)
            for schema in (schemas.LOAD_OUTCOMES, MANIFEST_SCHEMA)
        )
        return BackfillReport(None, *empty_dfs)

    download_start = time.monotonic()
    fetch_result = fetch(provider, selected_instruments, span, strict=True)
    with staged(fetch_result.bars.select(*schemas.BAR_COLUMNS)) as bars:
        download_end = time.monotonic()
        manifest = land_with_manifest(lake, bars, span.token, run_time)
    timings = (download_end - download_start, time.monotonic() - download_end)

    outcomes = _build_load_outcomes(fetch_result.calls, manifest, run_time, *timings)
    outcomes = lake.save_run_table("load_outcomes", outcomes, run_time)
    report = BackfillReport(loads.summarize_loads(outcomes).first(), outcomes, manifest)
    log.info("backfill of %s: %s", span, report.summary.asDict())
    return report


def get_tickers_to_retry(lake: Lake) -> DataFrame:
    """Return the tickers whose latest backfill into this lake failed."""
    return loads.find_failure_streaks(
        lake.run_tables("load_outcomes", schemas.LOAD_OUTCOMES)
    )


def _build_load_outcomes(
    calls: DataFrame,
    manifest: DataFrame,
    run_time: datetime,
    download_s: float,
    upload_s: float,
) -> DataFrame:
    """Build one ``LOAD_OUTCOMES`` row per ticker, splitting batch-level timings evenly across tickers."""
    write_stats = manifest.groupBy("ticker").agg(
        F.sum("records").alias("records"),
        count("*").alias("file_count"),
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
    )
    outcome = (
        when(col("error_text").isNotNull(), loads.FAILED)
        .when(col("records").isNull(), loads.EMPTY)
        .otherwise(loads.SUCCESS)
    )
    requested_count = calls.agg(count("*")).scalar()
    loaded_count = manifest.agg(count_distinct("ticker")).scalar()
    return calls.join(write_stats, "ticker", "left").select(
        lit(int(f"{run_time:%Y%m%d%H%M%S}")).alias("load_id"),
        timestamp_ntz_lit(run_time).alias("started_at"),
        "ticker",
        outcome.alias("outcome"),
        *write_stats.columns[1:],
        coalesce("download_s", try_divide(lit(download_s), requested_count)).alias(
            "download_s"
        ),
        when(outcome == loads.SUCCESS, try_divide(lit(upload_s), loaded_count)).alias(
            "upload_s"
        ),
        "error_text",
    )
