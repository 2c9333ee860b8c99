"""Build the refined layer from the raw layer, fully or incrementally, and publish it to the catalog."""

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date, datetime

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, equal_null, struct, zeroifnull

from marketlake.functions.times import is_in_dates, utc_now
from marketlake.operators.bars import aggregate_daily_bars
from marketlake.operators.refine import (
    WARMUP_DAYS,
    recompute_after_deletes,
    refine,
    refine_incrementally,
    with_year_month,
)
from marketlake.schemas import TICKER_DAY_KEYS
from marketlake.scratch import staged
from marketlake.sources.catalog import TableConflictError
from marketlake.sources.history import history_around
from marketlake.sources.lake import Lake

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RefineReport:
    """Row counts for a rebuild. The data files are written even if ``catalog_error`` is set."""

    rows_read: int
    rows_written: int
    catalog_error: str | None = None


def rebuild_refined(
    lake: Lake, arrival_date: date | None = None, run_time: datetime | None = None
) -> RefineReport:
    """Rebuild the refined layer from the entire raw layer.

    ``arrival_date`` identifies the partition that triggered the run. It is not a filter, because every
    indicator depends on earlier days. The new output is fully staged before the overwrite, so existing
    data survives a read or write error. An empty raw layer leaves the refined layer unchanged.
    """
    log.info(
        "rebuilding %s for the arrival of %s",
        lake.refined.path,
        arrival_date or "any date",
    )
    with staged(
        refine(lake.raw.read(), run_time or utc_now()), compression="zstd"
    ) as refined:
        rows_read, rows_written = refined.agg(
            zeroifnull(F.sum("bar_count")), count("*")
        ).first()
        if not rows_written:
            log.warning("%s holds no bars; nothing was written", lake.raw.path)
            return RefineReport(0, 0)
        lake.refined.overwrite(refined)
    report = RefineReport(rows_read, rows_written, publish(lake))
    log.info("%s", report)
    return report


def renew_refined(
    lake: Lake, daily_bars: DataFrame, run_time: datetime | None = None
) -> None:
    """Upsert new or corrected daily bars into the refined layer and recompute subsequent rows.

    Only partitions with changed values are rewritten, and only the months in ``daily_bars`` are
    synced to the catalog. Idempotent: a rerun with the same input writes nothing.
    """
    _upsert_refined_days(lake, daily_bars, run_time or utc_now())
    publish(lake, lake.refined.periods_of(with_year_month(daily_bars)))


def refresh_dates(
    lake: Lake, dates: Sequence[date], run_time: datetime | None = None
) -> None:
    """Sync the refined layer with the current raw data for the given dates.

    Each date is reread in full, so it does not matter whether its files were added, replaced
    or compacted. A full rebuild runs only if the layer has never been completely built.
    """
    run_time = run_time or utc_now()
    months = {(day.year, day.month) for day in dates}
    if not lake.refined.is_built():
        rebuild_refined(lake, run_time=run_time)
        return
    lake.refined.recover()
    daily_bars = aggregate_daily_bars(lake.raw.read((day,) for day in dates))
    value_struct = struct(
        [name for name in daily_bars.columns if name not in TICKER_DAY_KEYS]
    )
    existing_rows = lake.refined.read(months).filter(is_in_dates("trade_date", dates))
    old_values = existing_rows.select(*TICKER_DAY_KEYS, value_struct.alias("old"))
    comparison = daily_bars.select(*TICKER_DAY_KEYS, value_struct.alias("new")).join(
        old_values, TICKER_DAY_KEYS, "full"
    )
    with staged(
        comparison.filter(~equal_null("new", "old")).select(*TICKER_DAY_KEYS, "new.*")
    ) as changes:
        change_count, upsert_count = changes.agg(count("*"), count("bar_count")).first()
        if upsert_count < change_count:
            _delete_refined_days(
                lake,
                changes.filter(col("bar_count").isNull()).select(TICKER_DAY_KEYS),
                run_time,
            )
        if upsert_count:
            _upsert_refined_days(
                lake, changes.filter(col("bar_count").isNotNull()), run_time
            )
    publish(lake, months)


def publish(lake: Lake, months: Iterable[tuple] | None = None) -> str | None:
    """Sync the refined layer, or only ``months``, to the catalog. Catalog errors are returned, not raised."""
    try:
        lake.catalog.sync(months)
    except (PySparkException, Py4JJavaError, OSError, TableConflictError) as error:
        log.error(
            "the refined files are in place but %s is not updated: %s",
            lake.catalog.name,
            error,
        )
        return str(error)
    return None


def _upsert_refined_days(lake: Lake, daily_bars: DataFrame, run_time: datetime) -> None:
    lake.refined.recover()
    with (
        history_around(lake.refined, daily_bars, WARMUP_DAYS) as history,
        staged(
            refine_incrementally(history, daily_bars, run_time), compression="zstd"
        ) as updates,
    ):
        log.info(
            "renewed refined rows in %d months",
            len(lake.refined.upsert(updates, TICKER_DAY_KEYS)),
        )


def _delete_refined_days(lake: Lake, days: DataFrame, run_time: datetime) -> None:
    """Delete days no longer in the raw layer. The delete runs last so a retry can still detect them."""
    remaining_rows = (
        lake.refined.read()
        .join(days, "ticker", "left_semi")
        .join(days, TICKER_DAY_KEYS, "left_anti")
    )
    with staged(recompute_after_deletes(remaining_rows, run_time)) as updates:
        lake.refined.upsert(updates, TICKER_DAY_KEYS)
    lake.refined.remove(with_year_month(days))
