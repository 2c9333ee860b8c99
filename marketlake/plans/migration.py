"""Migrate a lake written by the legacy pandas loaders, with a compatibility view for existing SQL."""

import logging
from contextlib import ExitStack
from datetime import datetime

from marketlake.functions.times import EXCHANGE_ZONE
from marketlake.plans.landing import upsert_ticker_days
from marketlake.plans.refine import rebuild_refined
from marketlake.scratch import staged
from marketlake.sources.lake import Lake
from marketlake.sources.legacy import PORTUGUESE_REFINED_COLUMNS
from marketlake.sources.pandas_files import read_pandas_files
from marketlake.sources.snapshots import read_parquet_snapshot

log = logging.getLogger(__name__)

PORTUGUESE_VIEW = "cotacoes_diarias"


def migrate(
    lake: Lake,
    raw_folder: str | None = None,
    snapshot_path: str | None = None,
    *,
    zone: str = EXCHANGE_ZONE,
    view: str = PORTUGUESE_VIEW,
    run_time: datetime | None = None,
) -> str:
    """Import a legacy raw folder, snapshot or both, rebuild the refined layer and return the view name.

    The view exposes the legacy Portuguese column names. Source files are never modified and are all staged
    before any write, so an unreadable file leaves the lake unchanged. Bars are upserted by ticker and date,
    with the snapshot taking precedence, so overlapping sources and reruns create no duplicates.
    """
    if raw_folder is None and snapshot_path is None:
        raise ValueError("give an old raw folder, an old snapshot or both")
    sources = []
    if raw_folder is not None:
        sources.append(read_pandas_files(lake.spark, raw_folder, zone, "*.parquet"))
    if snapshot_path is not None:
        sources.append(read_parquet_snapshot(lake.spark, snapshot_path, zone))
    with ExitStack() as stack:
        for bars in [stack.enter_context(staged(source)) for source in sources]:
            upsert_ticker_days(lake, bars)
    log.info(
        "migrated into %s: %s", lake.root, rebuild_refined(lake, run_time=run_time)
    )
    return lake.catalog.create_view(view, PORTUGUESE_REFINED_COLUMNS)
