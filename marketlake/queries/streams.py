"""Build each streaming job's table by replaying historical data, and return its final state.

The data is replayed in several out-of-order batches. The job stops after each batch and
restarts from its checkpoint.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from marketlake.functions.times import trade_date
from marketlake.plans.landing import append_bars
from marketlake.plans.refine import rebuild_refined
from marketlake.queries.defaults import TODAY
from marketlake.scratch import new_scratch_path
from marketlake.sources.lake import Lake, Layout
from marketlake.sources.tables import read_table
from marketlake.streaming import arrivals, bars, refresh
from marketlake.streaming.replay import ReplayFeed, create_file_feed, replay
from marketlake.streaming.runner import StreamWorkspace

# The key columns that identify a message in each table's feed.
MESSAGE_KEYS = {
    "raw_bars": ["ticker", "ts"],
    "bar_deliveries": ["file_path"],
    "lake_files": ["file_path"],
    "upload_log": ["file_path", "extracted_at"],
    "arrival_events": ["event_id"],
}


def stream_refresh_refined(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refresh the published table as the raw files for each date arrive, and return it."""
    lake = Lake.scratch(spark, Layout.BY_MONTH)
    feed = ReplayFeed(
        read_table(spark, sf_dir, "raw_bars"),
        [trade_date()],
        partial(append_bars, lake),
    )
    replay(partial(refresh.refresh_on_arrival, lake), feed)
    return lake.catalog.read().drop("processed_at")


def stream_late_corrections(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge a stream of late and corrected days into the published table, and return it."""
    lake = Lake.scratch(spark, Layout.BY_BUCKET)
    append_bars(lake, read_table(spark, sf_dir, "raw_bars"))
    rebuild_refined(lake)
    feed, deliveries = _create_inbox(spark, sf_dir, "bar_deliveries")
    replay(partial(refresh.correct_on_delivery, lake, deliveries), feed)
    return lake.catalog.read().drop("processed_at")


def stream_daily_bars(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally aggregate a stream of bars into daily bars for each ticker."""
    workspace, (feed, stream) = _create_stream_home(spark), _create_inbox(
        spark, sf_dir, "raw_bars"
    )
    replay(partial(bars.keep_daily_bars, workspace, stream), feed)
    return bars.daily_table(workspace).read()


def stream_price_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return alerts for moves over 10% between consecutive bars, except those retracted by late bars."""
    workspace, (feed, stream) = _create_stream_home(spark), _create_inbox(
        spark, sf_dir, "raw_bars"
    )
    replay(partial(bars.keep_price_alerts, workspace, stream), feed)
    return bars.read_active_alerts(workspace)


def stream_new_files(
    spark: SparkSession, sf_dir: str, today: date = TODAY
) -> DataFrame:
    """Return one row per Parquet object detected under the raw prefix, with its partition date."""
    workspace, (feed, stream) = _create_stream_home(spark), _create_inbox(
        spark, sf_dir, "lake_files"
    )
    replay(partial(arrivals.note_new_files, workspace, stream, today), feed)
    return arrivals.read_seen_files(workspace)


def stream_unique_arrivals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate notifications to one row per file write."""
    workspace, (feed, stream) = _create_stream_home(spark), _create_inbox(
        spark, sf_dir, "arrival_events"
    )
    replay(partial(arrivals.collapse_notices, workspace, stream), feed)
    return arrivals.write_events_table(workspace).read()


def stream_arrival_bursts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sessionize each trigger's calls into bursts that need only one refresh each."""
    workspace, (feed, stream) = _create_stream_home(spark), _create_inbox(
        spark, sf_dir, "arrival_events"
    )
    replay(partial(arrivals.track_bursts, workspace, stream), feed)
    return arrivals.read_current_bursts(workspace)


def stream_unconfirmed_uploads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join each upload to its confirming notification, flagging uploads not confirmed in time."""
    workspace = _create_stream_home(spark)
    upload_feed, uploads = _create_inbox(spark, sf_dir, "upload_log")
    event_feed, events = _create_inbox(spark, sf_dir, "arrival_events")
    replay(
        partial(arrivals.match_uploads, workspace, uploads, events),
        upload_feed,
        event_feed,
    )
    return arrivals.confirmation_table(workspace).read()


def _create_stream_home(spark: SparkSession) -> StreamWorkspace:
    return StreamWorkspace(spark, new_scratch_path(spark, "stream"))


def _create_inbox(
    spark: SparkSession, sf_dir: str, table: str
) -> tuple[ReplayFeed, DataFrame]:
    return create_file_feed(
        read_table(spark, sf_dir, table),
        MESSAGE_KEYS[table],
        new_scratch_path(spark, "inbox"),
    )
