"""Streaming jobs for file arrivals: new objects, duplicate notifications, call bursts and unconfirmed uploads."""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    current_date,
    explode,
    greatest,
    lit,
    substring,
)
from pyspark.sql.streaming import StreamingQuery

from marketlake.functions.times import EPOCH, timestamp_ntz_lit, parse_timestamp_ntz
from marketlake.operators import arrivals
from marketlake.operators.inventory import get_raw_data_files
from marketlake.operators.joins import join_lookup
from marketlake.scratch import staged
from marketlake.sources.timed import TimePartitionedTable
from marketlake.streaming.runner import StreamWorkspace

NEW_FILES = "file_path string, partition_date string, size_bytes bigint, modified_at timestamp_ntz"
WRITES = """
    bucket string, file_key string, event_time string, first_received_at timestamp_ntz,
    notice_count bigint"""
CALL_SLOTS = """
    function_name string, slot_start timestamp_ntz, first_call timestamp_ntz,
    last_call timestamp_ntz, calls bigint, first_event_id bigint"""
FILE_EVENTS = "file_path string, seen_at timestamp_ntz, is_upload boolean"
CONFIRMATIONS = """
    file_path string, extracted_at timestamp_ntz, confirmed_at timestamp_ntz, unconfirmed boolean"""


def note_new_files(
    home: StreamWorkspace, objects: DataFrame, today: date | None = None
) -> StreamingQuery:
    """Record each raw Parquet file from a stream of created objects in a table, exactly once.

    Paths without a partition date use ``today``, which defaults to the date the batch runs.
    """
    new_files = get_raw_data_files(objects, current_date() if today is None else today)
    return home.start(
        new_files.writeStream.format("parquet").option("path", home.path("new_files"))
    )


def read_seen_files(home: StreamWorkspace) -> DataFrame:
    """Read the table of files recorded by ``note_new_files``."""
    return home.spark.read.schema(NEW_FILES).parquet(home.path("new_files"))


def write_events_table(home: StreamWorkspace) -> TimePartitionedTable:
    """Return the output table of ``collapse_notices``. Events without a valid date share a partition."""
    event_date = parse_timestamp_ntz(substring("event_time", 1, len("YYYY-MM-DD")))
    keys = ["bucket", "file_key", "event_time"]
    return home.table(
        "writes", WRITES, greatest(event_date, timestamp_ntz_lit(EPOCH)), keys
    )


def collapse_notices(home: StreamWorkspace, events: DataFrame) -> StreamingQuery:
    """Deduplicate notifications to one row per file write, no matter how late duplicates arrive."""
    return home.for_each_batch(
        arrivals.deduplicate_writes(events), write_events_table(home).store
    )


def track_bursts(home: StreamWorkspace, events: DataFrame) -> StreamingQuery:
    """Aggregate each function's calls into five-minute buckets for ``read_current_bursts``.

    Bucketing spreads a hot function's state over many keys, and a late call that merges two bursts
    updates one bucket instead of retracting both bursts.
    """
    return home.for_each_batch(arrivals.bucket_calls(events), _slot_table(home).store)


def read_current_bursts(home: StreamWorkspace) -> DataFrame:
    """Sessionise all calls recorded by ``track_bursts`` into bursts, including ongoing ones."""
    return arrivals.sessionise_calls(_slot_table(home).read())


def confirmation_table(home: StreamWorkspace) -> TimePartitionedTable:
    """Return the output table of ``match_uploads``."""
    return home.table(
        "confirmations", CONFIRMATIONS, "extracted_at", ["file_path", "extracted_at"]
    )


def match_uploads(
    home: StreamWorkspace, uploads: DataFrame, events: DataFrame
) -> StreamingQuery:
    """Match a stream of uploads to a stream of notifications; either may lag behind the other.

    A stream-stream outer join would need a watermark, which drops late rows and never emits the last
    uploads. Instead, an upload is stored as unconfirmed and updated when its notification arrives.
    """
    upload_events = uploads.select("file_path", col("extracted_at").alias("seen_at"))
    notifications = arrivals.explode_notification_records(events).select(
        col("file_key").alias("file_path"), col("received_at").alias("seen_at")
    )
    file_events = upload_events.withColumn("is_upload", lit(True)).unionByName(
        notifications.dropna().withColumn("is_upload", lit(False))
    )
    return home.for_each_batch(file_events, partial(_update_confirmations, home))


def _update_confirmations(
    home: StreamWorkspace, batch: DataFrame, batch_id: int
) -> None:
    """Recompute upload confirmations for the files and dates affected by the batch."""
    seen_at = col("seen_at")
    is_upload = col("is_upload")
    date_bounds = array(seen_at, seen_at - lit(arrivals.CONFIRMATION_TIMEOUT)).cast(
        "array<date>"
    )
    dates = {day for (day,) in batch.select(explode(date_bounds)).distinct().collect()}
    if not dates:
        return
    event_table = home.table("sightings", FILE_EVENTS, "seen_at")
    event_table.store(batch, batch_id)

    files = batch.select("file_path").distinct()
    uploads = join_lookup(
        event_table.read(dates).filter(is_upload), files, ["file_path"], "left_semi"
    )
    notifications = event_table.read(
        dates | {day + timedelta(days=1) for day in dates}
    ).filter(~is_upload)
    records = join_lookup(notifications, files, ["file_path"], "left_semi").select(
        col("file_path").alias("file_key"), seen_at.alias("received_at")
    )
    updates = arrivals.confirm_uploads(
        uploads.withColumn("extracted_at", seen_at), records
    )
    with staged(updates) as confirmations:
        confirmation_table(home).store(confirmations, batch_id)


def _slot_table(home: StreamWorkspace) -> TimePartitionedTable:
    return home.table(
        "call_slots", CALL_SLOTS, "slot_start", ["function_name", "slot_start"]
    )
