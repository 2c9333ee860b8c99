"""Process stored file-arrival notifications and queue refresh requests."""

import time
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from marketlake.functions.times import utc_now
from marketlake.operators.arrivals import STATUS_ACCEPTED, build_responses
from marketlake.scratch import staged
from marketlake.sources.lake import Lake
from marketlake.sources.timed import TimePartitionedTable

RECEIPTS_SCHEMA = """
    event_id bigint, received_at timestamp_ntz, status_code int, bucket string, file_key string,
    partition_date string, body string"""
REFRESH_REQUESTS_SCHEMA = """
    request_id string, received_at timestamp_ntz, job_name string, bucket string,
    partition_date string"""


def get_receipt_table(lake: Lake) -> TimePartitionedTable:
    """Return the table that stores the response to each notification."""
    return TimePartitionedTable(
        lake.spark, lake.path("receipts"), RECEIPTS_SCHEMA, "received_at", ["event_id"]
    )


def get_request_table(lake: Lake) -> TimePartitionedTable:
    """Return the table that stores a refresh request for each accepted notification."""
    path = lake.path("refresh_requests")
    return TimePartitionedTable(
        lake.spark, path, REFRESH_REQUESTS_SCHEMA, "received_at", ["request_id"]
    )


def process_notifications(
    lake: Lake, events: DataFrame, today: date | None = None
) -> None:
    """Store a receipt for each event and a refresh request for each accepted one.

    Requests are written first so that a receipt never acknowledges an unrecorded refresh.
    Reprocessing the same events creates no duplicates: the latest response takes precedence.
    """
    run_id = time.time_ns()
    with staged(build_responses(events, today or utc_now().date())) as responses:
        get_request_table(lake).store(
            responses.filter(col("status_code") == STATUS_ACCEPTED), run_id
        )
        get_receipt_table(lake).store(responses, run_id)
