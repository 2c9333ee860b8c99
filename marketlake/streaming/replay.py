"""Replay historical data through a streaming job, for example to backfill its tables."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from marketlake.streaming.runner import read_parquet_stream


@dataclass(frozen=True)
class ReplayFeed:
    """Rows to replay and a callback to ``send`` each batch. Rows with the same ``unit`` key share a batch."""

    rows: DataFrame
    unit: Sequence[Column | str]
    send: Callable[[DataFrame], None]


def create_file_feed(
    df: DataFrame, keys: Sequence[Column | str], path: str
) -> tuple[ReplayFeed, DataFrame]:
    """Return a feed that appends Parquet files to a directory, and the stream that reads them."""
    feed = ReplayFeed(df, keys, lambda batch: batch.write.parquet(path, mode="append"))
    return feed, read_parquet_stream(df.sparkSession, path, df.schema.toDDL())


def replay(
    start_query: Callable[[], StreamingQuery], *feeds: ReplayFeed, num_batches: int = 3
) -> None:
    """Send every row once, in batches of similar size, and run the query to completion after each.

    The query resumes from its checkpoint each time. Rows are split by hash rather than by time, so
    batches stay balanced even when activity is skewed.
    """
    for batch_index in range(num_batches):
        for feed in feeds:
            feed.send(
                feed.rows.filter(pmod(xxhash64(*feed.unit), num_batches) == batch_index)
            )
        start_query().awaitTermination()
