"""Shared streaming utilities: file sources, checkpointing and micro-batch handling."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from marketlake.scratch import staged
from marketlake.session import (
    SHUFFLE_PARTITIONS_KEY,
    configure_listing_parallelism,
    fixed_shuffle_tasks,
    settings,
)
from marketlake.sources import storage
from marketlake.sources.timed import TimePartitionedTable

# There is no watermark, so state is never evicted. RocksDB keeps it off the executors' heaps.
# Changelog checkpointing stays disabled: in Spark 4.1 an interrupted task can break it for its retries.
_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the ``.parquet`` files that appear under a directory as a streaming DataFrame."""
    storage.make_folder(spark, path)
    configure_listing_parallelism(spark)
    reader = spark.readStream.schema(schema).option("pathGlobFilter", "*.parquet")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # By default, Spark skips files more than a week older than the newest one.
    return reader.option("maxFileAge", "36500d").parquet(path)


@dataclass(frozen=True)
class StreamWorkspace:
    """The directory that holds one streaming job's checkpoint and tables.

    If ``every`` is a trigger interval such as ``"1 minute"``, the job runs until stopped. Otherwise
    it processes the available data and terminates. Either way it resumes from its checkpoint.
    """

    spark: SparkSession
    folder: str
    every: str | None = None
    days_per_folder: int | None = None

    def path(self, name: str) -> str:
        """Return the path of ``name`` within the workspace."""
        return f"{self.folder}/{name}"

    def table(
        self, name: str, schema: str, time_col: Column | str, keys: Sequence[str] = ()
    ) -> TimePartitionedTable:
        """Return a time-partitioned table stored in the workspace."""
        return TimePartitionedTable(
            self.spark, self.path(name), schema, time_col, keys, self.days_per_folder
        )

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start or resume a streaming query whose sink is already configured."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        state_conf = {
            _STATE_STORE_PROVIDER_KEY: self.spark.conf.get(
                _STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER
            ),
            SHUFFLE_PARTITIONS_KEY: str(fixed_shuffle_tasks(self.spark)),
        }
        with settings(self.spark, state_conf):
            return writer.trigger(**trigger).start(
                checkpointLocation=self.path("progress")
            )

    def for_each_batch(
        self, stream: DataFrame, handler: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Start or resume a query that calls ``handler`` with each batch's new or updated rows and its id.

        Batches are retried after a failure, so ``handler`` must be idempotent. It receives a staged
        copy in the job's own session, because the stream's session disables adaptive query execution
        and therefore skew handling.
        """

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with staged(batch, reader=self.spark) as staged_batch:
                handler(staged_batch, batch_id)

        return self.start(
            stream.writeStream.outputMode("update").foreachBatch(process_batch)
        )
