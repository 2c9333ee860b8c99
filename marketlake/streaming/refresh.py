"""Keep the lake's layers up to date as raw files and corrections arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from marketlake.plans.corrections import apply_deliveries
from marketlake.plans.refine import refresh_dates
from marketlake.session import settings
from marketlake.sources.lake import Lake
from marketlake.streaming.runner import StreamWorkspace, read_parquet_stream


def refresh_on_arrival(
    lake: Lake, every: str | None = None, files_per_batch: int | None = None
) -> StreamingQuery:
    """Refresh the refined layer and its catalog table whenever files appear in the raw layer.

    A batch only identifies the changed dates, whose current contents are then re-read. This avoids
    double-counting bars when a batch is retried or a loader rewrites a date partition.
    """

    def refresh_batch(batch: DataFrame, batch_id: int) -> None:
        dates = [row.date for row in batch.distinct().collect()]
        if dates:
            refresh_dates(lake, dates)

    workspace = StreamWorkspace(lake.spark, lake.path("streams", "refresh"), every)
    changed_dates = read_parquet_stream(
        lake.spark, lake.raw.path, lake.raw.schema, files_per_batch
    ).select("date")
    # If a file is replaced before its batch runs, the replacement is picked up under its new name.
    with settings(lake.spark, {"spark.sql.files.ignoreMissingFiles": "true"}):
        return workspace.start(changed_dates.writeStream.foreachBatch(refresh_batch))


def correct_on_delivery(
    lake: Lake, deliveries: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Apply a stream of ``BAR_DELIVERIES`` to both layers, regardless of arrival order.

    The stream should come from ``read_parquet_stream`` on an append-only landing directory. All rows
    of a delivery must arrive in the same batch, which is guaranteed if it is a single file.
    """
    workspace = StreamWorkspace(lake.spark, lake.path("streams", "corrections"), every)
    return workspace.for_each_batch(
        deliveries, lambda batch, _: apply_deliveries(lake, batch)
    )
