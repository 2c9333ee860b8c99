"""Read bars from pandas-written Parquet files with English or Portuguese column names and any timestamp type.

Spark cannot read nanosecond and INT96 timestamps together, and with an explicit schema it cannot tell
timezone-aware from naive ones. So Spark distributes the files and each is decoded using its own footer.
"""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, convert_timezone, lit

from marketlake import schemas
from marketlake.functions.times import EXCHANGE_ZONE
from marketlake.session import configure_listing_parallelism
from marketlake.sources.legacy import PORTUGUESE_RAW_COLUMNS

_CANONICAL_COLUMN_NAMES = {
    legacy: canonical for canonical, legacy in PORTUGUESE_RAW_COLUMNS.items()
}
_OPTIONAL_COLUMNS = {"symbol", "__index_level_0__"}


def read_pandas_files(
    spark: SparkSession, path: str, zone: str = EXCHANGE_ZONE, glob_filter: str = "*"
) -> DataFrame:
    """Read bars from a file, or recursively from the files in a directory that match ``glob_filter``.

    Naive timestamps are kept as is. Timezone-aware ones are converted to local time in their stored
    time zone, or in ``zone`` if stored as UTC. Unexpected columns or types fail the job that reads the file.
    """
    configure_listing_parallelism(spark)
    files_df = spark.read.load(
        path, format="binaryFile", recursiveFileLookup=True, pathGlobFilter=glob_filter
    )
    bars_df = files_df.select("path", "content").mapInArrow(
        partial(_decode_parquet_files, zone=zone), f"{schemas.RAW_BARS}, zone string"
    )
    return bars_df.withColumn(
        "ts", convert_timezone(lit("UTC"), col("zone"), "ts")
    ).drop("zone")


def _decode_parquet_files(
    batches: Iterator[pa.RecordBatch], zone: str
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            try:
                parquet_file = pq.ParquetFile(
                    content.as_buffer(), coerce_int96_timestamp_unit="us"
                )
                column_names = _normalize_column_names(parquet_file.schema_arrow)
                for bar_batch in parquet_file.iter_batches(use_threads=False):
                    yield _cast_to_bar_schema(
                        bar_batch.rename_columns(column_names), zone
                    )
            except (pa.ArrowException, ValueError) as error:
                raise ValueError(f"{path} is not understood: {error}") from error


def _normalize_column_names(file_schema: pa.Schema) -> list[str]:
    column_names = [
        _CANONICAL_COLUMN_NAMES.get(name, name) for name in file_schema.names
    ]
    if sorted(name for name in column_names if name not in _OPTIONAL_COLUMNS) != sorted(
        schemas.BAR_COLUMNS
    ):
        raise ValueError(f"its columns are {file_schema.names}")
    if not pa.types.is_timestamp(file_schema.types[column_names.index("ts")]):
        raise ValueError("its times are not timestamps")
    return column_names


def _cast_to_bar_schema(batch: pa.RecordBatch, zone: str) -> pa.RecordBatch:
    if batch["ticker"].null_count or batch["ts"].null_count:
        raise ValueError("a bar has no ticker or no time")
    ts_type = batch["ts"].type
    utc_timestamps = pc.floor_temporal(
        batch["ts"].cast(pa.timestamp(ts_type.unit)), unit="microsecond"
    )
    symbols = (
        batch["symbol"] if "symbol" in batch.schema.names else pa.nulls(len(batch))
    )
    return pa.record_batch(
        {
            "ticker": batch["ticker"].cast(pa.string()),
            "ts": utc_timestamps.cast(pa.timestamp("us")),
            **{name: batch[name].cast(pa.float64()) for name in schemas.PRICE_COLUMNS},
            "volume": batch["volume"].cast(pa.int64()),
            "symbol": symbols.cast(pa.string()),
            "zone": pa.repeat(
                zone if ts_type.tz == "UTC" else ts_type.tz or "UTC", len(batch)
            ),
        }
    )
