"""Write a partitioned dataset of many small Parquet files to a mounted file system.

On such file systems Spark's writer spends tens of milliseconds per file, regardless of size, and then commits
the files serially. Instead, Spark distributes the partitions and each task writes its own with Arrow.
"""

import os
import re
import uuid
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, nullif

from marketlake.session import fixed_shuffle_tasks
from marketlake.sources import storage
from marketlake.sources.listing import split_location

# Partition directory names must match Spark's, since its catalog derives them from the partition values.
_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# With only a few rows, dictionaries, statistics and a second copy of the schema would be larger than the data.
_PARQUET_WRITE_OPTIONS = {
    "compression": "snappy",
    "use_dictionary": False,
    "write_statistics": False,
    "store_schema": False,
    "write_page_checksum": True,
}


def is_mounted(spark: SparkSession, path: str) -> bool:
    """Return whether tasks can access ``path`` through the local file system."""
    return storage.qualify_path(spark, path).startswith("file:")


def stringify_partition_values(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Convert partition values to the unescaped strings used in their directory names."""
    string_cols = {
        key: nullif(F.col(key).cast("string"), lit("")) for key in partition_by
    }
    return df.withColumns(
        {
            key: coalesce(col, lit(_HIVE_DEFAULT_PARTITION))
            for key, col in string_cols.items()
        }
    )


def write_small_files(
    df: DataFrame, path: str, partition_by: Sequence[str], sort_by: Sequence[str]
):
    """Write one file per new partition. A retried task overwrites its own files."""
    spark = df.sparkSession
    _, root = split_location(storage.qualify_path(spark, path))
    file_name = f"part-00000-{uuid.uuid4()}.snappy.parquet"
    partitioned_df = stringify_partition_values(df, partition_by).repartition(
        fixed_shuffle_tasks(spark), *partition_by
    )
    write = partial(_write_files, root=root, name=file_name, keys=list(partition_by))
    partitioned_df.sortWithinPartitions(*partition_by, *sort_by).mapInArrow(
        write, "files bigint"
    ).collect()


def _write_files(
    batches: Iterator[pa.RecordBatch], root: str, name: str, keys: list[str]
) -> Iterator[pa.RecordBatch]:
    temp_name, file_count = f".{uuid.uuid4().hex}", 0
    for partition_dir, chunks in groupby(
        _split_by_partition(batches, keys), itemgetter(0)
    ):
        os.makedirs(f"{root}/{partition_dir}", exist_ok=True)
        buffer = pa.BufferOutputStream()
        pq.write_table(
            pa.Table.from_batches([chunk for _, chunk in chunks]),
            buffer,
            **_PARQUET_WRITE_OPTIONS,
        )
        with open(f"{root}/{partition_dir}/{temp_name}", "wb") as file:
            file.write(buffer.getvalue())
        os.replace(
            f"{root}/{partition_dir}/{temp_name}", f"{root}/{partition_dir}/{name}"
        )
        file_count += 1
    yield pa.record_batch({"files": [file_count]})


def _split_by_partition(
    batches: Iterator[pa.RecordBatch], keys: list[str]
) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Yield the partition directory and non-key columns of each run of consecutive rows with equal keys."""
    for batch in batches:
        runs = pc.run_end_encode(
            pc.binary_join_element_wise(*(batch[k].cast("string") for k in keys), "\0")
        )
        data_batch, start = batch.drop_columns(keys), 0
        for partition_key, end in zip(
            runs.values.to_pylist(), runs.run_ends.to_pylist()
        ):
            escaped_values = _ESCAPE_PATTERN.sub(
                lambda match: f"%{ord(match[0]):02X}", partition_key
            ).split("\0")
            yield "/".join(
                map("=".join, zip(keys, escaped_values, strict=True))
            ), data_batch.slice(start, end - start)
            start = end
