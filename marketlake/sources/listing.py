"""Distributed file listing on the executors. File contents are never read."""

import re
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, substr

from marketlake import schemas
from marketlake.functions.paths import decode_path
from marketlake.functions.times import from_epoch
from marketlake.scratch import materialize
from marketlake.session import fixed_shuffle_tasks
from marketlake.sources import storage
from marketlake.sources.storage import MARKER_FILE_PATTERN
from marketlake.sources.tables import empty_table

# A null size marks a directory that has not been listed yet.
_ENTRY_SCHEMA = "path string, size_bytes bigint, modified_ms bigint"
_ENTRY_ARROW_TYPE = pa.struct(
    [("path", pa.string()), ("size_bytes", pa.int64()), ("modified_ms", pa.int64())]
)


def list_files(
    spark: SparkSession, root: str, prefix: str = "", spread_levels: int = 0
) -> DataFrame:
    """Eagerly list the files under a prefix, with path relative to ``root``, size and UTC modification time.

    The listing is recursive and includes empty and hidden files; only marker and checksum files are skipped.
    The prefix may be a glob pattern, and a missing directory gives an empty listing. Work is parallelized
    across the matching directories, or across their subdirectories ``spread_levels`` levels down.
    """
    store, base_path = split_location(storage.qualify_path(spark, root))
    matched_paths = [
        split_location(path)[1]
        for path in storage.glob_paths(spark, f"{root}/{prefix}")
    ]
    if not matched_paths:
        return empty_table(spark, schemas.LAKE_FILES)
    entries = spark.createDataFrame(
        pa.Table.from_batches(
            [_entries([(path, None, None) for path in matched_paths])]
        )
    )
    for level in range(spread_levels + 1):
        expand_dirs = partial(
            _expand_directories, store=store, recursive=level == spread_levels
        )
        entries = entries.repartition(fixed_shuffle_tasks(spark), "path").mapInArrow(
            expand_dirs, _ENTRY_SCHEMA
        )
    return materialize(
        entries.select(
            substr("path", lit(len(base_path.rstrip("/")) + 2)).alias("file_path"),
            "size_bytes",
            from_epoch("modified_ms", "MILLISECOND").alias("modified_at"),
        )
    )


def split_location(qualified_path: str) -> tuple[str, str]:
    """Split a fully qualified Hadoop path into an Arrow file system URI and the path within it."""
    scheme, authority, path = re.fullmatch(
        r"(\w+):(?://([^/]*))?(.*)", qualified_path, re.DOTALL
    ).groups("")
    return f"{'s3' if scheme == 's3a' else scheme}://{authority}/", path


def relative_path(spark: SparkSession, root: str, file_uri: str) -> Column:
    """Convert a column of file URIs reported by a scan to decoded paths relative to ``root``."""
    root_length = len(storage.qualify_path(spark, root).rstrip("/"))
    return substr(decode_path(file_uri), lit(root_length + 2))


def _expand_directories(
    batches: Iterator[pa.RecordBatch], store: str, recursive: bool
) -> Iterator[pa.RecordBatch]:
    file_system, bucket = fs.FileSystem.from_uri(store)
    bucket = bucket.rstrip("/")

    def to_entry(info: fs.FileInfo) -> tuple:
        metadata = (info.size, info.mtime_ns // 10**6) if info.is_file else (None, None)
        return info.path.removeprefix(bucket), *metadata

    for batch in batches:
        yield batch.drop_null()
        for path in batch["path"].filter(batch["size_bytes"].is_null()).to_pylist():
            file_infos = [file_system.get_file_info(bucket + path)]
            if not file_infos[0].is_file:
                file_infos = file_system.get_file_info(
                    fs.FileSelector(bucket + path, True, recursive)
                )
            selected = (info for info in file_infos if info.is_file or not recursive)
            yield _entries(
                [
                    to_entry(info)
                    for info in selected
                    if not MARKER_FILE_PATTERN.fullmatch(info.base_name)
                ]
            )


def _entries(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(rows, _ENTRY_ARROW_TYPE))
