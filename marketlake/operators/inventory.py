"""Inventory reports built from the data lake's file listing, without opening any data files."""

from datetime import date, datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    inline,
    lit,
    month,
    regexp_extract,
    struct,
    when,
    year,
    zeroifnull,
)

from marketlake.functions import paths
from marketlake.functions.times import timestamp_ntz_lit, parse_timestamp_ntz
from marketlake.operators.ranking import top_n_per_group

LAYERS = ("raw", "refined")
RECENT_WINDOW = timedelta(hours=24)

_RAW_FILE_PATTERN = r"\Araw/date=(\d{4}-\d{2}-\d{2})/([^/]+)_\1\.parquet\z"
_REFINED_FILE_PATTERN = (
    r"\Arefined/year=(\d{4})/month=(\d{1,2})/ticker=([^/]+)/[^/]+\.parquet\z"
)


def summarize_partitions(files: DataFrame) -> DataFrame:
    """Return file counts, total size and last modification time for each raw and refined partition."""
    path = col("file_path")
    layer = paths.extract_layer("file_path")
    partition_name = when(layer == "raw", paths.extract_partition_date(path)).when(
        (layer == "refined") & path.contains("ticker="),
        paths.extract_partition_path(path),
    )
    return (
        files.withColumns({"layer": layer, "partition_name": partition_name})
        .filter(col("partition_name").isNotNull())
        .groupBy("layer", "partition_name")
        .agg(
            count("*").alias("object_count"),
            count_if(paths.is_parquet(path)).alias("parquet_files"),
            F.sum("size_bytes").alias("total_bytes"),
            F.max("modified_at").alias("last_modified"),
        )
    )


def summarize_layers(files: DataFrame) -> DataFrame:
    """Return the count and total size of Parquet files per layer, with zeros for an empty layer."""

    def aggregate_layer(layer: str) -> Column:
        is_layer_parquet = (
            paths.extract_layer("file_path") == layer
        ) & paths.is_parquet("file_path")
        return struct(
            lit(layer).alias("layer"),
            count_if(is_layer_parquet).alias("parquet_files"),
            zeroifnull(F.sum(when(is_layer_parquet, col("size_bytes")))).alias(
                "total_bytes"
            ),
        )

    return files.agg(array(*map(aggregate_layer, LAYERS)).alias("layers")).select(
        inline("layers")
    )


def raw_dates(files: DataFrame) -> DataFrame:
    """Return the distinct raw partition dates as they appear in the paths, in ascending order."""
    raw_files = files.filter(col("file_path").startswith("raw/"))
    dates = raw_files.select(
        paths.extract_partition_date("file_path").alias("partition_date")
    )
    return dates.dropna().distinct().orderBy("partition_date")


def sample_layer_files(files: DataFrame, limit: int = 10) -> DataFrame:
    """Return each layer's first and last ``limit`` Parquet files by path, plus the ``limit`` newest."""
    data_files = files.withColumn("layer", paths.extract_layer("file_path")).filter(
        col("layer").isNotNull() & paths.is_parquet("file_path")
    )
    sort_orders = {
        "first": [asc("file_path")],
        "last": [desc("file_path")],
        "newest": [desc("modified_at"), desc("file_path")],
    }
    listings = [
        top_n_per_group(data_files, ["layer"], order_by, limit).withColumn(
            "listing", lit(name)
        )
        for name, order_by in sort_orders.items()
    ]
    return reduce(DataFrame.unionByName, listings).select(
        "layer",
        "listing",
        "place",
        "file_path",
        "modified_at",
        paths.convert_bytes("size_bytes", paths.KIB).alias("size_kib"),
        paths.convert_bytes("size_bytes", paths.MIB).alias("size_mib"),
    )


def get_raw_data_files(files: DataFrame, default_date: Column | date) -> DataFrame:
    """Return the raw Parquet files with their partition date, falling back to ``default_date``."""
    return files.filter(paths.is_raw_parquet("file_path")).select(
        "file_path",
        paths.extract_partition_date("file_path", default_date).alias("partition_date"),
        "size_bytes",
        "modified_at",
    )


def get_recent_raw_files(files: DataFrame, now: datetime) -> DataFrame:
    """Return the raw Parquet files modified after ``now`` minus 24 hours."""
    is_recent = col("modified_at") > timestamp_ntz_lit(now - RECENT_WINDOW)
    return files.filter(paths.is_raw_parquet("file_path") & is_recent)


def check_file_status(expected_files: DataFrame, files: DataFrame) -> DataFrame:
    """Classify each expected ``file_path`` as ``present``, ``empty`` or ``missing`` in the listing."""
    size = col("size_bytes")
    status = (
        when(size.isNull(), "missing").when(size == 0, "empty").otherwise("present")
    )
    return expected_files.join(files, "file_path", "left").withColumn("verdict", status)


def check_upload_status(uploads: DataFrame, files: DataFrame) -> DataFrame:
    """Return the upload count and current storage status of each file in a loader's log."""
    upload_stats = uploads.groupBy("file_path").agg(
        count_distinct("extracted_at").alias("uploads"),
        F.max("extracted_at").alias("last_extracted_at"),
    )
    return check_file_status(upload_stats, files)


def find_outdated_partitions(files: DataFrame) -> DataFrame:
    """Return the refined ticker-month partitions that are ``missing``, ``orphan`` or ``stale``."""

    def extract_from_path(pattern: str, group: int) -> Column:
        return regexp_extract("file_path", pattern, group)

    path = col("file_path")
    partition_date = parse_timestamp_ntz(extract_from_path(_RAW_FILE_PATTERN, 1))
    raw_files = files.filter(path.startswith("raw/")).select(
        extract_from_path(_RAW_FILE_PATTERN, 2).alias("ticker"),
        year(partition_date).alias("year"),
        month(partition_date).alias("month"),
        col("modified_at").alias("raw_at"),
    )
    refined_files = files.filter(
        path.startswith("refined/") & path.rlike(_REFINED_FILE_PATTERN)
    ).select(
        extract_from_path(_REFINED_FILE_PATTERN, 3).alias("ticker"),
        extract_from_path(_REFINED_FILE_PATTERN, 1).try_cast("int").alias("year"),
        extract_from_path(_REFINED_FILE_PATTERN, 2).try_cast("int").alias("month"),
        col("modified_at").alias("refined_at"),
    )
    raw_count = count("raw_at")
    refined_count = count("refined_at")
    problem = (
        when(refined_count == 0, "missing")
        .when(raw_count == 0, "orphan")
        .when(F.max("raw_at") > F.min("refined_at"), "stale")
    )
    return (
        raw_files.unionByName(refined_files, allowMissingColumns=True)
        .groupBy("ticker", "year", "month")
        .agg(
            problem.alias("problem"),
            raw_count.alias("raw_files"),
            refined_count.alias("refined_files"),
            F.max("raw_at").alias("newest_raw_at"),
            F.min("refined_at").alias("oldest_refined_at"),
        )
        .dropna(subset=["year", "problem"])
    )
