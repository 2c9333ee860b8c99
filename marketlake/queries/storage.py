"""Storage reports built from the lake's file listing."""

from pyspark.sql import DataFrame, SparkSession

from marketlake.operators import inventory
from marketlake.plans.reports import build_lake_report
from marketlake.sources.tables import read_table


def lake_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the file count, size and last modified time of each raw and refined partition."""
    return build_lake_report(read_table(spark, sf_dir, "lake_files")).partitions


def available_dates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the raw layer's partition dates in ascending order."""
    return inventory.raw_dates(read_table(spark, sf_dir, "lake_files"))


def layer_sizes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the Parquet file count and total bytes per layer, with zeros for empty layers."""
    return inventory.summarize_layers(read_table(spark, sf_dir, "lake_files"))


def edge_files_per_layer(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the first, last and newest ten Parquet files per layer, with human-readable sizes."""
    return inventory.sample_layer_files(read_table(spark, sf_dir, "lake_files"))


def verify_uploads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check whether each file in the upload log exists in storage and report its size."""
    uploads = read_table(spark, sf_dir, "upload_log")
    return inventory.check_upload_status(
        uploads, read_table(spark, sf_dir, "lake_files")
    )


def stale_refined_partitions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find refined partitions that are missing, orphaned or older than their raw files."""
    return inventory.find_outdated_partitions(read_table(spark, sf_dir, "lake_files"))
