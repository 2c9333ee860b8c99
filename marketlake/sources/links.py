"""Retain a table's files on a mounted file system by hard-linking them instead of copying."""

from collections.abc import Iterable
from pathlib import Path

from pyspark.sql import SparkSession

from marketlake.sources import storage
from marketlake.sources.listing import split_location


def get_file_sizes(
    spark: SparkSession, root: str, patterns: Iterable[str]
) -> dict[Path, int]:
    """Return the sizes of matching files, keyed by path relative to ``root``. Intended for a few directories."""
    base = _local_path(spark, root)
    return {
        file.relative_to(base): file.stat().st_size
        for pattern in patterns
        for file in base.glob(pattern)
    }


def link_files(
    spark: SparkSession, root: str, files: Iterable[Path], target_dir: str
) -> bool:
    """Hard-link files from ``root`` into ``target_dir``, and return whether all links were created."""
    source = _local_path(spark, root)
    target = _local_path(spark, target_dir)
    try:
        for file in files:
            (target / file).parent.mkdir(parents=True, exist_ok=True)
            (target / file).hardlink_to(source / file)
    except OSError:
        return False
    return True


def _local_path(spark: SparkSession, path: str) -> Path:
    return Path(split_location(storage.qualify_path(spark, path))[1])
