"""Persist intermediate results to shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from posixpath import dirname

from pyspark.sql import DataFrame, SparkSession

from marketlake.session import is_local
from marketlake.sources.storage import WorkFolder, qualify_path


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if current_dir is None or dirname(current_dir) != qualify_path(
            spark, configured_dir
        ):
            sc.setCheckpointDir(configured_dir)
        return configured_dir.rstrip("/")
    if current_dir is None:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="marketlake-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame and truncate its lineage, for use in a lazily evaluated result."""
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def stored(rows: DataFrame) -> DataFrame:
    """Like ``materialize``, but write Parquet so that Spark has size statistics for join planning."""
    path = new_scratch_path(rows.sparkSession, "table")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def staged(
    rows: DataFrame, reader: SparkSession | None = None, compression: str | None = None
) -> Iterator[DataFrame]:
    """Materialize a DataFrame as a temporary Parquet copy that is deleted when the context exits.

    The copy is read with the ``reader`` session, which defaults to the session of ``rows``.
    """
    spark = reader or rows.sparkSession
    staging_dir = WorkFolder(spark, get_scratch_root(spark))
    try:
        rows.write.parquet(staging_dir.path, compression=compression)
        yield spark.read.schema(rows.schema).parquet(staging_dir.path)
    finally:
        staging_dir.discard()
