"""Spark session configuration. These settings affect performance only, never results."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# For steps that write their output to storage: delete shuffle files immediately instead of waiting for GC.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override SQL settings and restore the previous values on exit.

    The overrides also affect jobs running in other threads of the same session.
    """
    previous_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def is_local(spark: SparkSession) -> bool:
    """Return whether all executors run on this machine."""
    return spark.sparkContext.master.startswith("local")


def is_single_jvm(spark: SparkSession) -> bool:
    """Return whether all tasks run as threads in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def fixed_shuffle_tasks(spark: SparkSession) -> int:
    """Return the partition count for shuffles that AQE cannot resize, such as in stateful streaming.

    A cluster may scale out, so it uses the session's setting. A local session is capped at the
    core count, since one machine gains nothing from more tasks.
    """
    num_partitions = int(spark.conf.get(SHUFFLE_PARTITIONS_KEY))
    return (
        min(num_partitions, spark.sparkContext.defaultParallelism)
        if is_local(spark)
        else num_partitions
    )


def configure_listing_parallelism(spark: SparkSession) -> None:
    """Set partition discovery to one task per core (at least 8), unless already configured.

    Spark defaults to one task per directory, and launching those tasks takes several times longer
    than the listing. The setting is not restored, because catalog tables are listed at query time.
    """
    if spark.conf.get(_LISTING_PARALLELISM_KEY, None) is None:
        spark.conf.set(
            _LISTING_PARALLELISM_KEY, str(max(spark.sparkContext.defaultParallelism, 8))
        )
