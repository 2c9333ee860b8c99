"""Write accepted and rejected rows to separate partitions in one pass."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from marketlake.sources import storage


def write_split(
    df: DataFrame, is_rejected: Column, path: str
) -> tuple[DataFrame, DataFrame]:
    """Write rows to ``verdict=clean`` or ``verdict=quarantine``, then read back and return both partitions.

    Any previous output at ``path`` is overwritten.
    """
    spark = df.sparkSession
    storage.require_replaceable(spark, path, prefix="verdict=")
    labeled_df = df.withColumn(
        "verdict", when(is_rejected, "quarantine").otherwise("clean")
    )
    labeled_df.write.save(
        path,
        format="parquet",
        mode="overwrite",
        partitionBy="verdict",
        partitionOverwriteMode="static",
    )
    written_df = spark.read.schema(labeled_df.schema).parquet(path)
    clean_df, quarantine_df = (
        written_df.filter(col("verdict") == verdict).drop("verdict")
        for verdict in ("clean", "quarantine")
    )
    return clean_df, quarantine_df
