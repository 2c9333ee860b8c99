"""Read input tables from a directory, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from marketlake import schemas

TABLE_SCHEMAS = {
    "raw_bars": schemas.RAW_BARS,
    "instruments": schemas.INSTRUMENTS,
    "provider_bars": schemas.PROVIDER_BARS,
    "bar_deliveries": schemas.BAR_DELIVERIES,
    "extract_lines": schemas.EXTRACT_LINES,
    "lake_files": schemas.LAKE_FILES,
    "upload_log": schemas.UPLOAD_LOG,
    "load_outcomes": schemas.LOAD_OUTCOMES,
    "arrival_events": schemas.ARRIVAL_EVENTS,
    "job_runs": schemas.JOB_RUNS,
    "log_events": schemas.LOG_EVENTS,
}


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Read the named table with its schema from ``TABLE_SCHEMAS``."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{directory}/{name}.parquet")


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer knows is empty."""
    fields = StructType.fromDDL(schema).fields
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in fields
    ]
    return spark.range(0).select(*null_columns).limit(0)
