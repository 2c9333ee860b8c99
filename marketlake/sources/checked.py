"""Read Parquet files that may come from external writers, and reject unexpected schemas.

With an explicit schema, Spark silently reads a misnamed column as null and a timezone-aware timestamp as
a naive one. To catch this, a job first reads the actual schemas from the file footers.
"""

from collections.abc import Collection

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from marketlake.session import settings
from marketlake.sources.tables import empty_table

_NO_FILES_ERROR = "UNABLE_TO_INFER_SCHEMA"
_INCOMPATIBLE_TYPE_ERRORS = ("CANNOT_MERGE_SCHEMAS", "PARQUET_TYPE_ILLEGAL")


class SchemaMismatchError(ValueError):
    """Raised when file columns or types do not match the expected schema. No data has been modified."""


def read_with_schema_check(
    spark: SparkSession,
    path: str,
    schema: str,
    required: Collection[str],
    **options: str,
) -> DataFrame:
    """Read Parquet files, validating them against ``schema``. Missing columns not in ``required`` become null."""
    try:
        with settings(spark, {"spark.sql.legacy.parquet.nanosAsLong": "true"}):
            df = spark.read.load(path, format="parquet", mergeSchema=True, **options)
    except (PySparkException, Py4JJavaError) as error:
        if _NO_FILES_ERROR in str(error):
            return empty_table(spark, schema)
        if any(condition in str(error) for condition in _INCOMPATIBLE_TYPE_ERRORS):
            raise SchemaMismatchError(
                f"files in {path} store a column in another type; import them"
            ) from error
        raise
    expected_types = {
        field.name: field.dataType for field in StructType.fromDDL(schema)
    }
    unexpected = [
        field.simpleString()
        for field in df.schema
        if expected_types.get(field.name) != field.dataType
    ]
    missing = [name for name in required if name not in df.columns]
    if unexpected or missing:
        raise SchemaMismatchError(
            f"files in {path} have the columns {unexpected} or lack {missing}; import them"
        )
    null_columns = {
        name: lit(None).cast(dtype)
        for name, dtype in expected_types.items()
        if name not in df.columns
    }
    return df.withColumns(null_columns).select(*expected_types)
