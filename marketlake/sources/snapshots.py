"""Unpartitioned table snapshots: Parquet for programmatic use, CSV for spreadsheets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from marketlake import schemas
from marketlake.functions.times import EXCHANGE_ZONE
from marketlake.sources import storage
from marketlake.sources.checked import SchemaMismatchError, read_with_schema_check
from marketlake.sources.pandas_files import read_pandas_files

BYTE_ORDER_MARK = "\ufeff"

# A worksheet holds 1,048,576 rows, one of which is the header.
ROWS_PER_CSV_FILE = 1_048_575

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def write_parquet_snapshot(rows: DataFrame, path: str) -> None:
    """Write a table as Snappy-compressed Parquet, overwriting any previous snapshot at ``path``."""
    storage.require_replaceable(rows.sparkSession, path)
    rows.write.parquet(path, mode="overwrite", compression="snappy")


def read_parquet_snapshot(
    spark: SparkSession, path: str, zone: str = EXCHANGE_ZONE
) -> DataFrame:
    """Read bars from a Parquet snapshot written by this library or by pandas.

    ``zone`` is the exchange's time zone, used to convert timestamps stored as UTC instants.
    """
    try:
        return read_with_schema_check(
            spark, path, schemas.RAW_BARS, schemas.BAR_COLUMNS
        )
    except SchemaMismatchError:
        return read_pandas_files(spark, path, zone)


def write_csv_snapshot(bars: DataFrame, path: str) -> None:
    """Write bars as spreadsheet-compatible CSV files, overwriting any previous export.

    Spreadsheets need a byte-order mark (BOM) to detect UTF-8. Spark has no encoding that writes
    one, so it is prepended to the first column name in each file's header.
    """
    storage.require_replaceable(bars.sparkSession, path)
    ts_with_bom = col("ts").alias(f"{BYTE_ORDER_MARK}ts")
    bars.select(ts_with_bom, *schemas.OHLCV_COLUMNS, "ticker", "symbol").write.save(
        path,
        format="csv",
        mode="overwrite",
        maxRecordsPerFile=ROWS_PER_CSV_FILE,
        **_CSV_OPTIONS,
    )


def read_csv_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Read bars from a CSV export, preserving every value as written."""
    # Use a null sentinel that never occurs in the data so that quoted empty strings are not read as null.
    return spark.read.load(
        path,
        format="csv",
        schema=schemas.CSV_BARS,
        mode="FAILFAST",
        multiLine=True,
        nullValue="\uffff",
        **_CSV_OPTIONS,
    )
