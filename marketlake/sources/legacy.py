"""Read and write raw files for the two legacy loaders, which share date partitions but differ in format.

*Zoned* files have a ``symbol`` on every row and store ``ts`` as a timezone-aware timestamp. *Portable*
files have no ``symbol`` column and store naive local time as Parquet's legacy INT96 type. Older lakes
may also use Portuguese column names.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, lit, when

from marketlake import schemas
from marketlake.functions.times import EXCHANGE_ZONE, trade_date, to_local_timestamp
from marketlake.session import settings
from marketlake.sources.partitioned import PartitionedTable

PORTABLE_FILE_SCHEMA = (
    f"ticker string, ts timestamp_ltz, {schemas.PRICE_FIELDS}, volume bigint"
)
ZONED_FILE_SCHEMA = f"{PORTABLE_FILE_SCHEMA}, symbol string"

# Portuguese names for the raw columns that have one, and for all refined columns in published order.
PORTUGUESE_RAW_COLUMNS = {
    "ts": "data",
    "open_price": "abertura",
    "high_price": "maxima",
    "low_price": "minima",
    "close_price": "fechamento",
    "symbol": "simbolo",
}
PORTUGUESE_REFINED_COLUMNS = {
    "ticker": "ticker",
    "trade_date": "data_negociacao",
    "total_volume": "volume_financeiro_negociado",
    "bar_count": "qtd_operacoes",
    "avg_close": "preco_medio_ajustado",
    "day_high": "maxima_diaria",
    "day_low": "minima_diaria",
    "day_open": "preco_abertura",
    "day_close": "preco_fechamento",
    "sma_7": "media_movel_7d",
    "sma_21": "media_movel_21d",
    "prev_avg_close": "preco_dia_anterior",
    "pct_change": "variacao_diaria_pct",
    "days_since_start": "dias_desde_inicio",
    "processed_at": "data_processamento",
    "year": "ano",
    "month": "mes",
}


def read_mixed_raw(
    spark: SparkSession,
    path: str,
    zone: str = EXCHANGE_ZONE,
    stored_as: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read both file formats in a single scan, normalizing ``ts`` to the exchange's local time.

    ``stored_as`` maps column names to the names used in the files, e.g. ``PORTUGUESE_RAW_COLUMNS``.
    """
    column_types = dict(field.split() for field in ZONED_FILE_SCHEMA.split(","))
    source_names = stored_as or {}
    schema = ", ".join(
        f"{source_names.get(name, name)} {dtype}"
        for name, dtype in column_types.items()
    )
    raw_df = (
        _partitioned_table(spark, path, schema).read().toDF(*column_types, "trade_date")
    )
    source_zone = when(col("symbol").isNotNull(), zone).otherwise("UTC")
    return raw_df.withColumn("ts", to_local_timestamp("ts", source_zone))


def append_zoned_files(bars: DataFrame, path: str, zone: str = EXCHANGE_ZONE) -> None:
    """Append bars in the zoned format. A null symbol defaults to the ticker."""
    bars_with_symbol = bars.withColumn("symbol", coalesce("symbol", "ticker"))
    _append(bars_with_symbol, path, ZONED_FILE_SCHEMA, zone, "TIMESTAMP_MICROS")


def append_portable_files(bars: DataFrame, path: str) -> None:
    """Append bars in the portable format, for readers that only support INT96 timestamps."""
    _append(bars, path, PORTABLE_FILE_SCHEMA, "UTC", "INT96")


def _append(
    bars: DataFrame, path: str, schema: str, zone: str, timestamp_type: str
) -> None:
    spark = bars.sparkSession
    output_df = bars.withColumns({"date": trade_date(), "ts": _to_instant("ts", zone)})
    with settings(spark, {"spark.sql.parquet.outputTimestampType": timestamp_type}):
        _partitioned_table(spark, path, schema).append(output_df)


def _to_instant(local_ts_col: str, zone: str) -> Column:
    return concat_ws(" ", col(local_ts_col).cast("string"), lit(zone)).cast(
        "timestamp_ltz"
    )


def _partitioned_table(spark: SparkSession, path: str, schema: str) -> PartitionedTable:
    return PartitionedTable(
        spark, path, f"{schema}, date date", ("date",), sort_by=("ticker", "ts")
    )
