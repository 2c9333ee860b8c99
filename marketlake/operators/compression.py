"""Measure the storage saving of Snappy Parquet over CSV for each ticker's bars."""

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    length,
    lit,
    pmod,
    replace,
    when,
    xxhash64,
)

from marketlake.operators.joins import join_lookup
from marketlake.schemas import BAR_COLUMNS

BARS_PER_FILE = 1_000_000


def parquet_saving(bars: DataFrame, bars_per_file: int = BARS_PER_FILE) -> DataFrame:
    """Compute each ticker's size in both formats and ``saving_pct = (1 - Parquet / CSV) * 100``.

    Parquet size is measured in bytes by encoding the bars, in time order, to a mock output stream.
    Each ticker's bars are hash-partitioned by value into ``ceil(bar_count / bars_per_file)`` files,
    so the result depends only on the data. CSV size is measured in characters, including the header.
    For small inputs the Parquet footer outweighs the data and the saving is negative.
    """
    bars = bars.select(*BAR_COLUMNS)
    file_counts = bars.groupBy("ticker").agg(
        ceil(count("*") / bars_per_file).alias("files")
    )
    file_no = pmod(xxhash64(*BAR_COLUMNS), col("files")).alias("file_no")
    file_sizes = (
        join_lookup(bars, file_counts, ["ticker"])
        .select(*BAR_COLUMNS, (length(_csv_line()) + 1).alias("csv_chars"), file_no)
        .groupBy("ticker", "file_no")
        .applyInArrow(
            _measure_sizes,
            "ticker string, bar_count long, parquet_bytes long, csv_chars long",
        )
    )
    header_chars = len(",".join(BAR_COLUMNS)) + 1
    ticker_sizes = file_sizes.groupBy("ticker").agg(
        F.sum("bar_count").alias("bar_count"),
        F.sum("parquet_bytes").alias("parquet_bytes"),
        (F.sum("csv_chars") + header_chars).alias("csv_chars"),
    )
    return ticker_sizes.withColumn(
        "saving_pct", (1 - col("parquet_bytes") / col("csv_chars")) * 100
    )


def _csv_line() -> Column:
    quoted_ticker = concat(lit('"'), replace("ticker", lit('"'), lit('""')), lit('"'))
    ticker = when(col("ticker").rlike('[",\r\n]'), quoted_ticker).otherwise(
        col("ticker")
    )
    values = [coalesce(col(name).cast("string"), lit("")) for name in BAR_COLUMNS[1:]]
    return concat_ws(",", ticker, *values)


def _measure_sizes(bars: pa.Table) -> pa.Table:
    sorted_bars = bars.select(BAR_COLUMNS).sort_by(
        [(name, "ascending") for name in BAR_COLUMNS[1:]]
    )
    sink = pa.MockOutputStream()
    pq.write_table(
        sorted_bars.combine_chunks(), sink, compression="snappy", store_schema=False
    )
    sizes = {
        "bar_count": len(bars),
        "parquet_bytes": sink.size(),
        "csv_chars": pc.sum(bars["csv_chars"]).as_py(),
    }
    return pa.Table.from_pylist([{"ticker": bars["ticker"][0].as_py(), **sizes}])
