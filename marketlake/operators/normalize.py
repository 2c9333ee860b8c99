"""Parse provider responses and CSV lines into typed bars."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    explode,
    get,
    lit,
    nullif,
    regexp_replace,
    size,
    split,
    when,
)

from marketlake.functions.numbers import finite_or_null, truncate_to_long
from marketlake.functions.times import parse_timestamp_ntz, trade_date
from marketlake.schemas import OHLCV_COLUMNS, PRICE_COLUMNS

EXTRACT_FIELDS = ("ts", *OHLCV_COLUMNS, "ticker", "symbol")
EXTRACT_HEADER = "ts,open,high,low,close,volume,ticker,symbol"

_DECIMAL_PATTERN = r"\A-?\d+(\.\d+)?([eE][+-]?\d+)?\z"
_INTEGER_PATTERN = r"\A-?\d+\z"
_BOM_OR_CR_PATTERN = r"\A\ufeff|\r\z"


def cast_provider_rows(responses: DataFrame, milliseconds: bool = False) -> DataFrame:
    """Cast provider rows to a timezone-naive ``ts``, a trade date, finite prices and an integer volume.

    Invalid values become null. ``problem`` holds the rejection reason and is null for valid bars.
    """
    # Explode a one-element array to parse only once; otherwise Spark inlines the parsing into every later filter.
    timestamped = responses.withColumn(
        "ts", explode(array(parse_timestamp_ntz("bar_time", milliseconds)))
    )
    rejection_reason = when(
        col("fault").isNotNull(), concat(lit("provider fault: "), "fault")
    ).when(col("ts").isNull(), concat_ws(": ", lit("unreadable time"), "bar_time"))
    return timestamped.withColumns(
        {
            "problem": rejection_reason,
            "trade_date": trade_date(),
            **{name: finite_or_null(name) for name in PRICE_COLUMNS},
            "volume": truncate_to_long("volume"),
        }
    )


def parse_provider_bars(responses: DataFrame) -> DataFrame:
    """Parse provider rows into typed bars, dropping rows with a provider fault or an invalid timestamp."""
    typed = cast_provider_rows(responses.filter(col("fault").isNull()))
    return typed.filter(col("ts").isNotNull()).drop("problem", "fault", "bar_time")


def volume_error() -> Column:
    """Return the strict typing error message for a typed bar with no volume, or null if it has one."""
    message = concat(lit("no usable volume at "), col("ts").cast("string"))
    return when(col("volume").isNull(), message)


def parse_extract_lines(lines: DataFrame, header: str = EXTRACT_HEADER) -> DataFrame:
    """Parse CSV extract lines by position, adding ``is_valid`` and the ``EXTRACT_FIELDS`` columns.

    Blank lines and headers are skipped wherever they appear. All fields of an invalid line are null.
    """
    text = regexp_replace("line_text", _BOM_OR_CR_PATTERN, "")
    split_lines = lines.filter(~text.isin("", header)).withColumn(
        "fields", split(text, ",")
    )
    raw_fields = {
        name: get("fields", index) for index, name in enumerate(EXTRACT_FIELDS)
    }
    typed = split_lines.withColumns(
        {
            "ts": parse_timestamp_ntz(raw_fields["ts"]),
            **{
                c: finite_or_null(
                    _parse_number(raw_fields[c], _DECIMAL_PATTERN, "double")
                )
                for c in PRICE_COLUMNS
            },
            "volume": _parse_number(raw_fields["volume"], _INTEGER_PATTERN, "bigint"),
            "ticker": nullif(raw_fields["ticker"], lit("")),
            "symbol": nullif(raw_fields["symbol"], lit("")),
        }
    )
    is_valid = size("fields") == len(EXTRACT_FIELDS)
    is_valid &= col("ts").isNotNull() & col("ticker").isNotNull()
    for name in OHLCV_COLUMNS:
        is_valid &= col(name).isNotNull() | (raw_fields[name] == "")
    parsed_columns = [
        when(col("is_valid"), col(name)).alias(name) for name in EXTRACT_FIELDS
    ]
    return typed.withColumn("is_valid", is_valid).select(
        *lines.columns, "is_valid", *parsed_columns
    )


def _parse_number(text: Column, pattern: str, data_type: str) -> Column:
    return when(text.rlike(pattern), text.try_cast(data_type))
