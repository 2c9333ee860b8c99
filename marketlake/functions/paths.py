"""Column expressions for storage paths (relative to the lake root) and file sizes."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bround,
    concat,
    lit,
    regexp_extract,
    replace,
    split,
    try_url_decode,
    url_decode,
    when,
)

from marketlake.functions.numbers import column

KIB = 1024
MIB = 1024 * KIB

_INVALID_ESCAPE_PATTERN = r"%(?![0-9A-Fa-f]{2})"


def extract_layer(path: Column | str) -> Column:
    """Return ``raw`` or ``refined``, or null for a path outside both layers."""
    path = column(path)
    return when(path.startswith("raw/"), "raw").when(
        path.startswith("refined/"), "refined"
    )


def is_parquet(path: Column | str) -> Column:
    """Check whether the path is a Parquet data file rather than a marker or temporary file."""
    return column(path).endswith(".parquet")


def is_raw_parquet(path: Column | str) -> Column:
    """Check whether the path is a raw-layer Parquet file, whose arrival should trigger a refresh."""
    return column(path).startswith("raw/") & is_parquet(path)


def extract_partition_date(
    path: Column | str, default: Column | date | None = None
) -> Column:
    """Extract the first ``date=`` partition value as an unvalidated string, falling back to ``default``."""
    path = column(path)
    partition_date = when(
        path.contains("date="), regexp_extract(path, "date=([^/]*)", 1)
    )
    return (
        partition_date
        if default is None
        else partition_date.when(path.isNotNull(), lit(default).cast("string"))
    )


def extract_partition_path(path: Column | str) -> Column:
    """Return the ``name=value`` partition segments of a path, joined by slashes."""
    return array_join(
        F.filter(split(path, "/"), lambda segment: segment.contains("=")), "/"
    )


def raw_file_key(ticker: Column | str, day: Column | str) -> Column:
    """Build the logical raw-layer key for a ticker and date. A physical file covers many logical keys."""
    day = column(day).cast("string")
    return concat(
        lit("raw/date="), day, lit("/"), ticker, lit("_"), day, lit(".parquet")
    )


def decode_key(key: Column | str) -> Column:
    """URL-decode an object key once. A key with an invalid escape sequence is returned unchanged."""
    key = column(key)
    return when(key.rlike(_INVALID_ESCAPE_PATTERN), key).otherwise(try_url_decode(key))


def decode_path(path: Column | str) -> Column:
    """Decode ``%XX`` escapes in a file URI or partition value, preserving plus signs."""
    return url_decode(replace(path, lit("+"), lit("%2B")))


def convert_bytes(size_bytes: Column | str, unit: int) -> Column:
    """Convert a size in bytes to ``KIB`` or ``MIB``, rounded half to even at two decimal places."""
    return bround(column(size_bytes) / unit, 2)
