"""Date and time helpers for timezone-naive (``timestamp_ntz``) values.

``date_trunc``, ``date_format`` and ``timestamp_diff`` convert a naive timestamp through the session time
zone, which shifts times near a daylight-saving transition. These helpers avoid that conversion.
"""

from collections.abc import Collection
from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    convert_timezone,
    expr,
    lit,
    regexp_extract,
    substring,
    timestamp_add,
    unix_micros,
    window,
)

from marketlake.functions.numbers import column

EPOCH = datetime(1970, 1, 1)

# The exchange's UTC offset, and the local hour at which a daily bar becomes final.
EXCHANGE_ZONE = "-03:00"
MARKET_CLOSE_HOUR = 18

_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
_TIME_PATTERN = r"\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?"
_OFFSET_PATTERN = r"[+-]\d{2}:\d{2}"
_TIMESTAMP_PATTERN = (
    rf"\A{_DATE_PATTERN}(?:\z| {_TIME_PATTERN}(?=(?:{_OFFSET_PATTERN})?\z))"
)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_ntz_lit(value: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal. A timezone-aware value is converted to UTC first."""
    if value.tzinfo is not None:
        value = value.astimezone(UTC).replace(tzinfo=None)
    return lit(value.isoformat()).cast("timestamp_ntz")


def trade_date(timestamp: Column | str = "ts") -> Column:
    """Return a bar's calendar date in the exchange's local time."""
    return column(timestamp).cast("date").alias("trade_date")


def is_in_dates(name: str, dates: Collection[date]) -> Column:
    """Check whether a date column's value is in ``dates``. Supports Parquet predicate pushdown."""
    literals = ", ".join(f"DATE '{day.isoformat()}'" for day in dates)
    return expr(f"{name} IN ({literals})") if dates else lit(False)


def parse_timestamp_ntz(text: Column | str, truncate_to_millis: bool = False) -> Column:
    """Parse ``YYYY-MM-DD[ HH:MM:SS[.ffffff][+HH:MM]]`` as ``timestamp_ntz``, returning null if invalid.

    The UTC offset is dropped rather than applied, so a trade late in the day keeps its exchange-local
    date. With ``truncate_to_millis``, the result is truncated to millisecond precision.
    """
    timestamp_str = regexp_extract(text, _TIMESTAMP_PATTERN, 0)
    if truncate_to_millis:
        timestamp_str = substring(timestamp_str, 1, len("YYYY-MM-DD HH:MM:SS.fff"))
    return timestamp_str.try_cast("timestamp_ntz")


def time_bucket_start(timestamp: Column | str, minutes: int) -> Column:
    """Return the start of the timestamp's tumbling window. ``minutes`` must divide a day evenly.

    As with any time window, Spark drops rows with a null timestamp.
    """
    if minutes < 1 or 1440 % minutes:
        raise ValueError(f"slots of {minutes} minutes do not tile a day")
    return window(timestamp, f"{minutes} minutes")["start"]


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in signed fractional seconds for two naive timestamps."""
    return (column(end) - column(start)).cast("decimal(20, 6)").cast("double")


def from_epoch(epoch_time: Column | str, unit: str) -> Column:
    """Convert a Unix epoch time in ``unit``, such as ``MILLISECOND``, to a naive UTC timestamp."""
    return timestamp_add(unit, epoch_time, timestamp_ntz_lit(EPOCH))


def to_local_timestamp(instant: Column | str, zone: Column | str = "UTC") -> Column:
    """Convert an instant to a naive local timestamp in ``zone``, a time zone name or UTC offset."""
    utc_timestamp = from_epoch(unix_micros(instant), "MICROSECOND")
    return convert_timezone(lit("UTC"), lit(zone), utc_timestamp)
