"""Deterministic first and last aggregates that do not depend on row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from marketlake.functions.numbers import column


def latest(value: Column | str, time_column: str = "ts") -> Column:
    """Return the numeric value at the latest timestamp, even if null. Ties resolve to the highest value."""
    return F.max(struct(time_column, column(value).alias("value")))["value"]


def earliest(value: Column | str, time_column: str = "ts") -> Column:
    """Return the numeric value at the earliest timestamp, even if null. Ties resolve to the highest value."""
    value = column(value)
    sort_key = struct(
        time_column, value.isNull().alias("missing"), (-value).alias("negated")
    )
    return -F.min(sort_key)["negated"]
