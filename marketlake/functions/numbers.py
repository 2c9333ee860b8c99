"""Numeric helpers that tolerate invalid prices. Spark orders NaN above every number, including infinity."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide, when

_INT64_LIMIT = 2.0**63


def column(value: Column | str) -> Column:
    """Convert a column name to a Column. A Column is returned unchanged."""
    return col(value) if isinstance(value, str) else value


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < math.inf, column(value))


def is_positive(value: Column | str) -> Column:
    """Check whether the value is finite and positive. Supports Parquet predicate pushdown."""
    return (column(value) > 0) & (column(value) < math.inf)


def positive_or_null(value: Column | str) -> Column:
    """Return the value if it is finite and positive, otherwise null."""
    return when(is_positive(value), column(value))


def truncate_to_long(value: Column | str) -> Column:
    """Truncate a double toward zero, returning null if it does not fit in a 64-bit integer."""
    value = column(value)
    return when((value >= -_INT64_LIMIT) & (value < _INT64_LIMIT), value.cast("bigint"))


def percent_change(value: Column | str, base: Column | str) -> Column:
    """Return the percentage change from ``base``, or null if ``base`` is zero."""
    return try_divide(column(value) - column(base), base) * 100


def clamp(value: Column | str, low: Column | float, high: Column | float) -> Column:
    """Clamp the value to the range ``[low, high]``, preserving nulls."""
    value = column(value)
    return when(value < low, low).when(value > high, high).otherwise(value)
