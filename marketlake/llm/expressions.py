"""Column expressions shared by several text operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    get,
    lit,
    log2,
    named_struct,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    when,
    zip_with,
)

from marketlake.functions.numbers import column


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def text_key(text: Column | str) -> Column:
    """Hash a text to a 128-bit key, so that duplicates can be found without shuffling the text."""
    return unhex(substring(sha2(null_to_empty(text), 256), 1, 32))


def row_key(key: Column | str) -> Column:
    """Combine ``doc_id`` and a text key into a non-null join key that distinguishes duplicate texts by id."""
    return named_struct(lit("doc_id"), "doc_id", lit("key"), key)


def bind(value: Column | str, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Spark would otherwise inline it into array lambdas and recompute it for every element.
    """
    return transform(array(value), lambda x: func(x))[0]


def prefix_sums(numbers: Column) -> Column:
    """Compute the inclusive prefix sums of an array in O(n log n) steps by doubling the stride."""

    def scan_step(sums: Column, level: Column) -> Column:
        stride = F.pow(lit(2), level).cast("int")
        return transform(
            sums,
            lambda total, i: total + when(i < stride, 0).otherwise(sums[i - stride]),
        )

    def scan(values: Column) -> Column:
        levels = sequence(lit(0), log2(size(values) + 1).cast("int"))
        return aggregate(levels, values, scan_step)

    return bind(numbers.cast("array<int>"), scan)


def span(start: Column, end: Column) -> Column:
    """Build a struct for the zero-based, half-open interval ``[start, end)``."""
    return struct(start.alias("start"), end.alias("end"))


def merge_spans(spans: Column | str) -> Column:
    """Merge overlapping or adjacent spans and return them in sorted order."""
    spans = column(spans)

    def merge_sorted(starts: Column, ends: Column) -> Column:
        merged_starts = F.filter(
            starts, lambda start, i: (i == 0) | (start > get(ends, i - 1))
        )
        merged_ends = F.filter(
            ends, lambda end, i: (i == size(ends) - 1) | (end < get(starts, i + 1))
        )
        return zip_with(merged_starts, merged_ends, span)

    sorted_bounds = struct(
        sort_array(spans["start"]).alias("starts"),
        sort_array(spans["end"]).alias("ends"),
    )
    return bind(
        sorted_bounds, lambda bounds: merge_sorted(bounds["starts"], bounds["ends"])
    )
