"""Lookup join for skewed data, where a hot key such as the market index may dominate the rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

_HASH_COLUMN = "_key_hash"


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a lookup table with few rows per key, such as a registry or an aggregate of ``df``.

    Spark broadcasts the lookup table only if its measured size is small. Otherwise adaptive query
    execution splits a skewed key across tasks, unless the join shares its partitioning with an
    upstream or downstream aggregation. Adding a hash of the keys to the join key gives the join
    its own partitioning.
    """
    key_hash = xxhash64(*keys).alias(_HASH_COLUMN)
    return (
        df.select("*", key_hash)
        .join(lookup.select("*", key_hash), [_HASH_COLUMN, *keys], how)
        .drop(_HASH_COLUMN)
    )
