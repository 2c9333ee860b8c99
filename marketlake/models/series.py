"""Daily return series stored as arrays, one row per ticker, for models that need the full history.

Each array has one element per date, so row size is bounded by the date range, not the data volume.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    unix_date,
    when,
    xxhash64,
)

from marketlake.operators.bars import compute_daily_returns
from marketlake.operators.joins import join_lookup
from marketlake.scratch import stored
from marketlake.session import settings

MIN_RETURNS = 60
TICKERS_PER_BLOCK = 1_000

_SIDES = ("one", "other")
_PAIRS_PER_STEP = 1_000
_ARROW_BATCH_CONF = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": str(TICKERS_PER_BLOCK)
}


def build_return_series(bars: DataFrame) -> DataFrame:
    """Collect date-ordered arrays of log ``returns`` and epoch ``days`` for each ticker with a close."""
    point = struct(
        unix_date("trade_date").alias("days"), col("log_return").alias("returns")
    )
    points = sort_array(collect_list(when(col("log_return").isNotNull(), point)))
    series = compute_daily_returns(bars).groupBy("ticker").agg(points.alias("points"))
    return series.select("ticker", "points.days", "points.returns")


def filter_comparable(series: DataFrame, min_returns: int = MIN_RETURNS) -> DataFrame:
    """Keep non-constant series with at least ``min_returns`` returns."""
    has_variance = array_min("returns") < array_max("returns")
    return series.where((size("returns") >= min_returns) & has_variance)


def count_series_per_day(series: DataFrame) -> pd.Series:
    """Count the series with a return on each day, indexed and sorted by day.

    The collected result is bounded by the date range.
    """
    counts = (
        series.select(explode("days").alias("day")).groupBy("day").count().collect()
    )
    return pd.Series(dict(counts), dtype="int64").sort_index()


def map_series(
    series: DataFrame,
    map_fn: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]],
    schema: str,
) -> DataFrame:
    """Apply ``map_fn`` to the series in batches and materialise the result so it runs only once.

    The batch size is capped because each input row expands to a full matrix row.
    """
    with settings(series.sparkSession, _ARROW_BATCH_CONF):
        return stored(series.mapInPandas(map_fn, schema))


def get_distinct_days(series: pd.DataFrame) -> np.ndarray:
    """Return the sorted distinct days on which any series has a return."""
    return np.unique(np.concatenate(series["days"].to_numpy()))


def as_matrix(series: pd.DataFrame, days: np.ndarray) -> np.ndarray:
    """Build a matrix with one row per series and one column per day. Missing returns are NaN."""
    matrix = np.full((len(series), len(days)), np.nan)
    row_indices = np.repeat(np.arange(len(series)), series["days"].map(len))
    col_indices = np.searchsorted(days, np.concatenate(series["days"].to_numpy()))
    matrix[row_indices, col_indices] = np.concatenate(series["returns"].to_numpy())
    return matrix


def centre_rows(matrix: np.ndarray) -> np.ndarray:
    """Subtract each row's mean and fill NaN with 0."""
    return np.nan_to_num(matrix - np.nanmean(matrix, axis=1, keepdims=True))


def to_unit_vectors(series: pd.DataFrame, days: np.ndarray) -> np.ndarray:
    """Centre and L2-normalise the series so that dot products give cosine similarity."""
    vectors = centre_rows(as_matrix(series, days))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def compare_in_tiles(
    series: DataFrame,
    keys: Sequence[str],
    compare_fn: Callable[[pd.DataFrame, np.ndarray, np.ndarray], pd.DataFrame],
    schema: str,
    block_size: int = TICKERS_PER_BLOCK,
) -> DataFrame:
    """Compare series with the same ``keys`` pairwise, using matrix products over bounded-size tiles.

    Each group is hash-partitioned into blocks of about ``block_size`` tickers. A tile is a pair of
    blocks, so a large group is spread over many tasks. ``compare_fn(tile, left, right)`` receives
    the tile sorted by ticker and the row indices of both blocks, which are identical when a block
    is compared with itself. It returns only matches, so non-matching pairs never produce rows.
    """
    keys = list(keys)
    block_counts = series.groupBy(keys).agg(
        ceil(count("*") / block_size).alias("blocks")
    )
    tiled_series = (
        join_lookup(series, block_counts, keys)
        .withColumn("block", pmod(xxhash64("ticker"), col("blocks")))
        .withColumn("partner", explode(sequence(lit(0), col("blocks") - 1)))
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
    )

    def compare_blocks(key: tuple, tile: pd.DataFrame) -> pd.DataFrame:
        tile = tile.sort_values("ticker", ignore_index=True)
        left, right = (np.flatnonzero(tile["block"] == block) for block in key[-2:])
        return (
            compare_fn(tile, left, right)
            if len(left) and len(right)
            else pd.DataFrame()
        )

    return tiled_series.groupBy(*keys, "low", "high").applyInPandas(
        compare_blocks, schema
    )


def compute_pair_metrics(
    pairs: DataFrame,
    series: DataFrame,
    metric_fn: Callable[[pd.DataFrame, Iterator[np.ndarray]], Iterator[pd.DataFrame]],
    schema: str,
    keys: Sequence[str] = (),
    block_size: int = 2 * TICKERS_PER_BLOCK,
) -> DataFrame:
    """Compute metrics for ticker pairs without duplicating the series for every pair.

    Each row of ``pairs`` holds two tickers followed by their shared ``keys``. The pairs between two
    blocks of tickers form a tile, which receives each required series once.
    ``metric_fn(tile, batches)`` receives those series and batches of row indices for both sides.
    """

    def compute_tile_metrics(
        tile_pairs: pd.DataFrame, tile: pd.DataFrame
    ) -> pd.DataFrame:
        tile = tile.drop_duplicates("ticker", ignore_index=True)
        row_indices = np.stack(
            [pd.Index(tile["ticker"]).get_indexer(tile_pairs[side]) for side in _SIDES]
        )
        batches = (
            row_indices[:, i : i + _PAIRS_PER_STEP]
            for i in range(0, len(tile_pairs), _PAIRS_PER_STEP)
        )
        return pd.concat(metric_fn(tile, batches))

    keys, named_pairs = list(keys), pairs.toDF(*_SIDES, *keys)
    block_counts = series.groupBy(keys).agg(
        ceil(count("*") / block_size).alias("blocks")
    )
    block_ids = [pmod(xxhash64(side), col("blocks")) for side in _SIDES]
    tile_id = xxhash64(*keys, least(*block_ids), greatest(*block_ids)).alias("tile")
    tiled_pairs = stored(
        (
            join_lookup(named_pairs, block_counts, keys)
            if keys
            else named_pairs.crossJoin(block_counts)
        ).select(*_SIDES, tile_id)
    )
    tile_tickers = tiled_pairs.select(
        col("tile").alias("needed_in"), explode(array(*_SIDES)).alias("ticker")
    )
    series_by_tile = series.join(tile_tickers.distinct(), "ticker").groupBy("needed_in")
    return (
        tiled_pairs.groupBy("tile")
        .cogroup(series_by_tile)
        .applyInPandas(compute_tile_metrics, schema)
    )
