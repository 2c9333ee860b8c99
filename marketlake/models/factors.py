"""Extract the leading common factors of daily returns by truncated SVD of the ticker-by-date matrix."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame

from marketlake.models.series import (
    MIN_RETURNS,
    filter_comparable,
    count_series_per_day,
    build_return_series,
    to_unit_vectors,
)
from marketlake.scratch import materialize
from marketlake.sources.tables import empty_table

LOADINGS_SCHEMA = "ticker string, factor_no int, loading double, explained_share double"

# The error in a loading is bounded by the residual divided by the eigengap. Factors are therefore
# accurate to 0.0001 unless their explained shares differ by less than that.
_RESIDUAL_TOLERANCE = 1e-8
_MIN_EXPLAINED_SHARE = 1e-10

_VECTORS_PER_PASS = 32
_MAX_RETAINED_VECTORS = 96


def compute_factor_loadings(
    bars: DataFrame, n_factors: int = 3, min_returns: int = MIN_RETURNS
) -> DataFrame:
    """Return each ticker's loadings on the top ``n_factors`` factors, with each factor's explained share.

    The matrix stays distributed. Each pass multiplies it by a few dozen vectors with one value per
    date, so the size of the data broadcast and collected is independent of the number of tickers.
    """
    series = materialize(filter_comparable(build_return_series(bars), min_returns))
    days = count_series_per_day(series).index.to_numpy()
    if not len(days):
        return empty_table(bars.sparkSession, LOADINGS_SCHEMA)
    factors, shares = _find_leading_factors(series, days, n_factors)
    return series.mapInPandas(
        partial(_compute_loadings, days=days, factors=factors, shares=shares),
        LOADINGS_SCHEMA,
    )


def _find_leading_factors(series: DataFrame, days: np.ndarray, n_factors: int):
    """Run restarted block Krylov iteration, extending the basis with its residuals until convergence."""
    block_size = max(_VECTORS_PER_PASS, 2 * n_factors)
    max_retained = max(_MAX_RETAINED_VECTORS, 2 * n_factors)
    basis = image = np.empty((len(days), 0))
    residuals = np.random.default_rng(0).normal(size=(len(days), block_size))
    while True:
        block = np.linalg.qr(np.hstack([basis, residuals])).Q[:, basis.shape[1] :]
        block_image, mean_vector = _apply_second_moment(series, days, block)
        basis = np.hstack([basis, block])
        image = np.hstack([image, block_image])
        shares, rotation = np.linalg.eigh(basis.T @ image)
        shares = shares[::-1][:max_retained]
        rotation = rotation[:, ::-1][:, :max_retained]
        basis, image = basis @ rotation, image @ rotation
        residuals = (image - basis * shares)[:, :block_size]
        if (
            np.linalg.norm(residuals[:, :n_factors], axis=0).max()
            <= _RESIDUAL_TOLERANCE
        ):
            rank = np.count_nonzero(
                shares[:n_factors] > _MIN_EXPLAINED_SHARE * shares[0]
            )
            return (
                basis[:, :rank] * np.where(mean_vector @ basis[:, :rank] < 0, -1, 1),
                shares[:rank],
            )


def _apply_second_moment(series: DataFrame, days: np.ndarray, basis: np.ndarray):
    """Return ``A' A basis / n`` and the column means of ``A``, whose rows are the ``n`` ticker vectors."""
    broadcast_basis = series.sparkSession.sparkContext.broadcast(basis)
    partial_sums = series.mapInPandas(
        partial(_compute_partial_sums, days=days, basis=broadcast_basis),
        "day int, sums array<double>",
    )
    rows = (
        partial_sums.groupBy("day")
        .agg(Summarizer.sum(array_to_vector("sums")))
        .collect()
    )
    broadcast_basis.unpersist()
    sums = np.array(
        [vector.toArray() for _, vector in sorted(rows, key=lambda row: row.day)]
    )
    means = sums[:, :-1] / sums[:, -1:]
    return means[:, :-1], means[:, -1]


def _compute_partial_sums(
    batches: Iterator[pd.DataFrame], days: np.ndarray, basis: Broadcast
) -> Iterator[pd.DataFrame]:
    """Yield a partition's totals per day: the row of ``A' A basis``, the column sum of ``A`` and the row count."""
    sums = None
    for series in batches:
        vectors = to_unit_vectors(series, days)
        counts = np.full(len(days), len(series))
        batch_sums = np.column_stack(
            [vectors.T @ (vectors @ basis.value), vectors.sum(axis=0), counts]
        )
        sums = batch_sums if sums is None else sums + batch_sums
    if sums is not None:
        yield pd.DataFrame({"day": days, "sums": list(sums)})


def _compute_loadings(
    batches: Iterator[pd.DataFrame],
    days: np.ndarray,
    factors: np.ndarray,
    shares: np.ndarray,
) -> Iterator[pd.DataFrame]:
    for series in batches:
        loadings = to_unit_vectors(series, days) @ factors
        for index, share in enumerate(shares):
            yield series[["ticker"]].assign(
                factor_no=index + 1, loading=loadings[:, index], explained_share=share
            )
