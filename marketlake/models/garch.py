"""GARCH(1,1) volatility models (Bollerslev, 1986), one per ticker.

The next day's variance is ``omega + alpha * shock**2 + beta * variance``, using the current day's
variance and shock (demeaned return). Spark aggregates the bars into one row of returns per ticker and
repartitions them. Each task then maximises the Gaussian likelihood of many tickers at once by Fisher scoring.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    date_from_unix_date,
    size,
    sqrt,
    when,
)

from marketlake.models.series import build_return_series
from marketlake.session import fixed_shuffle_tasks

ESTIMATE_COLUMNS = (
    "mean_return",
    "omega",
    "alpha",
    "beta",
    "next_day_volatility",
    "log_likelihood",
)

# The optimiser uses unit-variance shocks and the parameters (log omega, alpha + beta, alpha's share of
# that sum). This turns the requirement of a finite long-run variance into box constraints.
_LOWER_BOUNDS = np.array([-20.0, 0.0, 0.0])
_UPPER_BOUNDS = np.array([2.0, 0.999, 1.0])
_INITIAL_POINTS = np.array(
    [
        (np.log(1 - persistence), persistence, alpha_share)
        for persistence in (0.2, 0.6, 0.9, 0.98)
        for alpha_share in (0.0, 0.03, 0.1, 0.3, 0.9)
    ]
)
_STEP_LENGTHS = np.array([0, 1 / 256, 1 / 32, 1 / 8, 1 / 2, 1, 2])
_FINITE_DIFF_STEP = 1e-6
_MIN_GAIN = 1e-5
_MAX_PREDICTED_GAIN = 0.1
_TICKERS_PER_FIT = 256


def fit_garch(bars: DataFrame, min_returns: int = 30) -> DataFrame:
    """Estimate each ticker's GARCH parameters, next-day volatility and long-run volatility.

    Volatilities are standard deviations of daily log returns. Optimisation runs until the likelihood stops
    improving. ``status`` is then ``fitted``, or ``not_converged`` if it stalled while the gradient still
    predicts a better fit. Series marked ``too_short`` or ``constant`` have no estimates.
    """
    status = (
        when(size("returns") < min_returns, "too_short")
        .when(array_min("returns") == array_max("returns"), "constant")
        .otherwise("fitted")
    )
    series = build_return_series(bars).select(
        "ticker",
        status.alias("status"),
        size("returns").cast("bigint").alias("return_count"),
        date_from_unix_date(array_max("days")).alias("last_return_date"),
        "returns",
    )
    schema = ", ".join(
        [
            series.drop("returns").schema.toDDL(),
            *(f"{name} double" for name in ESTIMATE_COLUMNS),
        ]
    )
    # Fitting is CPU-heavy for its small input, which Spark would otherwise coalesce into a few partitions.
    n_partitions = fixed_shuffle_tasks(bars.sparkSession)
    persistence = col("alpha") + col("beta")
    return (
        series.repartition(n_partitions, "ticker")
        .mapInPandas(_fit_batches, schema)
        .withColumn("persistence", persistence)
        .withColumn("long_run_volatility", sqrt(col("omega") / (1 - persistence)))
    )


def _fit_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        estimates = np.full((len(batch), len(ESTIMATE_COLUMNS)), np.nan)
        eligible_rows = np.flatnonzero(batch["status"] == "fitted")
        status = batch["status"].to_numpy(copy=True)
        for start in range(0, len(eligible_rows), _TICKERS_PER_FIT):
            rows = eligible_rows[start : start + _TICKERS_PER_FIT]
            estimates[rows], has_converged = _fit(batch["returns"].to_numpy()[rows])
            status[rows[~has_converged]] = "not_converged"
        yield batch.drop(columns="returns").assign(
            status=status, **dict(zip(ESTIMATE_COLUMNS, estimates.T))
        )


def _fit(return_series: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``ESTIMATE_COLUMNS`` values and a convergence flag for each series.

    Intermediate arrays have axes (day, ticker, candidate point).
    """
    lengths = np.array([len(series) for series in return_series])
    observed = np.arange(lengths.max())[:, None] < lengths
    returns = np.full(observed.shape, np.nan)
    returns.T[observed.T] = np.concatenate(return_series)
    mean = np.nanmean(returns, axis=0)
    sample_variance = np.nanvar(returns, axis=0)
    squared_shocks = np.nan_to_num((returns - mean) ** 2 / sample_variance)

    point, loglik = _select_best_point(
        np.tile(_INITIAL_POINTS, (len(lengths), 1, 1)), squared_shocks, observed
    )
    active = np.arange(len(lengths))
    # Terminates because the likelihood is bounded on the feasible region and each step but the last
    # improves the log-likelihood by more than _MIN_GAIN.
    while len(active):
        data = squared_shocks[:, active], observed[:, active]
        directions, _ = _compute_scoring_steps(point[active], *data)
        steps = (_STEP_LENGTHS[:, None, None] * directions[:, None]).reshape(
            len(active), -1, 3
        )
        prev_loglik = loglik[active]
        point[active], loglik[active] = _select_best_point(
            (point[active, None] + steps).clip(_LOWER_BOUNDS, _UPPER_BOUNDS), *data
        )
        active = active[loglik[active] - prev_loglik > _MIN_GAIN]

    omega, alpha, beta = _to_garch_parameters(point)
    next_variance = _compute_variances(point[:, None], squared_shocks)[
        lengths, np.arange(len(lengths)), 0
    ]
    full_loglik = loglik - lengths * np.log(2 * np.pi * sample_variance) / 2
    estimates = [
        mean,
        omega * sample_variance,
        alpha,
        beta,
        np.sqrt(next_variance * sample_variance),
        full_loglik,
    ]
    return (
        np.column_stack(estimates),
        _compute_scoring_steps(point, squared_shocks, observed)[1]
        <= _MAX_PREDICTED_GAIN,
    )


def _to_garch_parameters(points: np.ndarray):
    log_omega, persistence, alpha_share = np.moveaxis(points, -1, 0)
    return np.exp(log_omega), persistence * alpha_share, persistence * (1 - alpha_share)


def _compute_variances(points: np.ndarray, squared_shocks: np.ndarray) -> np.ndarray:
    """Compute daily conditional variances and a one-step forecast, starting from the sample variance."""
    omega, alpha, beta = _to_garch_parameters(points)
    variances = np.concatenate(
        [np.ones((1, *omega.shape)), omega + alpha * squared_shocks[..., None]]
    )
    for day in range(1, len(variances)):
        variances[day] += beta * variances[day - 1]
    return variances


def _select_best_point(
    points: np.ndarray, squared_shocks: np.ndarray, observed: np.ndarray
):
    """Return each ticker's highest-likelihood candidate and its log-likelihood, excluding the constant term."""
    variances = _compute_variances(points, squared_shocks)[:-1]
    losses = np.log(variances) + squared_shocks[..., None] / variances
    logliks = -(losses * observed[..., None]).sum(axis=0) / 2
    return points[np.arange(len(points)), logliks.argmax(axis=1)], logliks.max(axis=1)


def _compute_scoring_steps(
    point: np.ndarray, squared_shocks: np.ndarray, observed: np.ndarray
):
    """Return the joint and per-coordinate Fisher scoring steps, and the largest predicted per-coordinate gain.

    Coordinates with an active bound are held fixed. The per-coordinate steps allow progress when
    clipping to the bounds distorts the joint step.
    """
    deltas = np.where(
        point + _FINITE_DIFF_STEP > _UPPER_BOUNDS, -_FINITE_DIFF_STEP, _FINITE_DIFF_STEP
    )
    perturbed = point[:, None] + np.vstack([np.zeros(3), np.eye(3)]) * deltas[:, None]
    variances = _compute_variances(perturbed, squared_shocks)[:-1]
    jacobian = (
        (variances[..., 1:] / variances[..., :1] - 1) / deltas * observed[..., None]
    )
    score = np.einsum("dt,dtp->tp", squared_shocks / variances[..., 0] - 1, jacobian)
    is_free = np.where(score > 0, point < _UPPER_BOUNDS, point > _LOWER_BOUNDS)
    jacobian = (jacobian * is_free).transpose(1, 0, 2)
    fisher_info = jacobian.transpose(0, 2, 1) @ jacobian + 1e-3 * np.eye(3)
    joint_step = np.linalg.solve(fisher_info, (score * is_free)[..., None]).transpose(
        0, 2, 1
    )
    coord_steps = (
        point + score * is_free / fisher_info.diagonal(axis1=1, axis2=2)
    ).clip(_LOWER_BOUNDS, _UPPER_BOUNDS) - point
    return (
        np.hstack([joint_step, coord_steps[:, None] * np.eye(3)]),
        (coord_steps * score).max(axis=1) / 4,
    )
