"""Forecasts of volume, volatility and direction, learned before a cutoff and tested from it on.

Each is one linear model over all tickers. Its features come from windows that end before the
outcome, so neither training nor prediction can see ahead.
"""

import logging
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    exp,
    lag,
    lead,
    lit,
    row_number,
    signum,
    weekday,
    when,
    zeroifnull,
)

from marketlake.functions.numbers import clamp
from marketlake.operators.bars import (
    by_day,
    compute_daily_returns,
    aggregate_daily_volumes,
    trailing_window,
)
from marketlake.schemas import TICKER_DAY_KEYS
from marketlake.scratch import materialize

log = logging.getLogger(__name__)

HISTORY_DAYS = 21
HORIZON_DAYS = 7

# A larger daily log return is usually a split or a bad price, and says little about the next days.
_MAX_PLAUSIBLE_RETURN = 0.15
# Keeps the logarithm of a still week finite.
_FLAT_THRESHOLD = 1e-3
_L2_PENALTY = 1e-6


@dataclass(frozen=True)
class BacktestResult:
    """The predictions from the cutoff on, with the mean error of the model and of its baseline."""

    predictions: DataFrame
    cases: int
    model_error: float | None
    baseline_error: float | None


def backtest_volume(bars: DataFrame, cutoff: date) -> BacktestResult:
    """Predict each day's log volume from earlier ones and the weekday. Errors are absolute.

    The baseline is the previous day's log volume.
    """
    days = aggregate_daily_volumes(bars).withColumn("actual", F.log("day_volume"))
    baseline = lag("actual").over(by_day())
    levels = [
        avg("actual").over(_lookback_window(count)) - baseline
        for count in (2, 5, 21, 63)
    ]
    weekdays = [(weekday("trade_date") == day).cast("double") for day in range(1, 5)]
    cases = _prepare_samples(
        days, [*levels, *weekdays], "actual", baseline.alias("baseline")
    )

    earlier = col("trade_date") < cutoff
    change = _fit(
        _build_linear_regression(),
        cases.filter(earlier),
        col("actual") - col("baseline"),
    )
    predicted = col("baseline") + zeroifnull(change)
    tested = cases.filter(~earlier).select(
        *TICKER_DAY_KEYS, "actual", "baseline", predicted.alias("predicted")
    )
    return _evaluate("volume", tested, F.abs, "actual", "predicted", "baseline")


def backtest_volatility(bars: DataFrame, cutoff: date) -> BacktestResult:
    """Predict the mean size of the next seven returns from recent sizes. Errors are absolute.

    The baseline is the mean size of the last seven. The model is fitted on logarithms, so it aims
    at the median, which is what minimises an absolute error. It sees only ratios to the ticker's own
    last month, so what it learns from calm tickers holds for wild ones too.
    """
    days = compute_daily_returns(bars).withColumn("size", F.abs("log_return"))
    real_size = clamp("size", 0.0, _MAX_PLAUSIBLE_RETURN)
    frames = (trailing_window(HORIZON_DAYS), trailing_window(HISTORY_DAYS), by_day())
    week, month, ever = (
        F.log(avg(real_size).over(frame) + _FLAT_THRESHOLD) for frame in frames
    )
    cases = _prepare_samples(
        days,
        [week - month, ever - month],
        month.alias("month"),
        avg("size").over(by_day().rowsBetween(1, HORIZON_DAYS)).alias("actual"),
        avg("size").over(trailing_window(HORIZON_DAYS)).alias("baseline"),
        lead("trade_date", HORIZON_DAYS).over(by_day()).alias("known_on"),
    )

    known = cases.filter(col("known_on") < cutoff)
    change = _fit(
        _build_linear_regression(),
        known,
        F.log(col("actual") + _FLAT_THRESHOLD) - col("month"),
    )
    level = exp(col("month") + change) - _FLAT_THRESHOLD
    predicted = when(level < 0, 0.0).otherwise(coalesce(level, "baseline"))
    later = cases.filter((col("trade_date") >= cutoff) & col("known_on").isNotNull())
    tested = later.select(
        *TICKER_DAY_KEYS, "actual", "baseline", predicted.alias("predicted")
    )
    return _evaluate("volatility", tested, F.abs, "actual", "predicted", "baseline")


def backtest_direction(bars: DataFrame, cutoff: date) -> BacktestResult:
    """Estimate the probability that a day closes higher than the one before. Errors are squared.

    The features are the last move against its usual size, whether it was too large to be real,
    and how often the price has stood still. The baseline is the share of earlier days that rose.
    """
    move = col("log_return")
    last_move = lag("log_return").over(by_day())
    usual = avg(clamp(F.abs(move), 0.0, _MAX_PLAUSIBLE_RETURN)).over(
        _lookback_window(HISTORY_DAYS)
    )
    features = [
        clamp(last_move / (usual + _FLAT_THRESHOLD), -3.0, 3.0),
        when(F.abs(last_move) > 1, signum(last_move)).otherwise(0.0),
        avg((move == 0).cast("double")).over(_lookback_window(HISTORY_DAYS)),
    ]
    went_up = col("day_close") > lag("day_close").over(by_day())
    cases = _prepare_samples(
        compute_daily_returns(bars), features, went_up.alias("went_up")
    )

    earlier = col("trade_date") < cutoff
    outcome = col("went_up").cast("double")
    (base_rate,) = cases.filter(earlier).agg(coalesce(avg(outcome), lit(0.5))).first()
    probability = lit(base_rate)
    if 0 < base_rate < 1:
        log_odds = _fit(
            LogisticRegression(regParam=1e-3, tol=1e-4), cases.filter(earlier), outcome
        )
        probability = 1 / (1 + exp(-log_odds))
    tested = cases.filter(~earlier).select(
        *TICKER_DAY_KEYS,
        "went_up",
        lit(base_rate).alias("base_rate"),
        probability.alias("up_probability"),
    )
    return _evaluate(
        "direction",
        tested,
        lambda miss: miss**2,
        "went_up",
        "up_probability",
        "base_rate",
    )


def _lookback_window(count: int) -> WindowSpec:
    return by_day().rowsBetween(-count, -1)


def _build_linear_regression() -> LinearRegression:
    return LinearRegression(solver="normal", regParam=_L2_PENALTY)


def _prepare_samples(
    days: DataFrame, features: Iterable[Column], *columns: Column | str
) -> DataFrame:
    """The days with enough history, computed once for both training and testing."""
    named = [
        feature.alias(f"feature_{number}") for number, feature in enumerate(features)
    ]
    cases = days.select(
        *TICKER_DAY_KEYS, *columns, *named, row_number().over(by_day()).alias("day_no")
    )
    return materialize(cases.filter(col("day_no") > HISTORY_DAYS).drop("day_no"))


def _fit(
    estimator: LinearRegression | LogisticRegression, cases: DataFrame, label: Column
) -> Column:
    """The fitted linear score as a native expression, or null with nothing to learn from."""
    if cases.isEmpty():
        return lit(None).cast("double")
    names = [name for name in cases.columns if name.startswith("feature_")]
    assembler = VectorAssembler(inputCols=names, outputCol="features")
    model = estimator.fit(assembler.transform(cases.withColumn("label", label)))
    terms = [
        col(name) * float(weight)
        for name, weight in zip(names, model.coefficients.toArray())
    ]
    return sum(terms, lit(model.intercept))


def _evaluate(
    name: str,
    tested: DataFrame,
    loss: Callable[[Column], Column],
    actual: str,
    *estimates: str,
) -> BacktestResult:
    errors = [avg(loss(col(guess) - col(actual).cast("double"))) for guess in estimates]
    result = BacktestResult(tested, *tested.agg(F.count("*"), *errors).first())
    log.info(
        "%s forecast over %d later cases: error %s, baseline %s",
        name,
        result.cases,
        result.model_error,
        result.baseline_error,
    )
    return result
