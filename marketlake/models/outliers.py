"""Detect multivariate outliers in daily price and volume changes."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, covar_samp, lit, var_samp

from marketlake.functions.aggregates import latest
from marketlake.functions.numbers import is_positive
from marketlake.functions.times import trade_date
from marketlake.operators.bars import log_change
from marketlake.schemas import TICKER_DAY_KEYS
from marketlake.scratch import materialize

# A determinant below this fraction of the product of the variances is floating-point noise.
_SINGULARITY_TOLERANCE = 1e-12


def score_days(bars: DataFrame, cutoff: date, threshold: float = 25.0) -> DataFrame:
    """Score each day on or after ``cutoff`` by squared Mahalanobis distance, fitted on earlier days.

    The score is null if the covariance matrix of the earlier days is undefined or singular.
    """
    daily_bars = (
        bars.filter(is_positive("close_price") & (col("volume") > 0))
        .groupBy("ticker", trade_date())
        .agg(latest("close_price").alias("close"), F.sum("volume").alias("volume"))
    )
    changes = daily_bars.select(
        *TICKER_DAY_KEYS,
        log_change("close").alias("price_change"),
        log_change("volume").alias("volume_change"),
    )
    changes = materialize(changes.dropna())

    x = col("price_change")
    y = col("volume_change")
    is_training = col("trade_date") < cutoff
    moments = avg(x), avg(y), var_samp(x), var_samp(y), covar_samp(x, y)
    mean_x, mean_y, var_x, var_y, covariance = (
        changes.filter(is_training).agg(*moments).first()
    )

    score = lit(None).cast("double")
    if (
        covariance is not None
        and covariance**2 < (1 - _SINGULARITY_TOLERANCE) * var_x * var_y
    ):
        dx, dy = x - mean_x, y - mean_y
        numerator = var_y * dx * dx - 2 * covariance * dx * dy + var_x * dy * dy
        score = numerator / (var_x * var_y - covariance**2)
    return changes.filter(~is_training).withColumns(
        {"score": score, "is_unusual": score > threshold}
    )
