"""Per-group order statistics that avoid loading an entire group into a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, median, percentile_approx

from marketlake.functions.numbers import clamp
from marketlake.operators.joins import join_lookup


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based row number in ``place``.

    Spark pushes the row number limit below the shuffle, so each task sends at most ``limit`` rows
    per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= limit)


def exact_median(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    name: str,
    accuracy: int = 10_000,
) -> DataFrame:
    """Compute the exact median of each group's non-null values as the column ``name``.

    Spark's ``median`` holds every distinct value of a group in memory. To avoid that, a quantile
    sketch first finds lower and upper bounds on the median. Clamping to these bounds preserves the
    median and reduces the distinct values to about ``8 / accuracy`` of the group size.
    """
    keys = list(keys)
    values = df.filter(col(value_col).isNotNull()).select(*keys, value_col)
    margin = 4 / accuracy
    bounds = percentile_approx(value_col, [0.5 - margin, 0.5 + margin], accuracy)
    with_bounds = join_lookup(
        values, values.groupBy(keys).agg(bounds.alias("band")), keys
    )
    clamped = clamp(value_col, col("band")[0], col("band")[1])
    return with_bounds.groupBy(keys).agg(median(clamped).alias(name))
