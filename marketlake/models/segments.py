"""Cluster tickers into segments by volatility, volume and price."""

import logging
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    get,
    greatest,
    last,
    lit,
    log1p,
    stddev_pop,
    struct,
    when,
)

from marketlake.functions.numbers import is_positive
from marketlake.functions.times import trade_date
from marketlake.operators.bars import preceding_window
from marketlake.scratch import materialize

log = logging.getLogger(__name__)

FEATURES = ("log_move", "log_volume", "log_price")


@dataclass(frozen=True)
class Segmentation:
    """Clustering result: features and ``segment`` per ticker, ``size`` and mean features per segment."""

    tickers: DataFrame
    segments: list[Row]


def compute_ticker_features(bars: DataFrame, min_closes: int = 22) -> DataFrame:
    """Compute ``FEATURES`` for tickers with at least ``min_closes`` daily closes, not all equal."""
    valid_quote = when(is_positive("close_price"), struct("ts", "close_price"))
    daily_bars = bars.groupBy("ticker", trade_date()).agg(
        F.max(valid_quote)["close_price"].alias("close"),
        F.sum(greatest("volume", lit(0.0))).alias("volume"),
    )
    prev_close = last("close", ignorenulls=True).over(preceding_window())
    features = (
        daily_bars.withColumn("move", F.abs(F.log(col("close") / prev_close)))
        .groupBy("ticker")
        .agg(
            F.log(avg("move")).alias("log_move"),
            log1p(avg("volume")).alias("log_volume"),
            avg(F.log("close")).alias("log_price"),
            count("close").alias("closes"),
        )
    )
    return features.filter(
        (col("closes") >= min_closes) & col("log_move").isNotNull()
    ).drop("closes")


def segment_tickers(
    bars: DataFrame, num_segments: int = 5, seed: int = 0
) -> Segmentation:
    """Run k-means on the standardised features. Segments are numbered from 0 by ascending volatility."""
    tickers = _assign_segments(
        materialize(compute_ticker_features(bars)), num_segments, seed
    )
    feature_means = [avg(name).alias(name) for name in FEATURES]
    segments = sorted(
        tickers.groupBy("segment")
        .agg(count("*").alias("size"), *feature_means)
        .collect()
    )
    for row in segments:
        log.info("%s", row.asDict())
    return Segmentation(tickers, segments)


def _assign_segments(features: DataFrame, num_segments: int, seed: int) -> DataFrame:
    num_distinct, *stddevs = features.agg(
        count_distinct(*FEATURES), *map(stddev_pop, FEATURES)
    ).first()
    if num_distinct < 2:
        return features.withColumn("segment", lit(0))
    scaled_cols = [
        col(name) / (stddev or 1.0) for name, stddev in zip(FEATURES, stddevs)
    ]
    vectors = features.withColumn("features", array_to_vector(array(*scaled_cols)))
    model = KMeans(
        k=min(num_segments, num_distinct),
        seed=seed,
        maxIter=100,
        tol=1e-3,
        solver="row",
    ).fit(vectors)
    centroids = [
        (*centroid, cluster_id)
        for cluster_id, centroid in enumerate(model.clusterCenters())
    ]
    segment_ids = lit([sorted(centroids).index(centroid) for centroid in centroids])
    segment = get(segment_ids, col("prediction")).alias("segment")
    return model.transform(vectors).select(*features.columns, segment)
