"""Tests for the physical plan properties that determine whether a job scales on a large cluster."""

import re
from datetime import date
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, rand, spark_partition_id, struct, when

from marketlake.operators.indicators import compute_ema
from marketlake.operators.joins import join_lookup
from marketlake.operators.ranking import exact_median
from marketlake.operators.selection import DateRange, select_bars
from marketlake.plans.landing import append_bars
from marketlake.queries import (
    indicators,
    jobs,
    market,
    quality,
    raw_layer,
    refining,
    storage,
)
from marketlake.queries.index import queries_by_name
from marketlake.scratch import materialize, staged
from marketlake.session import settings
from marketlake.sources.providers import CLIENT_COLUMNS, ClientProvider
from tests.builders import bars, make_daily_bars, registry, table
from tests.compare import assert_rows

# Simulate large inputs: disable auto-broadcast joins and make a few thousand rows too large for one task.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.shuffle.partitions": "64",
}

ANALYTICS_QUERIES = [
    query
    for query in queries_by_name().values()
    if query.__module__
    in (indicators.__name__, market.__name__, quality.__name__, storage.__name__)
]


@pytest.fixture
def plan_of(capsys):
    def get_formatted_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


def count_plan_operators(plan, name):
    return len(re.findall(rf"^\(\d+\) {name}\b", plan, re.MULTILINE))


def test_refine_scans_once_and_partially_aggregates_before_two_shuffles(
    spark, awkward, plan_of
):
    plan = plan_of(refining.refined_bars(spark, awkward))
    assert [
        count_plan_operators(plan, name) for name in ("Scan", "Exchange", "Window")
    ] == [1, 2, 1]
    assert "partial_sum(volume" in plan and "symbol" not in plan


@pytest.mark.parametrize("query", ANALYTICS_QUERIES)
def test_analytics_avoid_python_udfs_and_cartesian_or_nested_loop_joins(
    spark, awkward, plan_of, query
):
    assert not re.search(
        "Python|Pandas|Cartesian|NestedLoop", plan_of(query(spark, awkward))
    )


@pytest.mark.parametrize(
    "query",
    [
        raw_layer.head_tail_per_ticker,
        market.top_movers,
        jobs.latest_runs,
        jobs.latest_log_tail,
    ],
)
def test_top_n_queries_apply_partial_limit_before_shuffle(
    spark, awkward, plan_of, query
):
    with settings(spark, LARGE_SCALE_CONF):
        assert re.search(
            r"row_number\(\), \d+, Partial", plan_of(query(spark, awkward))
        )


def test_index_levels_scan_bars_once_without_window_over_timestamps(
    spark, awkward, plan_of
):
    plan = plan_of(market.index_level_at_bar(spark, awkward))
    assert count_plan_operators(plan, "Scan parquet") == 1
    assert set(re.findall(r"windowspecdefinition\((\w+)#", plan)) == {"slot"}


def test_date_range_prunes_raw_partitions(lake, plan_of):
    append_bars(lake, bars(*make_daily_bars("A", [1, 2, 3])))
    selected_df = select_bars(
        lake.raw_bars(), registry("A"), DateRange.single_day("2024-01-02")
    )
    assert re.search(
        r"PartitionFilters: .*date#\d+ >= 2024-01-02", plan_of(selected_df)
    )
    assert (
        len(lake.raw.read([(date(2024, 1, 2),), (date(2030, 1, 1),)]).inputFiles()) == 1
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_join_between_aggregations_splits_skewed_key_across_tasks(spark, how):
    skewed_key = when(col("id") % 3 == 0, -1).otherwise(col("id") % 1000)
    df = spark.range(90_000, numPartitions=10).select(
        skewed_key.alias("key"), rand(0).alias("value")
    )
    with settings(spark, LARGE_SCALE_CONF):
        joined_df = join_lookup(
            df, df.groupBy("key").agg(F.max("value").alias("top")), ["key"], how
        )
        with_task_df = joined_df.withColumn("task", spark_partition_id())
        task_stats = (
            with_task_df.groupBy("key", "task")
            .agg(count("*"), F.max(struct(joined_df.columns)))
            .collect()
        )
    assert sum(row[2] for row in task_stats) == 90_000
    assert max(row[2] for row in task_stats) < 10_000


def test_median_is_exact_with_low_sketch_accuracy(spark):
    rng = np.random.default_rng(0)
    groups = [
        rng.normal(size=5000),
        rng.integers(3, size=5001).astype(float),
        [1.0, 9.0],
        [4.0],
    ]
    rows = [
        (key, value) for key, values in enumerate(groups) for value in [*values, None]
    ]
    medians_df = exact_median(
        table("key int, value double", rows).repartition(4), ["key"], "value", "m", 20
    )
    assert_rows(
        medians_df,
        [(key, float(np.median(values))) for key, values in enumerate(groups)],
    )


def test_ema_matches_pandas_over_long_series(spark):
    closes = pd.Series(np.random.default_rng(0).lognormal(size=8000))
    ema_df = compute_ema(
        bars(*make_daily_bars("A", closes, "2000-01-01")), (2, 500)
    ).orderBy("trade_date")
    for span, actual in (
        ema_df.select("ema_2", "ema_500").toPandas().set_axis([2, 500], axis=1).items()
    ):
        assert actual.tolist() == pytest.approx(
            closes.ewm(span=span, adjust=False).mean().tolist(), rel=1e-10
        )


def test_intermediate_results_use_shared_checkpoint_dir(spark, tmp_path):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    checkpoints_before = set(checkpoint_dir.glob("*/rdd-*"))
    spark.sparkContext.setCheckpointDir(str(tmp_path))
    materialize(spark.range(3))
    assert len(set(checkpoint_dir.glob("*/rdd-*")) - checkpoints_before) == 1
    dirs_before = set(checkpoint_dir.iterdir())
    with staged(spark.range(3)) as staged_df:
        assert all(
            file.startswith(checkpoint_dir.as_uri()) for file in staged_df.inputFiles()
        )
    assert set(checkpoint_dir.iterdir()) == dirs_before


def test_large_provider_response_to_few_requests_is_not_broadcast(spark, plan_of):
    def client(symbol, interval, start, end):
        timestamps = pd.date_range(start, periods=5_000, freq="min")
        values = np.random.default_rng(0).random((len(timestamps), len(CLIENT_COLUMNS)))
        return pd.DataFrame(values, timestamps, list(CLIENT_COLUMNS))

    requests_df = DateRange.single_day("2024-01-02").requests(
        registry("A").select("symbol")
    )
    responses_df = ClientProvider(client).history(requests_df)
    symbols_df = spark.range(10**7).select(col("id").cast("string").alias("symbol"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        assert "Broadcast" not in plan_of(
            join_lookup(responses_df, symbols_df, ["symbol"])
        )
