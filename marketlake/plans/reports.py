"""Operational reports on lake contents and load outcomes."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    lit,
    map_from_arrays,
    sort_array,
    when,
)

from marketlake.functions.times import parse_timestamp_ntz
from marketlake.operators.inventory import LAYERS, summarize_partitions
from marketlake.operators.loads import get_failed_loads, summarize_loads
from marketlake.scratch import materialize
from marketlake.sources.snapshots import write_parquet_snapshot

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LakeReport:
    """Per-partition totals, partition counts per layer, and the raw dates in ascending order."""

    partitions: DataFrame
    partition_counts: dict[str, int]
    raw_dates: list[date]


@dataclass(frozen=True)
class LoadReport:
    """The ``summary`` of each loader run, and its ``failures`` with their errors."""

    summary: DataFrame
    failures: DataFrame


def build_lake_report(files: DataFrame) -> LakeReport:
    """Summarise both layers in one pass over a file listing. A layer without files is reported as empty."""
    partitions = materialize(summarize_partitions(files))
    layer = col("layer")
    # Safe to collect: only distinct valid dates reach the driver, so the result is bounded.
    raw_date = when(layer == "raw", parse_timestamp_ntz("partition_name").cast("date"))
    count_exprs = [count_if(layer == name) for name in LAYERS]
    raw_dates, *totals = partitions.agg(
        sort_array(collect_set(raw_date)), *count_exprs
    ).first()
    counts = dict(zip(LAYERS, totals))
    for name, count in counts.items():
        log.info(
            "the %s layer %s", name, f"has {count} partitions" if count else "is empty"
        )
    log.info("available raw dates: %s", ", ".join(map(str, raw_dates)) or "none")

    layer_partition_count = map_from_arrays(lit(list(LAYERS)), lit(totals))[layer].cast(
        "bigint"
    )
    return LakeReport(
        partitions.withColumn("layer_partitions", layer_partition_count),
        counts,
        raw_dates,
    )


def report_loads(outcomes: DataFrame, failures_path: str) -> LoadReport:
    """Summarise the loader runs and write their failed tickers to ``failures_path`` for retry."""
    failures = get_failed_loads(outcomes)
    write_parquet_snapshot(failures, failures_path)
    log.info("the failed tickers of each run are in %s", failures_path)
    saved_failures = outcomes.sparkSession.read.schema(failures.schema).parquet(
        failures_path
    )
    return LoadReport(summarize_loads(outcomes), saved_failures)
