"""Tests for the refined table's metrics and the job that rebuilds and publishes the table."""

from dataclasses import replace
from datetime import date
from math import inf, nan
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, raise_error, rand, when

from marketlake.operators.bars import aggregate_daily_bars
from marketlake.operators.refine import refine
from marketlake.plans.landing import append_bars, overwrite_date_partitions
from marketlake.plans.refine import RefineReport, rebuild_refined, refresh_dates
from marketlake.session import settings
from marketlake.sources.lake import Lake, Layout, LayoutConflictError
from marketlake.sources.legacy import PORTUGUESE_REFINED_COLUMNS
from tests.awkward_tables import EDGE_CASE_NAMES, ROWS
from tests.builders import (
    RUN_TIME,
    at,
    make_bar,
    bars,
    make_daily_bars,
    list_data_files,
    get_parent_folders,
)
from tests.compare import assert_rows, assert_same


def collect_refined_column(rows, name):
    return [
        row[name]
        for row in refine(bars(*rows), RUN_TIME).orderBy("trade_date").collect()
    ]


def test_moving_averages_use_partial_windows_for_initial_rows(spark):
    rows = make_daily_bars("A", range(1, 26))
    assert collect_refined_column(rows, "sma_7")[:8] == [1, 1.5, 2, 2.5, 3, 3.5, 4, 5]
    assert collect_refined_column(rows, "sma_21")[19:22] == [10.5, 11, 12]


def test_pct_change_spans_gaps_and_days_since_start_counts_calendar_days(spark):
    rows = [make_bar("A", "2024-03-01", 10), make_bar("A", "2024-03-04", 11)]
    assert collect_refined_column(rows, "pct_change") == pytest.approx([0, 10])
    assert collect_refined_column(rows, "days_since_start") == [0, 3]


@pytest.mark.parametrize(
    ("closes", "changes", "means"),
    [
        ([0, 5], [0, None], [0, 2.5]),
        ([10, None, 12], [0, None, 0], [10, 10, 11]),
        ([10, nan, inf], [0, None, 0], [10, 10, 10]),
    ],
)
def test_refine_handles_zero_null_and_non_finite_closes(spark, closes, changes, means):
    assert collect_refined_column(make_daily_bars("A", closes), "pct_change") == changes
    assert collect_refined_column(make_daily_bars("A", closes), "sma_7") == means


def test_daily_open_and_close_use_timestamp_order_without_skipping_nulls(spark):
    intraday_df = bars(
        ("A", at("2024-03-01 16:00"), 12, 16, 11, None, 1, None),
        ("A", at("2024-03-01 10:00"), 9, 12, 9, 11, 2, None),
        ("A", at("2024-03-01 10:00"), 10, 12, 8, 15, 4, None),
        ("A", at("2024-03-01 10:00"), None, 12, 9, 13, None, None),
    )
    assert_rows(
        aggregate_daily_bars(intraday_df),
        [("A", date(2024, 3, 1), 7, 4, 13.0, 16.0, 8.0, 10.0, None)],
    )


def test_refine_is_independent_of_input_order_and_partitioning(spark):
    input_df = bars(*ROWS["raw_bars"])
    shuffled_df = input_df.repartition(5).sortWithinPartitions(rand(1))
    assert_same(refine(shuffled_df, RUN_TIME), refine(input_df.coalesce(1), RUN_TIME))


def test_rebuild_publishes_all_dates_regardless_of_trigger_date(spark, lake):
    append_bars(
        lake,
        bars(
            make_bar("007", "2024-01-31"),
            make_bar("007", "2024-01-31"),
            make_bar("B", "2024-02-01"),
        ),
    )
    assert rebuild_refined(lake, date(2024, 2, 1), RUN_TIME) == RefineReport(
        rows_read=3, rows_written=2
    )
    assert get_parent_folders(list_data_files(lake.refined.path)) == {
        "year=2024/month=1/ticker=007",
        "year=2024/month=2/ticker=B",
    }
    published_df = spark.sql(
        f"SELECT ticker, bar_count, processed_at FROM {lake.catalog.name}"
    )
    assert_rows(published_df, [("007", 2, RUN_TIME), ("B", 1, RUN_TIME)])
    view = lake.catalog.create_view("older", PORTUGUESE_REFINED_COLUMNS)
    assert_rows(spark.sql(f"SELECT mes, qtd_operacoes FROM {view}"), [(1, 2), (2, 1)])


def test_rebuild_drops_rows_deleted_from_raw_layer(any_lake):
    append_bars(any_lake, bars(make_bar("OLD", "2024-01-02")))
    rebuild_refined(any_lake)
    overwrite_date_partitions(any_lake, bars(make_bar("NEW", "2024-01-02")))
    rebuild_refined(any_lake)
    assert_rows(any_lake.catalog.read().select("ticker"), [("NEW",)])
    assert any_lake.catalog.partitions().count() == 1


def test_rebuild_preserves_existing_output_if_raw_layer_is_empty_or_unreadable(lake):
    lake.refined.overwrite(refine(bars(make_bar("A", "2024-01-02")), RUN_TIME))
    files_before = list_data_files(lake.refined.path)
    assert rebuild_refined(lake) == RefineReport(0, 0)

    # Simulate a corrupt Parquet file.
    partition_dir = Path(lake.raw.path, "date=2024-01-03")
    partition_dir.mkdir(parents=True)
    (partition_dir / "broken.parquet").write_text("this is not Parquet")
    with pytest.raises(Exception, match="broken.parquet"):
        rebuild_refined(lake)
    assert list_data_files(lake.refined.path) == files_before


def test_rebuild_reports_catalog_error_and_preserves_written_data(spark, lake):
    spark.sql(f"CREATE DATABASE {lake.database}")
    spark.sql(f"CREATE TABLE {lake.catalog.name} (other int) USING parquet")
    append_bars(lake, bars(make_bar("A", "2024-01-02")))
    report = rebuild_refined(lake)
    assert "lies over" in report.catalog_error
    assert report.rows_written == lake.refined.read().count() == 1


def test_failed_overwrite_leaves_existing_table_readable(any_lake):
    append_bars(any_lake, bars(make_bar("A", "2024-01-02", 1)))
    rebuild_refined(any_lake)
    replacement_df = refine(bars(make_bar("A", "2024-01-02", 2)), RUN_TIME)
    failing_df = replacement_df.withColumn(
        "sma_7", when(col("sma_7") > 0, raise_error("disk full")).otherwise(0.0)
    )
    with pytest.raises(Exception, match="disk full"):
        any_lake.refined.overwrite(failing_df)
    assert_rows(any_lake.catalog.read().select("day_close"), [(1.0,)])


def test_overwrite_drops_stale_month_partitions(any_lake):
    any_lake.refined.overwrite(
        refine(bars(make_bar("A", "2024-01-02"), make_bar("A", "2024-02-02")), RUN_TIME)
    )
    any_lake.catalog.sync()
    any_lake.refined.overwrite(refine(bars(make_bar("A", "2024-02-02")), RUN_TIME))
    any_lake.catalog.sync()
    assert_rows(any_lake.catalog.read().select("month"), [(2,)])


def test_reopened_lake_keeps_its_layout_and_rejects_conflicting_layout(spark):
    original_lake = Lake.scratch(spark, Layout.BY_MONTH)
    append_bars(
        original_lake, bars(make_bar("A", "2024-01-02"), make_bar("B", "2024-01-02"))
    )
    rebuild_refined(original_lake)
    append_bars(original_lake, bars(make_bar("A", "2024-01-03")))
    with pytest.raises(LayoutConflictError):
        refresh_dates(
            Lake(spark, original_lake.root, Layout.BY_TICKER, original_lake.database),
            [date(2024, 1, 3)],
        )

    reopened_lake = Lake(
        spark, original_lake.root, database=f"{original_lake.database}_again"
    )
    refresh_dates(reopened_lake, [date(2024, 1, 3)])
    assert get_parent_folders(list_data_files(original_lake.refined.path)) == {
        "year=2024/month=1"
    }
    assert_rows(reopened_lake.catalog.read().select("ticker"), [("A",), ("A",), ("B",)])


def test_small_files_are_written_with_arrow_to_spark_compatible_partition_paths(
    spark, lake
):
    tickers = [
        *EDGE_CASE_NAMES,
        *(f"A{chr(code)}B" for code in range(1, 128) if not chr(code).isalnum()),
    ]
    refined_df = refine(
        bars(
            *(
                row
                for ticker in tickers
                for row in make_daily_bars(ticker, [1, None, 3])
            )
        ),
        RUN_TIME,
    )
    spark_table = replace(lake.refined, path=lake.path("plain"), small_partitions=False)
    spark_table.overwrite(refined_df)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        lake.refined.overwrite(refined_df)
    lake.catalog.sync()

    files = list_data_files(lake.refined.path)
    assert get_parent_folders(files) == get_parent_folders(
        list_data_files(spark_table.path)
    ) and len(files) == len(set(tickers))
    assert "arrow" in pq.read_metadata(Path(lake.refined.path, min(files))).created_by
    assert_same(lake.catalog.read(), refined_df)


def test_failed_initial_write_leaves_no_data_files(lake):
    refined_df = refine(bars(make_bar("A", "2024-01-02")), RUN_TIME)
    failing_df = refined_df.withColumn(
        "sma_7", when(col("sma_7") > 0, raise_error("disk full")).otherwise(0.0)
    )
    with pytest.raises(Exception, match="disk full"):
        lake.refined.overwrite(failing_df)
    assert not list_data_files(lake.refined.path) and not lake.refined.is_built()


def test_new_table_partitions_are_registered_in_bulk_and_read_by_few_tasks(
    spark, lake, monkeypatch
):
    statements, run_sql = [], spark.sql
    lake.refined.overwrite(
        refine(bars(*(make_bar(f"T{n}", "2024-01-02") for n in range(600))), RUN_TIME)
    )
    monkeypatch.setattr(
        spark, "sql", lambda sql: statements.append(sql) or run_sql(sql)
    )
    lake.catalog.sync()
    assert not [sql for sql in statements if "ticker = " in sql]
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        assert lake.catalog.read().rdd.getNumPartitions() <= 8
    assert lake.catalog.read().count() == 600
