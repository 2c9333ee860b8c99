"""Tests that incremental updates for late and corrected data match a full rebuild with much less work."""

from datetime import date
from pathlib import Path

import pytest

from marketlake.operators.refine import refine
from marketlake.plans import corrections
from marketlake.plans.corrections import apply_deliveries, apply_refined_corrections
from marketlake.plans.landing import append_bars, overwrite_date_partitions
from marketlake.plans.refine import rebuild_refined, refresh_dates
from marketlake.sources.lake import Lake, Layout
from tests.builders import (
    RUN_TIME,
    make_bar,
    bars,
    make_daily_bars,
    list_data_files,
    make_deliveries_df,
    make_delivery,
    get_parent_folders,
)
from tests.compare import assert_rows, assert_same

JANUARY_TO_JUNE = range(1, 181)


def fill(lake, *rows):
    append_bars(lake, bars(*rows))
    rebuild_refined(lake, run_time=RUN_TIME)


def assert_equals_rebuild(lake):
    assert_same(lake.catalog.read(), refine(lake.raw.read(), RUN_TIME))


def test_only_partitions_with_recomputed_rows_are_rewritten(lake):
    fill(
        lake,
        *make_daily_bars("A", range(1, 41), "2024-01-25"),
        *make_daily_bars("B", range(1, 41), "2024-01-25"),
    )
    files_before = list_data_files(lake.refined.path)
    apply_deliveries(
        lake,
        make_deliveries_df(make_delivery("f", "2024-04-01", "A", "2024-02-20", 99)),
        RUN_TIME,
    )
    assert get_parent_folders(files_before ^ list_data_files(lake.refined.path)) == {
        "year=2024/month=2/ticker=A",
        "year=2024/month=3/ticker=A",
    }
    assert_equals_rebuild(lake)


def test_earlier_start_date_updates_days_since_start_for_that_ticker_only(any_lake):
    fill(any_lake, make_bar("A", "2024-01-10"), make_bar("B", "2024-01-10"))
    apply_deliveries(
        any_lake,
        make_deliveries_df(make_delivery("f", "2024-04-01", "A", "2023-12-31", 5)),
        RUN_TIME,
    )
    actual_df = any_lake.catalog.read().select("ticker", "days_since_start")
    assert_rows(actual_df, [("A", 0), ("A", 10), ("B", 0)])


def test_halted_sparse_and_new_tickers_use_full_lookback(any_lake):
    history = [
        *make_daily_bars("DAILY", JANUARY_TO_JUNE),
        *make_daily_bars("HALTED", range(1, 31)),
        *make_daily_bars("SPARSE", JANUARY_TO_JUNE)[::7],
    ]
    any_lake.refined.overwrite(refine(bars(*history), RUN_TIME))
    tickers = ("DAILY", "HALTED", "SPARSE", "NEW")
    deliveries = [
        make_delivery("f", "2024-07-01", ticker, "2024-06-30", 7) for ticker in tickers
    ]
    expected_df = refine(
        bars(*history, *((*row[2:], None) for row in deliveries)), RUN_TIME
    )
    for _ in range(2):
        assert (
            apply_refined_corrections(
                any_lake, make_deliveries_df(*deliveries), RUN_TIME
            ).count()
            == 4
        )
        assert_same(any_lake.catalog.read(), expected_df)


def test_recent_correction_does_not_scan_old_partitions(spark):
    lake = Lake.scratch(spark, Layout.BY_MONTH)
    lake.refined.overwrite(
        refine(bars(*make_daily_bars("A", JANUARY_TO_JUNE)), RUN_TIME)
    )
    # Corrupt the January partition so that any attempt to read it fails the run.
    for path in Path(lake.refined.path, "year=2024/month=1").glob("*.parquet"):
        path.write_text("this is not Parquet")
    recomputed_df = apply_refined_corrections(
        lake,
        make_deliveries_df(make_delivery("f", "2024-07-01", "A", "2024-06-28", 201)),
        RUN_TIME,
    )
    assert_rows(
        recomputed_df.select("sma_21", "prev_avg_close", "days_since_start"),
        [(171.0, 179.0, 179)],
    )


def test_stale_or_duplicate_delivery_writes_nothing(lake):
    fill(lake, make_bar("A", "2024-01-02", 1))
    latest_delivery_df = make_deliveries_df(
        make_delivery("a", "2024-02-02", "A", "2024-01-02", 3)
    )
    apply_deliveries(lake, latest_delivery_df)
    files_before = list_data_files(lake.root)
    apply_deliveries(
        lake, make_deliveries_df(make_delivery("z", "2024-02-01", "A", "2024-01-02", 2))
    )
    apply_deliveries(lake, latest_delivery_df)
    assert list_data_files(lake.root) == files_before
    assert_rows(lake.catalog.read().select("day_close"), [(3.0,)])


def test_incomplete_refined_layer_is_rebuilt(lake):
    append_bars(lake, bars(make_bar("A", "2024-01-02"), make_bar("B", "2024-01-02")))
    lake.refined.append(refine(bars(make_bar("A", "2024-01-02")), RUN_TIME))
    apply_deliveries(
        lake,
        make_deliveries_df(make_delivery("f", "2024-02-01", "A", "2024-01-03", 9)),
        RUN_TIME,
    )
    assert_equals_rebuild(lake)


def test_retry_recovers_from_failure_between_raw_and_refined_writes(lake, monkeypatch):
    def raise_connection_error(*_):
        raise ConnectionError

    fill(lake, *make_daily_bars("A", [1, 2, 3]))
    deliveries_df = make_deliveries_df(
        make_delivery("f", "2024-02-01", "A", "2024-01-02", 9)
    )
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(corrections, "renew_refined", raise_connection_error)
        apply_deliveries(lake, deliveries_df, RUN_TIME)
    apply_deliveries(lake, deliveries_df, RUN_TIME)
    assert_rows(lake.raw_bars().select("close_price"), [(1.0,), (9.0,), (3.0,)])
    assert_equals_rebuild(lake)


def test_historical_correction_rewrites_only_affected_months(spark, monkeypatch):
    lake = Lake.scratch(spark, Layout.BY_MONTH)
    statements = []
    original_sql = spark.sql
    fill(
        lake,
        *make_daily_bars("A", JANUARY_TO_JUNE),
        *make_daily_bars("B", JANUARY_TO_JUNE),
    )
    files_before = list_data_files(lake.refined.path)
    monkeypatch.setattr(
        spark, "sql", lambda query: statements.append(query) or original_sql(query)
    )
    apply_deliveries(
        lake,
        make_deliveries_df(make_delivery("f", "2024-07-01", "A", "2024-01-20", 99)),
        RUN_TIME,
    )
    assert get_parent_folders(files_before ^ list_data_files(lake.refined.path)) == {
        "year=2024/month=1",
        "year=2024/month=2",
    }
    assert [query for query in statements if "PARTITION" in query] == [
        f"SHOW PARTITIONS {lake.catalog.name} PARTITION (year = '2024', month = '1')"
    ]
    assert_equals_rebuild(lake)


def test_corrections_propagate_across_halts_and_from_new_start_date(any_lake):
    halted_bars = [
        *make_daily_bars("HALTED", range(1, 31)),
        *make_daily_bars("HALTED", range(1, 31), "2024-11-01"),
    ]
    fill(
        any_lake,
        *make_daily_bars("A", range(1, 340)),
        *make_daily_bars("LATE", range(1, 330), "2024-01-10"),
        *halted_bars,
    )
    correction_dates = {"A": "2024-07-15", "LATE": "2024-01-05", "HALTED": "2024-01-25"}
    apply_deliveries(
        any_lake,
        make_deliveries_df(
            *(
                make_delivery("f", "2025-01-01", *ticker_date, 99)
                for ticker_date in correction_dates.items()
            )
        ),
        RUN_TIME,
    )
    assert_equals_rebuild(any_lake)


def test_raw_deletes_propagate_to_refined_without_full_rebuild(any_lake):
    fill(
        any_lake,
        *make_daily_bars("A", JANUARY_TO_JUNE),
        *make_daily_bars("B", range(1, 41)),
        make_bar("ONCE", "2024-01-01"),
    )
    files_before = list_data_files(any_lake.refined.path)
    overwrite_date_partitions(any_lake, bars(make_bar("A", "2024-01-01", 1)))
    refresh_dates(any_lake, [date(2024, 1, 1)], RUN_TIME)
    assert {
        path.split("/")[1]
        for path in files_before ^ list_data_files(any_lake.refined.path)
    } == {"month=1", "month=2"}
    assert_equals_rebuild(any_lake)


def test_correction_rewrites_only_one_bucket_in_month(spark):
    lake = Lake.scratch(spark, Layout.BY_BUCKET)
    fill(lake, *(make_bar(f"T{i}", "2024-01-02") for i in range(100)))
    files_before = list_data_files(lake.refined.path)
    reopened_lake = Lake(spark, lake.root, database=lake.database)
    apply_deliveries(
        reopened_lake,
        make_deliveries_df(make_delivery("f", "2024-02-01", "T7", "2024-01-02", 99)),
        RUN_TIME,
    )
    assert (
        len(get_parent_folders(files_before)) == 16
        and len(get_parent_folders(files_before ^ list_data_files(lake.refined.path)))
        == 1
    )
    assert_equals_rebuild(lake)
