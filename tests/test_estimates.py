"""Tests that sketches stay within their error bounds and that measured sizes match actual file sizes."""

import io
from collections import Counter
from datetime import date, timedelta
from math import inf, nan

import numpy as np
import pyarrow.parquet as pq
import pytest

from marketlake import schemas
from marketlake.operators import sketches
from marketlake.operators.compression import parquet_saving
from marketlake.session import settings
from tests.builders import as_arrow, at, make_bar, bars, make_daily_bars
from tests.compare import assert_rows


def test_return_quantiles_are_within_rank_error_bound(spark):
    closes = np.random.default_rng(0).lognormal(size=30_000)
    rows = [
        ("BUSY", at("2024-01-02"), 1.0, None, None, close, 1, None) for close in closes
    ]
    edge_case_rows = [
        *make_daily_bars("BUSY", [None, nan, inf, 0, -1]),
        *make_daily_bars("BLANK", [nan]),
        *make_daily_bars("ONCE", [2]),
    ]
    multi_bar_row, single_bar_row = sorted(
        sketches.return_quantiles(bars(*rows, *edge_case_rows).repartition(8)).collect()
    )
    assert tuple(single_bar_row) == ("ONCE", 1, 0, 0, 0, 0, 0)
    assert multi_bar_row.bar_count == len(closes)
    sorted_returns = sorted(closes - 1)
    for name, quantile in sketches.QUANTILES.items():
        assert sorted_returns.index(multi_bar_row[name]) + 1 == pytest.approx(
            quantile * len(closes), abs=0.001 * len(closes)
        )


def test_active_ticker_estimates_are_within_five_percent(spark):
    ticker_ids_by_day = {
        day: range(100 * day, 100 * day + 4000) for day in (0, 1, 29, 30, 70)
    }
    rows = [
        make_bar(f"T{ticker_id}", at("2024-01-01") + timedelta(days=day))
        for day, ticker_ids in ticker_ids_by_day.items()
        for ticker_id in ticker_ids
    ]
    inactive_rows = [
        make_bar("IDLE", "2024-01-05", volume=volume) for volume in (0, -1, None)
    ]
    estimates = sorted(
        sketches.active_tickers(bars(*rows, *rows[:10], *inactive_rows)).collect()
    )
    assert [row.bar_count for row in estimates] == [4010, 4000, 4000, 4000, 4000]
    for current_day, row in zip(ticker_ids_by_day, estimates):
        exact_counts = [
            len(
                {
                    ticker_id
                    for day in ticker_ids_by_day
                    if 0 <= current_day - day < window_days
                    for ticker_id in ticker_ids_by_day[day]
                }
            )
            for window_days in (1, 30, inf)
        ]
        assert [row.active_day, row.active_30d, row.active_ever] == pytest.approx(
            exact_counts, rel=0.05
        )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    counts = Counter(
        {
            "FLOOD": 13_000,
            "AT_LIMIT": 200,
            "UNDER": 159,
            **{f"T{n}": 1 for n in range(26_641)},
        }
    )
    rows = [
        make_bar(ticker, "2024-01-31 23:59", None, None) for ticker in counts.elements()
    ]
    heavy_hitters_df = sketches.heavy_tickers(
        bars(*rows, make_bar("007", "2024-02-01")).repartition(3)
    )
    expected_january_rows = [
        (date(2024, 1, 1), ticker, 40_000) for ticker in ("FLOOD", "AT_LIMIT")
    ]
    assert_rows(
        heavy_hitters_df.drop("estimated_bars"),
        [*expected_january_rows, (date(2024, 2, 1), "007", 1)],
    )
    for row in heavy_hitters_df.collect():
        assert row.estimated_bars == pytest.approx(
            counts.get(row.ticker, 1), abs=0.001 * row.month_bars
        )


def test_measured_sizes_match_directly_written_files(spark):
    bars_by_ticker = {
        "LONG": make_daily_bars("LONG", np.arange(12_000) / 4, "1990-01-01"),
        'O,"D': make_daily_bars('O,"D', [None, 1.5]),
    }
    sizes_df = parquet_saving(
        bars(*(row for rows in bars_by_ticker.values() for row in rows))
    )
    long_history_row, edge_case_row = sorted(sizes_df.collect())
    for row in (long_history_row, edge_case_row):
        arrow_table = as_arrow(
            bars_by_ticker[row.ticker], schemas.RAW_BARS
        ).drop_columns("symbol")
        buffer = io.BytesIO()
        pq.write_table(arrow_table, buffer, compression="snappy", store_schema=False)
        csv_text = arrow_table.to_pandas().to_csv(
            index=False, date_format="%Y-%m-%d %H:%M:%S"
        )
        assert (row.bar_count, row.parquet_bytes, row.csv_chars) == (
            len(arrow_table),
            buffer.tell(),
            len(csv_text),
        )
        assert row.saving_pct == pytest.approx(
            (1 - buffer.tell() / len(csv_text)) * 100
        )
    assert edge_case_row.saving_pct < 0 < long_history_row.saving_pct


def test_measured_sizes_are_independent_of_partitioning(spark):
    bars_df = bars(*make_daily_bars("LONG", np.arange(12_000) / 4, "1990-01-01"))
    (expected,) = parquet_saving(bars_df, bars_per_file=5_000).collect()
    with settings(
        spark,
        {
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
            "spark.sql.shuffle.partitions": "3",
        },
    ):
        assert parquet_saving(
            bars_df.repartition(7), bars_per_file=5_000
        ).collect() == [expected]
    assert expected.bar_count == 12_000


@pytest.mark.parametrize(
    "estimate",
    [
        sketches.return_quantiles,
        sketches.active_tickers,
        sketches.heavy_tickers,
        parquet_saving,
    ],
)
def test_empty_input_returns_no_rows(spark, estimate):
    assert estimate(bars()).isEmpty()
