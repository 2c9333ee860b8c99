"""Tests on small synthetic inputs with manually calculated expected values."""

import json
from datetime import date

import pytest

from marketlake import schemas
from marketlake.operators.arrivals import (
    deduplicate_writes,
    explode_notification_records,
    build_responses,
)
from marketlake.operators.backtest import backtest_crossover, get_final_values
from marketlake.operators.deliveries import get_bars_as_of, preview_changes
from marketlake.operators.market import attach_index_level
from marketlake.operators.quality import classify_price_jumps
from marketlake.operators.sector_indices import compute_sector_levels
from marketlake.queries.quality import stale_tickers, unregistered_tickers
from tests import awkward_tables
from tests.builders import (
    make_provider_bar,
    answers,
    at,
    make_bar,
    bars,
    make_daily_bars,
    make_deliveries_df,
    make_delivery,
    make_s3_notification,
    registry,
    table,
)
from tests.compare import assert_rows

S3_EVENT_RECORD = json.dumps(json.loads(make_s3_notification("a"))["Records"][0])


@pytest.mark.parametrize(
    ("known_at", "closes"),
    [
        ("2024-01-02 14:59", [1]),
        ("2024-01-02 15:00", [1, 5]),
        ("2024-01-02 21:00", [2, 5, 8]),
    ],
)
def test_as_of_query_excludes_future_bars_and_corrections(spark, known_at, closes):
    bars_df = bars(
        *make_daily_bars("A", [1, 2, 3]),
        make_bar("B", "2024-01-02 12:00", 5),
        make_bar("B", "2024-01-02 18:01", 6),
    )
    deliveries_df = make_deliveries_df(
        make_delivery("f", "2024-01-02 20:00", "A", "2024-01-01", 8),
        make_delivery("g", "2024-01-03 00:00", "A", "2024-01-01", 9),
        make_delivery("h", "2024-01-01 00:00", "B", "2024-01-02 23:00", 7),
    )
    assert (
        sorted(
            row.close_price
            for row in get_bars_as_of(bars_df, deliveries_df, at(known_at)).collect()
        )
        == closes
    )


@pytest.mark.parametrize(
    ("closes", "ratio", "causes"),
    [
        ([10, 5.1, 5], 2, ["split"]),
        ([10, 100, 101], 0.1, ["split"]),
        ([10, 100, 9.6], 1.05, ["bad_price", "rebound"]),
        ([10, 50, 5], 2, ["bad_price", "rebound"]),
        ([10, 20, 20], 2, ["unexplained"]),
        ([10, 5, 5], 0, ["unexplained"]),
    ],
)
def test_price_jump_is_classified_as_split_only_if_ratio_matches(
    spark, closes, ratio, causes
):
    jumps_df = classify_price_jumps(
        bars(*make_daily_bars("A", closes)),
        answers(make_provider_bar("A.XM", "2024-01-02", split=ratio)),
        registry("A"),
    )
    assert [row.cause for row in sorted(jumps_df.collect())] == causes


def test_preview_classifies_pending_corrections(spark):
    bars_df = bars(
        make_bar("A", "2024-01-01", 10, volume=1),
        make_bar("A", "2024-01-02", 10),
        make_bar("A", "2024-01-02", 10),
    )
    deliveries = [
        make_delivery("f", "2024-02-01", "A", f"2024-01-0{day}", close)
        for day, close in [(1, 10), (2, 12), (3, 9)]
    ]
    changes_df = preview_changes(
        bars_df,
        make_deliveries_df(
            *deliveries, make_delivery("e", "2024-01-31", "A", "2024-01-01", 99)
        ),
    )
    assert_rows(
        changes_df.drop("ticker", "trade_date"),
        [("unchanged", 1, 1, 0.0), ("restated", 2, 1, 20.0), ("added", 0, 1, None)],
    )


def test_detects_stale_and_unregistered_tickers(spark, tmp_path):
    bar_rows = [
        *make_daily_bars("A", [1] * 9),
        *make_daily_bars("B", [1] * 4),
        make_bar("b ", "2024-01-03"),
        make_bar("Z", "2024-01-03"),
    ]
    instrument_rows = [(ticker, ticker, None, None) for ticker in "ABC"]
    tables_dir = awkward_tables.write(
        tmp_path, {"raw_bars": bar_rows, "instruments": instrument_rows}
    )
    assert_rows(
        stale_tickers(spark, tables_dir), [("B", date(2024, 1, 4), 3), ("C", None, 7)]
    )
    unregistered_df = unregistered_tickers(spark, tables_dir)
    assert_rows(
        unregistered_df.select("ticker", unregistered_df.columns[-1]),
        [("b ", "B"), ("Z", None)],
    )


@pytest.mark.parametrize(
    ("payload", "status", "keys"),
    [
        (f'{{"Records":[{S3_EVENT_RECORD},{{"x":1,"x":2}}]}}', 200, ["a", None]),
        (f'{{"Records":[{S3_EVENT_RECORD}]}},{{}}] junk', 500, [None]),
        (f'{{"Records":[{S3_EVENT_RECORD}]}},{{"seal":""}}', 500, [None]),
        (
            f'{{"Records":[{json.dumps(S3_EVENT_RECORD)},[{S3_EVENT_RECORD}],7,{S3_EVENT_RECORD}]}}',
            500,
            [None, None, None, "a"],
        ),
    ],
    ids=[
        "repeated_key",
        "closes_the_wrapper",
        "two_values",
        "records_that_are_no_objects",
    ],
)
def test_handles_edge_case_payloads(spark, payload, status, keys):
    events_df = table(
        schemas.ARRIVAL_EVENTS, [(1, "trigger-a", at("2025-03-31"), payload)]
    )
    assert build_responses(events_df, date(2025, 4, 1)).first().status_code == status
    assert [
        row.file_key
        for row in sorted(explode_notification_records(events_df).collect())
    ] == keys
    assert deduplicate_writes(events_df).count() == keys.count("a")


def test_as_of_join_uses_latest_quote_at_or_before_each_bar(spark):
    quotes = [
        make_bar("IX", f"2024-01-02 10:{minute:02}", minute)
        for minute in range(2, 15, 2)
    ]
    expected_levels = {
        "2024-01-02 09:00": None,
        "2024-01-02 10:01": None,
        **{
            f"2024-01-02 10:{minute:02}": float(min(minute - minute % 2, 14))
            for minute in range(2, 18)
        },
        "2024-12-31 23:59": 14.0,
        "2025-06-01 00:04": 14.0,
        "2030-01-01 00:00": 99.0,
    }
    bars_df = bars(
        *quotes,
        make_bar("IX", "2025-06-01 00:05", 99),
        *(make_bar("A", ts) for ts in expected_levels),
    )
    assert_rows(
        attach_index_level(bars_df, "IX").select("ts", "index_close"),
        [(at(ts), level) for ts, level in expected_levels.items()],
    )


def test_backtest_lags_signal_by_two_rows_and_adjusts_for_splits(spark):
    closes = enumerate([10, 20, 40, 10, 5, 20], 1)
    history_df = answers(
        *(
            make_provider_bar("A", f"2024-01-0{day}", close, split=4.0 * (day == 4))
            for day, close in closes
        )
    )
    backtest_df = backtest_crossover(history_df, short=1, long=2)
    assert [row[2:] for row in sorted(backtest_df.collect())] == [
        (1, False, 1, 0),
        (2, False, 1, 0),
        (4, True, 1, 1),
        (4, True, 1, 1),
        (2, False, 0.5, 1),
        (8, False, 0.5, 1),
    ]
    assert_rows(
        get_final_values(backtest_df), [("A", date(2024, 1, 6), 8.0, 0.5, 1, -93.75)]
    )


def test_sector_index_is_chain_linked_with_prior_month_weights(spark):
    bars_df = bars(
        *(
            make_bar("A", "2024-01-31", 10, 300),
            make_bar("B", "2024-01-15", 20, 50),
            make_bar("NEW", "2024-02-01", 4, 0),
        ),
        *(
            make_bar("A", "2024-02-02", 12),
            make_bar("B", "2024-02-05", 10, None),
            make_bar("A", "2024-03-04", 24),
        ),
    )
    levels_df = compute_sector_levels(
        bars_df, registry("A", "B", "NEW", sector="one")
    ).drop("sector")
    assert_rows(
        levels_df,
        [
            (date(2024, 2, 2), 2, 115.0),
            (date(2024, 2, 5), 2, 102.5),
            (date(2024, 3, 4), 1, 205.0),
        ],
    )
