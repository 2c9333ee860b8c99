"""Tests for provider ingestion: requests sent, data written to the raw layer, and load reports."""

from datetime import date
from math import nan
from pathlib import Path

import pandas as pd
import pytest

from marketlake.operators.selection import DateRange, Period, select_bars
from marketlake.plans import manifest
from marketlake.plans.backfill import backfill, get_tickers_to_retry
from marketlake.plans.chain import load_and_publish
from marketlake.plans.download import download
from marketlake.plans.fetch import fetch
from marketlake.plans.ingest import ingest
from marketlake.plans.landing import append_bars
from marketlake.plans.refill import backfill_gaps
from marketlake.sources.providers import ClientProvider, TableProvider
from marketlake.sources.snapshots import read_csv_snapshot, read_parquet_snapshot
from tests.builders import (
    RUN_TIME,
    make_provider_bar,
    answers,
    at,
    make_bar,
    bars,
    make_daily_bars,
    registry,
)
from tests.compare import assert_rows

AS_OF = date(2025, 3, 31)
RUN_KWARGS = {"as_of": AS_OF, "run_time": RUN_TIME}


@pytest.fixture
def provider(spark):
    return TableProvider(
        answers(
            make_provider_bar("GOOD.XM", "2025-02-28 00:00:00-03:00", 1),
            make_provider_bar("GOOD.XM", "2025-03-03 00:00:00-03:00", 2),
            make_provider_bar("GOOD.XM", "2025-03-04 22:30:00.123456-03:00", 3),
            make_provider_bar("DOWN.XM", "2025-03-03"),
            make_provider_bar("DOWN.XM", None, fault="timed out"),
            make_provider_bar("THIN.XM", "2025-03-03", 4, volume=nan),
            make_provider_bar("STRAY", "2025-03-05", 5),
        )
    )


@pytest.fixture
def instruments(spark):
    return registry("GOOD", "DOWN", "THIN", "QUIET")


def read_close_prices(lake):
    return lake.raw_bars().select("ticker", "close_price")


def test_ingest_returns_report_and_writes_timestamped_snapshots(
    spark, lake, provider, instruments
):
    report = ingest(lake, provider, instruments, **RUN_KWARGS)
    assert (report.succeeded, report.rows, report.tickers) == (True, 3, 2)
    assert (report.first_ts, report.last_ts) == (
        at("2025-03-03"),
        at("2025-03-04 22:30:00.123456"),
    )
    assert report.dates_landed == (date(2025, 3, 3), date(2025, 3, 4))
    assert_rows(report.failures, [("DOWN", "DOWN.XM", "provider fault: timed out")])
    parquet_path, csv_path = report.snapshots
    assert parquet_path.endswith("/bars_20250401_063015.parquet") and csv_path.endswith(
        "/bars_20250401_063015.csv"
    )
    assert (
        read_parquet_snapshot(spark, parquet_path).count()
        == read_csv_snapshot(spark, csv_path).count()
        == 3
    )


def test_ingest_upserts_by_ticker_and_date(lake, provider, instruments):
    existing_df = bars(
        make_bar("GOOD", "2025-03-03", 7),
        make_bar("GOOD", "2025-03-05", 8),
        make_bar("X", "2025-03-03", 9),
    )
    append_bars(lake, existing_df)
    for _ in range(2):
        ingest(lake, provider, instruments, ["GOOD", "STRAY"], **RUN_KWARGS)
        assert_rows(
            read_close_prices(lake),
            [("GOOD", 2.0), ("GOOD", 3.0), ("GOOD", 8.0), ("STRAY", 5.0), ("X", 9.0)],
        )


def test_ingest_can_skip_landing(lake, provider, instruments):
    report = ingest(lake, provider, instruments, land=False, **RUN_KWARGS)
    assert report.succeeded and not report.dates_landed
    assert [path.name for path in Path(lake.root).iterdir()] == ["snapshots"]


def test_ingest_with_no_bars_fails_and_writes_nothing(lake, provider, instruments):
    assert not ingest(
        lake, provider, instruments, ["DOWN", "QUIET"], **RUN_KWARGS
    ).succeeded
    assert not Path(lake.root).exists()


def test_landing_error_fails_ingest_and_preserves_snapshots(
    lake, provider, instruments
):
    Path(lake.root).mkdir()
    Path(lake.raw.path).write_text("a file where the folder should be")
    with pytest.raises(Exception, match="raw"):
        ingest(lake, provider, instruments, **RUN_KWARGS)
    assert len(list(Path(lake.path("snapshots")).glob("*/_SUCCESS"))) == 2


def test_backfill_reports_outcome_for_every_ticker(lake, provider, instruments):
    report = backfill(lake, provider, instruments, **RUN_KWARGS)
    assert_rows(
        report.outcomes.select("ticker", "outcome", "records", "error_text"),
        [
            ("GOOD", "SUCCESS", 2, None),
            ("QUIET", "EMPTY", None, None),
            ("DOWN", "FAILED", None, "provider fault: timed out"),
            ("THIN", "FAILED", None, "no usable volume at 2025-03-03 00:00:00"),
        ],
    )
    summary = report.summary
    assert (summary.success_count, summary.empty_count, summary.failed_count) == (
        1,
        1,
        2,
    )
    assert (
        summary.total_records == 2
        and summary.avg_download_s > 0
        and summary.avg_upload_s > 0
    )
    assert report.failures.count() == 2
    assert_rows(
        lake.raw_bars().select("ts"),
        [(at("2025-03-03"),), (at("2025-03-04 22:30:00.123"),)],
    )


def test_failed_ticker_is_retried_until_it_succeeds(lake, provider, instruments):
    assert get_tickers_to_retry(lake).isEmpty()
    backfill(lake, provider, instruments, **RUN_KWARGS)
    recovered_provider = TableProvider(provider.answers.where("fault IS NULL"))
    next_day = at("2025-04-02")
    retry_report = backfill(
        lake,
        recovered_provider,
        instruments,
        get_tickers_to_retry(lake),
        as_of=AS_OF,
        run_time=next_day,
    )
    assert_rows(
        retry_report.outcomes.select("ticker", "outcome"),
        [("DOWN", "SUCCESS"), ("THIN", "FAILED")],
    )
    assert_rows(get_tickers_to_retry(lake).select("ticker", "failures"), [("THIN", 2)])


def test_backfill_gaps_preserves_existing_bars(lake, provider, instruments):
    market_bars = make_daily_bars("X", [9, 9, 9], "2025-03-03")
    append_bars(
        lake,
        bars(
            *market_bars,
            make_bar("GOOD", "2025-03-03", 7),
            make_bar("GOOD", "2025-03-05", 8),
        ),
    )
    gap_date = date(2025, 3, 4)
    assert_rows(
        backfill_gaps(lake, provider, instruments), [("GOOD", gap_date, gap_date, 1, 1)]
    )
    assert_rows(
        read_close_prices(lake).where("ticker = 'GOOD'"),
        [("GOOD", 7.0), ("GOOD", 3.0), ("GOOD", 8.0)],
    )
    assert backfill_gaps(lake, provider, instruments).isEmpty()


def test_date_range_overrides_period_and_manifest_lists_written_files(
    lake, provider, instruments
):
    append_bars(
        lake,
        bars(
            make_bar("GOOD", "2025-02-28"),
            make_bar("GOOD", "2025-02-28"),
            make_bar("X", "2025-02-28", 9),
        ),
    )
    report = backfill(
        lake,
        provider,
        instruments,
        period="5d",
        start="2025-02-28",
        end="2025-03-03",
        **RUN_KWARGS,
    )
    (entry,) = report.manifest.collect()
    assert entry.file_key == "raw/date=2025-02-28/GOOD_2025-02-28.parquet"
    assert (entry.records, entry.replaced_bars, entry.period_token) == (1, 2, "custom")
    (file,) = entry.files
    assert Path(lake.root, file.file_path).stat().st_size == file.size_bytes
    assert_rows(read_close_prices(lake), [("GOOD", 1.0), ("X", 9.0)])


def test_backfill_fails_if_written_files_are_missing_from_listing(
    lake, provider, instruments, monkeypatch
):
    list_raw_files = manifest.raw_files
    monkeypatch.setattr(
        manifest, "raw_files", lambda *args: list_raw_files(*args).limit(0)
    )
    with pytest.raises(manifest.MissingFilesError):
        backfill(lake, provider, instruments, **RUN_KWARGS)


def test_backfill_of_unregistered_tickers_is_noop(lake, provider, instruments):
    report = backfill(lake, provider, instruments, ["STRAY", "good"], **RUN_KWARGS)
    assert report.summary is None and report.outcomes.isEmpty()
    assert not Path(lake.root).exists()


@pytest.mark.parametrize(
    "span",
    [
        {"period": "2w"},
        {"start": "2025-01-01"},
        {"end": "2025-01-01"},
        {"start": "2025-01-01", "end": "2025-01-01"},
        {"start": "20250101", "end": "2025-02-01"},
        {"start": "2025-01-01", "end": "2025-02-30"},
    ],
    ids=str,
)
def test_backfill_rejects_invalid_period_or_date_range(
    lake, provider, instruments, span
):
    with pytest.raises(ValueError):
        backfill(lake, provider, instruments, **span)


def test_load_and_publish_is_idempotent(lake, provider, instruments):
    first_run_rows = sorted(
        load_and_publish(lake, provider, instruments, as_of=AS_OF).collect()
    )
    moving_averages = [(row.ticker, row.sma_7) for row in first_run_rows]
    assert moving_averages == [("GOOD", 1), ("GOOD", 1.5), ("GOOD", 2), ("THIN", 4)]
    assert (
        sorted(load_and_publish(lake, provider, instruments, as_of=AS_OF).collect())
        == first_run_rows
    )


def test_client_is_called_once_per_symbol_and_errors_are_isolated(spark, tmp_path):
    def client(symbol, **request):
        with open(tmp_path / symbol, "a") as call_log:
            print(request, file=call_log)
        if symbol == "DOWN.XM":
            raise TimeoutError("no answer")
        if symbol == "QUIET.XM":
            return pd.DataFrame()
        ohlcv = {"Close": 3.0, "High": 4.0, "Low": 1.0, "Open": 2.0, "Volume": 50}
        pdf = pd.DataFrame(
            ohlcv, pd.DatetimeIndex(["2025-03-03 22:30"], tz="America/Sao_Paulo")
        )
        return pdf.drop(columns="Low") if symbol == "ODD.XM" else pdf

    requests_df = registry("GOOD", "DOWN", "QUIET", "ODD")
    shared_symbol_requests_df = requests_df.union(
        registry("GOOD").replace("GOOD", "TWIN")
    )
    result = fetch(
        ClientProvider(client),
        shared_symbol_requests_df,
        Period("1mo", AS_OF),
        strict=True,
    )
    expected_values = at("2025-03-03 22:30"), 2.0, 4.0, 1.0, 3.0, 50, "GOOD.XM"
    assert_rows(result.bars, [("GOOD", *expected_values), ("TWIN", *expected_values)])
    assert_rows(
        result.failures.drop("symbol"),
        [
            ("DOWN", "provider fault: TimeoutError: no answer"),
            ("ODD", "provider fault: ValueError: the answer lacks the columns ['Low']"),
        ],
    )
    expected_request = {"interval": "1d", "start": "2025-03-01", "end": "2025-04-01"}
    assert [path.read_text() for path in tmp_path.iterdir()] == [
        f"{expected_request}\n"
    ] * 4


@pytest.fixture
def recording(tmp_path):
    """Return a provider of daily bars (monthly for THIN) and a function that lists its recorded calls."""

    def client(symbol, interval, start, end):
        (tmp_path / f"{symbol} {start} {end}").touch(exist_ok=False)
        timestamps = pd.date_range(
            "2023-01-01", "2025-12-31", freq="MS" if symbol == "THIN.XM" else "D"
        )
        pdf = pd.DataFrame(
            {
                "Volume": 1,
                "Date": timestamps,
                **dict.fromkeys(["Open", "High", "Low", "Close"], 2),
            }
        )
        return pdf[pdf["Date"].between(start, end)]

    return ClientProvider(client), lambda: sorted(
        path.name for path in tmp_path.iterdir()
    )


def test_period_is_requested_relative_to_as_of_date(spark, recording):
    provider, get_calls = recording
    result = download(provider, registry("A"), period="1y", as_of=date(2024, 6, 28))
    assert result.succeeded and result.rows.count() == 366
    assert get_calls() == ["A.XM 2023-06-29 2024-06-29"]


def test_period_in_days_extends_lookback_only_for_sparse_symbols(spark, recording):
    provider, get_calls = recording
    result = download(
        provider, registry("A", "THIN"), period="5d", as_of=date(2024, 6, 28)
    )
    assert_rows(result.rows.groupBy("ticker").count(), [("A", 5), ("THIN", 5)])
    assert get_calls() == [
        "A.XM 2024-06-11 2024-06-29",
        "THIN.XM 1900-01-01 2024-06-29",
        "THIN.XM 2024-06-11 2024-06-29",
    ]


def test_backfill_gaps_requests_only_missing_ranges_and_merges_them_per_symbol(
    lake, recording
):
    provider, get_calls = recording
    gaps = {"X": (), "A": (2, 3, 17), "TWIN": (3, 4), "B": (10,)}
    existing_rows = [
        row
        for ticker, days in gaps.items()
        for row in make_daily_bars(ticker, [9] * 19)
        if row[1].day not in days
    ]
    append_bars(lake, bars(*existing_rows))
    backfill_gaps(
        lake,
        provider,
        registry("A", "B", "X").union(registry("A").replace("A", "TWIN")),
    )
    assert get_calls() == [
        "A.XM 2024-01-02 2024-01-05",
        "A.XM 2024-01-17 2024-01-18",
        "B.XM 2024-01-10 2024-01-11",
    ]
    assert_rows(
        lake.raw_bars().groupBy("ticker").count(), [(ticker, 19) for ticker in gaps]
    )


def test_download_with_no_bars_fails_and_reports_reasons(provider, instruments):
    result = download(provider, instruments, ["DOWN", "QUIET"], as_of=AS_OF)
    assert not result.succeeded
    assert_rows(
        result.rows.select("outcome", "error_text"),
        [("FAILED", "provider fault: timed out"), ("EMPTY", None)],
    )


@pytest.mark.parametrize(
    ("span", "tickers", "expected"),
    [
        (DateRange.single_day("2024-01-03"), None, [3, 13]),
        (DateRange.parse("2024-01-02", "2024-01-04"), ["A", "UNKNOWN"], [2, 3]),
        (Period("5d", date(2024, 1, 7)), None, [3, 4, 5, 6, 7, 11, 12, 13]),
        (Period("max", AS_OF), ["UNKNOWN", "a"], []),
    ],
)
def test_select_bars_filters_by_span_and_tickers(spark, span, tickers, expected):
    bars_df = bars(
        *make_daily_bars("A", range(1, 9)),
        *make_daily_bars("B", [11, 12, 13]),
        *make_daily_bars("UNKNOWN", [21, 22, 23]),
    )
    selected_df = select_bars(bars_df, registry("A", "B"), span, tickers)
    assert sorted(row.close_price for row in selected_df.collect()) == expected
