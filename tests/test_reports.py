"""Tests for quarantining invalid records, notification receipts and operational reports."""

import json
import logging
from datetime import date
from math import nan

import pytest

from marketlake import schemas
from marketlake.plans.notices import (
    process_notifications,
    get_receipt_table,
    get_request_table,
)
from marketlake.plans.reports import build_lake_report, report_loads
from marketlake.plans.screening import (
    quarantine_invalid_provider_rows,
    quarantine_invalid_bars,
    quarantine_invalid_extract_lines,
)
from tests.awkward_tables import ROWS
from tests.builders import (
    RUN_TIME,
    make_provider_bar,
    answers,
    at,
    make_bar,
    bars,
    make_s3_notification,
    table,
)
from tests.compare import assert_rows


def test_invalid_bars_are_quarantined_and_failures_counted_per_check(spark, tmp_path):
    input_df = bars(
        make_bar("CLEAN", "2024-01-02", volume=0),
        make_bar("A", "2024-01-02", nan, volume=None),
        make_bar("A", "2024-01-02", 0, volume=-1),
        ("A", at("2024-01-02"), 5, 4, 3, 4, 1, None),
    )
    result = quarantine_invalid_bars(input_df, f"{tmp_path}/out")
    assert result.counts == {
        "checked": 4,
        "set_aside": 3,
        "missing_price": 1,
        "nonpositive_price": 1,
        "bad_range": 1,
        "bad_volume": 2,
    }
    assert_rows(result.clean, [make_bar("CLEAN", "2024-01-02", volume=0)])


def test_invalid_provider_rows_are_quarantined_unchanged_with_reason(spark, tmp_path):
    malformed_row = make_provider_bar("A", "soon", nan)
    error_row = make_provider_bar("A", "2024-01-03", fault="busy")
    result = quarantine_invalid_provider_rows(
        answers(make_provider_bar("A", "2024-01-02"), malformed_row, error_row),
        f"{tmp_path}/out",
    )
    assert result.clean.count() == 1
    expected_rows = [
        (*malformed_row, "unreadable time: soon"),
        (*error_row, "provider fault: busy"),
    ]
    assert_rows(result.quarantine, expected_rows)


@pytest.mark.parametrize(
    "flawed",
    [make_provider_bar("A", None), make_provider_bar("A", "2024-01-02", volume=nan)],
)
def test_strict_mode_rejects_invalid_input_before_writing(spark, tmp_path, flawed):
    with pytest.raises(ValueError, match="A: "):
        quarantine_invalid_provider_rows(
            answers(make_provider_bar("B", "2024-01-02"), flawed),
            f"{tmp_path}/out",
            strict=True,
        )
    assert not (tmp_path / "out").exists()


def test_malformed_lines_are_quarantined_with_original_text(spark, tmp_path):
    lines = [("f", 1, "2024-01-02,1,1,1,1,1,A,"), ("f", 2, "2024-01-02,1,1")]
    result = quarantine_invalid_extract_lines(
        table(schemas.EXTRACT_LINES, lines), f"{tmp_path}/out"
    )
    assert result.counts == {"checked": 2, "set_aside": 1}
    assert_rows(
        result.quarantine.select("file_path", "line_no", "line_text"), lines[1:]
    )


def test_writes_one_receipt_per_notification_and_one_request_if_accepted(lake):
    payloads = [make_s3_notification("raw/date%3D2024-01-02/A.parquet"), "{"]
    events = [
        (event_id, "trigger-a", RUN_TIME, payload)
        for event_id, payload in enumerate(payloads)
    ]
    for _ in range(2):
        process_notifications(lake, table(schemas.ARRIVAL_EVENTS, events))
    accepted, rejected = (
        json.loads(row.body) for row in sorted(get_receipt_table(lake).read().collect())
    )
    assert accepted.keys() == {"message", "jobRunId", "bucket", "file", "date"}
    assert (accepted["bucket"], accepted["file"]) == (
        "lake",
        "raw/date=2024-01-02/A.parquet",
    )
    assert rejected.keys() == {"message", "error"}
    expected_request = (
        accepted["jobRunId"],
        RUN_TIME,
        "refine-a",
        "lake",
        accepted["date"],
    )
    assert_rows(get_request_table(lake).read(), [expected_request])


def test_lake_report_sorts_dates_and_logs_empty_layer(spark, caplog):
    paths = [
        "raw/date=2024-02-01/a.parquet",
        "raw/date=unknown/a.parquet",
        "raw/date=2024-01-31/",
    ]
    with caplog.at_level(logging.INFO, "marketlake"):
        report = build_lake_report(
            table(schemas.LAKE_FILES, [(path, 1, RUN_TIME) for path in paths])
        )
    assert report.raw_dates == [date(2024, 1, 31), date(2024, 2, 1)]
    assert report.partition_counts == {"raw": 3, "refined": 0}
    assert "the refined layer is empty" in caplog.messages


def test_load_report_stores_each_failure_once(spark, tmp_path):
    report = report_loads(
        table(schemas.LOAD_OUTCOMES, ROWS["load_outcomes"]), f"{tmp_path}/failures"
    )
    load_failures_df = report.failures.filter("load_id = 4").select(
        "ticker", "error_text"
    )
    assert_rows(load_failures_df, [("A", "busy"), ("B", "unknown error")])
