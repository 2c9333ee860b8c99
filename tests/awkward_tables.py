"""Small input tables covering edge cases: ties, boundary values, unusual names and malformed text.

All data here, including the corrupted payloads and lines, is synthetic.
"""

from datetime import date, datetime, timedelta
from math import inf, nan

import pyarrow.parquet as pq

from marketlake.sources.tables import TABLE_SCHEMAS
from tests.builders import (
    make_provider_bar,
    as_arrow,
    at,
    make_delivery,
    make_s3_notification,
)

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# This local time does not exist in the test session's time zone because of daylight saving.
DST_GAP_TIMESTAMP = "2024-03-10 02:30:00.123456"
EDGE_CASE_NAMES = [
    "007",
    "7",
    "a=b",
    "^X",
    "AÇÃO",
    "pad ",
    " pad",
    "a+b%20",
    'q"u,o\\te',
    "a/b",
    "*?[{",
    "NULL",
]


def _raw_bars():
    start = datetime(2024, 12, 20)
    days = [start + timedelta(days=2 * i) for i in range(32)]
    for i, day in enumerate(days):
        price = 10.0 + i * 7 % 5 + (i > 12) * (25 - i) / 2
        yield "WAVE", day, price, price + 1, price - 1, price, 100 + 900 * (
            i == 25
        ), "WAVE.XM"
        yield "FLAT", day, 5.0, 5.0, 5.0, 5.0, 10, None
        yield "IXALL", day, 1.0, 200.0, 1.0, 100.0 + i * 3 % 7, 0, "^IX"
    for i, name in enumerate(EDGE_CASE_NAMES):
        yield name, at(DST_GAP_TIMESTAMP), 1.0, 2.0, 0.5, 1.5 + i, 10, ""
    yield from [
        ("TIE", at("2024-10-01 10:00"), None, 3.0, 1.0, 2.0, 5, "TIE.XM"),
        ("TIE", at("2024-10-01 10:00"), 2.5, 3.0, 1.0, 2.0, 5, "OTHER"),
        ("TIE", at("2024-10-01 10:00"), 1.5, 3.0, 1.0, 2.0, 5, None),
        ("TIE", at("2024-10-01 23:59:59.999999"), 2.0, 3.0, 1.0, nan, None, None),
        ("TIE", at("2024-10-01 23:59:59.999999"), 2.0, inf, -inf, None, None, None),
        ("TIE", at("2024-10-02"), nan, 1.0, 2.0, 0.0, -5, None),
        ("TIE", at("2024-10-02"), nan, 1.0, 2.0, 0.0, -5, None),
        ("TIE", at("2024-10-03"), 4.0, 3.0, 5.0, 4.0, 2**40, None),
        ("TIE", at("2024-10-05"), 0.1 + 0.2, 1e300, 5e-324, 4.4, 1, "two\nlines"),
        ("TIE", at("2024-10-07"), None, None, None, None, None, None),
        ("TIE", at("2024-10-08"), -1.0, -1.0, -1.0, -1.0, 0, None),
        ("TIE", at("2024-12-31 23:59:59"), 4.0, 4.0, 4.0, 4.0, 1, None),
        ("TIE", at("2025-01-01"), 4.4, 4.4, 4.4, 4.4, 1, None),
        ("IXALL", at("2024-10-01 10:00"), 1.0, 99.0, 1.0, 98.0, 0, None),
        ("IXALL", at("2024-10-01 10:00"), 1.0, 99.0, 1.0, 99.0, 0, None),
        ("IXALL", at("2024-10-02"), 1.0, 99.0, 1.0, nan, 0, None),
    ]


def _provider_bars():
    invalid_timestamps = [
        None,
        "",
        "2025-02-30",
        "2025-03-03 24:00:00",
        "2025-03-03 10:00:60",
        "2025-03-03T10:00:00",
        "2025-03-03 10:00",
        "2025-03-03-03:00",
        "2025-03-03\n",
        " 2025-03-03",
        "2025-3-3",
        "2025-03-03 10:00:00.1234567",
        "2025-03-03 10:00:00Z",
    ]
    yield from (
        make_provider_bar(f"BAD{i}", time) for i, time in enumerate(invalid_timestamps)
    )
    yield from [
        make_provider_bar("BAD0", "2025-03-03"),
        make_provider_bar("TIE.XM", "2015-03-31"),
        make_provider_bar(
            "TIE.XM", DST_GAP_TIMESTAMP + "-03:00", volume=None, dividend=1.0
        ),
        make_provider_bar(
            "TIE.XM", "2024-10-01 22:30:00-03:00", close=2.004, volume=-7.9
        ),
        make_provider_bar(
            "TIE.XM", "2024-10-03 00:00:00+09:00", close=4.5, dividend=0.5, split=2.0
        ),
        make_provider_bar(
            "TIE.XM", "2024-10-03 00:00:00+09:00", close=4.5, dividend=0.5, split=2.0
        ),
        make_provider_bar("TIE.XM", "2025-02-28", close=nan, dividend=99.0, split=0.25),
        make_provider_bar("TIE.XM", "2025-03-01", dividend=None, split=nan),
        make_provider_bar("TIE.XM", "2025-03-31 17:00:00.9999", close=11.0),
        make_provider_bar("TIE.XM", "2025-03-31 17:00:00.9991", close=12.0),
        make_provider_bar("TIE.XM", "2025-04-01", volume=nan),
        make_provider_bar("WAVE.XM", "2025-03-03", volume=2.0**63),
        make_provider_bar("WAVE.XM", "2024-07-01"),
        make_provider_bar("007.XM", "2025-03-03"),
        make_provider_bar("007.XM", "2013-01-02", fault=""),
        make_provider_bar("STRAY", "2025-03-03", close=inf, volume=inf),
        make_provider_bar("FLAT", "2025-03-03"),
    ]


def _arrival_events():
    valid = make_s3_notification("raw/date%3D2025-03-31/A+B_2025-03-31.parquet")
    edge_case_payloads = [
        None,
        "",
        "null",
        "[]",
        "{}",
        '{"Records": []}',
        '{"Records": {"a": 1}}',
        '{"records": [{}]}',
        valid[:-1],
        valid + " x",
        valid + "," + valid,
        f"[{valid}]",
        valid.replace('"', "'"),
        valid.replace("[", '[1, null, {"s3": "text"}, '),
        make_s3_notification(5),
        make_s3_notification(None),
        make_s3_notification(""),
        make_s3_notification("k", bucket=7),
        make_s3_notification("k", time=None),
        make_s3_notification("k", time="whenever"),
        make_s3_notification("k", time="123456"),
        make_s3_notification("k", time="0001-01-01"),
        make_s3_notification(
            "100%+x",
            "%+1",
            "%2541",
            "a%C3%87",
            "update=1/date=2",
            "date=",
            "raw/x.PARQUET",
        ),
    ]
    events = [
        ("trigger-a", "2025-03-31 09:58:59.999999", valid),
        (
            "trigger-a",
            "2025-03-31 09:59:00",
            make_s3_notification(*["raw/date=2025-03-31/A%20B_2025-03-31.parquet"] * 2),
        ),
        ("trigger-a", "2025-03-31 10:04:00", valid),
        ("trigger-a", "2025-03-31 10:09:00.000001", valid),
        ("trigger-a", "2025-03-31 00:00:00", make_s3_notification("raw/night.parquet")),
        ("trigger-a", "2025-04-01 00:00:00", valid),
        ("trigger-a", DST_GAP_TIMESTAMP, valid),
        ("trigger-silent", "2025-03-30 23:59:59", valid),
        ("a", "2025-03-31 09:00:00", valid),
        *(
            ("trigger-odd", "2025-03-31 12:00:00", payload)
            for payload in edge_case_payloads
        ),
    ]
    return [
        (event_id, name, at(time), payload)
        for event_id, (name, time, payload) in enumerate(events)
    ]


def _make_job_run(
    run_id, state, start, end, arguments=None, error=None, job="refine-a"
):
    return run_id, job, state, at(start), end and at(end), arguments, error


def _make_load_outcome(load_id, day, ticker, outcome, seconds=None, error=None):
    load_date = date(2025, 3, day)
    return (
        load_id,
        datetime(2025, 3, day),
        ticker,
        outcome,
        3,
        2,
        load_date,
        load_date,
        seconds,
        seconds,
        error,
    )


_LINES = [
    BYTE_ORDER_MARK + "ts,open,high,low,close,volume,ticker,symbol\r",
    "",
    "\r",
    BYTE_ORDER_MARK,
    BYTE_ORDER_MARK + BYTE_ORDER_MARK,
    " ",
    "ts,open,high,low,close,volume,ticker,symbol",
    BYTE_ORDER_MARK + DST_GAP_TIMESTAMP + "-03:00,1,2.5,-3e2,4E+1,-5,007,007.XM\r",
    "2025-01-02,,,,,,pad ,",
    "2025-01-02,1,1,1,1,1,,X",
    "2025-01-02,1,1,1,1,1,A,B\r\r",
    "2025-02-30,1,1,1,1,1,A,B",
    "2025-01-02,1,5,1,1,1,1,A,B",
    "2025-01-02,1,1",
    "2025-01-02,NaN,1,1,1,1,A,B",
    "2025-01-02,1e999,1,1,1,1,A,B",
    "2025-01-02,1.,1,1,1,1,A,B",
    "2025-01-02,+1,1,1,1,1,A,B",
    "2025-01-02, 1,1,1,1,1,A,B",
    "2025-01-02,1d,1,1,1,1,A,B",
    "2025-01-02,1,1,1,1,1.0,A,B",
    f"2025-01-02,1,1,1,1,{2**63},A,B",
    f"2025-01-02,1,1,1,1,{-2**63},A,B",
]

_FILES = [
    ("raw/date=2025-03-31/A B_2025-03-31.parquet", 128, "2025-03-31 10:00"),
    ("raw/date=2025-03-30/A_B_2025-03-30.parquet", 384, "2025-03-31 00:00"),
    ("raw/date=2025-02-03/007_2025-02-03.parquet", 0, DST_GAP_TIMESTAMP),
    ("raw/date=2025-02-30/A_2025-02-30.parquet", 1, "2025-03-01"),
    ("raw/date=2025-02-03/A_2025-02-04.parquet", 1, "2025-03-01"),
    ("raw/date=2025-02-03/_2025-02-03.parquet", 1, "2025-03-01"),
    ("raw/date=2025-02-03/", 0, "2025-03-01"),
    ("raw/date=unknown", 1, "2025-03-01"),
    ("raw/date=/x.PARQUET", 1, "2025-03-31 10:00"),
    ("raw/night.parquet", 2**17, "2025-03-31 00:00:01"),
    ("raw_old/date=2025-02-03/A_2025-02-03.parquet", 1, "2025-03-31 10:00"),
    ("refined/year=2025/month=03/ticker=A B/p.parquet", 5, "2025-03-31 09:00"),
    ("refined/year=2025/month=3/ticker=A B/p.parquet", 5, "2025-03-31 11:00"),
    ("refined/year=2025/month=3/ticker=A_B/p.parquet", 5, "2025-03-31 00:00"),
    ("refined/year=2025/month=13/ticker=X=Y/n=1.parquet", 5, "2025-03-01"),
    ("refined/year=2025/_SUCCESS", 0, "2025-03-01"),
]

_UPLOADS = [
    (_FILES[0][0], "2025-03-31 10:04:00"),
    (_FILES[0][0], "2025-03-31 10:04:00"),
    (_FILES[0][0], "2025-03-31 09:43:59.999998"),
    (_FILES[2][0], DST_GAP_TIMESTAMP),
    ("raw/night.parquet", "2025-03-30 23:45:00"),
    ("raw/gone.parquet", "2025-03-31 23:59:59"),
]

ROWS = {
    "raw_bars": list(_raw_bars()),
    "instruments": [
        ("WAVE", "WAVE.XM", None, "all"),
        ("FLAT", "FLAT.XM", None, "unknown"),
        ("TIE", "TIE.XM", None, None),
        ("TWIN", "TIE.XM", None, "banks"),
        ("007", "007.XM", None, "banks"),
        ("BROKEN", "BAD0", None, "banks"),
    ],
    "provider_bars": list(_provider_bars()),
    "bar_deliveries": [
        make_delivery("z", "2025-03-01", "TIE", "2024-10-01 09:00", 7.0),
        make_delivery("B", "2025-03-02", "TIE", "2024-10-01 09:00", 8.0),
        make_delivery("a", "2025-03-02", "TIE", "2024-10-01 11:00", nan),
        make_delivery("a", "2025-03-02", "TIE", "2024-10-01 11:00", nan),
        make_delivery("a", "2025-03-01", "TIE", "2024-10-01 12:00", 9.0),
        make_delivery("z", "2025-03-01", "WAVE", "2023-06-01", 3.0),
        make_delivery("B", "2025-03-02", "FLAT", "2025-02-02", None),
        make_delivery("B", "2025-03-02", "NEW", DST_GAP_TIMESTAMP, 1.0),
    ],
    "extract_lines": [
        ("saved.csv", line_number, line)
        for line_number, line in enumerate(_LINES, start=1)
    ],
    "lake_files": [(path, size, at(time)) for path, size, time in _FILES],
    "upload_log": [
        (path, date(2025, 3, 31), "A", at(time), 1, "1mo") for path, time in _UPLOADS
    ],
    "load_outcomes": [
        _make_load_outcome(9, 1, "A", "FAILED"),
        _make_load_outcome(2, 2, "A", "SUCCESS", 1.5),
        _make_load_outcome(2, 2, "B", "SUCCESS", nan),
        _make_load_outcome(2, 2, "C", "FAILED", 9.0, ""),
        _make_load_outcome(3, 3, "A", "EMPTY"),
        _make_load_outcome(4, 3, "A", "FAILED", error="busy"),
        _make_load_outcome(4, 3, "A", "FAILED", error="busy"),
        _make_load_outcome(4, 3, "B", "FAILED"),
        _make_load_outcome(5, 3, "A", "FAILED"),
        _make_load_outcome(5, 3, "B", "failed"),
    ],
    "arrival_events": _arrival_events(),
    "job_runs": [
        _make_job_run(
            "r0", "SUCCEEDED", "2024-03-10 01:30", DST_GAP_TIMESTAMP, error="harmless"
        ),
        _make_job_run("r1", "SUCCEEDED", "2025-03-31 09:59", "2025-03-31 11:00"),
        _make_job_run("r2", "SUCCEEDED", "2025-03-31 10:04", "2025-03-31 10:30"),
        _make_job_run("R3", "SUCCEEDED", "2025-03-31 10:04", "2025-03-31 10:30"),
        _make_job_run("r4", "SUCCEEDED", "2025-03-31 10:20", "2025-03-31 10:10"),
        _make_job_run(
            "r5",
            "FAILED",
            "2025-03-31 10:30",
            "2025-03-31 10:31",
            error="b \nsecond line",
        ),
        _make_job_run("r6", "FAILED", "2025-03-31 10:40", "2025-03-31 10:40", [], "a"),
        _make_job_run(
            "r7",
            "RUNNING",
            "2025-03-31 10:40",
            None,
            [("--date", None), ("--date", "x"), None],
        ),
        _make_job_run(
            "r8",
            "STOPPED",
            "2025-03-31 10:40",
            None,
            [("--date", "d"), ("--bucket", "b")],
        ),
        _make_job_run("r9", "FAILED", "2025-03-31 10:40", None, job="refine-odd"),
    ],
    "log_events": [
        *((i, "refine-a", "r2", 1710037800999, f"\t line  {i}\r\n") for i in range(12)),
        (20, "refine-a", "r9", 1710037800999, "same time, later name"),
        (21, "trigger-a", "s", -1, " \n"),
        (22, "trigger-a", "s", 0, "\N{NO-BREAK SPACE}ação 100%s\f"),
    ],
}


def write(output_dir, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write every input table as Parquet. Tables missing from ``rows_by_table`` are written empty."""
    for name, ddl in TABLE_SCHEMAS.items():
        pq.write_table(
            as_arrow(rows_by_table.get(name, []), ddl), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
