"""Streaming job tests that restart each query between input batches and check its output."""

from datetime import date
from pathlib import Path

import pytest

from marketlake import schemas
from marketlake.plans.landing import append_bars
from marketlake.sources import timed
from marketlake.streaming import arrivals, refresh
from marketlake.streaming import bars as bar_streams
from marketlake.streaming.runner import StreamWorkspace, read_parquet_stream
from tests.builders import (
    RUN_TIME,
    at,
    make_bar,
    bars,
    make_daily_bars,
    list_data_files,
    make_delivery,
    make_s3_notification,
    table,
)
from tests.compare import assert_rows


class FileStreamSource:
    def __init__(self, home, name, schema):
        self.folder, self.schema = home.path(name), schema
        self.stream = read_parquet_stream(home.spark, self.folder, schema)

    def send(self, *rows):
        table(self.schema, rows).coalesce(1).write.parquet(self.folder, mode="append")


@pytest.fixture
def home(spark, tmp_path):
    return StreamWorkspace(spark, str(tmp_path))


def delete_last_commit(job_dir):
    """Simulate a crash between the write and the checkpoint commit so the last batch is replayed."""
    commits_dir = Path(job_dir, "progress", "commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def make_arrival_event(event_id, time, payload=None):
    return event_id, "trigger-a", at(time), payload


def test_refresh_started_on_empty_lake_processes_first_files(lake):
    query = refresh.refresh_on_arrival(
        lake, every="100 milliseconds", files_per_batch=1
    )
    try:
        query.processAllAvailable()
        append_bars(lake, bars(*make_daily_bars("A", [1, 2])))
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(lake.catalog.read().select("sma_7"), [(1.0,), (1.5,)])


def test_corrections_ignore_replayed_batch_and_stale_delivery(lake, home):
    source = FileStreamSource(home, "landing", schemas.BAR_DELIVERIES)
    source.send(make_delivery("new", "2024-03-02", "A", "2024-01-02", 2))
    refresh.correct_on_delivery(lake, source.stream).awaitTermination()
    files_before = list_data_files(lake.root)
    delete_last_commit(lake.path("streams", "corrections"))
    source.send(make_delivery("old", "2024-03-01", "A", "2024-01-02", 1))
    refresh.correct_on_delivery(lake, source.stream).awaitTermination()
    assert list_data_files(lake.root) == files_before
    assert_rows(lake.catalog.read().select("day_close", "bar_count"), [(2.0, 1)])


def test_daily_bars_include_late_bar_and_count_replayed_batch_once(home):
    source = FileStreamSource(home, "in", schemas.RAW_BARS)
    source.send(make_bar("A", "2024-01-02 12:00", 2), make_bar("A", "2025-01-02", 9))
    bar_streams.keep_daily_bars(home, source.stream).awaitTermination()
    delete_last_commit(home.folder)
    source.send(make_bar("A", "2024-01-02 10:00", 1))
    bar_streams.keep_daily_bars(home, source.stream).awaitTermination()
    daily_df = (
        bar_streams.daily_table(home)
        .read()
        .select("bar_count", "day_open", "day_close")
    )
    assert_rows(daily_df, [(2, 1.0, 2.0), (1, 9.0, 9.0)])


@pytest.mark.parametrize(
    "times",
    [
        ("2024-01-02 10:00", "2024-01-02 10:20", "2024-01-02 10:40"),
        ("2024-01-02 10:59", "2024-01-02 11:00", "2024-01-02 23:00"),
        ("2024-01-02 10:00", "2024-01-03 10:00", "2024-01-03 11:00"),
        ("2024-01-02 10:00", "2024-05-02 10:00", "2024-09-02 10:00"),
    ],
    ids=["within_an_hour", "within_a_day", "new_opening_of_a_calm_day", "months_apart"],
)
def test_late_bars_retract_and_raise_price_alerts(home, times):
    source, (first_ts, middle_ts, last_ts) = FileStreamSource(
        home, "in", schemas.RAW_BARS
    ), map(at, times)

    def ingest_and_read_alerts(*rows):
        source.send(*rows)
        bar_streams.keep_price_alerts(home, source.stream).awaitTermination()
        return bar_streams.read_active_alerts(home).select("ts", "prev_close")

    assert_rows(
        ingest_and_read_alerts(
            make_bar("A", first_ts, 100), make_bar("A", last_ts, 115)
        ),
        [(last_ts, 100.0)],
    )
    assert_rows(ingest_and_read_alerts(make_bar("A", middle_ts, 110)), [])
    delete_last_commit(home.folder)
    assert_rows(
        ingest_and_read_alerts(make_bar("A", middle_ts, 200)),
        [(middle_ts, 100.0), (last_ts, 200.0)],
    )


def test_new_files_are_recorded_once_while_running_and_after_crash(home):
    source = FileStreamSource(home, "in", schemas.LAKE_FILES)
    live_workspace = StreamWorkspace(home.spark, home.folder, every="100 milliseconds")
    query = arrivals.note_new_files(live_workspace, source.stream)
    source.send(
        ("raw/date=2024-01-02/a.parquet", 1, RUN_TIME), ("raw/a.csv", 1, RUN_TIME)
    )
    query.processAllAvailable()
    query.stop()
    delete_last_commit(home.folder)
    source.send(("raw/b.parquet", 0, RUN_TIME))
    arrivals.note_new_files(home, source.stream, date(2025, 4, 1)).awaitTermination()
    assert_rows(
        arrivals.read_seen_files(home).select("partition_date"),
        [("2024-01-02",), ("2025-04-01",)],
    )


def test_notifications_are_deduplicated_by_url_decoded_key(home):
    source = FileStreamSource(home, "in", schemas.ARRIVAL_EVENTS)
    source.send(
        make_arrival_event(1, "2025-03-31", make_s3_notification("a=b c", "a=b c"))
    )
    arrivals.collapse_notices(home, source.stream).awaitTermination()
    delete_last_commit(home.folder)
    source.send(make_arrival_event(2, "2025-01-01", make_s3_notification("a%3Db+c")))
    arrivals.collapse_notices(home, source.stream).awaitTermination()
    write_events_df = (
        arrivals.write_events_table(home).read().drop("bucket", "event_time")
    )
    assert_rows(write_events_df, [("a=b c", at("2025-01-01"), 2)])


def test_late_event_merges_two_bursts(home):
    source = FileStreamSource(home, "in", schemas.ARRIVAL_EVENTS)

    def ingest_and_read_bursts(*rows):
        source.send(*rows)
        arrivals.track_bursts(home, source.stream).awaitTermination()
        return arrivals.read_current_bursts(home).select("calls", "first_event_id")

    assert_rows(
        ingest_and_read_bursts(
            make_arrival_event(2, "2025-03-30 23:56"),
            make_arrival_event(3, "2025-03-31 00:06"),
        ),
        [(1, 2), (1, 3)],
    )
    assert_rows(
        ingest_and_read_bursts(make_arrival_event(1, "2025-03-31 00:01")), [(3, 1)]
    )


def test_upload_is_confirmed_regardless_of_arrival_order(home):
    uploads = FileStreamSource(home, "uploads", schemas.UPLOAD_LOG)
    events = FileStreamSource(home, "in", schemas.ARRIVAL_EVENTS)

    def ingest_and_read_confirmations(uploaded_path, notified_path):
        uploads.send(
            (uploaded_path, date(2025, 3, 30), "A", at("2025-03-30 23:50"), 1, "1mo")
        )
        events.send(
            make_arrival_event(
                1, "2025-03-31 00:05", make_s3_notification(notified_path)
            )
        )
        arrivals.match_uploads(home, uploads.stream, events.stream).awaitTermination()
        return (
            arrivals.confirmation_table(home).read().select("file_path", "unconfirmed")
        )

    assert_rows(ingest_and_read_confirmations("x", "y"), [("x", True)])
    assert_rows(ingest_and_read_confirmations("y", "x"), [("x", False), ("y", False)])


def test_small_batches_append_until_partition_reaches_compaction_threshold(
    home, monkeypatch
):
    monkeypatch.setattr(timed, "SPARE_FILES", 3)
    closes_table = home.table("closes", schemas.RAW_BARS, "ts", ["ticker", "ts"])
    closes_table.store(
        bars(*make_daily_bars("A", [0, 0]), *make_daily_bars("B", [7, 8])), 0
    )
    file_counts, removed_counts = [], []
    for batch_id in (1, 2, 3, 3):
        files_before = list_data_files(home.path("closes"))
        closes_table.store(bars(make_bar("A", "2024-01-01", batch_id)), batch_id)
        file_counts.append(len(list_data_files(home.path("closes"))))
        removed_counts.append(len(files_before - list_data_files(home.path("closes"))))
        assert_rows(
            closes_table.read().select("close_price"),
            [(float(batch_id),), (0.0,), (7.0,), (8.0,)],
        )
    assert (file_counts, removed_counts) == ([3, 4, 2, 3], [0, 0, 3, 0])
    with pytest.raises(ValueError, match="days per folder"):
        StreamWorkspace(home.spark, home.folder, days_per_folder=7).table(
            "closes", schemas.RAW_BARS, "ts"
        )


def test_price_alert_state_tables_are_compacted_without_data_loss(home, monkeypatch):
    monkeypatch.setattr(timed, "SPARE_FILES", 1)
    source = FileStreamSource(home, "in", schemas.RAW_BARS)
    for time, close in {
        "01-02 10:00": 100,
        "01-02 12:00": 101,
        "01-03 09:00": 150,
        "01-02 11:00": 50,
    }.items():
        source.send(make_bar("A", f"2024-{time}", close))
        bar_streams.keep_price_alerts(home, source.stream).awaitTermination()
    assert [
        len(list_data_files(home.path(name))) for name in ("quotes", "day_edges")
    ] == [2, 1]
    alerts_df = bar_streams.read_active_alerts(home).select("prev_close", "close_price")
    assert_rows(alerts_df, [(100.0, 50.0), (50.0, 101.0), (101.0, 150.0)])
