"""Tests that raw layer writes modify only the affected data and recover from crashes."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from marketlake.plans.corrections import apply_raw_corrections
from marketlake.plans.landing import append_bars, land_snapshot, upsert_ticker_days
from marketlake.plans.manifest import audit_files, file_contents
from marketlake.plans.refine import rebuild_refined
from marketlake.scratch import materialize
from marketlake.sources import partitioned
from marketlake.sources.checked import SchemaMismatchError
from marketlake.sources.lake import Lake
from marketlake.sources.legacy import append_zoned_files
from marketlake.sources.listing import list_files
from marketlake.sources.partitioned import PartitionedTable
from marketlake.sources.snapshots import write_parquet_snapshot
from tests.builders import (
    make_bar,
    bars,
    make_daily_bars,
    list_data_files,
    make_deliveries_df,
    make_delivery,
    get_parent_folders,
)
from tests.compare import assert_rows

FIRST, SECOND = date(2024, 1, 1), date(2024, 1, 2)


@pytest.fixture
def filled(lake):
    append_bars(
        lake, bars(*make_daily_bars("A", [1, 2]), *make_daily_bars("B", [3, 4]))
    )
    return lake


def assert_closes(lake, expected_closes):
    assert (
        sorted(row.close_price for row in lake.raw_bars().collect()) == expected_closes
    )


def simulate_crash_during_overwrite(monkeypatch, lake, job):
    """Crash a job after the first date partition's files are deleted but before new ones are written."""

    def failing_write(*_):
        for path in Path(lake.raw.path, f"date={FIRST}").iterdir():
            path.unlink()
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(PartitionedTable, "_write", failing_write)
        job()


def test_corrections_rewrite_only_affected_partitions(filled):
    files_before = list_data_files(filled.raw.path)
    assert apply_raw_corrections(filled, make_deliveries_df()) == []
    assert list_data_files(filled.raw.path) == files_before
    assert apply_raw_corrections(
        filled,
        make_deliveries_df(make_delivery("f", "2024-02-01", "A", "2024-01-02", 9)),
    ) == [SECOND]
    assert get_parent_folders(files_before ^ list_data_files(filled.raw.path)) == {
        f"date={SECOND}"
    }
    assert_closes(filled, [1, 3, 4, 9])


def test_interrupted_upsert_loses_no_bars_and_does_not_revert_later_upsert(
    filled, monkeypatch
):
    def upsert_bar(close):
        return upsert_ticker_days(filled, bars(make_bar("A", "2024-01-01", close)))

    simulate_crash_during_overwrite(monkeypatch, filled, lambda: upsert_bar(8))
    assert_closes(filled, [2, 3, 4, 8])
    upsert_bar(9)
    filled.raw.recover()
    assert_closes(filled, [2, 3, 4, 9])


def test_land_snapshot_overwrites_date_partitions_and_returns_written_files(
    filled, tmp_path
):
    write_parquet_snapshot(
        bars(make_bar("C", "2024-01-02 23:59", 9)).drop("symbol"), f"{tmp_path}/a/b"
    )
    (written_file,) = land_snapshot(filled, f"{tmp_path}/a/b").collect()
    assert written_file.trade_date == SECOND
    footer = pq.read_metadata(Path(filled.root, written_file.file_path))
    assert footer.row_group(0).column(0).compression == "SNAPPY"
    assert_closes(filled, [1, 3, 9])


def test_empty_snapshot_writes_nothing(filled, tmp_path):
    files_before = list_data_files(filled.raw.path)
    write_parquet_snapshot(bars(), f"{tmp_path}/empty")
    assert land_snapshot(filled, f"{tmp_path}/empty").isEmpty()
    assert list_data_files(filled.raw.path) == files_before


def test_list_files_is_recursive_and_preserves_special_characters(spark, tmp_path):
    root = tmp_path / "a lake+%41"
    for name in ("raw/top.csv", "raw/x=a%3Db/deep/ação +.parquet", "other/file"):
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_text("12345")
    (root / "empty").mkdir()
    files_df = list_files(spark, str(root), "raw").drop("modified_at")
    assert_rows(files_df, [("raw/top.csv", 5), ("raw/x=a%3Db/deep/ação +.parquet", 5)])
    assert list_files(spark, str(root), "empty").isEmpty()
    assert list_files(spark, str(root), "missing").isEmpty()


def test_audit_detects_missing_file(spark, tmp_path):
    lake = Lake(spark, f"{tmp_path}/a lake")
    append_bars(
        lake, bars(*make_daily_bars("A", [1, 2]), *make_daily_bars("B", [3, 4]))
    )
    recorded_df = materialize(file_contents(lake, [FIRST, SECOND]))
    deleted_file, remaining_file = sorted(Path(lake.raw.path).rglob("*.parquet"))
    deleted_file.unlink()
    assert_rows(
        audit_files(lake, recorded_df).drop("last_modified"),
        [(FIRST, 0, 0, 1, 0, 0), (SECOND, 2, 2, 0, 1, remaining_file.stat().st_size)],
    )


@pytest.mark.parametrize("spread_levels", [0, 2])
def test_list_files_includes_empty_and_hidden_files_but_excludes_markers(
    spark, tmp_path, spread_levels
):
    sizes = {
        "raw/d/a.parquet": 3,
        "raw/d/empty.parquet": 0,
        "raw/d/_b.parquet": 1,
        "raw/_x/y/z/.c.parquet": 2,
    }
    for name, size in {**sizes, "raw/_SUCCESS": 0, "raw/d/.a.parquet.crc": 4}.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text("x" * size)
    assert_rows(
        list_files(spark, str(tmp_path), "raw", spread_levels).drop("modified_at"),
        list(sizes.items()),
    )


@pytest.mark.parametrize("name", ["notes.csv", "_kept.parquet"])
def test_upsert_fails_instead_of_deleting_file_ignored_by_scans(filled, name):
    ignored_file = Path(filled.raw.path, f"date={FIRST}", name)
    ignored_file.write_text("keep me")
    with pytest.raises(SchemaMismatchError, match=name):
        upsert_ticker_days(filled, bars(make_bar("A", "2024-01-01")))
    assert ignored_file.read_text() == "keep me"


def test_bar_in_wrong_date_partition_is_rejected(filled):
    bars(make_bar("A", "2024-01-05")).write.parquet(
        f"{filled.raw.path}/date={FIRST}", mode="append"
    )
    with pytest.raises(Exception, match="another date"):
        rebuild_refined(filled)


@pytest.fixture
def patched(filled, monkeypatch):
    """Return a populated lake with the size threshold set to zero to force the large-upsert code path."""
    monkeypatch.setattr(partitioned, "_LEAST_BYTES_TO_PATCH", 0)
    return filled


def test_large_upsert_recovers_from_crash_without_copying_unchanged_bars(
    patched, monkeypatch
):
    def upsert_bar(close):
        return upsert_ticker_days(patched, bars(make_bar("A", "2024-01-01", close)))

    original_inodes = {
        path.stat().st_ino for path in Path(patched.raw.path).rglob("*.parquet")
    }
    simulate_crash_during_overwrite(monkeypatch, patched, lambda: upsert_bar(8))
    pending_files = Path(patched.raw.path, "_pending").rglob("*.parquet")
    assert (
        sum(
            pq.read_metadata(path).num_rows
            for path in pending_files
            if path.stat().st_ino not in original_inodes
        )
        == 1
    )
    assert_closes(patched, [2, 3, 4, 8])
    upsert_bar(9)
    patched.raw.recover()
    assert_closes(patched, [2, 3, 4, 9])


def test_upsert_runs_in_batches_when_keys_exceed_broadcast_limit(patched, monkeypatch):
    monkeypatch.setattr(partitioned, "_KEYS_PER_BROADCAST", 1)
    upsert_ticker_days(
        patched, bars(*make_daily_bars("A", [5, 6, 7]), make_bar("C", "2024-01-02", 8))
    )
    assert_closes(patched, [3, 4, 5, 6, 7, 8])


def test_repeated_upserts_compact_small_files(patched, monkeypatch):
    monkeypatch.setattr(partitioned, "_MOST_SMALL_FILES", 2)
    for ticker, expected_file_count in [("C", 3), ("D", 2)]:
        upsert_ticker_days(patched, bars(make_bar(ticker, "2024-01-01", 5)))
        assert len(list_data_files(patched.raw.path)) == expected_file_count
    assert_closes(patched, [1, 2, 3, 4, 5, 5])


def test_large_upsert_works_without_hard_links(patched, monkeypatch):
    def raise_permission_error(*_):
        raise PermissionError

    monkeypatch.setattr(Path, "hardlink_to", raise_permission_error)
    upsert_ticker_days(patched, bars(make_bar("A", "2024-01-01", 8)))
    assert_closes(patched, [2, 3, 4, 8])


def test_bar_in_wrong_partition_aborts_large_upsert_without_leaving_pending_files(
    patched,
):
    bars(make_bar("A", "2024-01-05")).write.parquet(
        f"{patched.raw.path}/date={FIRST}", mode="append"
    )
    files_before = list_data_files(patched.root)
    with pytest.raises(Exception, match="another date"):
        upsert_ticker_days(patched, bars(make_bar("A", "2024-01-01")))
    assert list_data_files(patched.root) == files_before
