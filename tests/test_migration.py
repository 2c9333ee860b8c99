"""Tests that migrating a legacy lake (built here with pandas) preserves its files and all values."""

from pathlib import Path

import pandas as pd
import pytest

from marketlake.plans.landing import land_snapshot
from marketlake.plans.migration import migrate
from tests.builders import RUN_TIME, at, make_bar, bars, save_with_pandas
from tests.compare import assert_rows, assert_same

# Edge cases: a late-night bar during DST, a time in the session time zone's DST gap, and an overlapping snapshot.
ZONED_BARS = [
    ("007", at("2018-01-02 23:30:00.123456"), 1.0, 4.0, 0.5, 2.0, 7, "007.XM")
]
PORTABLE_BARS = [
    make_bar("B", "2018-01-02", 3),
    make_bar("B", "2024-03-10 02:30", 5, volume=None),
]
SNAPSHOT_BARS = [*ZONED_BARS, make_bar("007", "2024-03-11 22:30", 6, symbol="007.XM")]


@pytest.fixture
def old_lake(tmp_path):
    save_with_pandas(
        tmp_path / "raw/date=2018-01-02/007.parquet", ZONED_BARS, zoned=True
    )
    for row in PORTABLE_BARS:
        save_with_pandas(
            tmp_path / f"raw/date={row[1].date()}/B.parquet", [row], zoned=False
        )
    save_with_pandas(tmp_path / "snapshot.parquet", SNAPSHOT_BARS, zoned=True)
    return tmp_path


def read_file_contents(directory: Path) -> dict:
    return {path: path.read_bytes() for path in directory.rglob("*") if path.is_file()}


def test_migrate_loads_each_bar_once_and_supports_legacy_sql(spark, lake, old_lake):
    contents_before = read_file_contents(old_lake)
    for _ in range(2):
        view = migrate(
            lake, f"{old_lake}/raw", f"{old_lake}/snapshot.parquet", run_time=RUN_TIME
        )
        assert_same(
            lake.raw_bars().drop("trade_date"), bars(*PORTABLE_BARS, *SNAPSHOT_BARS)
        )
    sma_df = spark.sql(
        f"SELECT ticker, day(data_negociacao), media_movel_7d FROM {view} WHERE ano = 2024"
    )
    assert_rows(sma_df, [("007", 11, 4.0), ("B", 10, 4.0)])
    assert read_file_contents(old_lake) == contents_before


def test_pandas_snapshot_is_partitioned_by_local_date(lake, old_lake):
    written_df = land_snapshot(lake, f"{old_lake}/snapshot.parquet")
    assert_rows(
        written_df.select("trade_date"), [(row[1].date(),) for row in SNAPSHOT_BARS]
    )


def test_migrate_rejects_unrecognized_schema_before_writing(lake, old_lake):
    pd.read_parquet(old_lake / "snapshot.parquet").rename(
        columns={"maxima": "alta"}
    ).to_parquet(old_lake / "odd")
    with pytest.raises(Exception, match="odd is not understood"):
        migrate(lake, f"{old_lake}/raw", f"{old_lake}/odd")
    assert not Path(lake.root).exists()


def test_migrate_requires_at_least_one_source(lake):
    with pytest.raises(ValueError):
        migrate(lake)
