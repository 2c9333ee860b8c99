"""Tests for snapshots, legacy file formats and feeds with different schemas."""

import codecs
from datetime import date

import pandas as pd
import pyarrow.parquet as pq
import pytest

from marketlake import schemas
from marketlake.operators.bars import stack_feeds
from marketlake.sources import legacy, snapshots
from tests.awkward_tables import ROWS
from tests.builders import at, make_bar, bars, make_deliveries_df, table
from tests.compare import assert_rows, assert_same


def test_csv_export_writes_bom_and_header_per_file_and_overwrites_on_rerun(
    spark, tmp_path
):
    path = tmp_path / "new" / "export"
    snapshots.write_csv_snapshot(bars(*ROWS["raw_bars"]).repartition(3), str(path))
    header = b"ts,open_price,high_price,low_price,close_price,volume,ticker,symbol"
    first_lines = [file.read_bytes().split(b"\n")[0] for file in path.glob("*.csv")]
    assert first_lines == [codecs.BOM_UTF8 + header] * 3
    snapshots.write_csv_snapshot(bars(make_bar("007", "2024-01-02")), str(path))
    assert_rows(
        snapshots.read_csv_snapshot(spark, str(path)).select("ticker"), [("007",)]
    )


@pytest.mark.parametrize(
    "write", [snapshots.write_csv_snapshot, snapshots.write_parquet_snapshot]
)
def test_snapshot_does_not_overwrite_unrelated_files(spark, tmp_path, write):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        write(bars(make_bar("A", "2024-01-02")), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


@pytest.mark.parametrize("zone", [None, "America/Sao_Paulo"])
def test_nanosecond_snapshots_preserve_wall_clock_time(spark, tmp_path, zone):
    timestamps = pd.DatetimeIndex(["2024-03-01 22:30:00.123456789"], tz=zone)
    values = dict.fromkeys(schemas.OHLCV_COLUMNS, 1)
    pd.DataFrame({"ticker": ["A"], "ts": timestamps, **values}).to_parquet(
        tmp_path / "saved.parquet"
    )
    snapshot_df = snapshots.read_parquet_snapshot(spark, f"{tmp_path}/saved.parquet")
    assert_rows(
        snapshot_df.select("ticker", "ts"), [("A", at("2024-03-01 22:30:00.123456"))]
    )


def test_both_legacy_formats_round_trip_losslessly(spark, tmp_path):
    assert (
        legacy.read_mixed_raw(spark, str(tmp_path)).drop("trade_date").dtypes
        == bars().dtypes
    )
    bars_df = bars(*(row for row in ROWS["raw_bars"] if row[1] < at("2024-12-01")))
    legacy.append_zoned_files(bars_df.where("symbol IS NOT NULL"), str(tmp_path))
    legacy.append_portable_files(bars_df.where("symbol IS NULL"), str(tmp_path))
    file_schemas = [
        pq.read_metadata(path).schema
        for path in tmp_path.glob("date=2024-10-01/*.parquet")
    ]
    assert {
        (schema.column(1).physical_type, "symbol" in schema.names)
        for schema in file_schemas
    } == {
        ("INT64", True),
        ("INT96", False),
    }
    assert_same(legacy.read_mixed_raw(spark, str(tmp_path)).drop("trade_date"), bars_df)


def test_reads_pandas_files_with_portuguese_column_names(spark, tmp_path):
    partition_dir = tmp_path / "date=2024-03-01"
    partition_dir.mkdir()
    timestamps = pd.DatetimeIndex(["2024-03-01 22:30"])
    naive_pdf = pd.DataFrame(
        {
            "ticker": "A",
            "data": timestamps,
            "abertura": 2.0,
            "fechamento": 3.0,
            "volume": 5,
        }
    )
    naive_pdf.to_parquet(
        partition_dir / "A.parquet", use_deprecated_int96_timestamps=True
    )
    tz_aware_pdf = naive_pdf.assign(
        ticker="B", simbolo="B.XM", data=timestamps.tz_localize("America/Sao_Paulo")
    )
    tz_aware_pdf.to_parquet(partition_dir / "B.parquet", coerce_timestamps="us")
    values = at("2024-03-01 22:30"), 2.0, None, None, 3.0, 5
    assert_rows(
        legacy.read_mixed_raw(
            spark, str(tmp_path), stored_as=legacy.PORTUGUESE_RAW_COLUMNS
        ),
        [
            ("A", *values, None, date(2024, 3, 1)),
            ("B", *values, "B.XM", date(2024, 3, 1)),
        ],
    )


def test_unions_any_number_of_feeds_by_column_name(spark):
    assert_same(stack_feeds(spark, []), bars())
    feeds = [
        table("volume bigint, ticker string", [(1, "A")]),
        make_deliveries_df(),
        bars(make_bar("B", "2024-01-02")),
    ]
    union_df = stack_feeds(spark, feeds).select("ticker", "volume", "close_price")
    assert_rows(union_df, [("A", 1, None), ("B", 100, 10.0)])
