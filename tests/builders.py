"""Helpers for building test rows and DataFrames, and for inspecting a job's output files."""

import json
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketlake import schemas

RUN_TIME = datetime(2025, 4, 1, 6, 30, 15)


def at(time: str | datetime) -> datetime:
    return datetime.fromisoformat(time) if isinstance(time, str) else time


def make_bar(ticker, time, close=10.0, volume=100, symbol=None):
    return ticker, at(time), close, close, close, close, volume, symbol


def make_daily_bars(ticker, closes, start="2024-01-01"):
    """Build one bar per close price, on consecutive dates."""
    return [
        make_bar(ticker, at(start) + timedelta(days=day), close)
        for day, close in enumerate(closes)
    ]


def make_bars_from_returns(ticker, log_returns, start="2024-01-01"):
    """Build daily bars that start at 100 and follow the given log returns."""
    return make_daily_bars(ticker, 100 * np.exp(np.cumsum([0, *log_returns])), start)


def make_provider_bar(
    symbol, time, close=10.0, volume=100.0, dividend=0.0, split=0.0, fault=None
):
    return symbol, time, close, close, close, close, volume, dividend, split, fault


def make_delivery(path, landed_at, ticker, time, close):
    return (
        path,
        at(landed_at),
        ticker,
        at(time),
        close,
        close,
        close,
        close,
        None if close is None else 1,
    )


def make_s3_notification(*keys, bucket="lake", time="2025-03-31T10:00:00Z"):
    objects = [{"bucket": {"name": bucket}, "object": {"key": key}} for key in keys]
    return json.dumps(
        {"Records": [{"eventTime": time, "s3": entry} for entry in objects]}
    )


def as_arrow(rows, ddl: str) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def table(ddl: str, rows) -> DataFrame:
    return SparkSession.active().createDataFrame(as_arrow(rows, ddl), ddl)


def bars(*rows) -> DataFrame:
    return table(schemas.RAW_BARS, rows)


def answers(*rows) -> DataFrame:
    return table(schemas.PROVIDER_BARS, rows)


def make_deliveries_df(*rows) -> DataFrame:
    return table(schemas.BAR_DELIVERIES, rows)


def registry(*tickers, sector=None) -> DataFrame:
    return table(
        schemas.INSTRUMENTS,
        [(ticker, f"{ticker}.XM", None, sector) for ticker in tickers],
    )


def save_with_pandas(path: Path, rows, zoned: bool) -> None:
    """Write bars in a legacy format: tz-aware nanosecond timestamps with a symbol, or naive INT96 without."""
    pandas_df = as_arrow(rows, schemas.RAW_BARS).to_pandas(
        coerce_temporal_nanoseconds=True
    )
    pandas_df.columns = [
        "ticker",
        "data",
        "abertura",
        "maxima",
        "minima",
        "fechamento",
        "volume",
        "simbolo",
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    if zoned:
        pandas_df.assign(
            data=pandas_df["data"].dt.tz_localize("America/Sao_Paulo")
        ).to_parquet(path)
    else:
        pandas_df.drop(columns="simbolo").to_parquet(
            path, use_deprecated_int96_timestamps=True
        )


def list_data_files(directory: str) -> set[str]:
    """Return the relative paths of the Parquet files under a directory. Each write uses new file names."""
    names = (
        str(path.relative_to(directory)) for path in Path(directory).rglob("*.parquet")
    )
    return {name for name in names if not name.startswith(("_", "."))}


def get_parent_folders(files: set[str]) -> set[str]:
    return {name.rpartition("/")[0] for name in files}
