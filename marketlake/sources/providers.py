"""Market data providers. Loaders depend only on the ``Provider`` interface."""

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import date
from functools import partial
from typing import Protocol

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from marketlake import schemas
from marketlake.operators.selection import EARLIEST_DATE
from marketlake.scratch import stored

# Maps the column names used by market data clients to their canonical names.
CLIENT_COLUMNS = {
    "Open": "open_price",
    "High": "high_price",
    "Low": "low_price",
    "Close": "close_price",
    "Volume": "volume",
    "Dividends": "dividends",
    "Stock Splits": "stock_splits",
}
OPTIONAL_CLIENT_COLUMNS = {"Dividends", "Stock Splits"}


class Provider(Protocol):
    """A source of price history by symbol."""

    def history(self, requests_df: DataFrame) -> DataFrame:
        """Return the price history for the given requests, as ``PROVIDER_BARS`` plus ``download_s``.

        Each request covers a ``symbol`` from ``start`` (inclusive) to ``end`` (exclusive). The range is
        extended backwards if it has fewer than ``fewest_dates`` dates with bars.

        A failed call produces a row with a ``fault`` instead of raising. The result may include other
        symbols and dates. Evaluating it twice must give the same rows.
        """


@dataclass(frozen=True)
class TableProvider:
    """A provider backed by a stored table, such as a vendor's bulk export."""

    answers: DataFrame

    def history(self, requests_df: DataFrame) -> DataFrame:
        """Return the whole table. The loader filters it, and a ``fault`` applies regardless of its date."""
        return self.answers.withColumn("download_s", lit(None).cast("double"))


@dataclass(frozen=True)
class ClientProvider:
    """A provider that calls a client library on the executors, one symbol and date range at a time.

    The call is ``client(symbol, interval=..., start="YYYY-MM-DD", end=...)``, with ``end`` exclusive. It
    returns a pandas DataFrame with ``CLIENT_COLUMNS`` in any order and timestamps in ``Date`` or the index.
    At most ``connections`` calls run concurrently, since providers enforce rate limits.
    """

    client: Callable[..., pd.DataFrame]
    interval: str = "1d"
    connections: int = 8

    def history(self, requests_df: DataFrame) -> DataFrame:
        """Fetch the responses and materialize them eagerly so that no later step repeats a download.

        They are written as Parquet. With a checkpoint, Spark would estimate their size from the requests
        and broadcast all the bars in a join.
        """
        call = partial(self.client, interval=self.interval)
        responses_df = requests_df.repartition(
            self.connections, "symbol", "start"
        ).mapInPandas(
            partial(_download, call), f"{schemas.PROVIDER_BARS}, download_s double"
        )
        return stored(responses_df)


def _download(
    call: Callable, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for request in batch.itertuples():
            start_time = time.monotonic()
            try:
                response = _fetch_history(
                    call, request.symbol, request.start, request.end
                )
                if _extract_dates(response).nunique() < request.fewest_dates:
                    response = _fetch_history(
                        call, request.symbol, EARLIEST_DATE, request.end
                    )
            except Exception as error:
                null_fields = dict.fromkeys(["bar_time", *CLIENT_COLUMNS.values()])
                response = pd.DataFrame(
                    [{**null_fields, "fault": f"{type(error).__name__}: {error}"}]
                )
            if not response.empty:
                yield response.assign(
                    symbol=request.symbol, download_s=time.monotonic() - start_time
                )


def _fetch_history(call: Callable, symbol: str, start: date, end: date) -> pd.DataFrame:
    """Fetch one date range and drop out-of-range dates, which another call may also return."""
    response = _normalize_client_response(
        call(symbol, start=start.isoformat(), end=end.isoformat())
    )
    dates = _extract_dates(response)
    return response[
        dates.isna()
        | dates.between(start.isoformat(), end.isoformat(), inclusive="left")
    ]


def _extract_dates(response: pd.DataFrame) -> pd.Series:
    return (
        response["bar_time"]
        .astype("string")
        .str.extract(r"^(\d{4}-\d\d-\d\d)", expand=False)
    )


def _normalize_client_response(response: pd.DataFrame) -> pd.DataFrame:
    if response.empty:
        return pd.DataFrame(columns=["bar_time"])
    response = response.set_axis(response.columns.get_level_values(0), axis="columns")
    missing_columns = (
        CLIENT_COLUMNS.keys() - OPTIONAL_CLIENT_COLUMNS - set(response.columns)
    )
    if missing_columns:
        raise ValueError(f"the answer lacks the columns {sorted(missing_columns)}")
    bar_values = response.reindex(columns=list(CLIENT_COLUMNS)).rename(
        columns=CLIENT_COLUMNS
    )
    timestamps = [str(label) for label in response.get("Date", response.index)]
    return (
        bar_values.astype("float64")
        .reset_index(drop=True)
        .assign(bar_time=timestamps, fault=None)
    )
