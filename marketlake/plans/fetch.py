"""Fetch multiple tickers from a provider, isolating failures per symbol."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from marketlake.operators.joins import join_lookup
from marketlake.operators.loads import EMPTY, FAILED, SUCCESS
from marketlake.operators.normalize import cast_provider_rows, volume_error
from marketlake.operators.selection import Span
from marketlake.schemas import BAR_COLUMNS
from marketlake.scratch import materialize
from marketlake.sources.providers import Provider


@dataclass(frozen=True)
class FetchResult:
    """``calls`` has each requested ticker with its ``download_s`` and, if it failed, its
    ``error_text``. ``bars`` has the typed bars of the tickers that did not fail."""

    calls: DataFrame
    bars: DataFrame

    @property
    def failures(self) -> DataFrame:
        """The ``ticker``, ``symbol`` and ``error_text`` of each failed call."""
        return self.calls.select("ticker", "symbol", "error_text").dropna()

    @property
    def outcomes(self) -> DataFrame:
        """One ``SUCCESS`` row per bar, plus one ``FAILED`` or ``EMPTY`` row per ticker with no bars."""
        has_error = col("error_text").isNotNull()
        outcome = (
            when(has_error, FAILED)
            .when(col("ts").isNull(), EMPTY)
            .otherwise(SUCCESS)
            .alias("outcome")
        )
        calls_without_bars = self.calls.join(
            self.bars.select("ticker").distinct(), "ticker", "left_anti"
        )
        combined = self.bars.unionByName(calls_without_bars, allowMissingColumns=True)
        return combined.select(
            "ticker", "symbol", outcome, *BAR_COLUMNS[1:], "error_text"
        )


def fetch(
    provider: Provider, requests: DataFrame, span: Span, strict: bool = False
) -> FetchResult:
    """Fetch a span of bars for each ``ticker`` and ``symbol`` pair. Each distinct symbol is requested once.

    A provider error or unparseable timestamp fails the whole symbol, since a partial history would look
    complete. ``strict`` also truncates timestamps to milliseconds and fails symbols with a missing volume.
    """
    requests = requests.select("ticker", "symbol")
    responses = provider.history(span.requests(requests.select("symbol").distinct()))
    typed_rows = cast_provider_rows(responses, milliseconds=strict)
    rows_in_span = span.select(typed_rows, "symbol")

    row_statuses = typed_rows.select("symbol", "download_s", "problem")
    if strict:
        volume_checks = rows_in_span.select(
            "symbol", "download_s", volume_error().alias("problem")
        )
        row_statuses = row_statuses.unionByName(
            volume_checks.filter(col("problem").isNotNull())
        )
    # min() over strings requires a sort aggregate, so deduplicate with a hash aggregate first.
    distinct_statuses = row_statuses.groupBy("symbol", "problem").agg(
        F.max("download_s").alias("download_s")
    )
    symbol_statuses = distinct_statuses.groupBy("symbol").agg(
        F.max("download_s").alias("download_s"), F.min("problem").alias("error_text")
    )
    calls = materialize(requests.join(symbol_statuses, "symbol", "left"))
    successful_calls = calls.filter(col("error_text").isNull()).select(
        "ticker", "symbol"
    )
    return FetchResult(
        calls,
        join_lookup(rows_in_span, successful_calls, ["symbol"]).select(
            *BAR_COLUMNS, "symbol"
        ),
    )
