"""Backfill trading days missing from the raw layer without modifying existing days."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit

from marketlake.functions.times import trade_date
from marketlake.operators.joins import join_lookup
from marketlake.operators.selection import SymbolRanges, filter_instruments
from marketlake.operators.trading_days import explode_gap_days, find_gaps
from marketlake.plans.fetch import fetch
from marketlake.plans.landing import upsert_ticker_days
from marketlake.schemas import TICKER_DAY_KEYS
from marketlake.scratch import materialize, staged
from marketlake.sources.lake import Lake
from marketlake.sources.providers import Provider

log = logging.getLogger(__name__)

_GAP_KEYS = ["ticker", "gap_start"]


def backfill_gaps(lake: Lake, provider: Provider, instruments: DataFrame) -> DataFrame:
    """Backfill gaps for registered tickers and return each gap with its ``filled_days`` count.

    Only the gap date ranges are requested from the provider. A day remains missing if the ticker
    was halted or the fetch for its symbol fails.
    """
    existing_days = materialize(
        lake.raw_bars().groupBy(TICKER_DAY_KEYS).agg(F.min("ts").alias("ts"))
    )
    gaps = materialize(
        find_gaps(existing_days).join(instruments, "ticker", "left_semi")
    )
    if gaps.isEmpty():
        log.info("no registered ticker lacks a trading day")
        return gaps.withColumn("filled_days", lit(0).cast("bigint"))

    range_bounds = col("gap_start").alias("start"), (col("gap_end") + 1).alias("end")
    ranges = SymbolRanges(
        gaps.join(instruments, "ticker").select("symbol", *range_bounds)
    )
    fetch_result = fetch(provider, filter_instruments(instruments, gaps), ranges)
    fetched_bars = fetch_result.bars.select("*", trade_date())
    with staged(
        join_lookup(
            fetched_bars, explode_gap_days(gaps, existing_days), TICKER_DAY_KEYS
        )
    ) as bars:
        upsert_ticker_days(lake, bars)
        filled_counts = materialize(
            bars.groupBy(_GAP_KEYS).agg(
                count_distinct("trade_date").alias("filled_days")
            )
        )
    return gaps.join(filled_counts, _GAP_KEYS, "left").fillna(0, ["filled_days"])
