"""Streaming jobs for individual bars: incremental daily aggregates and price alerts."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct
from pyspark.sql.streaming import StreamingQuery

from marketlake import schemas
from marketlake.functions.times import trade_date
from marketlake.operators import alerts
from marketlake.operators.bars import aggregate_daily_bars, collect_dates
from marketlake.operators.joins import join_lookup
from marketlake.operators.refine import with_year_month
from marketlake.schemas import TICKER_DAY_KEYS
from marketlake.scratch import staged
from marketlake.sources.history import history_around
from marketlake.sources.partitioned import PartitionedTable
from marketlake.sources.timed import TimePartitionedTable, append_and_compact
from marketlake.streaming.runner import StreamWorkspace

QUOTES = "ticker string, ts timestamp_ntz, close_price double, trade_date date"
DAY_BOUNDARIES = f"{QUOTES}, low double, high double, year int, month int"
ALERTS = """
    ticker string, ts timestamp_ntz, close_price double, prev_ts timestamp_ntz, prev_close double,
    move_pct double, withdrawn boolean"""

_BAR_KEYS = ["ticker", "ts"]


def daily_table(home: StreamWorkspace) -> TimePartitionedTable:
    """Return the output table of ``keep_daily_bars``."""
    return home.table("daily_bars", schemas.DAILY_BARS, "trade_date", TICKER_DAY_KEYS)


def keep_daily_bars(home: StreamWorkspace, bars: DataFrame) -> StreamingQuery:
    """Aggregate a stream of bars by ticker and date, and upsert the changed rows after each batch."""
    return home.for_each_batch(aggregate_daily_bars(bars), daily_table(home).store)


def alert_table(home: StreamWorkspace) -> TimePartitionedTable:
    """Return the table of all alerts from ``keep_price_alerts``, including those flagged ``withdrawn``."""
    return home.table("alerts", ALERTS, "ts", _BAR_KEYS)


def read_active_alerts(home: StreamWorkspace) -> DataFrame:
    """Read the alerts that are still valid given all bars processed so far."""
    return alert_table(home).read().filter(~col("withdrawn")).drop("withdrawn")


def keep_price_alerts(home: StreamWorkspace, bars: DataFrame) -> StreamingQuery:
    """Raise an alert for each bar whose close differs from the previous close by more than 10%.

    A late bar may fall between any two others, so the job must retain every close. Closes are stored
    in tables rather than in per-ticker state, which would grow too large for a hot ticker.
    """
    return home.for_each_batch(
        alerts.extract_quotes(bars), partial(_update_alerts, home)
    )


def _update_alerts(home: StreamWorkspace, batch: DataFrame, batch_id: int) -> None:
    """Recompute alerts for a batch's tickers from intraday moves on its dates and interday moves around them.

    Quotes with the same timestamp are deduplicated to their maximum, so storing a batch is idempotent.
    """
    dates = collect_dates(batch)
    if not dates:
        return
    quotes = home.table("quotes", QUOTES, "ts")
    boundaries = PartitionedTable(
        home.spark, home.path("day_edges"), DAY_BOUNDARIES, ("year", "month")
    )
    quotes.store(batch, batch_id)
    append_and_compact(
        boundaries,
        with_year_month(alerts.get_boundary_quotes(batch)),
        _merge_day_boundaries,
    )

    table = alert_table(home)
    stored_alerts = table.read_from(dates[0])
    # Recheck days that have an alert even if their range is small: a late bar may now be the day's first.
    alerted_days = stored_alerts.select("ticker", trade_date()).distinct()
    with (
        history_around(boundaries, batch, run_up=1) as history,
        staged(
            alerts.find_jump_candidate_days(history).unionByName(alerted_days)
        ) as candidate_days,
    ):
        candidate_quotes = join_lookup(
            quotes.read(dates), candidate_days, TICKER_DAY_KEYS, "left_semi"
        )
        interday_moves = alerts.compute_interday_moves(history).filter(
            trade_date() >= dates[0]
        )
        moves = alerts.compute_intraday_moves(candidate_quotes).unionByName(
            interday_moves
        )
        with staged(_get_alert_changes(moves, stored_alerts)) as changes:
            table.store(changes, batch_id)


def _merge_day_boundaries(edges: DataFrame) -> DataFrame:
    """Merge the boundary quotes that different batches wrote for the same ticker and day."""
    ranges = edges.groupBy(TICKER_DAY_KEYS).agg(
        F.min("low").alias("low"), F.max("high").alias("high")
    )
    return with_year_month(
        alerts.get_boundary_quotes(edges)
        .drop("low", "high")
        .join(ranges, TICKER_DAY_KEYS)
    )


def _get_alert_changes(moves: DataFrame, stored_alerts: DataFrame) -> DataFrame:
    """Return new or changed alerts, plus withdrawals of stored alerts that are no longer jumps."""
    alert_state = struct("close_price", "prev_ts", "prev_close", "withdrawn")
    flagged = moves.withColumn("withdrawn", ~alerts.is_jump())
    joined = flagged.join(
        stored_alerts.select(*_BAR_KEYS, alert_state.alias("stored")), _BAR_KEYS, "left"
    )
    return joined.filter(
        coalesce(alert_state != col("stored"), ~col("withdrawn"))
    ).drop("stored")
