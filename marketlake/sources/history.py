"""Read only the history needed for an incremental update of a ticker-day table."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    explode,
    expr,
    last_day,
    month,
    sequence,
    trunc,
    when,
    year,
)

from marketlake.scratch import staged
from marketlake.sources.partitioned import PartitionedTable


@contextmanager
def history_around(
    table: PartitionedTable, days: DataFrame, run_up: int
) -> Iterator[DataFrame]:
    """Yield rows covering each ticker's date range in ``days``, plus ``run_up`` trading dates on each side.

    ``table`` must have ``ticker`` and ``trade_date`` and be partitioned by year and month. The read is
    pruned to the months around each ticker's range. It falls back to a full scan only for tickers with
    too little history in those months, because they are new, were halted or get a new first date.
    """
    # Twice the lookback plus a week covers weekends and holidays for a ticker that trades daily.
    margin_days = 2 * run_up + 7
    trade_date = col("trade_date")
    date_ranges = days.groupBy("ticker").agg(
        F.min(trade_date).alias("start"),
        F.max(trade_date).alias("end"),
        trunc(F.min(trade_date) - margin_days, "month").alias("opens"),
        last_day(F.max(trade_date) + margin_days).alias("closes"),
    )
    month_starts = date_ranges.select(
        explode(sequence("opens", "closes", expr("INTERVAL 1 MONTH"))).alias("day")
    )
    all_months = set(table.periods())
    scan_months = all_months & set(
        map(tuple, month_starts.select(year("day"), month("day")).distinct().collect())
    )
    if scan_months == all_months:
        yield table.read(all_months).join(date_ranges, "ticker", "left_semi")
        return

    df = (
        table.read(scan_months)
        .join(date_ranges, "ticker")
        .filter(trade_date.between(col("opens"), col("closes")))
    )
    days_before, days_after = (
        count_distinct(when(cond, trade_date))
        for cond in (trade_date < col("start"), trade_date > col("end"))
    )
    has_lookback = (days_before >= run_up) | (
        F.min("opens") <= date(*min(all_months), 1)
    )
    has_lookahead = ((days_after >= run_up) & (days_before > 0)) | (
        F.max("closes") >= date(*max(all_months), 1)
    )
    covered_tickers = (
        df.groupBy("ticker")
        .agg((has_lookback & has_lookahead).alias("is_settled"))
        .filter("is_settled")
    )
    with staged(date_ranges.join(covered_tickers, "ticker", "left_anti")) as uncovered:
        full_history = table.read([] if uncovered.isEmpty() else all_months).join(
            uncovered, "ticker", "left_semi"
        )
        yield df.join(uncovered, "ticker", "left_anti").select(
            table.columns
        ).unionByName(full_history)
