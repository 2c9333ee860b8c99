"""Build the refined table: daily bars with moving averages and daily change."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    date_sub,
    datediff,
    equal_null,
    lag,
    lead,
    lit,
    month,
    struct,
    when,
    year,
)

from marketlake.functions.numbers import percent_change
from marketlake.functions.times import timestamp_ntz_lit
from marketlake.operators.bars import by_day, aggregate_daily_bars, trailing_window

SHORT_WINDOW_DAYS = 7
LONG_WINDOW_DAYS = 21
WARMUP_DAYS = LONG_WINDOW_DAYS - 1

_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


def with_year_month(days: DataFrame) -> DataFrame:
    """Add the ``year`` and ``month`` of ``trade_date``."""
    return days.withColumns({"year": year("trade_date"), "month": month("trade_date")})


def add_indicators(days: DataFrame, start_date_col: str = "trade_date") -> DataFrame:
    """Add moving averages, daily change and ``days_since_start`` to daily bars in one pass per ticker.

    The change is 0 if there is no previous average close, and null if that close is 0.
    ``days_since_start`` is measured from the running minimum of ``start_date_col``.
    """
    prev_close = lag("avg_close").over(by_day())
    change = when(prev_close.isNull(), 0.0).otherwise(
        percent_change("avg_close", prev_close)
    )
    indicators = {
        f"sma_{SHORT_WINDOW_DAYS}": avg("avg_close").over(
            trailing_window(SHORT_WINDOW_DAYS)
        ),
        f"sma_{LONG_WINDOW_DAYS}": avg("avg_close").over(
            trailing_window(LONG_WINDOW_DAYS)
        ),
        "prev_avg_close": prev_close,
        "pct_change": change,
        "days_since_start": datediff(
            "trade_date", F.min(start_date_col).over(by_day())
        ),
    }
    return with_year_month(days.withColumns(indicators))


def refine(bars: DataFrame, run_time: datetime) -> DataFrame:
    """Build the refined table from bars, setting ``processed_at`` to ``run_time``."""
    return add_indicators(aggregate_daily_bars(bars)).withColumn(
        "processed_at", timestamp_ntz_lit(run_time)
    )


def refine_incrementally(
    refined: DataFrame, updates: DataFrame, run_time: datetime
) -> DataFrame:
    """Return the refined rows to upsert for the new or corrected daily bars in ``updates``.

    History for the affected tickers comes from ``refined``, so raw bars are not re-read. It must
    include ``WARMUP_DAYS`` rows on either side of a ticker's updated days, or all of the ticker's
    rows if its first date changes. The start date is derived from each row's ``days_since_start``.
    """
    existing = refined.withColumn("is_new", lit(False))
    is_new = col("is_new")
    combined = updates.withColumn("is_new", lit(True)).unionByName(
        existing, allowMissingColumns=True
    )
    # Build the comparison struct after repartitioning so that existing values are shuffled only once.
    daily_bars = combined.repartition("ticker").select(
        *updates.columns,
        "is_new",
        date_sub(
            "trade_date", when(is_new, 0).otherwise(col("days_since_start"))
        ).alias("started"),
        when(~is_new, _comparison_struct(refined)).alias("held"),
    )
    version_window = by_day().orderBy("trade_date", "is_new")
    history = daily_bars.withColumns(
        {
            "is_replaced": equal_null(
                lead("trade_date").over(version_window), "trade_date"
            ),
            "started": F.min("started").over(
                version_window.rowsBetween(*_UNBOUNDED_FRAME)
            ),
            "held": coalesce("held", lag("held").over(version_window)),
        }
    )
    recomputed = add_indicators(history.filter(~col("is_replaced")), "started")
    affected = recomputed.withColumn(
        "is_affected", bool_or("is_new").over(by_day())
    ).filter("is_affected")
    return _get_changed_rows(affected, refined, run_time)


def recompute_after_deletes(refined: DataFrame, run_time: datetime) -> DataFrame:
    """Recompute indicators over full ticker histories after days are deleted and return the changed rows."""
    return _get_changed_rows(
        add_indicators(refined.withColumn("held", _comparison_struct(refined))),
        refined,
        run_time,
    )


def _comparison_struct(refined: DataFrame) -> Column:
    return struct([name for name in refined.columns if name != "processed_at"])


def _get_changed_rows(
    recomputed: DataFrame, refined: DataFrame, run_time: datetime
) -> DataFrame:
    changed = recomputed.filter(~equal_null(_comparison_struct(refined), "held"))
    return changed.withColumn("processed_at", timestamp_ntz_lit(run_time)).select(
        refined.columns
    )
