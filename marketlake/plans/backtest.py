"""Run the moving-average backtest and persist its results in the lake."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from marketlake.functions.times import utc_now
from marketlake.operators.backtest import backtest_crossover, get_final_values
from marketlake.sources.lake import Lake

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BacktestReport:
    """Daily backtest values (``days``) and each symbol's final values versus buy-and-hold (``finals``)."""

    days: DataFrame
    finals: DataFrame


def backtest(
    lake: Lake, responses: DataFrame, run_time: datetime | None = None
) -> BacktestReport:
    """Backtest every symbol in a provider's history and save the daily and final values, keyed by ``run_time``."""
    run_time = run_time or utc_now()
    daily_values = lake.save_run_table(
        "backtests", backtest_crossover(responses), run_time
    )
    final_values = lake.save_run_table(
        "backtest_finals", get_final_values(daily_values), run_time
    )
    outperform_count, symbol_count = final_values.agg(
        count_if(col("lead_pct") > 0), count("*")
    ).first()
    log.info(
        "the strategy ended ahead of buying and holding for %d of %d symbols",
        outperform_count,
        symbol_count,
    )
    return BacktestReport(daily_values, final_values)
