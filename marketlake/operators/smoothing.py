"""Exponential smoothing over a ticker's full history, using only window functions."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    floor,
    lit,
    row_number,
    when,
)

from marketlake.operators.bars import by_day, preceding_window

_BLOCK_ROWS = 128


class Recurrence(NamedTuple):
    """The linear recurrence ``value = decay * previous value + inflow``, with initial value 0 and 0 < decay < 1."""

    inflow: Column
    decay: float


def solve_recurrences(
    days: DataFrame, recurrences: Mapping[str, Recurrence]
) -> DataFrame:
    """Evaluate each recurrence per ticker in date order, adding the result as a column with the given name.

    The value on row ``n`` is ``decay**n`` times the running sum of ``inflow / decay**row``. Those
    powers would overflow on a long history, so the sum resets every ``_BLOCK_ROWS`` rows and the
    final values of earlier blocks are decayed and carried over. The history is never truncated.
    """
    row_index = row_number().over(by_day()) - 1
    step = col("step")
    block_window = Window.partitionBy("ticker", "block").orderBy("trade_date")

    def solve_within_block(inflow: Column, decay: float) -> Column:
        return F.sum(inflow / F.pow(decay, step)).over(block_window) * F.pow(
            decay, step
        )

    def add_carryover(name: str, decay: float) -> Column:
        end_values = collect_list(when(step == _BLOCK_ROWS - 1, col(name))).over(
            preceding_window()
        )
        carryover = aggregate(
            end_values, lit(0.0), lambda acc, x: acc * decay**_BLOCK_ROWS + x
        )
        return col(name) + carryover * F.pow(decay, step + 1)

    named_recurrences = recurrences.items()
    return (
        days.withColumns(
            {"block": floor(row_index / _BLOCK_ROWS), "step": row_index % _BLOCK_ROWS}
        )
        .withColumns(
            {
                name: solve_within_block(*recurrence)
                for name, recurrence in named_recurrences
            }
        )
        .withColumns(
            {name: add_carryover(name, decay) for name, (_, decay) in named_recurrences}
        )
        .drop("block", "step")
    )
