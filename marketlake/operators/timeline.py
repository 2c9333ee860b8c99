"""Skew-resistant running aggregates and as-of joins over event time.

A window partitioned by key alone would sort a hot key in a single task. Instead, events are
pre-aggregated per timestamp and accumulated within time buckets (slots), and each slot is seeded
with the aggregate of the preceding slots. The only per-key window runs over one row per slot.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    collect_list,
    desc,
    element_at,
    explode,
    floor,
    lead,
    least,
    lit,
    log2,
    sequence,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
)

from marketlake.functions.times import EPOCH, timestamp_ntz_lit, time_bucket_start
from marketlake.operators.joins import join_lookup
from marketlake.scratch import materialize

# A single task sorts the distinct timestamps of one key and slot. Use shorter slots for tick data.
SLOT_MINUTES = 15

# Long gaps between events are filled in blocks of this many slots to keep array sizes bounded.
_SLOTS_PER_BLOCK = 10_000


class Aggregator(NamedTuple):
    """An aggregate function and a merge function for two partial results, either of which may be null."""

    aggregate: Callable[[str], Column]
    merge: Callable[[Column, Column], Column]


SUM = Aggregator(F.sum, lambda left, right: coalesce(left + right, left, right))
MIN = Aggregator(F.min, least)


def compute_running_aggregates(
    events: DataFrame,
    keys: Sequence[str],
    ts_col: str,
    aggregators: Mapping[str, Aggregator],
    *,
    from_end: bool = False,
    slot_minutes: int = SLOT_MINUTES,
) -> DataFrame:
    """Return one row per non-null key and timestamp, with two columns for each entry in ``aggregators``.

    ``<name>`` is the aggregate at that timestamp. ``running_<name>`` also includes all earlier
    timestamps, or all later ones if ``from_end`` is set.
    """
    sort_order = desc if from_end else asc
    agg_exprs = [agg.aggregate(name).alias(name) for name, agg in aggregators.items()]
    ts_aggs = (
        events.groupBy(*keys, ts_col)
        .agg(*agg_exprs)
        .withColumn("slot", time_bucket_start(ts_col, slot_minutes))
    )

    def build_running_cols(
        partition_cols: Sequence[str], order_col: str, frame_end: int, prefix: str
    ) -> list[Column]:
        window = Window.partitionBy(*partition_cols).orderBy(sort_order(order_col))
        frame = window.rowsBetween(Window.unboundedPreceding, frame_end)
        return [
            agg.aggregate(name).over(frame).alias(prefix + name)
            for name, agg in aggregators.items()
        ]

    slot_keys = [*keys, "slot"]
    slot_aggs = ts_aggs.groupBy(slot_keys).agg(*agg_exprs)
    seeds = slot_aggs.select(*slot_keys, *build_running_cols(keys, "slot", -1, "seed_"))
    within_slot = ts_aggs.select(
        "*", *build_running_cols(slot_keys, ts_col, 0, "within_")
    )
    running_cols = [
        agg.merge(col(f"seed_{name}"), col(f"within_{name}")).alias(f"running_{name}")
        for name, agg in aggregators.items()
    ]
    return within_slot.join(seeds, slot_keys).select(
        *keys, ts_col, *aggregators, *running_cols
    )


def as_of(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    ts_col: str,
    aggregators: Mapping[str, Aggregator],
    *,
    from_end: bool = False,
    slot_minutes: int = SLOT_MINUTES,
) -> DataFrame:
    """Add to each row the aggregates of its key's events at or before its timestamp.

    With ``from_end``, events at or after the timestamp are aggregated instead. Both DataFrames must
    use the same key and timestamp column names. There is no range join, so the cost is linear.
    """
    join_keys = [*keys, ts_col]
    timeline = events.select(*join_keys, *aggregators).unionByName(
        df.select(join_keys), allowMissingColumns=True
    )
    aggs = compute_running_aggregates(
        timeline,
        keys,
        ts_col,
        aggregators,
        from_end=from_end,
        slot_minutes=slot_minutes,
    )
    value_cols = [col(f"running_{name}").alias(name) for name in aggregators]
    return join_lookup(df, aggs.select(*join_keys, *value_cols), join_keys, "left")


def join_as_of(
    df: DataFrame, events: DataFrame, ts_col: str, slot_minutes: int = SLOT_MINUTES
) -> DataFrame:
    """As-of join a large DataFrame to a single event series.

    Adds a ``latest`` struct holding the last event at or before each row's timestamp.

    ``events`` must have one row per timestamp. The timeline is built from ``events`` alone and covers
    every slot from the first event to just after the last. Each slot holds its sorted events and the last
    preceding event. ``df`` is scanned once, joined on the slot and never sorted by time.
    """
    epoch_seconds = (col(ts_col) - timestamp_ntz_lit(EPOCH)).cast("decimal(20, 6)")
    slot = floor(epoch_seconds / (60 * slot_minutes)).cast("bigint")
    sorted_events = sort_array(
        collect_list(struct(ts_col, *events.drop(ts_col).columns))
    ).alias("events")
    slots = materialize(events.groupBy(slot.alias("slot")).agg(sorted_events))

    # This unpartitioned window sees one narrow row per non-empty slot, so the time range bounds its size.
    next_slot = coalesce(lead("slot").over(Window.orderBy("slot")), col("slot") + 1)
    seed = element_at("events", -1).alias("seed")
    fill_ranges = slots.select(
        (col("slot") + 1).alias("first"), next_slot.alias("last"), seed
    )
    blocks = fill_ranges.withColumn(
        "first", explode(sequence("first", "last", lit(_SLOTS_PER_BLOCK)))
    )
    block_slots = sequence("first", least("last", col("first") + _SLOTS_PER_BLOCK - 1))
    timeline = blocks.select(explode(block_slots).alias("slot"), "seed").join(
        slots, "slot", "full"
    )

    (final_slot,) = slots.agg(F.max("slot") + 1).first()
    joined = join_lookup(
        df.withColumn("slot", least(slot, lit(final_slot))), timeline, ["slot"], "left"
    )
    return joined.select(
        *df.columns,
        coalesce(_search_latest_event("events", ts_col), "seed").alias("latest"),
    )


def _search_latest_event(events_col: str, ts_col: str) -> Column:
    """Binary search a sorted array for the last event at or before the row's timestamp, or null if there is none."""

    def search_step(count: Column, exponent: Column) -> Column:
        probe = count + F.pow(lit(2), exponent).cast("int")
        can_advance = (probe <= size(events_col)) & (
            try_element_at(events_col, probe)[ts_col] <= col(ts_col)
        )
        return when(can_advance, probe).otherwise(count)

    exponents = sequence(log2(size(events_col)).cast("int") + 1, lit(0))
    return F.aggregate(
        exponents,
        lit(0),
        search_step,
        lambda count: when(count > 0, col(events_col)[count - 1]),
    )
