"""Queries over job and trigger function logs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    col,
    desc,
    format_string,
    lit,
    row_number,
    struct,
    substring_index,
)

from marketlake.functions.times import from_epoch
from marketlake.operators.joins import join_lookup
from marketlake.operators.ranking import top_n_per_group


def epoch_ms_to_timestamp(epoch_ms: Column | str = "epoch_ms") -> Column:
    """Convert a log line's epoch milliseconds to a UTC timestamp."""
    return from_epoch(epoch_ms, "MILLISECOND")


def get_latest_streams(logs: DataFrame) -> DataFrame:
    """Return each source's most recently written log stream and the timestamp of its last line."""
    streams = logs.groupBy("source_name", "log_stream").agg(
        F.max("epoch_ms").alias("epoch_ms")
    )
    return streams.groupBy("source_name").agg(
        F.min(struct(-col("epoch_ms"), "log_stream"))["log_stream"].alias("log_stream"),
        epoch_ms_to_timestamp(F.max("epoch_ms")).alias("last_log_at"),
    )


def tail_latest_streams(logs: DataFrame, limit: int = 10) -> DataFrame:
    """Return the last ``limit`` lines of each source's latest stream, formatted and numbered oldest first."""
    lines = join_lookup(
        logs, get_latest_streams(logs), ["source_name", "log_stream"], "left_semi"
    )
    tail = top_n_per_group(
        lines, ["source_name"], [desc("epoch_ms"), desc("log_id")], limit
    )
    chronological_window = Window.partitionBy("source_name").orderBy(
        "epoch_ms", "log_id"
    )
    formatted_ts = substring_index(epoch_ms_to_timestamp().cast("string"), ".", 1)
    return tail.select(
        "source_name",
        row_number().over(chronological_window).alias("place"),
        "log_stream",
        "log_id",
        format_string("[%s] %s", formatted_ts, btrim("message", lit(" \t\r\n"))).alias(
            "log_line"
        ),
    )
