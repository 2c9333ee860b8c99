"""Tables written in append-only micro-batches. A partition is compacted once it has too many files."""

from collections.abc import Callable, Iterable, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, date_sub, desc, lit, pmod, unix_date

from marketlake.functions.numbers import column
from marketlake.functions.paths import MIB
from marketlake.functions.times import EPOCH, is_in_dates
from marketlake.operators.ranking import top_n_per_group
from marketlake.sources import storage
from marketlake.sources.partitioned import PartitionedTable

DEFAULT_DAYS_PER_FOLDER = 1

# Extra files allowed in a partition, beyond one per 32 MiB, before it is compacted. Larger partitions
# are therefore compacted less often, which bounds the amortized rewrite cost per batch.
SPARE_FILES = 16


def append_and_compact(
    table: PartitionedTable, df: DataFrame, merge: Callable[[DataFrame], DataFrame]
) -> None:
    """Append rows, then compact affected partitions with too many files by applying ``merge`` to their rows."""
    table.append(df)
    file_stats = {
        period: storage.get_file_count_and_size(
            table.spark, f"{table.path}/{table.folder_of(period)}"
        )
        for period in table.periods_of(df)
    }
    to_compact = [
        period
        for period, (count, size) in file_stats.items()
        if count > SPARE_FILES + size / (32 * MIB)
    ]
    if to_compact:
        table.rewrite_partitions(merge(table.read(to_compact)))


class TimePartitionedTable:
    """A Parquet table with one partition per ``days_per_folder`` days of the non-null ``time`` column.

    With ``keys``, which must determine the time, a row supersedes rows with the same keys from earlier
    batches. Without keys, the table is append-only and duplicates may or may not appear. Either way a batch
    can be replayed. The number of days is encoded in the directory names, and an existing table keeps its own.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        time: Column | str,
        keys: Sequence[str] = (),
        days_per_folder: int | None = None,
    ):
        partition_dir = storage.exists(
            spark, path
        ) and storage.find_first_visible_entry(spark, path)
        stored_days = partition_dir and int(
            partition_dir.removeprefix("first_of_").partition("_")[0]
        )
        if stored_days and days_per_folder not in (None, stored_days):
            raise ValueError(
                f"{path} has {stored_days} days per folder, not {days_per_folder}"
            )
        self._days = stored_days or days_per_folder or DEFAULT_DAYS_PER_FOLDER
        self._keys = keys
        self._day = column(time).cast("date")
        self._period = f"first_of_{self._days}_days"
        self._stored = PartitionedTable(
            spark,
            path,
            f"{schema}, batch_id bigint, filed_on date, {self._period} date",
            period_by=(self._period,),
            sort_by=("filed_on",),
        )

    def read(self, dates: Iterable[date] | None = None) -> DataFrame:
        """Read all rows, or only those for the given dates."""
        if dates is None:
            return self._current(self._stored.read())
        dates = sorted(dates)
        periods = {(self._first_day(day),) for day in dates}
        return self._current(
            self._stored.read(periods).filter(is_in_dates("filed_on", dates))
        )

    def read_from(self, day: date) -> DataFrame:
        """Read the rows dated on or after ``day``."""
        periods = [
            period
            for period in self._stored.periods()
            if period >= (self._first_day(day),)
        ]
        return self._current(self._stored.read(periods).filter(col("filed_on") >= day))

    def store(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch's new and updated rows. ``df`` is evaluated twice."""
        period_start = date_sub(self._day, pmod(unix_date(self._day), self._days))
        metadata_cols = {
            "batch_id": lit(batch_id).cast("bigint"),
            "filed_on": self._day,
            self._period: period_start,
        }
        append_and_compact(self._stored, df.withColumns(metadata_cols), self._latest)

    def _first_day(self, day: date) -> date:
        return day - timedelta((day - EPOCH.date()).days % self._days)

    def _latest(self, df: DataFrame) -> DataFrame:
        dedup_keys = self._keys or df.drop("batch_id").columns
        return top_n_per_group(df, dedup_keys, [desc("batch_id")], 1).drop("place")

    def _current(self, df: DataFrame) -> DataFrame:
        return (self._latest(df) if self._keys else df).drop(
            "batch_id", "filed_on", self._period
        )
