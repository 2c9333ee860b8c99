"""A Parquet table partitioned by calendar period, with writes that are safe to retry.

Spark overwrites a partition by deleting the old directory and moving the new one in. A failure
in between would lose rows that should be retained, so a rewrite first stages the new partition
contents under ``_pending``. Readers prefer the staged copy and the next writer publishes it.
On a mounted file system, a large upsert stages only its new rows, plus hard links to the existing files.
There is no locking: run one writer per table at a time.
"""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, replace
from datetime import date
from functools import cached_property
from pathlib import Path
from posixpath import basename

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, concat_ws, expr
from pyspark.sql.types import StructType

from marketlake.functions.paths import MIB
from marketlake.operators.joins import join_lookup
from marketlake.scratch import staged
from marketlake.session import configure_listing_parallelism, settings
from marketlake.sources import storage
from marketlake.sources.links import get_file_sizes, link_files
from marketlake.sources.small_files import is_mounted, write_small_files
from marketlake.sources.tables import empty_table

_BUILT = "_BUILT"
_READY = "_READY"
_PUBLISHED = "_PUBLISHED"

# Opening a small file costs more than writing its data, so spread even small writes across all cores.
_SMALL_WRITE_CONF = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1"}

# A patch adds a file to each partition. Tiny partitions, and those with many small files, are compacted instead.
_LEAST_BYTES_TO_PATCH = 64 * 1024
_MOST_SMALL_FILES = 8
_SMALL_FILE_BYTES = 32 * MIB
_KEYS_PER_BROADCAST = 500_000
_MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"

Distribution = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class PartitionedTable:
    """A Parquet table at ``path``, partitioned by ``period_by`` and then by ``split_by``.

    The ``period_by`` columns hold calendar values, such as a date, so their cardinality is low
    enough to list. The ``split_by`` columns may have any cardinality. One of them may be ``derived``,
    given as a name and a SQL expression: it is computed on write and hidden from readers.
    Set ``small_partitions`` if each partition has only a few rows, such as a month of one ticker's daily bars.
    """

    spark: SparkSession
    path: str
    schema: str
    period_by: tuple[str, ...]
    split_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    derived: tuple[str, str] | None = None
    small_partitions: bool = False
    compression: str = "snappy"

    @cached_property
    def columns(self) -> list[str]:
        """The column names visible to readers, in schema order."""
        derived_column = self.derived and self.derived[0]
        return [
            name
            for name in StructType.fromDDL(self.schema).names
            if name != derived_column
        ]

    @property
    def partition_by(self) -> list[str]:
        """The partition columns, outermost first."""
        return [*self.period_by, *self.split_by]

    def read(self, periods: Iterable[Sequence] | None = None) -> DataFrame:
        """Read all rows, or only the given ``period_by`` values without listing other partitions."""
        periods = None if periods is None else [tuple(period) for period in periods]
        df = self._scan(periods)
        for staging_path in self._unpublished():
            pending_df = self._read_pending(staging_path)
            if periods is not None:
                periods_df = self.spark.createDataFrame(
                    periods, pending_df.select(*self.period_by).schema
                )
                pending_df = pending_df.join(
                    periods_df, list(self.period_by), "left_semi"
                )
            pending_partitions_df = pending_df.select(self.partition_by).distinct()
            df = join_lookup(
                df, pending_partitions_df, self.partition_by, "left_anti"
            ).unionByName(pending_df)
        return df.select(self.columns)

    def periods(self) -> list[tuple]:
        """Return the sorted calendar periods that have a directory, without listing data files."""
        pattern = "/".join([self.path, *(f"{name}=*" for name in self.period_by)])
        period_dirs = (
            path.split("/")[-len(self.period_by) :]
            for path in storage.glob_paths(self.spark, pattern)
        )
        return sorted(
            tuple(map(_parse_period_value, segments)) for segments in period_dirs
        )

    def folder_of(self, period: Sequence) -> str:
        """Return a period's partition directory, relative to the table path."""
        return "/".join(
            f"{name}={value}" for name, value in zip(self.period_by, period)
        )

    def periods_of(self, df: DataFrame) -> list[tuple]:
        """Return the distinct calendar periods in ``df``."""
        return [
            tuple(period) for period in df.select(*self.period_by).distinct().collect()
        ]

    def append(self, df: DataFrame) -> None:
        """Append rows as new files."""
        self.recover()
        if (
            self.small_partitions
            and is_mounted(self.spark, self.path)
            and not self.periods()
        ):
            self._fill(df)
        else:
            self._write(self._balanced(df), "append")

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the whole table with ``df``, which must not be derived from it.

        New files are written alongside the old ones and replace them only once all are complete,
        so a failed write leaves the table unchanged. Stale partitions are removed last.
        """
        if not self.periods():
            self.append(df)
        else:
            self.replace_partitions(df)
            existing_df, incoming_df = (
                side.select(self.partition_by)
                for side in (self._scan(None), self._filed(df))
            )
            with staged(existing_df.subtract(incoming_df)) as stale_partitions_df:
                self.remove(stale_partitions_df)
        storage.write_marker(self.spark, f"{self.path}/{_BUILT}")

    def is_built(self) -> bool:
        """Return whether the table was written by ``overwrite`` and its last run completed."""
        return storage.exists(self.spark, f"{self.path}/{_BUILT}")

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, which must not be derived from this table."""
        self.recover()
        self._write(self._balanced(df), "overwrite")

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> list[tuple]:
        """Upsert rows by ``keys`` and return the affected periods.

        The keys must determine the partition. Only affected partitions are read and rewritten.
        ``df`` is evaluated more than once, so stage it first if it is expensive to compute.
        """
        self.recover()
        periods = self.periods_of(df)
        if periods and self._has_folders(periods):
            self.require_rewritable(periods)
            if self._patch(df, list(keys), periods):
                return periods
            retained_df = join_lookup(
                self._scan(periods), df.select(*keys).distinct(), keys, "left_anti"
            )
            if self.split_by:
                affected_partitions_df = (
                    self._filed(df).select(self.partition_by).distinct()
                )
                retained_df = join_lookup(
                    retained_df, affected_partitions_df, self.partition_by, "left_semi"
                )
            self.rewrite_partitions(retained_df.unionByName(self._filed(df)))
        elif periods:
            self._write(self._balanced(df), "overwrite")
        return periods

    def remove(self, keys: DataFrame) -> None:
        """Delete the rows matching ``keys``, which must include ``period_by``, by rewriting their periods."""
        self.recover()
        if periods := self.periods_of(keys):
            self.require_rewritable(periods)
            retained_df = join_lookup(
                self._scan(periods), keys, keys.columns, "left_anti"
            )
            self.rewrite_partitions(retained_df, whole=periods)

    def require_rewritable(self, periods: Sequence[tuple]) -> None:
        """Hook for shared tables to reject periods that hold data besides the table's rows. No-op by default."""

    def rewrite_partitions(
        self,
        df: DataFrame,
        distribute: Distribution | None = None,
        whole: Sequence[tuple] = (),
    ) -> None:
        """Overwrite partitions with rows derived from them, without data loss if the run is interrupted.

        ``distribute`` repartitions the rows across tasks, and therefore files. By default each
        partition goes to one task, and a large one to several. Periods listed in ``whole`` are
        replaced entirely rather than partition by partition, so ``df`` must hold their full contents.
        """
        staging_dir = storage.WorkFolder(self.spark, f"{self.path}/_pending")
        self._filed(df).write.parquet(staging_dir.path)
        storage.write_marker(self.spark, f"{staging_dir.path}/{_READY}")
        self._publish(staging_dir.path, distribute or self._balanced, whole)
        staging_dir.discard()

    def recover(self) -> None:
        """Complete any rewrite that an earlier run staged but did not publish."""
        for staging_path in self._unpublished():
            self._publish(staging_path, self._balanced)

    def _fill(self, df: DataFrame) -> None:
        """Stage the initial load, then move it into the table one period at a time."""
        staging_dir = storage.WorkFolder(self.spark, f"{self.path}/_pending")
        storage.make_folder(self.spark, staging_dir.path)
        try:
            write_small_files(
                self._filed(df), staging_dir.path, self.partition_by, self.sort_by
            )
            for period_dir in map(
                self.folder_of, replace(self, path=staging_dir.path).periods()
            ):
                staging_dir.move_out(period_dir, f"{self.path}/{period_dir}")
        finally:
            staging_dir.discard()

    def _patch(self, df: DataFrame, keys: list[str], periods: list[tuple]) -> bool:
        """Upsert without staging or shuffling unchanged rows, if worthwhile; return whether it was applied."""
        if not (files := self._patchable_files(periods)):
            return False
        staging_dir = storage.WorkFolder(self.spark, f"{self.path}/_pending")
        with ExitStack() as cleanup:
            cleanup.callback(staging_dir.discard)
            if not link_files(self.spark, self.path, files, f"{staging_dir.path}/old"):
                return False
            self._filed(df).write.parquet(f"{staging_dir.path}/new", compression="zstd")
            existing_df, updates_df = self._read_patch(staging_dir.path)
            # Fail on unreadable files before the patch is marked ready to publish.
            existing_df.write.save(format="noop", mode="append")
            for marker in [*(f"keys/{key}" for key in keys), _READY]:
                storage.write_marker(self.spark, f"{staging_dir.path}/{marker}")
            cleanup.pop_all()
        # Each task sorts its input split, so the split should fit in memory.
        with settings(
            self.spark,
            {
                _MAX_PARTITION_BYTES_KEY: self.spark.conf.get(
                    _MAX_PARTITION_BYTES_KEY, str(_SMALL_FILE_BYTES)
                )
            },
        ):
            for merged_df in self._patched(existing_df, updates_df, keys):
                self._write(merged_df, "overwrite")
        storage.write_marker(self.spark, f"{staging_dir.path}/{_PUBLISHED}")
        staging_dir.discard()
        return True

    def _patchable_files(self, periods: list[tuple]) -> list[Path]:
        if self.small_partitions or not is_mounted(self.spark, self.path):
            return []
        glob_parts = [*(f"{name}=*" for name in self.split_by), "[!_.]*.parquet"]
        sizes = get_file_sizes(
            self.spark,
            self.path,
            ("/".join([self.folder_of(p), *glob_parts]) for p in periods),
        )
        small_file_counts = Counter(
            file.parent for file, size in sizes.items() if size < _SMALL_FILE_BYTES
        )
        is_large = sum(sizes.values()) >= _LEAST_BYTES_TO_PATCH * len(
            {file.parent for file in sizes}
        )
        return (
            list(sizes)
            if is_large
            and max(small_file_counts.values(), default=0) < _MOST_SMALL_FILES
            else []
        )

    def _patched(
        self, existing_df: DataFrame, updates_df: DataFrame, keys: list[str]
    ) -> Iterator[DataFrame]:
        """Yield the merged rows of the affected partitions, batched so that their keys can be broadcast."""
        partition = concat_ws("/", *self.partition_by)
        for names, count in _pack_batches(
            sorted(updates_df.groupBy(partition).count().collect()), _KEYS_PER_BROADCAST
        ):
            target_df = existing_df.filter(partition.isin(names))
            source_df = updates_df.filter(partition.isin(names))
            if count <= _KEYS_PER_BROADCAST:
                retained_df = target_df.join(
                    broadcast(source_df.select(keys)), keys, "left_anti"
                )
                yield retained_df.unionByName(self._balanced(source_df))
            else:
                yield self._balanced(_upsert_rows(target_df, source_df, keys))

    def _read_patch(self, staging_path: str) -> tuple[DataFrame, DataFrame]:
        updates_df = self.spark.read.schema(self.schema).parquet(f"{staging_path}/new")
        return replace(self, path=f"{staging_path}/old")._scan(None), updates_df

    def _unpublished(self) -> list[str]:
        markers = storage.glob_paths(self.spark, f"{self.path}/_pending/*/{_READY}")
        staging_paths = [marker.removesuffix(f"/{_READY}") for marker in markers]
        return [
            path
            for path in staging_paths
            if not storage.exists(self.spark, f"{path}/{_PUBLISHED}")
        ]

    def _publish(
        self, staging_path: str, distribute: Distribution, whole: Sequence[tuple] = ()
    ) -> None:
        pending_df = self._read_pending(staging_path)
        for period in whole:
            self._replace_period(pending_df, period)
        if not whole:
            self._write(distribute(pending_df), "overwrite")
        storage.write_marker(self.spark, f"{staging_path}/{_PUBLISHED}")

    def _read_pending(self, staging_path: str) -> DataFrame:
        if key_markers := storage.glob_paths(self.spark, f"{staging_path}/keys/*"):
            return _upsert_rows(
                *self._read_patch(staging_path), list(map(basename, key_markers))
            )
        return self.spark.read.schema(self.schema).parquet(staging_path)

    def _pattern(self, periods: list[tuple] | None) -> str:
        return (
            self.path
            if periods is None
            else f"{self.path}/{{{','.join(map(self.folder_of, periods))}}}"
        )

    def _has_folders(self, periods: list[tuple] | None) -> bool:
        return periods != [] and storage.any_match(self.spark, self._pattern(periods))

    def _scan(self, periods: list[tuple] | None) -> DataFrame:
        if not self._has_folders(periods):
            return empty_table(self.spark, self.schema)
        configure_listing_parallelism(self.spark)
        return self._load(
            self._pattern(periods), basePath=self.path, pathGlobFilter="*.parquet"
        )

    def _load(self, pattern: str, **options: str) -> DataFrame:
        return self.spark.read.load(
            pattern, format="parquet", schema=self.schema, **options
        )

    def _filed(self, df: DataFrame) -> DataFrame:
        df = df.select(self.columns)
        return (
            df.withColumn(self.derived[0], expr(self.derived[1]))
            if self.derived
            else df
        )

    def _balanced(self, df: DataFrame) -> DataFrame:
        return self._filed(df).hint("rebalance", *self.partition_by)

    def _write(self, df: DataFrame, mode: str) -> None:
        self._save(self._ordered(df), self.path, self.partition_by, mode, "dynamic")

    def _replace_period(self, df: DataFrame, period: tuple) -> None:
        path = f"{self.path}/{self.folder_of(period)}"
        storage.require_replaceable(
            self.spark, path, f"{self.split_by[0]}=" if self.split_by else "part-"
        )
        for name, value in zip(self.period_by, period):
            df = df.filter(col(name) == value)
        period_df = self._ordered(self._balanced(df)).drop(*self.period_by)
        self._save(period_df, path, list(self.split_by), "overwrite", "static")

    def _ordered(self, df: DataFrame) -> DataFrame:
        return self._filed(df).sortWithinPartitions(*self.partition_by, *self.sort_by)

    def _save(
        self, df: DataFrame, path: str, partition_by: list[str], mode: str, scope: str
    ) -> None:
        with settings(df.sparkSession, _SMALL_WRITE_CONF):
            df.write.save(
                path,
                format="parquet",
                mode=mode,
                partitionBy=partition_by,
                compression=self.compression,
                partitionOverwriteMode=scope,
                **storage.get_no_checksum_options(self.spark),
            )


def _upsert_rows(
    existing_df: DataFrame, updates_df: DataFrame, keys: list[str]
) -> DataFrame:
    return join_lookup(
        existing_df, updates_df.select(keys).distinct(), keys, "left_anti"
    ).unionByName(updates_df)


def _pack_batches(
    counts: Iterable[tuple[str, int]], limit: int
) -> Iterator[tuple[list[str], int]]:
    """Yield batches of consecutive names with their total count. Only a single-name batch can exceed ``limit``."""
    names, total = [], 0
    for name, count in counts:
        if names and total + count > limit:
            yield names, total
            names, total = [], 0
        names.append(name)
        total += count
    if names:
        yield names, total


def _parse_period_value(folder_name: str) -> int | date:
    raw_value = folder_name.partition("=")[2]
    return int(raw_value) if raw_value.isdigit() else date.fromisoformat(raw_value)
