"""Register a partitioned directory as an external catalog table so that it can be queried in SQL."""

import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, str_to_map
from pyspark.sql.types import StructType

from marketlake.functions.paths import decode_path
from marketlake.session import (
    configure_listing_parallelism,
    fixed_shuffle_tasks,
    is_single_jvm,
    settings,
)
from marketlake.sources import storage
from marketlake.sources.listing import split_location
from marketlake.sources.partitioned import PartitionedTable
from marketlake.sources.small_files import is_mounted
from marketlake.sources.tables import empty_table

# Table property listing the periods with registered partitions. Their directories may no longer exist.
_PERIODS_PROPERTY = "marketlake.periods"
_PARTITIONS_PER_STATEMENT = 500

# A scan's tasks share one Hadoop configuration per JVM and lock it for every file, so with small files contention
# limits a scan to about two active tasks per JVM. Each extra scan costs another pass over the catalog's partitions.
_TASKS_PER_SCAN = 2
_MAX_SCANS = 4


class TableConflictError(Exception):
    """Raised when a table with the same name already exists at a different location."""


@dataclass(frozen=True)
class CatalogTable:
    """The external table ``database.table`` backed by the files of ``stored``. Never modifies data files."""

    stored: PartitionedTable
    database: str
    table: str
    database_folder: str

    @property
    def name(self) -> str:
        """The quoted, database-qualified table name for use in SQL."""
        return f"{_quote_identifier(self.database)}.{_quote_identifier(self.table)}"

    def create_if_absent(self) -> None:
        """Create the database and table if needed. An existing table must have the same location."""
        spark = self.stored.spark
        if spark.catalog.tableExists(self.name):
            self._check_location()
            return
        storage.make_folder(spark, self.stored.path)
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(self.database)}"
            f" LOCATION {_quote_literal(storage.qualify_path(spark, self.database_folder))}"
        )
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({self.stored.schema}) USING parquet"
            f" PARTITIONED BY ({', '.join(self.stored.partition_by)})"
            f" LOCATION {_quote_literal(storage.qualify_path(spark, self.stored.path))}"
        )

    def sync(self, periods: Iterable[Sequence] | None = None) -> None:
        """Register new partitions and drop those whose directory no longer exists.

        If ``periods`` is given, only those are synced, unless the table has never had a full sync.
        """
        for _ in self.sync_by_period(periods, list_new=False):
            pass

    def sync_by_period(
        self, periods: Iterable[Sequence] | None = None, list_new: bool = True
    ) -> Iterator[tuple[set, set]]:
        """Like ``sync``, but yield each period's partition names before and after syncing.

        Only one period is held in memory at a time. A new table registers all its partitions with one
        ``RECOVER PARTITIONS``. Their names are then fetched from the catalog, unless ``list_new`` is false.
        """
        spark = self.stored.spark
        self.create_if_absent()
        configure_listing_parallelism(spark)
        periods_property = dict(
            spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect()
        ).get(_PERIODS_PROPERTY)
        if periods_property is None:
            registered_dirs = set(
                map(self.stored.folder_of, self.stored.periods_of(self.partitions()))
            )
        else:
            registered_dirs = set(periods_property.split())
        if periods is None or periods_property is None:
            dirs_to_sync = registered_dirs | set(
                map(self.stored.folder_of, self.stored.periods())
            )
        else:
            dirs_to_sync = set(map(self.stored.folder_of, periods))

        if is_new_table := periods_property is None and not registered_dirs:
            with settings(spark, {"spark.sql.hive.gatherFastStats": "false"}):
                spark.sql(f"ALTER TABLE {self.name} RECOVER PARTITIONS")
        for period_dir in sorted(dirs_to_sync) if list_new or not is_new_table else []:
            partition_rows = spark.sql(
                f"SHOW PARTITIONS {self.name} {_partition_spec(period_dir)}"
            ).collect()
            catalog_partitions = {name for (name,) in partition_rows}
            if is_new_table:
                yield set(), catalog_partitions
                continue
            before = catalog_partitions
            after = self._partition_folders(period_dir)
            self._alter("ADD IF NOT EXISTS", " ", sorted(after - before))
            self._alter("DROP IF EXISTS", ", ", sorted(before - after))
            yield before, after
        if periods_property is None or not dirs_to_sync <= registered_dirs:
            new_value = _quote_literal(" ".join(sorted(registered_dirs | dirs_to_sync)))
            spark.sql(
                f"ALTER TABLE {self.name} SET TBLPROPERTIES ({_quote_literal(_PERIODS_PROPERTY)} = {new_value})"
            )
        spark.catalog.refreshTable(self.name)

    def create_view(self, view: str, columns: Mapping[str, str]) -> str:
        """Create or replace a view with aliased columns in the table's database, and return its name."""
        view_name = f"{_quote_identifier(self.database)}.{_quote_identifier(view)}"
        aliases = ", ".join(
            f"{_quote_identifier(col)} AS {_quote_identifier(alias)}"
            for col, alias in columns.items()
        )
        self.create_if_absent()
        self.stored.spark.sql(
            f"CREATE OR REPLACE VIEW {view_name} AS SELECT {aliases} FROM {self.name}"
        )
        return view_name

    def read(self) -> DataFrame:
        """Read the registered partitions. Return an empty DataFrame if the table directory does not exist."""
        spark = self.stored.spark
        if not storage.exists(spark, self.stored.path):
            return empty_table(spark, self.stored.schema).select(self.stored.columns)
        df = spark.table(self.name).select(self.stored.columns)
        return self._in_few_tasks(df) if self.stored.small_partitions else df

    def partitions(self) -> DataFrame:
        """Return the partitions currently registered in the catalog, as typed columns."""
        return self.stored.spark.sql(f"SHOW PARTITIONS {self.name}").select(
            self.partition_values()
        )

    def partition_values(self) -> list[Column]:
        """Return expressions that parse the ``partition`` name column into typed partition values."""
        schema = StructType.fromDDL(self.stored.schema)
        partition_map = str_to_map("partition", lit("/"), lit("="))
        return [
            decode_path(partition_map[name]).cast(schema[name].dataType).alias(name)
            for name in self.stored.partition_by
        ]

    def _in_few_tasks(self, df: DataFrame) -> DataFrame:
        """Coalesce the scan, as Spark would otherwise launch a task for every few files, however small."""
        num_tasks = fixed_shuffle_tasks(self.stored.spark)
        num_scans = min(num_tasks // _TASKS_PER_SCAN, _MAX_SCANS)
        if num_scans < 2 or not is_single_jvm(self.stored.spark):
            return df.coalesce(4 * num_tasks)
        hash_bucket = pmod(F.hash(*self.stored.partition_by), num_scans)
        scans = (
            df.filter(hash_bucket == scan_id).coalesce(num_tasks // num_scans)
            for scan_id in range(num_scans)
        )
        return reduce(lambda left, right: left.union(right), scans)

    def _partition_folders(self, period_dir: str) -> set[str]:
        spark = self.stored.spark
        root = self.stored.path
        split_by = self.stored.split_by
        if split_by and is_mounted(spark, root):
            return _list_local_partitions(
                split_location(storage.qualify_path(spark, root))[1],
                period_dir,
                split_by,
            )
        pattern = "/".join([root, period_dir, *(f"{name}=*" for name in split_by)])
        depth = len(self.stored.partition_by)
        return {
            "/".join(path.split("/")[-depth:])
            for path in storage.glob_paths(spark, pattern)
        }

    def _alter(self, action: str, separator: str, partitions: list[str]) -> None:
        for offset in range(0, len(partitions), _PARTITIONS_PER_STATEMENT):
            batch = map(
                _partition_spec, partitions[offset : offset + _PARTITIONS_PER_STATEMENT]
            )
            self.stored.spark.sql(
                f"ALTER TABLE {self.name} {action} {separator.join(batch)}"
            )

    def _check_location(self) -> None:
        spark = self.stored.spark
        details = spark.sql(f"DESCRIBE TABLE EXTENDED {self.name}").collect()
        location = next(
            (row.data_type for row in details if row.col_name == "Location"), None
        )
        expected = storage.qualify_path(spark, self.stored.path)
        if location is None or storage.qualify_path(spark, location) != expected:
            raise TableConflictError(
                f"{self.name} lies over {location}, not over {expected}"
            )


def _list_local_partitions(root: str, subdir: str, split_by: Sequence[str]) -> set[str]:
    """List the partitions under a directory by name only, avoiding Hadoop's sequential file status calls."""
    if not split_by:
        return {subdir}
    try:
        names = [
            name
            for name in os.listdir(f"{root}/{subdir}")
            if name.startswith(f"{split_by[0]}=")
        ]
    except (FileNotFoundError, NotADirectoryError):
        return set()
    return {
        path
        for name in names
        for path in _list_local_partitions(root, f"{subdir}/{name}", split_by[1:])
    }


def _partition_spec(partition: str) -> str:
    """Convert a partition path to a SQL ``PARTITION`` clause."""
    parts = (part.split("=", 1) for part in partition.split("/"))
    return f"PARTITION ({', '.join(f'{name} = {_quote_literal(unquote(value))}' for name, value in parts)})"


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return (
        "'" + text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{") + "'"
    )
