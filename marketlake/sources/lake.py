"""Table locations and partition layouts under a lake's root directory."""

import uuid
from dataclasses import dataclass
from datetime import datetime
from enum import Enum
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from marketlake import schemas
from marketlake.scratch import new_scratch_path
from marketlake.sources import storage
from marketlake.sources.catalog import CatalogTable
from marketlake.sources.partitioned import PartitionedTable
from marketlake.sources.raw import RawTable
from marketlake.sources.tables import empty_table

APPLIED_DELIVERIES = """
    ticker string, trade_date date, landed_at timestamp_ntz, file_path string, year int, month int"""

# Existing bucket partitions depend on this value.
TICKER_BUCKETS = 16


class Layout(Enum):
    """Partition layout of the refined layer.

    ``BY_TICKER`` is ``year=/month=/ticker=``, the published layout. Its files hold at most 31
    rows, so with many tickers or frequent refreshes prefer ``BY_MONTH``: ``year=/month=`` with
    large files sorted by ticker, where Parquet statistics allow pruning by ticker. ``BY_BUCKET``
    hash-partitions each month by ticker, so that a correction rewrites only the affected buckets.
    """

    BY_TICKER = "ticker"
    BY_MONTH = "month"
    BY_BUCKET = "bucket"


class LayoutConflictError(ValueError):
    """Raised when the requested layout differs from the refined layer's existing layout."""


@dataclass(frozen=True)
class Lake:
    """A data lake under ``root``, whose refined layer is published as ``database.table``.

    ``layout`` applies to a new lake and defaults to ``BY_TICKER``. An existing lake detects its layout
    from its partition directories and rejects any other.
    """

    spark: SparkSession
    root: str
    layout: Layout | None = None
    database: str = "market"
    table: str = "daily_bars"

    @classmethod
    def scratch(cls, spark: SparkSession, layout: Layout = Layout.BY_TICKER) -> "Lake":
        """Create an empty lake in the scratch directory, with its own database."""
        return cls(
            spark, new_scratch_path(spark, "lake"), layout, f"lake_{uuid.uuid4().hex}"
        )

    def path(self, *parts: str) -> str:
        """Build a path under the lake root."""
        return "/".join([self.root.rstrip("/"), *parts])

    def run_path(self, subdir: str, name: str, run_time: datetime) -> str:
        """Build a run-specific path in ``subdir``: ``<name>_YYYYMMDD_HHMMSS``."""
        return self.path(subdir, f"{name}_{run_time:%Y%m%d_%H%M%S}")

    def save_run_table(
        self, subdir: str, df: DataFrame, run_time: datetime
    ) -> DataFrame:
        """Write a per-run table, such as a manifest, and read it back."""
        path = self.run_path(subdir, "run", run_time)
        df.write.parquet(path, mode="overwrite")
        return self.spark.read.schema(df.schema).parquet(path)

    def run_tables(self, subdir: str, schema: str) -> DataFrame:
        """Read the tables written to ``subdir`` by ``save_run_table`` across all runs."""
        if not storage.exists(self.spark, self.path(subdir)):
            return empty_table(self.spark, schema)
        return self.spark.read.schema(schema).parquet(
            self.path(subdir), recursiveFileLookup=True
        )

    @property
    def raw(self) -> PartitionedTable:
        """Bars as ingested, under ``raw/date=YYYY-MM-DD``."""
        schema = f"{schemas.RAW_BARS}, date date"
        return RawTable(
            self.spark, self.path("raw"), schema, ("date",), sort_by=("ticker", "ts")
        )

    @cached_property
    def refined(self) -> PartitionedTable:
        """Daily bars with their moving averages and daily change."""
        existing_layout = self._stored_layout()
        if existing_layout and self.layout not in (None, existing_layout):
            raise LayoutConflictError(
                f"{self.root} is laid out by {existing_layout.value}, not by {self.layout.value}"
            )
        layout = existing_layout or self.layout or Layout.BY_TICKER
        make_table = partial(
            PartitionedTable,
            self.spark,
            self.path("refined"),
            period_by=("year", "month"),
        )
        if layout is Layout.BY_TICKER:
            return make_table(
                schemas.REFINED,
                split_by=("ticker",),
                sort_by=("trade_date",),
                small_partitions=True,
            )
        if layout is Layout.BY_MONTH:
            return make_table(schemas.REFINED, sort_by=("ticker", "trade_date"))
        return make_table(
            f"{schemas.REFINED}, bucket int",
            split_by=("bucket",),
            sort_by=("ticker", "trade_date"),
            derived=("bucket", f"pmod(hash(ticker), {TICKER_BUCKETS})"),
            compression="zstd",
        )

    @property
    def applied_deliveries(self) -> PartitionedTable:
        """The delivery currently applied to the raw layer for each delivered ticker and date."""
        path = self.path("applied_deliveries")
        return PartitionedTable(self.spark, path, APPLIED_DELIVERIES, ("year", "month"))

    @property
    def catalog(self) -> CatalogTable:
        """The refined layer's table in the session catalog."""
        return CatalogTable(
            self.refined, self.database, self.table, self.path("database")
        )

    def raw_bars(self) -> DataFrame:
        """Read the entire raw layer, with the partition date as ``trade_date``."""
        return self.raw.read().withColumnRenamed("date", "trade_date")

    def _stored_layout(self) -> Layout | None:
        for month_dir in storage.glob_paths(
            self.spark, self.path("refined", "year=*", "month=*")
        ):
            if name := storage.find_first_visible_entry(self.spark, month_dir):
                return (
                    Layout(name.partition("=")[0]) if "=" in name else Layout.BY_MONTH
                )
        return None
