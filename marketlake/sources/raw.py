"""The raw layer, which may also contain files written by other loaders."""

from collections.abc import Sequence
from posixpath import basename

from pyspark.sql import DataFrame
from pyspark.sql.functions import assert_true, col, format_string, lit

from marketlake.functions.times import trade_date
from marketlake.sources import storage
from marketlake.sources.checked import SchemaMismatchError, read_with_schema_check
from marketlake.sources.partitioned import PartitionedTable


class RawTable(PartitionedTable):
    """Bars partitioned by date. An invalid file fails the job before any data is refined or overwritten."""

    def require_rewritable(self, periods: Sequence[tuple]) -> None:
        """Raise if a date partition contains a file that scans skip, since a rewrite would lose it."""
        for path in storage.glob_paths(self.spark, f"{self._pattern(periods)}/*"):
            file_name = basename(path)
            is_data_file = file_name.endswith(".parquet") and not file_name.startswith(
                ("_", ".")
            )
            if not (is_data_file or storage.MARKER_FILE_PATTERN.fullmatch(file_name)):
                raise SchemaMismatchError(
                    f"rewriting the folder of {path} would lose that file"
                )

    def _load(self, pattern: str, **options: str) -> DataFrame:
        bars_df = read_with_schema_check(
            self.spark, pattern, self.schema, ["ticker", "ts"], **options
        )
        is_valid = col("ticker").isNotNull() & trade_date().eqNullSafe(col("date"))
        error_message = format_string(
            "%s/date=%s holds a bar of no ticker or another date",
            lit(self.path),
            "date",
        )
        return bars_df.filter(assert_true(is_valid, error_message).isNull())
