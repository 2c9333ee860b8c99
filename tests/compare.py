"""Compare tables ignoring row order, with a tolerance for floating-point error."""

import math

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from marketlake.sources.tables import TABLE_SCHEMAS


def run_sql(sql: str, input_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            conn.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{input_dir}/{name}.parquet'"
            )
        return pa.table(conn.sql(sql))


def assert_matches_sql(
    result: DataFrame, sql: str, input_dir: str, allow_extra_columns: bool = False
):
    actual = result.toArrow()
    expected = run_sql(sql, input_dir)
    if allow_extra_columns:
        actual = actual.select(range(expected.num_columns))
    _assert_same_tables(actual, expected)


def assert_same(actual: DataFrame, expected: DataFrame):
    _assert_same_tables(actual.toArrow(), expected.toArrow())


def assert_rows(actual: DataFrame, expected: list[tuple]):
    _assert_same_rows(_to_tuples(actual.toArrow()), expected)


def _assert_same_tables(actual: pa.Table, expected: pa.Table):
    def get_fields(table):
        return [(field.name, str(field.type)) for field in table.schema]

    assert get_fields(actual) == get_fields(
        expected
    ), f"{get_fields(actual)} != {get_fields(expected)}"
    _assert_same_rows(_to_tuples(actual), _to_tuples(expected))


def _assert_same_rows(actual: list[tuple], expected: list[tuple]):
    for got, wanted in zip(
        sorted(actual, key=_row_sort_key), sorted(expected, key=_row_sort_key)
    ):
        assert len(got) == len(wanted) and all(
            map(_values_equal, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _row_sort_key(row: tuple):
    """Sort by non-float values first, so that rounding error cannot reorder rows that have a key."""
    exact_values = ["" if isinstance(value, float) else repr(value) for value in row]
    return exact_values, [
        f"{value + 0.0:.9e}" for value in row if isinstance(value, float)
    ]


def _values_equal(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
