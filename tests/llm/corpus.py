"""Small synthetic corpora and reference implementations for testing the text operators."""

import hashlib
import random
from itertools import combinations

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketlake.llm.tables import SCHEMAS

# Column names that the operators use internally.
COLLIDING_COLUMNS = "key row row_key size place counts stratum step kept spans clean score order stripe part".split()


def generate_text(seed: int, num_words: int = 80) -> str:
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("aeioubdfgmnprst", k=rng.randint(3, 7)))
        for _ in range(num_words)
    )


# Null and duplicate ids, duplicate rows, and null, empty, whitespace-only and very long texts.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "one"),
    (5, generate_text(5)),
    (5, generate_text(5)),
    (6, generate_text(6)),
    (6, generate_text(7)),
    (None, generate_text(8)),
    (7, "Ünï 😀 \x00 çödé\u00a0x\r\n" * 3),
    (8, generate_text(9, 150_000)),
    (9, "z" * 600_000),
]


def make_documents_df(spark: SparkSession, rows) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text)`` pairs."""
    return table(spark, "documents", make_document_rows(rows))


def make_document_rows(rows) -> list[tuple]:
    return [
        (doc_id, text, "en", "web", None if text is None else len(text))
        for doc_id, text in rows
    ]


def table(spark: SparkSession, name: str, rows) -> DataFrame:
    return spark.createDataFrame(_to_arrow(name, rows), SCHEMAS[name])


def write_tables(output_dir, **rows_by_table) -> str:
    """Write every table as Parquet. Tables missing from ``rows_by_table`` are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            _to_arrow(name, rows_by_table.get(name, [])), f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)


def read_stored_rows(input_dir: str, name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{input_dir}/{name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def sql_rows(sql: str, input_dir: str) -> list[tuple]:
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{input_dir}/{name}.parquet'"
            )
        return sort_rows(conn.sql(sql).fetchall())


def with_colliding_columns(df: DataFrame) -> DataFrame:
    edge_case_columns = {"a.dotted name": create_map(lit("unorderable"), lit(1))}
    return df.withColumns(
        {name: lit(f"own {name}") for name in COLLIDING_COLUMNS} | edge_case_columns
    )


def sort_rows(rows) -> list[tuple]:
    """Return rows as tuples in a deterministic order, for comparing tables with nulls and duplicates."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def shingles(text: str | None, length: int) -> set:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + length]) for i in range(max(len(words) - length + 1, 1))
    } - {()}


def brute_force_similar_pairs(
    texts: dict, length: int, threshold_pct: int
) -> dict[tuple, float]:
    """Compare all document pairs and return the Jaccard similarity of those that meet the threshold."""
    sets = {doc_id: shingles(text, length) for doc_id, text in texts.items()}
    sizes = {
        (a, b): (len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations(sorted(sets), 2)
    }
    return {
        pair: intersection_size / union_size
        for pair, (intersection_size, union_size) in sizes.items()
        if intersection_size and 100 * intersection_size >= threshold_pct * union_size
    }


def find_connected_components(ids, edges) -> dict:
    """Map each id to the smallest id in its connected component."""
    components = {doc_id: doc_id for doc_id in ids}
    for a, b in edges:
        low, high = sorted((components[a], components[b]))
        if low != high:
            components = {
                doc_id: low if root == high else root
                for doc_id, root in components.items()
            }
    return components


def _to_arrow(name: str, rows) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
