"""The instrument registry, read from a stored table or a small built-in default."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from marketlake import schemas

# The Sao Paulo exchange's main index and eight of its largest stocks, as (ticker, provider symbol, sector).
SAO_PAULO_INSTRUMENTS = (
    ("IBOV", "^BVSP", None),
    ("PETR4", "PETR4.SA", "energy"),
    ("VALE3", "VALE3.SA", "materials"),
    ("ITUB4", "ITUB4.SA", "finance"),
    ("BBDC4", "BBDC4.SA", "finance"),
    ("ABEV3", "ABEV3.SA", "consumer"),
    ("BBAS3", "BBAS3.SA", "finance"),
    ("PETR3", "PETR3.SA", "energy"),
    ("ITSA4", "ITSA4.SA", "finance"),
)


def read_registry(spark: SparkSession, path: str | None = None) -> DataFrame:
    """Read ``INSTRUMENTS`` from Parquet at ``path``, or return ``SAO_PAULO_INSTRUMENTS`` if no path is given."""
    if path is not None:
        return spark.read.schema(schemas.INSTRUMENTS).parquet(path)
    rows = [
        {"ticker": ticker, "symbol": symbol, "description": None, "sector": sector}
        for ticker, symbol, sector in SAO_PAULO_INSTRUMENTS
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows), schemas.INSTRUMENTS)
