"""Validation jobs that output valid rows and quarantine invalid ones with a rejection reason."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, greatest, struct, when

from marketlake.operators.normalize import (
    parse_extract_lines,
    cast_provider_rows,
    volume_error,
)
from marketlake.operators.quality import CHECKS, add_quality_flags
from marketlake.schemas import OHLCV_COLUMNS
from marketlake.sources.split import write_split

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ValidationResult:
    """The stored clean and quarantined rows, with checked, quarantined and per-check failure ``counts``."""

    clean: DataFrame
    quarantine: DataFrame
    counts: dict[str, int]


def quarantine_invalid_bars(bars: DataFrame, path: str) -> ValidationResult:
    """Quarantine bars with invalid prices or volumes, and count the failures per check."""
    failure_counts = [count_if(check).alias(check) for check in CHECKS]
    clean, quarantine, counts = _split_and_quarantine(
        add_quality_flags(bars), greatest(*CHECKS), path, *failure_counts
    )
    return ValidationResult(clean.drop(*CHECKS), quarantine, counts)


def quarantine_invalid_provider_rows(
    provider_rows: DataFrame, path: str, strict: bool = False
) -> ValidationResult:
    """Cast provider rows, quarantining provider errors and unparseable timestamps in their original form.

    With ``strict``, raise ``ValueError`` before writing anything if a timestamp cannot be parsed or a
    volume is missing.
    """
    with_original = provider_rows.withColumn("answer", struct(provider_rows.columns))
    typed_rows = cast_provider_rows(with_original, milliseconds=True)
    if strict:
        errors = typed_rows.filter(col("fault").isNull()).select(
            "symbol", coalesce("problem", volume_error()).alias("flaw")
        )
        if first_error := errors.dropna().first():
            raise ValueError(f"{first_error.symbol}: {first_error.flaw}")
    is_invalid = col("problem").isNotNull()
    typed_rows = typed_rows.withColumn("answer", when(is_invalid, col("answer")))
    bar_columns = ["symbol", "ts", "trade_date", *OHLCV_COLUMNS]
    clean, quarantine, counts = _split_and_quarantine(
        typed_rows.select(*bar_columns, "answer", "problem"), is_invalid, path
    )
    return ValidationResult(
        clean.select(bar_columns), quarantine.select("answer.*", "problem"), counts
    )


def quarantine_invalid_extract_lines(lines: DataFrame, path: str) -> ValidationResult:
    """Parse CSV extract lines into bars, quarantining malformed lines with their original text."""
    is_invalid = ~col("is_valid")
    parsed = parse_extract_lines(lines).withColumn(
        "line_text", when(is_invalid, col("line_text"))
    )
    clean, quarantine, counts = _split_and_quarantine(parsed, is_invalid, path)
    return ValidationResult(clean.drop("line_text"), quarantine, counts)


def _split_and_quarantine(
    df: DataFrame, is_invalid: Column, path: str, *count_exprs: Column
):
    clean, quarantine = write_split(df, is_invalid, path)
    clean_count = clean.agg(count("*")).scalar()
    quarantine_counts = quarantine.agg(count("*").alias("set_aside"), *count_exprs)
    counts = (
        quarantine_counts.select((clean_count + col("set_aside")).alias("checked"), "*")
        .first()
        .asDict()
    )
    log.info("screened into %s: %s", path, counts)
    return clean, quarantine, counts
