"""Command-line interface with one subcommand per job."""

import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from marketlake.cli.arguments import parse_arguments


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job. The exit status is 1 if the job reports failure and 2 if the arguments are invalid."""
    args = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("marketlake").setLevel(logging.INFO)
    builder = SparkSession.builder.appName(f"marketlake {args.command}")
    options = {
        "spark.ui.enabled": args.spark_ui,
        "spark.cleaner.referenceTracking.cleanCheckpoints": True,
    }
    spark = builder.config(map=options).getOrCreate()
    return 1 if args.run(spark, args) is False else 0
