"""Predefined reports and jobs that run on a directory of input tables.

Every public function takes a SparkSession and the input directory, and returns a DataFrame. Jobs write
any output to a new lake under ``spark.checkpoint.dir``; the input is never modified. Each module has
a matching ``*_sql`` module with equivalent DuckDB queries, used as the reference in tests.
"""
