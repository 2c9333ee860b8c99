"""A data lake for market price bars on Apache Spark: ingestion, refinement, updates and analytics."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few Python functions that run in tasks by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
