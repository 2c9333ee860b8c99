import os

import pytest
from pyspark.sql import SparkSession

from marketlake.sources.lake import Lake, Layout
from tests import awkward_tables

# The tests run thousands of tiny jobs. These settings reduce per-job overhead without changing query plans.
LOW_OVERHEAD_CONF = {
    "spark.buffer.pageSize": "1m",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.shuffle.sort.bypassMergeThreshold": "1",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "10",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone with daylight saving, to expose time zone dependencies."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.extraJavaOptions", "-XX:ReservedCodeCacheSize=512m")
        .config(map=LOW_OVERHEAD_CONF)
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    """Return the directory that holds the generated tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory):
    return awkward_tables.write(tmp_path_factory.mktemp("awkward"), awkward_tables.ROWS)


@pytest.fixture(scope="session", params=["generated", "awkward", "empty"])
def tables(request, spark, tmp_path_factory):
    """Return a directory of input tables: generated, handwritten edge cases, or empty."""
    if request.param == "generated":
        return f"{request.getfixturevalue('data_dir')}/sf0.001"
    if request.param == "awkward":
        return request.getfixturevalue("awkward")
    return awkward_tables.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def lake(spark):
    return Lake.scratch(spark)


@pytest.fixture(params=Layout, ids=lambda layout: f"by_{layout.value}")
def any_lake(request, spark):
    """Create an empty lake, parametrized over the layouts of the refined layer."""
    return Lake.scratch(spark, request.param)
