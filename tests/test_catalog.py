"""Tests that the catalog stays in sync with the refined directory without modifying its files."""

import os

from marketlake.operators.refine import refine
from marketlake.plans.refine import publish
from marketlake.sources import catalog
from tests.awkward_tables import EDGE_CASE_NAMES
from tests.builders import RUN_TIME, make_bar, bars
from tests.compare import assert_rows


def store(lake, *tickers):
    lake.refined.overwrite(
        refine(bars(*(make_bar(ticker, "2024-01-02") for ticker in tickers)), RUN_TIME)
    )


def test_listing_error_is_reported_and_partition_stays_registered(lake, monkeypatch):
    def failing_listdir(path):
        if "month=" in str(path):
            raise PermissionError("no access")
        return original_listdir(path)

    original_listdir = os.listdir
    store(lake, "A")
    lake.catalog.sync()
    monkeypatch.setattr(os, "listdir", failing_listdir)
    assert publish(lake) == "no access"
    assert_rows(lake.catalog.partitions(), [(2024, 1, "A")])


def test_splitting_small_files_across_scans_preserves_partition_pruning(
    lake, monkeypatch
):
    store(lake, *EDGE_CASE_NAMES)
    lake.catalog.sync()
    monkeypatch.setattr(catalog, "fixed_shuffle_tasks", lambda spark: 8)
    refined_df = lake.catalog.read()
    assert refined_df._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 4
    assert_rows(refined_df.select("ticker"), [(name,) for name in EDGE_CASE_NAMES])
    assert len(refined_df.filter("ticker = '007'").inputFiles()) == 1
