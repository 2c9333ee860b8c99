"""Check correlations, groups, peers and factors against brute force, using small blocks to force splits."""

from itertools import combinations
from types import FunctionType

import numpy as np
import pandas as pd
import pytest
from marketlake.models.factors import compute_factor_loadings
from marketlake.models.series import compute_pair_metrics
from marketlake.operators.components import find_component_roots
from tests.builders import at, bars, registry, table, make_bars_from_returns
from tests.compare import assert_rows
from tests.markets import make_correlated_market, normalized_returns

MARKET_BARS = make_correlated_market(groups=6, members=8)
TICKERS = sorted({row[0] for row in MARKET_BARS})
TICKER_WITHOUT_CLOSES = "BLANK"


def copy_with_globals(func, **overrides):
    """Return a copy of a function with overridden globals that also apply on the executors."""
    return FunctionType(
        func.__code__, func.__globals__ | overrides | {"__name__": "__main__"}
    )


def test_connected_components_resolve_long_chain(spark):
    chain = np.random.default_rng(0).permutation(200).tolist()
    edges_df = table(
        "one int, other int",
        [*zip(chain, chain[1:]), (500, 501), (501, 500), (600, 600)],
    )
    assert_rows(
        find_component_roots(edges_df),
        [*((node, 0) for node in range(1, 200)), (501, 500)],
    )


def test_series_is_shuffled_once_per_tile_regardless_of_pair_count(spark):
    def count_series_and_pairs(tile, batches):
        yield pd.DataFrame(
            {"series": [len(tile)], "pairs": [sum(len(left) for left, _ in batches)]}
        )

    tickers = [f"T{i}" for i in range(100)]
    pairs_df = table("one string, other string", combinations(tickers, 2))
    tile_counts_df = compute_pair_metrics(
        pairs_df,
        table("ticker string", zip(tickers)),
        count_series_and_pairs,
        "series int, pairs int",
        (),
        50,
    )
    assert_rows(tile_counts_df.groupBy().sum(), [(200, 4950)])


@pytest.mark.parametrize(
    ("groups", "members"), [(6, 8), (250, 1)], ids=["clear", "close"]
)
def test_factor_loadings_match_dense_svd(spark, groups, members):
    market_bars = make_correlated_market(groups, members, days=200)
    vectors = normalized_returns(market_bars).T.to_numpy()
    expected_loadings = vectors @ np.linalg.svd(vectors).Vh[:3].T
    expected_loadings *= np.sign(expected_loadings.sum(axis=0))
    actual_pdf = (
        compute_factor_loadings(bars(*market_bars))
        .orderBy("ticker", "factor_no")
        .toPandas()
    )
    assert actual_pdf.loading.to_numpy().reshape(-1, 3) == pytest.approx(
        expected_loadings, abs=1e-6
    )
    assert actual_pdf.explained_share[:3].tolist() == pytest.approx(
        (expected_loadings**2).mean(axis=0)
    )


def test_factor_count_does_not_exceed_matrix_rank(spark):
    returns = np.random.default_rng(0).normal(0, 0.02, 70)
    loadings_df = compute_factor_loadings(
        bars(
            *make_bars_from_returns("A", returns),
            *make_bars_from_returns("B", 2 * returns),
        )
    )
    assert_rows(loadings_df, [("A", 1, 1.0, 1.0), ("B", 1, 1.0, 1.0)])
