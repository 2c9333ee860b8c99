"""Synthetic market data with a known structure, and pandas reference implementations of model inputs."""

from math import inf, nan

import numpy as np
import pandas as pd

from marketlake.schemas import BAR_COLUMNS
from tests.builders import make_bar, make_daily_bars, make_bars_from_returns

# Tickers that no model can use: constant price, insufficient history, and no valid close.
EDGE_CASE_BARS = [
    *make_daily_bars("FLAT", [5.0] * 130),
    *make_daily_bars("SHORT", [1, 2, 1]),
    *make_daily_bars("BLANK", [None, nan, inf, 0, -1] * 20),
]


def make_correlated_market(groups: int, members: int, days: int = 120) -> list[tuple]:
    """Generate bars with one factor per ticker group, plus gaps, duplicates and ``EDGE_CASE_BARS``."""
    rng = np.random.default_rng(1)
    rows = list(EDGE_CASE_BARS)
    for group, factor in enumerate(rng.normal(0, 0.02, (groups, days))):
        for member in range(members):
            noise = rng.normal(0, rng.uniform(0.004, 0.02), days)
            history = make_bars_from_returns(f"G{group}-{member}", factor + noise)
            rows += [row for row in history if rng.random() > 0.02]
            rows += [
                history[3],
                make_bar(history[5][0], history[5][1].replace(hour=12), nan),
            ]
    return rows


def returns_by_date(rows: list[tuple]) -> pd.DataFrame:
    """Compute daily log returns, with one column per ticker that has at least 60 returns, not all equal."""
    bars_pdf = pd.DataFrame(rows, columns=[*BAR_COLUMNS, "symbol"]).sort_values(
        ["ts", "close_price"]
    )
    valid_pdf = bars_pdf[np.isfinite(bars_pdf.close_price) & (bars_pdf.close_price > 0)]
    closes = valid_pdf.groupby(["ticker", valid_pdf.ts.dt.date]).close_price.last()
    returns = np.log(closes).groupby("ticker").diff().unstack("ticker")
    return returns.loc[:, (returns.count() >= 60) & (returns.nunique() > 1)]


def normalized_returns(rows: list[tuple]) -> pd.DataFrame:
    returns = returns_by_date(rows)
    centred = (returns - returns.mean()).fillna(0)
    return centred / np.linalg.norm(centred, axis=0)
