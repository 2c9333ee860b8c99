"""Tests that fitted models recover the structure of simulated data and have no look-ahead bias."""

from datetime import date, timedelta
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, to_date, when

from marketlake import schemas
from marketlake.models import forecasts, garch
from marketlake.models.garch import fit_garch
from marketlake.models.log_templates import normalise_message, count_templates
from marketlake.models.segments import segment_tickers
from marketlake.sources.tables import read_table
from tests.builders import bars, table, make_bars_from_returns
from tests.compare import assert_rows, assert_same
from tests.markets import EDGE_CASE_BARS, make_correlated_market

CUTOFF = date(2024, 3, 15)
DAY_MS = 86_400_000


def simulate_garch_returns(omega, alpha, beta, days):
    variance, returns = omega / (1 - alpha - beta), []
    for innovation in np.random.default_rng(days).normal(size=days):
        returns.append(innovation * variance**0.5)
        variance = omega + alpha * returns[-1] ** 2 + beta * variance
    return np.array(returns)


def likelihood_and_next_variance(returns, omega, alpha, beta):
    log_likelihood, variance = 0.0, returns.var()
    for residual in returns - returns.mean():
        log_likelihood -= (np.log(2 * np.pi * variance) + residual**2 / variance) / 2
        variance = omega + alpha * residual**2 + beta * variance
    return log_likelihood, variance


def test_garch_recovers_parameters_and_beats_grid_search(spark):
    returns_by_ticker = {
        "LONG": simulate_garch_returns(2e-5, 0.1, 0.85, 5000),
        "BRIEF": simulate_garch_returns(1e-4, 0.3, 0.4, 200),
    }
    rows = [
        row
        for ticker, returns in returns_by_ticker.items()
        for row in make_bars_from_returns(ticker, returns, "2001-01-01")
    ]
    fits = {
        row.ticker: row for row in fit_garch(bars(*rows, *EDGE_CASE_BARS)).collect()
    }

    assert (fits["LONG"].alpha, fits["LONG"].beta) == pytest.approx(
        (0.1, 0.85), abs=0.03
    )
    assert (fits["FLAT"].status, fits["SHORT"].status, fits["FLAT"].omega) == (
        "constant",
        "too_short",
        None,
    )
    grid = np.array(
        list(product(np.geomspace(1e-6, 1e-3, 20), *[np.linspace(0, 0.95, 20)] * 2))
    )
    for ticker, returns in returns_by_ticker.items():
        fit = fits[ticker]
        expected = likelihood_and_next_variance(returns, fit.omega, fit.alpha, fit.beta)
        assert (fit.log_likelihood, fit.next_day_volatility**2) == pytest.approx(
            expected
        )
        grid_log_likelihoods, _ = likelihood_and_next_variance(
            returns, *grid[grid[:, 1:].sum(axis=1) < 0.999].T
        )
        assert fit.log_likelihood >= grid_log_likelihoods.max()


def test_garch_reports_non_convergence(spark, monkeypatch):
    history_df = bars(
        *make_bars_from_returns(
            "A", simulate_garch_returns(2e-5, 0.2, 0.75, 2000), "2001-01-01"
        )
    )
    assert fit_garch(history_df).first().status == "fitted"
    monkeypatch.setattr(garch, "_STEP_LENGTHS", np.zeros(1))
    assert fit_garch(history_df).first().status == "not_converged"


@pytest.mark.parametrize(
    ("backtest", "error_ratio"),
    [
        (forecasts.backtest_volume, 0.93),
        (forecasts.backtest_volatility, 0.97),
        (forecasts.backtest_direction, 1.0),
    ],
)
def test_forecasts_beat_baselines_on_held_out_dates(
    spark, data_dir, backtest, error_ratio
):
    result = backtest(
        read_table(spark, f"{data_dir}/sf0.1", "raw_bars"), date(2025, 2, 1)
    )
    assert result.cases > 5000
    assert result.model_error < error_ratio * result.baseline_error


@pytest.mark.parametrize(
    ("backtest", "estimate", "days_ahead"),
    [
        (forecasts.backtest_volume, "predicted", 1),
        (forecasts.backtest_volatility, "predicted", 0),
        (forecasts.backtest_direction, "up_probability", 1),
    ],
)
def test_forecasts_have_no_look_ahead_bias(spark, backtest, estimate, days_ahead):
    market_df = bars(*make_correlated_market(2, 3)).withColumn(
        "volume", F.abs(F.hash("ticker", "ts")).cast("bigint")
    )
    is_known = to_date("ts") <= CUTOFF - timedelta(days=days_ahead)
    multiplier = when(is_known, 1).otherwise(F.day("ts") % 3 + 2)
    perturbed_df = market_df.withColumns(
        {name: col(name) * multiplier for name in ("close_price", "volume")}
    )
    before_df, after_df = (
        backtest(bars_df, CUTOFF)
        .predictions.filter(col("trade_date") == CUTOFF)
        .select("ticker", estimate)
        for bars_df in (market_df, perturbed_df)
    )
    assert before_df.count() >= 5
    assert_same(before_df, after_df)


@pytest.mark.parametrize(
    "backtest", [forecasts.backtest_volume, forecasts.backtest_volatility]
)
def test_forecast_falls_back_to_baseline_without_training_data(spark, backtest):
    result = backtest(bars(*make_correlated_market(1, 1)), date(2020, 1, 1))
    assert (
        result.cases
        and result.predictions.filter("predicted IS DISTINCT FROM baseline").isEmpty()
    )


def test_segmentation_recovers_five_ticker_clusters(spark):
    rng = np.random.default_rng(0)
    rows = list(EDGE_CASE_BARS)
    cluster_params = [
        (0.002, 100, 1),
        (0.005, 10**7, 1),
        (0.01, 10**4, 100),
        (0.02, 100, 1e4),
        (0.05, 10**7, 1e4),
    ]
    for (cluster_id, (volatility, volume, price_scale)), member in product(
        enumerate(cluster_params), range(8)
    ):
        history = make_bars_from_returns(
            f"{cluster_id}-{member}",
            volatility * rng.choice([-1, 1], 25) * rng.uniform(0.9, 1.1),
        )
        rows += [(*row[:5], row[5] * price_scale, volume, None) for row in history]
    result = segment_tickers(bars(*rows))
    assert [(row.segment, row.size) for row in result.segments] == [
        (cluster_id, 8) for cluster_id in range(5)
    ]
    assert all(
        row.ticker.startswith(str(row.segment)) for row in result.tickers.collect()
    )


def test_masks_variable_values_in_log_messages(spark):
    expected_by_message = {
        " read  1,204 rows\tin -3.5 s\r\n": "read <num> rows in <num> s",
        "copied raw/date=2024-01-02/a.parquet at 2024-01-02T10:00:00Z": "copied <path> at <time>",
        "run jr_9f3a of parts 1, 2, 3 é ação": "run <id> of parts <num> é ação",
        "failed\n\tat step(7)\r\n\n\tat step(12)\ncause: none": "failed at step(<num>) cause: none",
        " \n": "<blank>",
        "word " * 5000 + "7": "word " * 5000 + "<num>",
    }
    messages_df = table("message string", zip(expected_by_message))
    assert_rows(
        messages_df.select("message", normalise_message("message")),
        list(expected_by_message.items()),
    )


def test_templates_are_learned_counted_and_flagged(spark):
    # The log lines are synthetic test data.
    users = ["ana", "bia", "caio", "davi", "eva", "flor"]
    lines = [
        (day, f"user {user} opened {n} files")
        for day, user, n in product([0, 1], users, range(10))
    ]
    lines += [(1, "disk is full"), (1, "disk is fine")]
    log_rows = [
        (event_id, "job", "s", day * DAY_MS, message)
        for event_id, (day, message) in enumerate(lines)
    ]
    counts_df = count_templates(table(schemas.LOG_EVENTS, log_rows), rare_share=0.02)
    assert_rows(
        counts_df.select(
            F.day("log_date"), "template", "line_count", "is_new", "is_rare"
        ),
        [
            (1, "user <*> opened <num> files", 60, False, False),
            (2, "user <*> opened <num> files", 60, False, False),
            (2, "disk is full", 1, True, True),
            (2, "disk is fine", 1, True, True),
        ],
    )


def test_every_log_line_belongs_to_one_template(spark, tables):
    logs_df = read_table(spark, tables, "log_events")
    counts_df = (
        count_templates(logs_df)
        .groupBy("source_name")
        .agg(F.sum("line_count").alias("count"))
    )
    assert_same(counts_df, logs_df.groupBy("source_name").count())
