"""End-to-end tests of the data lake CLI."""

import pandas as pd
import pytest

from marketlake.cli import main
from marketlake.sources.snapshots import read_csv_snapshot
from marketlake.streaming.bars import daily_table
from marketlake.streaming.runner import StreamWorkspace
from tests.builders import (
    make_provider_bar,
    answers,
    bars,
    make_daily_bars,
    make_deliveries_df,
    make_delivery,
    save_with_pandas,
)
from tests.compare import assert_rows

CLIENT_ARGS = ["--client", "tests.test_cli:client", "--as-of", "2025-03-31"]


def make_client():
    """Return a stub client. Nested functions are pickled by value, so executors need not import this module."""

    def download(symbol, **kwargs):
        timestamps = pd.date_range("2025-03-03", periods=2 if symbol == "^BVSP" else 0)
        return pd.DataFrame(
            dict.fromkeys(["Open", "High", "Low", "Close", "Volume"], 10), timestamps
        )

    return download


client = make_client()


def test_ingest_refine_correct_and_maintenance_commands(
    spark, lake, awkward, tmp_path, capsys
):
    def run_command(command, *args):
        assert main([command, lake.root, *args, "--database", lake.database]) == 0

    run_command("ingest", *CLIENT_ARGS, "--tickers", "IBOV", "PETR4")
    run_command("refine", "--date", "2025-03-04")
    make_deliveries_df(
        make_delivery("f", "2025-03-09", "IBOV", "2025-03-04", 12)
    ).write.parquet(f"{tmp_path}/landing")
    run_command("correct", f"{tmp_path}/landing")
    assert_rows(
        lake.catalog.read().select("ticker", "sma_7"), [("IBOV", 10.0), ("IBOV", 11.0)]
    )
    run_command(
        "backfill", *CLIENT_ARGS, "--start", "2025-03-04", "--end", "2025-03-05"
    )
    run_command("refill-gaps", *CLIENT_ARGS[:2])
    run_command("refresh")
    assert_rows(
        lake.catalog.read().select("ticker", "sma_7"), [("IBOV", 10.0), ("IBOV", 10.0)]
    )

    run_command("export", f"{tmp_path}/csv")
    assert read_csv_snapshot(spark, f"{tmp_path}/csv").count() == 2
    run_command("validate", f"{tmp_path}/checked")
    run_command("answer-notices", f"{awkward}/arrival_events.parquet")
    for command in ("compact", "repair-catalog", "status"):
        run_command(command)
    assert "refined/year=2025/month=3/ticker=IBOV/" in capsys.readouterr().out


def test_ingest_fails_when_no_bars_are_returned(spark, tmp_path):
    assert main(["ingest", str(tmp_path), *CLIENT_ARGS, "--tickers", "PETR4"]) == 1


def test_backfill_fails_when_all_tickers_fail(spark, tmp_path):
    answers(make_provider_bar("^BVSP", None, fault="timed out")).write.parquet(
        f"{tmp_path}/answers"
    )
    assert (
        main(
            [
                "backfill",
                f"{tmp_path}/lake",
                "--answers",
                f"{tmp_path}/answers",
                "--tickers",
                "IBOV",
            ]
        )
        == 1
    )


def test_download_migrate_and_backtest(spark, lake, awkward, tmp_path):
    assert (
        main(
            ["download", f"{tmp_path}/out", *CLIENT_ARGS, "--tickers", "IBOV", "PETR4"]
        )
        == 0
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/out").groupBy("outcome").count(),
        [("SUCCESS", 2), ("EMPTY", 1)],
    )
    save_with_pandas(tmp_path / "old.parquet", make_daily_bars("A", [1, 2]), zoned=True)
    assert (
        main(
            [
                "migrate",
                lake.root,
                "--snapshot",
                f"{tmp_path}/old.parquet",
                "--database",
                lake.database,
            ]
        )
        == 0
    )
    assert spark.table(f"{lake.database}.cotacoes_diarias").count() == 2
    assert main(["backtest", lake.root, f"{awkward}/provider_bars.parquet"]) == 0


def test_streaming_job_writes_table_to_its_workspace(spark, tmp_path):
    bars(*make_daily_bars("A", [1, 2])).write.parquet(f"{tmp_path}/in")
    assert (
        main(
            [
                "stream",
                "daily-bars",
                f"{tmp_path}/home",
                f"{tmp_path}/in",
                "--days-per-folder",
                "7",
            ]
        )
        == 0
    )
    workspace = StreamWorkspace(spark, f"{tmp_path}/home", days_per_folder=7)
    assert_rows(daily_table(workspace).read().select("day_close"), [(1.0,), (2.0,)])


def test_query_runs_as_of_given_time(spark, awkward, tmp_path):
    main(
        [
            "query",
            "hourly_activity",
            awkward,
            "--now",
            "2030-01-02T00:30",
            "--output",
            f"{tmp_path}/out",
        ]
    )
    assert (
        spark.read.parquet(f"{tmp_path}/out")
        .where("NOT stalled OR year(hour_start) < 2030")
        .isEmpty()
    )


@pytest.mark.parametrize(
    "arguments",
    [
        ["ingest", "lake"],
        ["migrate", "lake"],
        ["backfill", "lake", *CLIENT_ARGS, "--period", "2w"],
        ["backfill", "lake", *CLIENT_ARGS, "--end", "2025-01-01"],
        ["refine", "lake", "--date", "01/02/2025"],
        ["query", "read_table", "tables"],
        ["stream", "unconfirmed-uploads", "home", "uploads"],
    ],
)
def test_rejects_invalid_arguments_before_running(arguments):
    with pytest.raises(SystemExit, match="2"):
        main(arguments)
