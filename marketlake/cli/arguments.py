"""The arguments of each subcommand. They are checked before Spark starts."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime
from pkgutil import resolve_name

from marketlake.cli import commands
from marketlake.functions.times import EXCHANGE_ZONE
from marketlake.operators.selection import (
    DEFAULT_PERIOD,
    PERIODS,
    DateRange,
    parse_date,
)
from marketlake.plans.migration import PORTUGUESE_VIEW
from marketlake.queries.index import queries_by_name
from marketlake.sources.lake import Lake, Layout
from marketlake.sources.timed import DEFAULT_DAYS_PER_FOLDER


def parse_arguments(argv: Sequence[str] | None) -> Namespace:
    """The parsed arguments, with the function that runs the subcommand as ``run``."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "backfill" and (args.start, args.end) != (None, None):
        try:
            DateRange.parse(args.start, args.end)
        except ValueError as refusal:
            parser.error(f"--start and --end: {refusal}")
    if args.command == "migrate" and not (args.raw or args.snapshot):
        parser.error("give --raw, --snapshot or both")
    if args.command == "stream" and len(args.inputs) != len(
        commands.STREAMS[args.job][1]
    ):
        parser.error(f"wrong number of input folders for {args.job}")
    return args


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="marketlake", description="Load, refine and analyse market price bars."
    )
    parser.add_argument(
        "--spark-ui",
        action="store_true",
        help="serve Spark's web page while the job runs",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    lake = _build_lake_options()
    source = _build_source_options()
    stream = _build_stream_options()

    def command(run: Callable, *shared: ArgumentParser) -> ArgumentParser:
        name = run.__name__.removeprefix("run_").replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=run.__doc__, description=run.__doc__, parents=shared
        )
        subparser.set_defaults(run=run)
        return subparser

    ingest = command(
        commands.run_ingest, lake, source, _build_selection_options(DEFAULT_PERIOD)
    )
    ingest.add_argument(
        "--no-landing",
        dest="land",
        action="store_false",
        help="only write the snapshots",
    )

    backfill = command(
        commands.run_backfill, lake, source, _build_selection_options(DEFAULT_PERIOD)
    )
    backfill.add_argument(
        "--start", help="first date, as YYYY-MM-DD; a range overrides the period"
    )
    backfill.add_argument("--end", help="the day after the last date")
    backfill.add_argument(
        "--retry-failed", action="store_true", help="load the tickers that last failed"
    )

    download = command(
        commands.run_download, source, _build_selection_options(DEFAULT_PERIOD)
    )
    download.add_argument("output", help="folder for the Parquet result")

    migrate = command(commands.run_migrate, lake)
    migrate.add_argument("--raw", help="the older lake's raw folder")
    migrate.add_argument(
        "--snapshot", help="an unpartitioned snapshot that pandas saved"
    )
    migrate.add_argument(
        "--zone",
        default=EXCHANGE_ZONE,
        help="the exchange's zone, for times saved in UTC",
    )
    migrate.add_argument(
        "--view", default=PORTUGUESE_VIEW, help="by default %(default)s"
    )

    command(commands.run_backtest, lake).add_argument(
        "answers", help="a provider's history, as Parquet"
    )
    command(commands.run_refill_gaps, lake, source)
    command(
        commands.run_load_and_publish, lake, source, _build_selection_options("max")
    )
    command(commands.run_land_snapshot, lake).add_argument(
        "snapshot", help="unpartitioned Parquet bars"
    )
    command(commands.run_refine, lake).add_argument(
        "--date", type=parse_date, help="the date that arrived"
    )
    command(commands.run_refresh, lake, stream)
    command(commands.run_correct, lake, stream).add_argument(
        "landing", help="folder of delivered files"
    )
    command(commands.run_answer_notices, lake).add_argument(
        "events", help="Parquet arrival events"
    )
    command(commands.run_validate, lake).add_argument(
        "output", help="folder for both outputs"
    )
    command(commands.run_export, lake).add_argument(
        "output", help="folder for the CSV files"
    )
    command(commands.run_compact, lake)
    command(commands.run_repair_catalog, lake)
    command(commands.run_status, lake)

    job = command(commands.run_stream, stream)
    job.add_argument("job", choices=commands.STREAMS)
    job.add_argument("home", help="folder for the job's progress and tables")
    job.add_argument(
        "inputs",
        nargs="+",
        help="folder to watch; for uploads, then the one of their notices",
    )
    job.add_argument(
        "--days-per-folder",
        type=int,
        help=f"for a new home, by default {DEFAULT_DAYS_PER_FOLDER}; a quiet feed may want more",
    )

    query = command(commands.run_query)
    query.add_argument(
        "name", choices=queries_by_name(), metavar="NAME", help="one of: %(choices)s"
    )
    query.add_argument("tables", help="folder of input tables")
    query.add_argument(
        "--output",
        help="write the whole result here as Parquet instead of showing its top",
    )
    query.add_argument(
        "--now", type=datetime.fromisoformat, help="time of the report, in UTC"
    )
    query.add_argument(
        "--cutoff", type=parse_date, help="models learn from the dates before this one"
    )
    query.add_argument("--index", help="ticker of the market index")
    return parser


def _build_lake_options() -> ArgumentParser:
    options = ArgumentParser(add_help=False)
    options.add_argument(
        "root", help="the lake's root folder, on any Hadoop file system"
    )
    options.add_argument(
        "--layout",
        choices=[layout.value for layout in Layout],
        help="innermost folders of a new refined layer, by default ticker; an existing one keeps its own",
    )
    options.add_argument("--database", default=Lake.database)
    options.add_argument("--table", default=Lake.table)
    return options


def _build_source_options() -> ArgumentParser:
    options = ArgumentParser(add_help=False)
    provider = options.add_mutually_exclusive_group(required=True)
    provider.add_argument("--answers", help="a provider's history, stored as Parquet")
    provider.add_argument(
        "--client", type=resolve_name, help="a download function, as module:name"
    )
    options.add_argument(
        "--interval", default="1d", help="the length of bar to ask the client for"
    )
    options.add_argument(
        "--registry", help="Parquet table of instruments; a small one is built in"
    )
    return options


def _build_selection_options(period: str) -> ArgumentParser:
    options = ArgumentParser(add_help=False)
    options.add_argument("--tickers", nargs="+", help="by default all registered ones")
    options.add_argument(
        "--period", choices=PERIODS, default=period, help="by default %(default)s"
    )
    options.add_argument(
        "--as-of", type=parse_date, help="last date of the period; by default today"
    )
    return options


def _build_stream_options() -> ArgumentParser:
    options = ArgumentParser(add_help=False)
    options.add_argument(
        "--every", help="keep running at an interval such as '1 minute'"
    )
    return options
