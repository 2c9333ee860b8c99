"""Subcommand handlers. A handler returns ``False`` to report failure, and its docstring is the help text."""

from argparse import Namespace
from inspect import signature

from pyspark.sql import DataFrame, SparkSession

from marketlake import schemas
from marketlake.functions.times import utc_now
from marketlake.operators.inventory import sample_layer_files
from marketlake.plans.backfill import backfill, get_tickers_to_retry
from marketlake.plans.backtest import backtest
from marketlake.plans.chain import load_and_publish
from marketlake.plans.download import download
from marketlake.plans.ingest import ingest
from marketlake.plans.landing import land_snapshot
from marketlake.plans.maintenance import compact_raw, repair_catalog
from marketlake.plans.migration import migrate
from marketlake.plans.notices import process_notifications
from marketlake.plans.refill import backfill_gaps
from marketlake.plans.refine import rebuild_refined
from marketlake.plans.reports import build_lake_report
from marketlake.plans.screening import quarantine_invalid_bars
from marketlake.queries.index import queries_by_name
from marketlake.sources.lake import Lake, Layout
from marketlake.sources.listing import list_files
from marketlake.sources.providers import ClientProvider, Provider, TableProvider
from marketlake.sources.registry import read_registry
from marketlake.sources.snapshots import write_csv_snapshot, write_parquet_snapshot
from marketlake.streaming import arrivals, bars
from marketlake.streaming.refresh import correct_on_delivery, refresh_on_arrival
from marketlake.streaming.runner import StreamWorkspace, read_parquet_stream

# Streaming jobs that maintain their own tables: name -> (start function, schema of each input directory).
STREAMS = {
    "daily-bars": (bars.keep_daily_bars, [schemas.RAW_BARS]),
    "price-alerts": (bars.keep_price_alerts, [schemas.RAW_BARS]),
    "new-files": (arrivals.note_new_files, [schemas.LAKE_FILES]),
    "unique-arrivals": (arrivals.collapse_notices, [schemas.ARRIVAL_EVENTS]),
    "arrival-bursts": (arrivals.track_bursts, [schemas.ARRIVAL_EVENTS]),
    "unconfirmed-uploads": (
        arrivals.match_uploads,
        [schemas.UPLOAD_LOG, schemas.ARRIVAL_EVENTS],
    ),
}


def run_ingest(spark: SparkSession, args: Namespace) -> bool:
    """Fetch recent bars, save snapshots and land the bars in the raw layer."""
    report = ingest(
        *_load(spark, args), args.tickers, args.period, land=args.land, as_of=args.as_of
    )
    _show(report.failures)
    return report.succeeded


def run_backfill(spark: SparkSession, args: Namespace) -> bool:
    """Reload registered tickers over a period or a date range and report each one's outcome."""
    lake, provider, instruments = _load(spark, args)
    tickers = get_tickers_to_retry(lake) if args.retry_failed else args.tickers
    report = backfill(
        lake,
        provider,
        instruments,
        tickers,
        args.period,
        start=args.start,
        end=args.end,
        as_of=args.as_of,
    )
    _show(report.failures)
    return report.succeeded


def run_download(spark: SparkSession, args: Namespace) -> bool:
    """Fetch a period as of a given date and save each ticker's bars or failure, without using a lake."""
    instruments = read_registry(spark, args.registry)
    result = download(
        _create_provider(spark, args),
        instruments,
        args.tickers,
        args.period,
        args.as_of,
    )
    write_parquet_snapshot(result.rows, args.output)
    return result.succeeded


def run_migrate(spark: SparkSession, args: Namespace) -> None:
    """Import a legacy lake's raw files or snapshot, refine them and create a view with Portuguese names."""
    migrate(
        _create_lake(spark, args),
        args.raw,
        args.snapshot,
        zone=args.zone,
        view=args.view,
    )


def run_backtest(spark: SparkSession, args: Namespace) -> None:
    """Backtest the moving-average signal and compare it with buy-and-hold for each symbol."""
    provider_bars = spark.read.schema(schemas.PROVIDER_BARS).parquet(args.answers)
    _show(backtest(_create_lake(spark, args), provider_bars).finals.orderBy("symbol"))


def run_refill_gaps(spark: SparkSession, args: Namespace) -> None:
    """Backfill only the missing trading days for registered tickers."""
    _show(backfill_gaps(*_load(spark, args)))


def run_load_and_publish(spark: SparkSession, args: Namespace) -> None:
    """Fetch and land a period, then refresh the published table."""
    _show(
        load_and_publish(
            *_load(spark, args), args.tickers, args.period, as_of=args.as_of
        )
    )


def run_land_snapshot(spark: SparkSession, args: Namespace) -> None:
    """Reload a saved snapshot into the raw layer as complete date partitions."""
    _show(land_snapshot(_create_lake(spark, args), args.snapshot))


def run_refine(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the refined layer from the whole raw layer and publish it."""
    rebuild_refined(_create_lake(spark, args), args.date)


def run_refresh(spark: SparkSession, args: Namespace) -> None:
    """Update the refined layer for the raw files that have arrived since the last refresh."""
    refresh_on_arrival(_create_lake(spark, args), args.every).awaitTermination()


def run_correct(spark: SparkSession, args: Namespace) -> None:
    """Apply newly delivered late data and corrections to the raw and refined layers."""
    deliveries = read_parquet_stream(spark, args.landing, schemas.BAR_DELIVERIES)
    correct_on_delivery(
        _create_lake(spark, args), deliveries, args.every
    ).awaitTermination()


def run_stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job that updates daily bars, price alerts or an arrivals table from new files."""
    start_job, input_schemas = STREAMS[args.job]
    streams = [
        read_parquet_stream(spark, path, schema)
        for path, schema in zip(args.inputs, input_schemas, strict=True)
    ]
    start_job(
        StreamWorkspace(spark, args.home, args.every, args.days_per_folder), *streams
    ).awaitTermination()


def run_answer_notices(spark: SparkSession, args: Namespace) -> None:
    """Store a receipt for each arrival notification and a refresh request for each accepted one."""
    process_notifications(
        _create_lake(spark, args),
        spark.read.schema(schemas.ARRIVAL_EVENTS).parquet(args.events),
    )


def run_validate(spark: SparkSession, args: Namespace) -> None:
    """Split the raw bars into valid and quarantined records."""
    _show(
        quarantine_invalid_bars(
            _create_lake(spark, args).raw_bars(), args.output
        ).quarantine
    )


def run_export(spark: SparkSession, args: Namespace) -> None:
    """Export the raw layer as CSV for spreadsheets."""
    write_csv_snapshot(_create_lake(spark, args).raw_bars(), args.output)


def run_compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the small files in each raw date partition."""
    compact_raw(_create_lake(spark, args))


def run_repair_catalog(spark: SparkSession, args: Namespace) -> None:
    """Sync the catalog table's partitions with the refined directory."""
    _show(
        repair_catalog(_create_lake(spark, args).catalog).groupBy("change_kind").count()
    )


def run_status(spark: SparkSession, args: Namespace) -> None:
    """Report the partitions, raw dates and newest files in storage."""
    files = list_files(spark, args.root, "{raw,refined}/*", spread_levels=1)
    build_lake_report(files)
    _show(
        sample_layer_files(files).filter("listing = 'newest'").orderBy("layer", "place")
    )


def run_query(spark: SparkSession, args: Namespace) -> None:
    """Run one of the built-in queries on a directory of input tables."""
    query = queries_by_name()[args.name]
    now = args.now or utc_now()
    options = {
        "now": now,
        "today": now.date(),
        "as_of": now.date(),
        "cutoff": args.cutoff,
        "index": args.index,
    }
    kwargs = {
        name: options[name]
        for name in signature(query).parameters
        if options.get(name) is not None
    }
    result = query(spark, args.tables, **kwargs)
    if args.output:
        write_parquet_snapshot(result, args.output)
    else:
        _show(result)


def _create_lake(spark: SparkSession, args: Namespace) -> Lake:
    return Lake(
        spark, args.root, args.layout and Layout(args.layout), args.database, args.table
    )


def _load(spark: SparkSession, args: Namespace) -> tuple[Lake, Provider, DataFrame]:
    return (
        _create_lake(spark, args),
        _create_provider(spark, args),
        read_registry(spark, args.registry),
    )


def _create_provider(spark: SparkSession, args: Namespace) -> Provider:
    if args.client:
        return ClientProvider(args.client, args.interval)
    return TableProvider(spark.read.schema(schemas.PROVIDER_BARS).parquet(args.answers))


def _show(df: DataFrame) -> None:
    df.show(truncate=False)
