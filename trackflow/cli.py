"""The command line: the weekly run, its stages, the live jobs and the ready-made queries."""

import argparse
import logging
import os
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from trackflow.plans.bronze.ingest import Inputs, run_ingest
from trackflow.plans.bronze.source import list_catalog_species
from trackflow.plans.corridor.scores import DEFAULT_SCORING_CONFIG, Scoring
from trackflow.plans.corridor.template import build_corridor
from trackflow.plans.dashboard.publish import publish_dashboard
from trackflow.plans.fixes import LATITUDE
from trackflow.plans.gold.models import stage_sightings
from trackflow.plans.gold.quality import (
    QualityGateError,
    enforce_quality_gate,
    run_checks,
)
from trackflow.plans.runs.alerts import ALERT_RATE, evaluate_alerts, get_latest_runs
from trackflow.plans.runs.onboarding import onboard_species
from trackflow.plans.runs.scoring import WEEKLY_EXPERIMENT, run_scoring
from trackflow.plans.runs.storage import Storage
from trackflow.plans.runs.weekly import STAGES, OutdatedRunError, WeeklyRun
from trackflow.plans.silver.extras import refresh_species_tables
from trackflow.plans.silver.merge import merge_feed
from trackflow.plans.silver.publishing import FORMATS, publish_fixes
from trackflow.plans.silver.refresh import refresh_clean_table
from trackflow.plans.silver.retry import retry_failed_species
from trackflow.plans.silver.table import conform_external_tables
from trackflow.queries import discover_queries
from trackflow.session import build_session, create_local_dataframe
from trackflow.sources.archive import RawArchive
from trackflow.sources.catalog import CatalogError, SourceCatalog
from trackflow.sources.dataset import load
from trackflow.sources.landing import LandingZone
from trackflow.sources.web_service import HttpTransport
from trackflow.streaming.cleaning import LiveCleanTable
from trackflow.streaming.job import StreamingJob, read_feed
from trackflow.streaming.positions import LiveCorridorAlerts, LiveLastPositions
from trackflow.streaming.quality import LiveFeedQuality
from trackflow.streaming.tracks import LiveMovements, LiveSessions, LiveWeeklyPositions

logger = logging.getLogger(__name__)

EXIT_BLOCKED = 3

# The live jobs that need nothing but a folder of their own.
_SIMPLE_STREAMING_JOBS = {
    "movements": LiveMovements,
    "weeks": LiveWeeklyPositions,
    "sessions": LiveSessions,
    "positions": LiveLastPositions,
}


def _build_inputs(spark: SparkSession, args: argparse.Namespace) -> Inputs:
    transport = None
    if args.service_url:
        login = os.environ["TRACKFLOW_USERNAME"], os.environ["TRACKFLOW_PASSWORD"]
        transport = HttpTransport(args.service_url, *login)
    exports = dict(args.export) if args.export else None
    edited = SourceCatalog.read(spark, args.catalog) if args.catalog else None
    return Inputs(spark, args.data, transport, exports, args.connections, edited)


def _scoring_config(args: argparse.Namespace) -> Scoring:
    return Scoring(args.window, args.deviations, args.min_fixes)


def _resolve_species(storage: Storage, args: argparse.Namespace) -> list[str]:
    if args.catalog:
        return list_catalog_species(
            SourceCatalog.read(storage.spark, args.catalog).species
        )
    return list_catalog_species(load(storage.spark, args.data, "species_catalog"))


def _raw_source(storage: Storage, args: argparse.Namespace) -> LandingZone | RawArchive:
    return RawArchive(storage.spark, args.archive) if args.archive else storage.landing


def _read_selected_fixes(storage: Storage, args: argparse.Namespace) -> DataFrame:
    return storage.clean.read(args.species and zip(args.species))


def weekly(storage: Storage, args: argparse.Namespace) -> DataFrame:
    """Run or resume all stages for one date."""
    run = WeeklyRun(
        _build_inputs(storage.spark, args), storage, args.date, _scoring_config(args)
    )
    run.start(args.last_stage, retry_delay_seconds=args.retry_delay)
    return run.stage_summary()


def ingest(storage: Storage, args: argparse.Namespace) -> DataFrame:
    """Land the records of every configured source."""
    return run_ingest(
        _build_inputs(storage.spark, args), storage.landing_root, datetime.now(UTC)
    )


def clean(storage: Storage, args: argparse.Namespace) -> DataFrame:
    """Replace each species' clean rows with its newest raw day, and log the outcomes."""
    species = args.species or _resolve_species(storage, args)
    outcomes = refresh_clean_table(
        _raw_source(storage, args), storage.clean, species, args.date
    )
    return storage.cleaning_log.append(outcomes)


def retry(storage: Storage, args: argparse.Namespace) -> DataFrame:
    """Clean the species that are logged as failed again, from their newest readable day."""
    raw = _raw_source(storage, args)
    return retry_failed_species(
        raw, storage.clean, storage.cleaning_log, args.date, args.species
    )


def widen(storage: Storage, args: argparse.Namespace) -> DataFrame:
    """Clean an archive into a table per species, with a typed column for every further field."""
    archive = RawArchive(storage.spark, args.archive)
    tables = storage.species_tables
    species = args.species or _resolve_species(storage, args)
    failures = refresh_species_tables(archive, tables, species, args.date)
    rows = [(s, tables.table(s).root, *failures.get(s, (None, None))) for s in species]
    schema = (
        "species string, table_root string, error_code string, error_message string"
    )
    return create_local_dataframe(storage.spark, rows, schema)


def publish(storage: Storage, args: argparse.Namespace) -> None:
    """Publish the clean table as plain files at a fixed path and under a fixed SQL name."""
    fixes = _read_selected_fixes(storage, args)
    edition = publish_fixes(
        fixes, args.name, args.path, args.format, individuals=args.individuals
    )
    logger.info("Published edition %d of %s in %s", edition, args.name, args.path)


def catalog(storage: Storage, args: argparse.Namespace) -> None:
    """Write the catalog and the rosters as text, to be edited and passed as --catalog."""
    if args.catalog:
        SourceCatalog.read(storage.spark, args.catalog).write(args.folder)
    else:
        SourceCatalog.of_dataset(storage.spark, args.data).write(args.folder)


def onboard(storage: Storage, args: argparse.Namespace) -> DataFrame:
    """Fetch, land and clean only the given species, leaving all others alone."""
    inputs = _build_inputs(storage.spark, args)
    now = datetime.now(UTC)
    return onboard_species(
        inputs, args.species, storage.landing_root, storage.clean, now
    )


def adopt(storage: Storage, args: argparse.Namespace) -> DataFrame:
    """Take over existing clean tables, replacing the stored rows of their species."""
    tables = [storage.spark.read.load(path, format=args.format) for path in args.tables]
    storage.clean.replace_partitions(conform_external_tables(*tables))
    return storage.clean.read().groupBy("species").count()


def merge(storage: Storage, args: argparse.Namespace) -> DataFrame:
    """Merge the feed of new, late and corrected fixes into the clean table."""
    feed = load(storage.spark, args.data, "fix_feed")
    return (
        merge_feed(storage.clean, feed, args.date)
        .groupBy("species", "merge_action")
        .count()
    )


def model(storage: Storage, args: argparse.Namespace) -> DataFrame:
    """Rebuild the models and check them."""
    storage.gold.build(storage.clean.read())
    checks = run_checks(
        stage_sightings(storage.clean.read()), _resolve_species(storage, args)
    )
    enforce_quality_gate(checks)
    return checks


def score(storage: Storage, args: argparse.Namespace) -> DataFrame:
    """Score every animal against its corridor, log the run and list the flagged animals."""
    run_id = run_scoring(
        _read_selected_fixes(storage, args),
        storage.log,
        _scoring_config(args),
        args.experiment,
    )
    return storage.log.attachment(run_id, "anomalies").orderBy(
        "dtw_distance", ascending=False
    )


def alert(storage: Storage, args: argparse.Namespace) -> DataFrame:
    """Judge the latest logged run of every experiment."""
    verdicts = evaluate_alerts(get_latest_runs(storage.log.runs()), args.alert_rate)
    return verdicts.select("experiment", "run_id", "species", "verdict", "message")


def dashboard(storage: Storage, args: argparse.Namespace) -> DataFrame:
    """Store the datasets that the map reads."""
    fixes = _read_selected_fixes(storage, args)
    return publish_dashboard(
        fixes, storage.dashboard_root, args.individuals, storage.database
    )


def _build_streaming_job(storage: Storage, args: argparse.Namespace) -> StreamingJob:
    root = storage.live_root(args.job)
    if args.job == "clean":
        return LiveCleanTable(RawArchive(storage.spark, args.inbox), root)
    if args.job == "alerts":
        return LiveCorridorAlerts(build_corridor(storage.clean.read(), LATITUDE), root)
    if args.job == "quality":
        if not args.data:
            raise SystemExit(
                "The quality job needs --data, for the list of accepted species"
            )
        return LiveFeedQuality(storage.spark, root, _resolve_species(storage, args))
    return _SIMPLE_STREAMING_JOBS[args.job](storage.spark, root)


def stream(storage: Storage, args: argparse.Namespace) -> DataFrame:
    """Keep one live table current from an inbox of feed files or, for clean, of raw files."""
    job = _build_streaming_job(storage, args)
    if args.job == "clean":
        arriving = job.archive.stream_files(args.files_per_batch)
    else:
        arriving = read_feed(storage.spark, args.inbox, args.files_per_batch)
    trigger = {"processingTime": args.every} if args.every else {}
    job.start(arriving, **trigger).awaitTermination()
    return job.read()


def query(storage: Storage, args: argparse.Namespace) -> DataFrame:
    """Run a ready-made query on the dataset and store its result."""
    result = storage.query_result(args.name)
    result.overwrite(discover_queries()[args.name](storage.spark, args.data))
    logger.info("Stored %s in %s", args.name, *result.folders()[()])
    return result.read()


def sql(storage: Storage, args: argparse.Namespace) -> DataFrame:
    """Run a SQL query on the models: sightings, movements and weekly_report."""
    storage.gold.publish(storage.clean.read())
    return storage.spark.sql(args.statement)


def obsolete(storage: Storage, args: argparse.Namespace) -> None:
    """List the folders that only old versions of the clean table and the models still use."""
    for table in (storage.clean, storage.gold.movements, storage.gold.weekly_report):
        for folder in table.obsolete_folders(args.keep_versions):
            print(folder)


def _add_data_option(parser: argparse.ArgumentParser, required: bool = True) -> None:
    parser.add_argument("--data", required=required, help="dataset folder")
    parser.add_argument(
        "--catalog", help="folder of a text catalog, in place of the dataset's"
    )


def _add_archive_option(
    parser: argparse.ArgumentParser, required: bool = False
) -> None:
    parser.add_argument(
        "--archive", required=required, help="read this archive of JSON arrays"
    )


def _add_species_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--species", nargs="+", help="only these species (default: all)"
    )


def _add_date_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--date",
        type=date.fromisoformat,
        default=datetime.now(UTC).date(),
        help="run date (default: today in UTC)",
    )


def _add_source_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--service-url", help="fetch from here, not from recorded answers"
    )
    parser.add_argument(
        "--connections", type=int, default=8, help="requests open at a time"
    )
    parser.add_argument(
        "--export",
        nargs=2,
        action="append",
        metavar=("SPECIES", "PATH"),
        help="read these CSV files, not the recorded exports",
    )


def _add_scoring_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--window", type=int, default=DEFAULT_SCORING_CONFIG.window)
    parser.add_argument(
        "--deviations", type=float, default=DEFAULT_SCORING_CONFIG.deviations
    )
    parser.add_argument(
        "--min-fixes", type=int, default=DEFAULT_SCORING_CONFIG.min_fixes
    )


def _build_parser() -> argparse.ArgumentParser:
    main_parser = argparse.ArgumentParser(prog="trackflow", description=__doc__)
    subcommands = main_parser.add_subparsers(required=True)

    def subcommand(
        command: Callable, *shared_options: Callable
    ) -> argparse.ArgumentParser:
        parser = subcommands.add_parser(command.__name__, help=command.__doc__)
        parser.set_defaults(command=command)
        parser.add_argument(
            "--root", required=True, help="folder that holds the stored tables"
        )
        parser.add_argument(
            "--table-format", default="parquet", help="of clean table and models"
        )
        parser.add_argument(
            "--database", help="keep views of the tables in this catalog database"
        )
        for add_options in shared_options:
            add_options(parser)
        return parser

    parser = subcommand(
        weekly,
        _add_data_option,
        _add_date_option,
        _add_source_options,
        _add_scoring_options,
    )
    parser.add_argument("--last-stage", choices=STAGES, default=STAGES[-1])
    parser.add_argument("--retry-delay", type=float, default=300, metavar="SECONDS")

    subcommand(ingest, _add_data_option, _add_source_options)
    subcommand(
        clean,
        _add_data_option,
        _add_date_option,
        _add_species_option,
        _add_archive_option,
    )
    subcommand(retry, _add_date_option, _add_species_option, _add_archive_option)
    parser = subcommand(widen, _add_data_option, _add_date_option, _add_species_option)
    _add_archive_option(parser, required=True)

    parser = subcommand(publish, _add_species_option)
    parser.add_argument("name", help="the SQL name")
    parser.add_argument("path", help="the folder that readers open")
    parser.add_argument("--format", choices=FORMATS, default=FORMATS[0])
    parser.add_argument(
        "--individuals", nargs="+", help="only these names (default: all)"
    )

    subcommand(catalog, _add_data_option).add_argument(
        "folder", help="where to write the text"
    )
    parser = subcommand(onboard, _add_data_option, _add_source_options)
    parser.add_argument(
        "--species", nargs="+", required=True, help="the species to bring in"
    )

    subcommand(model, _add_data_option)
    parser = subcommand(score, _add_scoring_options, _add_species_option)
    parser.add_argument("--experiment", default=WEEKLY_EXPERIMENT)
    subcommand(alert).add_argument("--alert-rate", type=float, default=ALERT_RATE)
    subcommand(merge, _add_data_option, _add_date_option)
    parser = subcommand(dashboard, _add_species_option)
    parser.add_argument(
        "--individuals", nargs="+", help="the names in the opening view"
    )

    parser = subcommand(adopt)
    parser.add_argument("tables", nargs="+", metavar="PATH")
    parser.add_argument(
        "--format", default="parquet", help="any source that Spark can read"
    )

    parser = subcommand(stream)
    _add_data_option(parser, required=False)
    parser.add_argument(
        "job", choices=["clean", *_SIMPLE_STREAMING_JOBS, "alerts", "quality"]
    )
    parser.add_argument(
        "--inbox", required=True, help="folder in which new files appear"
    )
    parser.add_argument("--files-per-batch", type=int, default=1_000)
    parser.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )

    parser = subcommand(query, _add_data_option)
    parser.add_argument("name", choices=sorted(discover_queries()), metavar="NAME")
    subcommand(sql).add_argument("statement")
    subcommand(obsolete).add_argument("--keep-versions", type=int, default=2)
    return main_parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand and print its summary. A blocked run exits with ``EXIT_BLOCKED``."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("trackflow").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        summary = args.command(
            Storage(spark, args.root, args.table_format, args.database), args
        )
    except (QualityGateError, OutdatedRunError, CatalogError) as error:
        logger.error("%s", error)
        return EXIT_BLOCKED
    if summary is not None:
        summary.show(50, truncate=False)
    return 0
