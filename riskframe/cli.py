"""Command-line interface to ingest, rescore, query results, and run batch or streaming jobs."""

import inspect
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from urllib.parse import urljoin

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe import rules
from riskframe.operators.find import find_companies, find_company, find_events
from riskframe.operators.search import SEARCH_KEYS
from riskframe.plans.ingest import IngestInputs, run_ingest
from riskframe.plans.publish import publish_overview, publish_scores
from riskframe.plans.results import ResultStore
from riskframe.queries.catalog import get_jobs
from riskframe.reports.ratings import top_companies
from riskframe.schemas import TABLES
from riskframe.session import get_session
from riskframe.sources.deliveries import watch_deliveries
from riskframe.sources.feed_client import FeedClient
from riskframe.storage import files
from riskframe.streaming.confirmation import CrossChannelConfirmationJob
from riskframe.streaming.events import BestEventsJob, HighRiskAlertsJob, LiveProfilesJob
from riskframe.streaming.intake import CsvIngestJob, RecordIngestJob
from riskframe.streaming.monitors import (
    CompanyEpisodesJob,
    FeedHealthJob,
    WeeklyCategoryRiskJob,
)

log = logging.getLogger(__name__)

# Streaming job name -> (job class, input table name).
_STREAM_SPECS = {
    "csv": (CsvIngestJob, "csv_files"),
    "records": (RecordIngestJob, "raw_events"),
    "events": (BestEventsJob, "raw_events"),
    "profiles": (LiveProfilesJob, "raw_events"),
    "alerts": (HighRiskAlertsJob, "raw_events"),
    "confirmations": (CrossChannelConfirmationJob, "raw_events"),
    "weeks": (WeeklyCategoryRiskJob, "stored_events"),
    "episodes": (CompanyEpisodesJob, "stored_events"),
    "health": (FeedHealthJob, "feed_responses"),
}


def _open_results(spark: SparkSession, args: Namespace) -> ResultStore:
    return ResultStore(spark, args.results, args.event_format)


def _ingest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Collect, clean and score events, replacing earlier results."""
    if bool(args.tables) == bool(args.feed_url or args.backup or args.csv):
        raise ValueError(
            "give either --tables, or any of --feed-url, --backup and --csv"
        )

    def load_inputs() -> IngestInputs:
        if args.tables:
            return IngestInputs.from_tables(spark, args.tables, args.attempts)
        health_url = args.health_url or urljoin(args.feed_url or "", "/health")
        sources = (args.feed_url, health_url, args.backup, args.csv)
        return IngestInputs.from_sources(
            spark, *sources, FeedClient(max_attempts=args.attempts)
        )

    results = _open_results(spark, args)
    return run_ingest(
        load_inputs, results, args.as_of, resume=args.resume, top_k=args.top_k
    )


def _rescore_events(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rescore the saved clean events and show the highest-risk companies."""
    results = _open_results(spark, args)
    profiles = publish_scores(results.clean_events(), results, args.as_of, args.top_k)
    publish_overview(profiles, results)
    return top_companies(profiles)


def _search_companies(spark: SparkSession, args: Namespace) -> DataFrame:
    """Search the saved profiles."""
    results = _open_results(spark, args)
    return find_companies(
        results.profiles(),
        results.scored_events(),
        risk_level=args.risk_level,
        country=args.country,
        minimum_score=args.minimum_score,
        limit=args.limit,
    )


def _get_company_profile(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show one company's saved profile."""
    profile = find_company(_open_results(spark, args).profiles(), args.name)
    if profile.isEmpty():
        raise ValueError(f"no company matches {args.name!r}")
    return profile


def _events(spark: SparkSession, args: Namespace) -> DataFrame:
    """Search the saved scored events. Requires at least two filters."""
    return find_events(
        _open_results(spark, args).scored_events(),
        company=args.company,
        category=args.category,
        min_score=args.min_score,
        country=args.country,
        start_date=args.start_date,
        end_date=args.end_date,
    ).drop(*SEARCH_KEYS)


def _run_job(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a built-in job on a folder of input tables."""
    job = get_jobs()[args.job]
    if not args.output:
        return job(spark, args.tables)
    if "output" not in inspect.signature(job).parameters:
        raise ValueError(
            f"{args.job} has no outputs of its own; use --save to keep its result"
        )
    return job(spark, args.tables, output=args.output)


def _watch(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a streaming job on the files that have arrived in a folder since its last run."""
    job_class, table = _STREAM_SPECS[args.job]
    if table == "csv_files":
        stream = watch_deliveries(spark, args.inbox)
    else:
        stream = spark.readStream.schema(TABLES[table]).parquet(args.inbox)
    job = job_class(spark, args.folder)
    if args.every:
        job.start(stream, processingTime=f"{args.every} seconds").awaitTermination()
    else:
        job.catch_up(stream)
    return job.result()


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="riskframe", description="Company risk profiles on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, uses_results: bool = True
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        subparser.add_argument(
            "--rows", type=int, default=100, help="how many rows to print"
        )
        subparser.add_argument(
            "--save", metavar="FOLDER", help="save all rows as Parquet instead"
        )
        if uses_results:
            subparser.add_argument("results", help="the folder of published results")
            subparser.add_argument(
                "--event-format", choices=["parquet", "json"], default="parquet"
            )
        return subparser

    ingest = add_command("ingest", _ingest)
    ingest.add_argument(
        "--tables", metavar="FOLDER", help="archived pulls, backups and CSV files"
    )
    ingest.add_argument("--feed-url", help="the live paged feed")
    ingest.add_argument(
        "--health-url", help="its health check; by default /health on its host"
    )
    ingest.add_argument(
        "--backup", metavar="FILE", help="a JSON array to use if the feed fails"
    )
    ingest.add_argument(
        "--csv", metavar="PATH", action="append", default=[], help="CSV files"
    )
    ingest.add_argument(
        "--attempts", type=int, default=rules.ATTEMPTS_PER_PAGE, help="per page"
    )
    ingest.add_argument(
        "--resume", action="store_true", help="go on from saved clean events"
    )
    for scoring in (ingest, add_command("rescore", _rescore_events)):
        scoring.add_argument(
            "--as-of", default=rules.DEFAULT_AS_OF, help="a date; '' means today"
        )
        scoring.add_argument(
            "--top-k", type=int, default=rules.TOP_EVENTS, help="events averaged"
        )

    companies = add_command("companies", _search_companies)
    companies.add_argument("--risk-level")
    companies.add_argument("--country")
    companies.add_argument("--minimum-score", type=float)
    companies.add_argument("--limit", type=int, default=rules.DEFAULT_COMPANY_LIMIT)

    add_command("company", _get_company_profile).add_argument("name")

    events = add_command("events", _events)
    for option in (
        "--company",
        "--category",
        "--country",
        "--start-date",
        "--end-date",
    ):
        events.add_argument(option)
    events.add_argument("--min-score", type=float)

    run = add_command("run", _run_job, uses_results=False)
    run.add_argument(
        "job", choices=get_jobs(), metavar="job", help="one of: %(choices)s"
    )
    run.add_argument("tables", help="the folder of input tables")
    run.add_argument(
        "--output", metavar="FOLDER", help="where the job keeps what it publishes"
    )

    watch = add_command("watch", _watch, uses_results=False)
    watch.add_argument("job", choices=_STREAM_SPECS)
    watch.add_argument(
        "inbox", help="the watched folder: CSV files for 'csv', otherwise Parquet"
    )
    watch.add_argument(
        "folder", help="where the job keeps its outputs and its checkpoint"
    )
    watch.add_argument(
        "--every", type=int, metavar="SECONDS", help="keep running at this interval"
    )
    return parser


def _print_result(result: DataFrame, max_rows: int) -> None:
    lines = result.select(F.to_json(F.struct("*"), files.JSON_OPTIONS)).take(
        max_rows + 1
    )
    for (line,) in lines[:max_rows]:
        print(line)
    if len(lines) > max_rows:
        log.warning("only the first %d rows are shown; see --rows and --save", max_rows)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("riskframe").setLevel(logging.INFO)
    try:
        result = args.handler(get_session(), args)
    except (ValueError, FileNotFoundError, FileExistsError) as error:
        print(f"riskframe: {error}", file=sys.stderr)
        return 1
    if args.save:
        result.write.parquet(args.save)
    else:
        _print_result(result, args.rows)
    return 0
