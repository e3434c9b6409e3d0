"""Ingest feed pulls and CSV files to produce rejects, events, profiles and a run summary."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, fields
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe import rules, schemas
from riskframe.functions.dates import parse_as_of_date
from riskframe.plans.publish import (
    RecordCounts,
    publish_clean,
    publish_overview,
    publish_scores,
)
from riskframe.plans.results import ResultStore
from riskframe.session import run_concurrently
from riskframe.sources.collect import COLLECTION_ORDER, collect_records
from riskframe.sources.csv_files import csv_records, read_csv_records
from riskframe.sources.deliveries import filter_existing_paths
from riskframe.sources.feed_client import FeedClient
from riskframe.sources.live_feed import fetch_responses
from riskframe.sources.snapshots import read_snapshot_files
from riskframe.sources.tables import read_table
from riskframe.storage import files
from riskframe.storage.scratch import short_lived_tables

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestInputs:
    """Inputs to an ingest run: feed responses, feed backup snapshots and CSV records."""

    responses: DataFrame
    snapshots: DataFrame
    csv_records: DataFrame
    max_attempts: int = rules.ATTEMPTS_PER_PAGE

    @classmethod
    def from_tables(
        cls,
        spark: SparkSession,
        data_dir: str,
        max_attempts: int = rules.ATTEMPTS_PER_PAGE,
    ) -> "IngestInputs":
        """Read the inputs from the archived tables in ``data_dir``."""
        return cls(
            read_table(spark, data_dir, "feed_responses"),
            read_table(spark, data_dir, "feed_snapshots"),
            csv_records(read_table(spark, data_dir, "csv_files", spread=True)),
            max_attempts,
        )

    @classmethod
    def from_sources(
        cls,
        spark: SparkSession,
        feed_url: str | None = None,
        health_url: str | None = None,
        backup_path: str | None = None,
        csv_paths: Sequence[str] = (),
        client: FeedClient | None = None,
    ) -> "IngestInputs":
        """Eagerly pull the live feed once, and read its backup file and the CSV files.

        Without a ``feed_url``, the feed is treated as unavailable and the backup is used.
        """
        client = client or FeedClient()
        pull = spark.range(1, numPartitions=1).toDF("pull_id")
        if feed_url:
            urls = {"url": F.lit(feed_url), "health_url": F.lit(health_url or feed_url)}
            responses = fetch_responses(pull.withColumns(urls), client)
        else:
            failed_health_check = pull.withColumn(
                "page", F.lit(rules.HEALTH_CHECK_PAGE)
            )
            empty_responses = files.create_empty_df(
                spark, schemas.TABLES["feed_responses"]
            )
            responses = empty_responses.unionByName(
                failed_health_check, allowMissingColumns=True
            )
        backup_paths = filter_existing_paths(
            spark, [backup_path] if backup_path else []
        )
        if backup_paths and len(spark.read.text(backup_paths).inputFiles()) > 1:
            raise ValueError(
                f"a pull has one backup file, but {backup_path} holds several"
            )
        backup = read_snapshot_files(spark, backup_paths)
        snapshots = backup.withColumn("pull_id", F.lit(0).cast("bigint"))
        return cls(
            responses,
            snapshots,
            read_csv_records(spark, csv_paths),
            client.max_attempts,
        )

    def records(self) -> DataFrame:
        """Return the raw records from the feed and CSV channels."""
        return collect_records(
            self.responses, self.snapshots, self.csv_records, self.max_attempts
        )


def collect_and_clean(inputs: IngestInputs, results: ResultStore) -> RecordCounts:
    """Run the cleaning stage: collect raw records, then write the rejects and clean events."""
    results.write_progress({"status": "started"})
    with short_lived_tables():
        counts = publish_clean(inputs.records(), results, COLLECTION_ORDER)
    results.write_progress({"status": "cleaned", **asdict(counts)})
    return counts


def _load_saved_counts(results: ResultStore) -> RecordCounts | None:
    """Return the previous cleaning stage's counts, if it finished and its outputs are complete."""
    progress = results.progress()
    cleaning_finished = progress.get("status") in ("cleaned", "completed")
    if not (cleaning_finished and results.is_complete("rejects", "clean_events")):
        return None
    return RecordCounts(*(progress[field.name] for field in fields(RecordCounts)))


def run_ingest(
    get_inputs: Callable[[], IngestInputs],
    results: ResultStore,
    as_of: date | str | None = rules.DEFAULT_AS_OF,
    *,
    resume: bool = False,
    top_k: int = rules.TOP_EVENTS,
) -> DataFrame:
    """Run the ingest, replacing earlier results, and return its one-row summary.

    With ``resume``, if an earlier run finished writing its clean events, they are reused for
    scoring and ``get_inputs`` is never called. An empty ``as_of`` means today in UTC.
    """
    spark = results.spark
    as_of_date = parse_as_of_date(as_of)
    counts = _load_saved_counts(results) if resume else None
    if counts is None:
        counts = collect_and_clean(get_inputs(), results)
    else:
        log.info("resuming from the saved clean events")
        results.write_progress({"status": "cleaned", **asdict(counts)})

    profiles = publish_scores(results.clean_events(), results, as_of_date, top_k)
    company_count, _ = run_concurrently(
        spark, profiles.count, lambda: publish_overview(profiles, results)
    )

    totals = {**asdict(counts), "companies_processed": company_count}
    results.write_progress(
        {"status": "completed", "as_of": as_of_date.isoformat(), **totals}
    )
    log.info("ingest completed as of %s: %s", as_of_date, totals)
    return spark.range(1, numPartitions=1).select(
        F.lit("completed").alias("status"),
        *(F.lit(total).cast("bigint").alias(name) for name, total in totals.items()),
    )
