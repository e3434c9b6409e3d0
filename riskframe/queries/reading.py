"""Jobs that parse feed responses, backup snapshots and CSV deliveries."""

import logging

from pyspark.sql import DataFrame, SparkSession

from riskframe.plans.ingest import IngestInputs
from riskframe.queries import inputs
from riskframe.reports.duplicates import compare_backups, find_duplicate_deliveries
from riskframe.rules import ATTEMPTS_PER_PAGE
from riskframe.sources.collect import compare_attempt_limits, collect_feed_records
from riskframe.sources.csv_files import csv_records
from riskframe.sources.feed_log import FeedLog
from riskframe.sources.snapshots import split_snapshots, find_unreadable_snapshots
from riskframe.sources.tables import read_table
from riskframe.storage.scratch import materialize

log = logging.getLogger(__name__)


def scan_paged_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw records from the pages fetched by each feed pull."""
    return FeedLog(read_table(spark, data_dir, "feed_responses")).records()


def feed_pull_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome, retry count and wait time of each feed pull."""
    return FeedLog(read_table(spark, data_dir, "feed_responses")).outcomes()


def feed_attempt_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare live record counts and wait times for one, two and three attempts per page."""
    responses = read_table(spark, data_dir, "feed_responses")
    snapshots = read_table(spark, data_dir, "feed_snapshots", spread=True)
    return compare_attempt_limits(responses, snapshots, range(1, ATTEMPTS_PER_PAGE + 1))


def scan_feed_snapshots(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse raw records from the feed snapshots, skipping and reporting unreadable snapshots."""
    snapshots = read_table(spark, data_dir, "feed_snapshots", spread=True)
    records, unreadable_snapshots = split_snapshots(snapshots)
    inputs.report_skipped(unreadable_snapshots, "unreadable_backups", output)
    return records


def unreadable_backups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshots that are unusable for failover, with the reason for each."""
    return find_unreadable_snapshots(read_table(spark, data_dir, "feed_snapshots"))


def scan_feed_failover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pull's records, tagged by origin (live pages or backup snapshot)."""
    return collect_feed_records(
        read_table(spark, data_dir, "feed_responses"),
        read_table(spark, data_dir, "feed_snapshots"),
    )


def redelivered_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate CSV deliveries by content, regardless of file name."""
    return find_duplicate_deliveries(read_table(spark, data_dir, "csv_files"))


def scan_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw records from the delivered CSV files."""
    return csv_records(read_table(spark, data_dir, "csv_files", spread=True))


def collect_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw records from both channels, falling back to snapshots for failed pulls."""
    raw_df = materialize(IngestInputs.from_tables(spark, data_dir).records())
    log.info("received %d records", raw_df.count())
    return raw_df


def snapshot_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift between each live pull and its backup snapshot."""
    snapshots = read_table(spark, data_dir, "feed_snapshots", spread=True)
    return compare_backups(read_table(spark, data_dir, "feed_responses"), snapshots)
