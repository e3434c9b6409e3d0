"""Backfills that replay the input tables through the streaming jobs in micro-batches.

These runs write to scratch storage. For a long-running job with persistent output, pass a
directory to one of the classes in :mod:`riskframe.streaming`, or use the ``watch`` command.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe import rules
from riskframe.queries import inputs
from riskframe.sources.tables import read_table
from riskframe.storage.scratch import new_scratch_path
from riskframe.streaming.confirmation import CrossChannelConfirmationJob, union_channels
from riskframe.streaming.events import BestEventsJob, HighRiskAlertsJob, LiveProfilesJob
from riskframe.streaming.intake import CsvIngestJob, RecordIngestJob
from riskframe.streaming.monitors import (
    CompanyEpisodesJob,
    FeedHealthJob,
    SearchDigestsJob,
    WeeklyCategoryRiskJob,
)
from riskframe.streaming.replay import Replay


def stream_validate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate incoming records and route each to the valid or rejected output."""
    job = RecordIngestJob(spark, new_scratch_path(spark, "intake"))
    return Replay.of_table(inputs.read_raw_events(spark, data_dir)).run(job)


def stream_csv_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each CSV file in a watched directory exactly once, and count its records."""
    job = CsvIngestJob(spark, new_scratch_path(spark, "intake"))
    return Replay.of_files(read_table(spark, data_dir, "csv_files", spread=True)).run(
        job
    )


def stream_best_event_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the highest-ranked record for each event as records arrive."""
    job = BestEventsJob(spark, new_scratch_path(spark, "events"))
    return Replay.of_table(inputs.read_raw_events(spark, data_dir)).run(job)


def stream_company_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the company profiles as records arrive."""
    job = LiveProfilesJob(spark, new_scratch_path(spark, "profiles"))
    return Replay.of_table(inputs.read_raw_events(spark, data_dir)).run(job)


def stream_high_risk_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert for each event that is scored as high risk on arrival."""
    job = HighRiskAlertsJob(spark, new_scratch_path(spark, "alerts"))
    return Replay.of_table(inputs.read_raw_events(spark, data_dir)).run(job)


def stream_cross_channel_confirmation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the feed records confirmed by a CSV record within one day."""
    replay = Replay.of_table(inputs.read_raw_events(spark, data_dir))
    feed_stream, csv_stream = (
        replay.stream().filter(F.col("channel") == channel)
        for channel in (rules.FEED_CHANNEL, rules.CSV_CHANNEL)
    )
    job = CrossChannelConfirmationJob(spark, new_scratch_path(spark, "confirmations"))
    return replay.run(job, union_channels(feed_stream, csv_stream))


def stream_weekly_category_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each category's volume and severity over sliding seven-day windows."""
    job = WeeklyCategoryRiskJob(spark, new_scratch_path(spark, "weeks"))
    return Replay.of_table(
        inputs.read_stored_events(spark, data_dir).drop("description")
    ).run(job)


def stream_company_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each company's events into episodes separated by inactivity gaps."""
    job = CompanyEpisodesJob(spark, new_scratch_path(spark, "episodes"))
    return Replay.of_table(
        inputs.read_stored_events(spark, data_dir).drop("description")
    ).run(job)


def stream_saved_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a daily digest of each saved search's matches as events arrive."""
    searches = read_table(spark, data_dir, "event_searches")
    job = SearchDigestsJob(spark, new_scratch_path(spark, "digests"), searches)
    return Replay.of_table(
        inputs.read_stored_events(spark, data_dir).drop("description")
    ).run(job)


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed feed requests per hour and failure type."""
    job = FeedHealthJob(spark, new_scratch_path(spark, "health"))
    return Replay.of_table(read_table(spark, data_dir, "feed_responses")).run(job)
