"""Combine the feed, its backups and the CSV files into one DataFrame of raw records."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe import rules
from riskframe.functions.cleaning import source_or_channel
from riskframe.schemas import EVENT_FIELDS
from riskframe.sources.feed_log import FeedLog
from riskframe.sources.snapshots import parse_snapshot_records
from riskframe.storage.scratch import materialize

# Sort key for ingestion order: feed records first, then CSV records.
COLLECTION_ORDER = ("channel", "batch_id", "record_no")


def _with_channel(records: DataFrame, channel: str, batch_id_col: str) -> DataFrame:
    key_cols = (
        F.lit(channel).alias("channel"),
        F.col(batch_id_col).alias("batch_id"),
        "record_no",
    )
    source = source_or_channel(F.col("source"), F.col("channel"))
    return records.select(*key_cols, *EVENT_FIELDS).withColumn("source", source)


def collect_feed_records(
    responses: DataFrame,
    snapshots: DataFrame,
    max_attempts: int = rules.ATTEMPTS_PER_PAGE,
) -> DataFrame:
    """Return each pull's live records, falling back to its backup unless every page was read.

    ``origin`` is either ``'live'`` or ``'backup'``. A pull never mixes the two.
    """
    feed = FeedLog(responses, max_attempts=max_attempts)
    failed_pulls = feed.outcomes().filter(F.col("outcome") != "live")
    live_records = feed.records(live_only=True).drop("page")
    backup_records = parse_snapshot_records(
        snapshots.join(failed_pulls, "pull_id", "left_semi")
    )
    return live_records.withColumn("origin", F.lit("live")).unionByName(
        backup_records.withColumn("origin", F.lit("backup"))
    )


def compare_attempt_limits(
    responses: DataFrame, snapshots: DataFrame, attempt_limits: Sequence[int]
) -> DataFrame:
    """Summarize pull outcomes, wait time and record counts for each per-page attempt limit."""
    backup_counts = materialize(
        parse_snapshot_records(snapshots).groupBy("pull_id").count()
    )
    outcome = F.col("outcome")

    def summarize_pulls(max_attempts: int) -> DataFrame:
        feed = FeedLog(responses, max_attempts=max_attempts)
        pulls = feed.outcomes().join(feed.live_record_counts(), "pull_id", "left")
        return pulls.join(backup_counts, "pull_id", "left").agg(
            F.lit(max_attempts).alias("max_attempts"),
            *(
                F.count_if(outcome == name).alias(f"{name}_pulls")
                for name in ("live", "page_failed", "health_failed")
            ),
            *(
                F.sum(metric).alias(metric)
                for metric in ("failed_attempts", "wait_seconds")
            ),
            F.sum("records").alias("live_records"),
            F.sum(F.when(outcome != "live", F.col("count"))).alias("backup_records"),
        )

    return reduce(DataFrame.union, map(summarize_pulls, attempt_limits)).fillna(0)


def collect_records(
    responses: DataFrame,
    snapshots: DataFrame,
    csv_records: DataFrame,
    max_attempts: int = rules.ATTEMPTS_PER_PAGE,
) -> DataFrame:
    """Union feed and CSV records without deduplicating, keyed by :data:`COLLECTION_ORDER`."""
    feed_records = collect_feed_records(responses, snapshots, max_attempts)
    feed_df = _with_channel(feed_records, rules.FEED_CHANNEL, "pull_id")
    csv_df = _with_channel(csv_records, rules.CSV_CHANNEL, "file_id")
    return feed_df.unionByName(csv_df)
