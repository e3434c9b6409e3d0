"""Reports on duplicate events, reused IDs and discrepancies between deliveries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe import rules
from riskframe.functions.text import text_digest
from riskframe.operators.dedupe import (
    KEY_PARTS,
    best_report,
    report_sort_key,
    with_event_key,
)
from riskframe.operators.skew import join_skewed
from riskframe.schemas import EVENT_FIELDS
from riskframe.sources.feed_log import FeedLog
from riskframe.sources.snapshots import parse_snapshot_records
from riskframe.storage.scratch import materialize


def find_duplicate_events(valid_df: DataFrame) -> DataFrame:
    """Return events with multiple records, with their distinct ID count and publication range."""
    return (
        with_event_key(valid_df)
        .groupBy(*KEY_PARTS)
        .agg(
            (F.count("*") - 1).alias("duplicate_count"),
            F.count_distinct(F.nullif("event_id", F.lit(""))).alias(
                "distinct_event_ids"
            ),
            F.min("published_at").alias("first_published"),
            F.max("published_at").alias("last_published"),
        )
        .filter("duplicate_count > 0")
    )


def find_dropped_duplicates(valid_df: DataFrame) -> DataFrame:
    """Return each dropped duplicate with its surviving record and the ``decided_by`` rule."""
    ranking_cols = ("confidence", "severity", "published_at")
    comparison_cols = ("record_id", "channel", "event_id", "country", *ranking_cols)
    records = materialize(
        with_event_key(valid_df).select("event_key", *comparison_cols)
    )
    winners = (
        records.groupBy("event_key")
        .agg(
            best_report(*comparison_cols).alias("winner"), F.count("*").alias("reports")
        )
        .filter("reports > 1")
    )

    def differs_from_winner(field: str) -> Column:
        return F.col(field) != F.col("winner")[field]

    rule_exprs = (F.when(differs_from_winner(name), name) for name in ranking_cols)
    decided_by = F.coalesce(*rule_exprs, F.lit("first_received"))
    return (
        join_skewed(records, winners, ["event_key"], spread_by="record_id")
        .filter(differs_from_winner("record_id"))
        .select(
            "record_id",
            F.col("winner.record_id").alias("winner_id"),
            decided_by.alias("decided_by"),
            ((F.col("event_id") != "") & ~differs_from_winner("event_id")).alias(
                "same_event_id"
            ),
            differs_from_winner("channel").alias("cross_channel"),
            ((F.col("country") != "") & (F.col("winner.country") == "")).alias(
                "country_lost"
            ),
        )
    )


def find_reused_event_ids(valid_df: DataFrame) -> DataFrame:
    """Return the sender-assigned IDs that were used for more than one event."""
    return (
        with_event_key(valid_df.filter(F.col("event_id") != ""))
        .groupBy("event_id", "company_key", "event_key")
        .agg(F.count("*").alias("records"), F.min("record_id").alias("first_record_id"))
        .groupBy("event_id")
        .agg(
            F.sum("records").alias("record_count"),
            F.count("*").alias("event_count"),
            F.count_distinct("company_key").alias("company_count"),
            F.min("first_record_id").alias("first_record_id"),
        )
        .filter("event_count > 1")
    )


def compare_channels(valid_df: DataFrame) -> DataFrame:
    """Report which channels contain each event and how their highest-ranked records differ."""

    def best_record_for_channel(channel: str) -> Column:
        sort_key = F.when(F.col("channel") == channel, report_sort_key())
        return F.min_by(F.struct("record_id", "severity", "country"), sort_key)

    events = (
        with_event_key(valid_df)
        .groupBy("event_key", *KEY_PARTS)
        .agg(
            best_record_for_channel(rules.FEED_CHANNEL).alias("api"),
            best_record_for_channel(rules.CSV_CHANNEL).alias("csv"),
        )
    )
    api, csv = F.col("api"), F.col("csv")
    presence = (
        F.when(csv.isNull(), "api_only")
        .when(api.isNull(), "csv_only")
        .otherwise("both")
    )
    countries_differ = (
        (api.country != "") & (csv.country != "") & (api.country != csv.country)
    )
    return events.select(
        *KEY_PARTS,
        presence.alias("presence"),
        api.record_id.alias("api_record_id"),
        csv.record_id.alias("csv_record_id"),
        (api.severity - csv.severity).alias("severity_gap"),
        F.when(presence == "both", countries_differ).alias("country_conflict"),
    )


def find_duplicate_deliveries(csv_files: DataFrame) -> DataFrame:
    """Return one row per group of duplicate non-empty files, identified by its lowest file ID."""
    return (
        csv_files.filter(F.col("body") != "")
        .groupBy(text_digest("body").alias("content"))
        .agg(
            F.min("file_id").alias("first_file_id"),
            F.count("*").alias("deliveries"),
            F.count_distinct("file_name").alias("file_names"),
            F.min("delivered_at").alias("first_delivered"),
            F.max("delivered_at").alias("last_delivered"),
        )
        .filter("deliveries > 1")
        .drop("content")
    )


def compare_backups(responses: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Count the shared, live-only and snapshot-only records for each live pull.

    Records match if all nine raw fields are equal. Duplicates are matched one-to-one, as in a
    multiset intersection.
    """
    feed = FeedLog(responses)
    live_pulls = feed.outcomes().filter(F.col("outcome") == "live").select("pull_id")

    def hash_and_tag_records(records: DataFrame, is_live: bool) -> DataFrame:
        record_hash = text_digest(F.to_json(F.array(*EVENT_FIELDS)))
        return records.select(
            "pull_id", record_hash.alias("record"), F.lit(is_live).alias("is_live")
        )

    snapshot_records = parse_snapshot_records(
        snapshots.join(live_pulls, "pull_id", "left_semi")
    )
    totals = (
        hash_and_tag_records(feed.records(live_only=True), True)
        .union(hash_and_tag_records(snapshot_records, False))
        .groupBy("pull_id", "record")
        .agg(
            F.count_if("is_live").alias("live"),
            F.count_if(~F.col("is_live")).alias("backed_up"),
        )
        .groupBy("pull_id")
        .agg(
            F.sum("live").alias("live_records"),
            F.sum("backed_up").alias("snapshot_records"),
            F.sum(F.least("live", "backed_up")).alias("shared_records"),
        )
    )
    return (
        live_pulls.join(totals, "pull_id", "left")
        .fillna(0)
        .withColumn("live_only", F.col("live_records") - F.col("shared_records"))
        .withColumn(
            "snapshot_only", F.col("snapshot_records") - F.col("shared_records")
        )
    )
