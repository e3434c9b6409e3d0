"""Streaming aggregations over clean events and feed responses."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from riskframe import rules
from riskframe.functions.dates import period_index, utc_date, utc_hour
from riskframe.operators.scoring import score_events
from riskframe.operators.search import match_events, resolve_event_searches
from riskframe.sources.feed_log import BUSY, OK, parse_page_envelope
from riskframe.storage.scratch import materialize, short_lived_tables
from riskframe.storage.tables import UpsertTable
from riskframe.streaming.job import StreamJob, deduplicate_with_salt, upsert_into

_REQUEST_OUTCOMES = (
    "succeeded",
    "timeouts",
    "unavailable",
    "other_errors",
    "malformed",
)


class WeeklyCategoryRiskJob(StreamJob):
    """Tracks each category's volume and severity over seven-day windows that slide by one day."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = (
            "window_start timestamp, category string, event_count bigint, severe_count bigint, "
            "mean_base_score double"
        )
        key_cols = ["window_start", "category"]
        self._totals = UpsertTable(spark, self._path("totals"), schema, key_cols)

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        base_score = F.col("severity") * rules.POINTS_PER_SEVERITY * F.col("confidence")
        totals_df = stream_df.groupBy(
            F.window("published_at", "7 days", "1 day"), "category"
        ).agg(
            F.count("*").alias("event_count"),
            F.count_if(F.col("severity") >= rules.SEVERE_THRESHOLD).alias(
                "severe_count"
            ),
            F.avg(base_score).alias("mean_base_score"),
        )
        return upsert_into(
            self._totals,
            totals_df.withColumn("window_start", F.col("window.start")).drop("window"),
        )

    def result(self) -> DataFrame:
        """Return one row per window and category with at least one event."""
        return self._totals.read()


class CompanyEpisodesJob(StreamJob):
    """Sessionizes each company's events into episodes, split by inactivity longer than ``gap``.

    Time is bucketed into slots of length ``gap``, so events in a slot always share an episode. The
    state holds one aggregate per company and slot, so it grows with the time range rather than the
    event volume. A late event can also merge two episodes at any time, which a session window
    allows only until its watermark.
    """

    def __init__(
        self, spark: SparkSession, folder: str, gap: timedelta = timedelta(hours=48)
    ):
        super().__init__(spark, folder)
        self._gap = gap
        schema = (
            "company_name string, slot bigint, started_at timestamp, ended_at timestamp, "
            "event_count bigint, max_severity int"
        )
        self._slots = UpsertTable(
            spark, self._path("slots"), schema, ["company_name", "slot"]
        )

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        slot = period_index("published_at", int(self._gap.total_seconds()))
        slots_df = stream_df.groupBy("company_name", slot.alias("slot")).agg(
            F.min("published_at").alias("started_at"),
            F.max("published_at").alias("ended_at"),
            F.count("*").alias("event_count"),
            F.max("severity").alias("max_severity"),
        )
        return upsert_into(self._slots, slots_df)

    def result(self) -> DataFrame:
        """Return one row per episode, including each company's latest, which may still be open."""
        company_window = Window.partitionBy("company_name").orderBy("slot")
        gap_us = F.unix_micros("started_at") - F.unix_micros(
            F.lag("ended_at").over(company_window)
        )
        return (
            self._slots.read()
            .withColumn("opens", gap_us > self._gap // timedelta(microseconds=1))
            .withColumn("episode", F.count_if("opens").over(company_window))
            .groupBy("company_name", "episode")
            .agg(
                F.min("started_at").alias("started_at"),
                F.max("ended_at").alias("ended_at"),
                F.sum("event_count").alias("event_count"),
                F.max("max_severity").alias("max_severity"),
            )
            .drop("episode")
        )


class SearchDigestsJob(StreamJob):
    """Matches events against a fixed set of saved searches and keeps a daily digest per search."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        searches_df: DataFrame,
        as_of: date = rules.DEFAULT_AS_OF,
    ):
        super().__init__(spark, folder)
        self._searches = materialize(resolve_event_searches(searches_df))
        self._as_of = as_of
        schema = (
            "search_id bigint, published_date date, match_count bigint, max_score double, "
            "top_stored_id bigint"
        )
        key_cols = ["search_id", "published_date"]
        self._digests = UpsertTable(spark, self._path("digests"), schema, key_cols)

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        key_cols = ["search_id", "published_date"]

        def aggregate_digests(digests_df: DataFrame) -> DataFrame:
            sort_key = F.struct(-F.col("max_score"), "top_stored_id")
            return digests_df.groupBy(*key_cols).agg(
                F.sum("match_count").alias("match_count"),
                F.max("max_score").alias("max_score"),
                F.min_by("top_stored_id", sort_key).alias("top_stored_id"),
            )

        with short_lived_tables():
            matches_df = match_events(
                score_events(batch_df, self._as_of), self._searches
            ).select(
                "search_id",
                utc_date("published_at").alias("published_date"),
                F.lit(1).alias("match_count"),
                F.col("event_risk_score").alias("max_score"),
                F.col("stored_id").alias("top_stored_id"),
            )
            new_df = materialize(aggregate_digests(matches_df))
            existing_df = self._digests.buckets_of(new_df).join(
                new_df, key_cols, "left_semi"
            )
            self._digests.upsert(
                aggregate_digests(new_df.unionByName(existing_df)), batch_id
            )

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self._apply)

    def result(self) -> DataFrame:
        """Return one row per search and publication date with at least one match."""
        return self._digests.read()


class FeedHealthJob(StreamJob):
    """Counts hourly feed requests by outcome, deduplicated by ``response_id``."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        count_fields = ", ".join(
            f"{name} bigint" for name in ("requests", *_REQUEST_OUTCOMES)
        )
        schema = f"hour_start timestamp, {count_fields}"
        self._hours = UpsertTable(spark, self._path("hours"), schema, ["hour_start"])

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        status = F.col("http_status")
        outcome = (
            F.when(status.isNull(), "timeouts")
            .when(status == BUSY, "unavailable")
            .when(status != OK, "other_errors")
            .when(F.col("page") == rules.HEALTH_CHECK_PAGE, "succeeded")
            .when(parse_page_envelope("body").isNull(), "malformed")
            .otherwise("succeeded")
        )
        requests_df = stream_df.select(
            "response_id",
            utc_hour("requested_at").alias("hour_start"),
            outcome.alias("ending"),
        )
        hourly_counts_df = (
            deduplicate_with_salt(requests_df, "response_id", F.spark_partition_id())
            .groupBy("hour_start")
            .agg(
                F.count("*").alias("requests"),
                *(
                    F.count_if(F.col("ending") == name).alias(name)
                    for name in _REQUEST_OUTCOMES
                ),
            )
        )
        return upsert_into(self._hours, hourly_counts_df)

    def result(self) -> DataFrame:
        """Return one row per hour with at least one request."""
        return self._hours.read()
