"""Streaming detection of feed reports that are confirmed by the CSV channel."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from riskframe import rules
from riskframe.operators.dedupe import with_event_key
from riskframe.operators.skew import join_skewed
from riskframe.operators.validation import validate
from riskframe.storage.scratch import materialize, short_lived_tables
from riskframe.storage.tables import PartitionedLog, UpsertTable
from riskframe.streaming.job import StreamJob

_OBSERVATION_SCHEMA = (
    "event_key binary, channel string, moment bigint, record_id bigint, company_key string, "
    "category string, day bigint"
)
_CONFIRMED_SCHEMA = (
    "record_id bigint, company_key string, category string, confirmations bigint, "
    "csv_record_id bigint"
)

# Number of time slots in a CSV record's confirmation interval.
_SLOTS_PER_PERIOD = 200


def union_channels(feed_df: DataFrame, csv_df: DataFrame) -> DataFrame:
    """Tag two streams of landed records by channel and union them.

    The result is the input for :class:`CrossChannelConfirmationJob`.
    """
    return feed_df.withColumn("channel", F.lit(rules.FEED_CHANNEL)).unionByName(
        csv_df.withColumn("channel", F.lit(rules.CSV_CHANNEL))
    )


def _build_timeline(observations_df: DataFrame, tolerance_us: int) -> DataFrame:
    """Build each event's timeline of feed reports and CSV confirmation interval boundaries.

    Observations with the same event, channel and timestamp are aggregated into one row, with their
    count in ``records`` and their minimum record ID in ``lowest_id``.
    """

    def make_marker(kind: str, offset: int) -> Column:
        return F.struct(
            F.lit(kind).alias("kind"), (F.col("moment") + offset).alias("moment")
        )

    markers = F.when(
        F.col("channel") == rules.FEED_CHANNEL, F.array(make_marker("report", 0))
    ).otherwise(
        F.array(
            make_marker("opened", -tolerance_us), make_marker("closed", tolerance_us)
        )
    )
    return (
        observations_df.groupBy("event_key", "channel", "moment")
        .agg(F.count("*").alias("records"), F.min("record_id").alias("lowest_id"))
        .select("event_key", "records", "lowest_id", F.inline(markers))
    )


def _totals(kind: str) -> tuple[Column, Column]:
    """Return the record count and minimum ID aggregates for timeline rows of the given kind."""
    is_kind = F.col("kind") == kind
    count = F.sum(F.when(is_kind, F.col("records")).otherwise(0))
    return count, F.min(F.when(is_kind, F.col("lowest_id")))


def _count_confirmations_by_time(
    observations_df: DataFrame, tolerance_us: int
) -> DataFrame:
    """Return the count and minimum ID of confirming CSV records per event and feed timestamp.

    An interval that covers a timestamp either opens earlier in that timestamp's slot, closes later
    in it, or spans the whole slot, which is treated as opening at the slot's start. All three cases
    are computed as running totals, which avoids a pairwise join of the reports.
    """
    slot_length = 2 * tolerance_us // _SLOTS_PER_PERIOD
    slot_start = F.col("moment") - F.pmod("moment", F.lit(slot_length))
    timeline_df = _build_timeline(observations_df, tolerance_us).withColumn(
        "slot", slot_start
    )
    opened_count, min_opened_id = _totals("opened")
    closed_count, min_closed_id = _totals("closed")

    lookback_window = (
        Window.partitionBy("event_key")
        .orderBy("slot")
        .rangeBetween(1 - 2 * tolerance_us, -1)
    )
    has_report = F.max(F.col("kind") == "report")
    spanning_df = (
        timeline_df.filter("kind != 'closed'")
        .groupBy("event_key", "slot")
        .agg(
            has_report.alias("reported"),
            opened_count.alias("opened"),
            min_opened_id.alias("opened_id"),
        )
        .withColumn("records", F.sum("opened").over(lookback_window))
        .withColumn("lowest_id", F.min("opened_id").over(lookback_window))
        .filter("reported AND records > 0")
        .withColumns({"kind": F.lit("opened"), "moment": F.col("slot")})
        .select(*timeline_df.columns)
    )

    slot_window = Window.partitionBy("event_key", "slot")
    asc_window = slot_window.orderBy("moment")
    desc_window = slot_window.orderBy(F.desc("moment"))
    count = opened_count.over(asc_window) + closed_count.over(desc_window)
    min_id = F.least(min_opened_id.over(asc_window), min_closed_id.over(desc_window))
    return (
        timeline_df.union(spanning_df)
        .withColumns({"confirmations": count, "csv_record_id": min_id})
        .filter("kind = 'report' AND confirmations > 0")
        .select("event_key", "moment", "confirmations", "csv_record_id")
    )


class CrossChannelConfirmationJob(StreamJob):
    """Finds feed reports whose event also arrived by CSV at most ``within`` earlier or later.

    A stream-stream join would produce every pair of feed report and CSV record for a hot event key.
    This job instead logs each report's key and timestamp, partitioned by day. It recomputes only
    the events in each batch, reading the partitions around the batch's records, however late they
    arrive. If ``within`` exceeds one day, each ``day`` partition spans ``within`` instead.
    """

    def __init__(
        self, spark: SparkSession, folder: str, within: timedelta = timedelta(hours=24)
    ):
        super().__init__(spark, folder)
        if within.microseconds or within <= timedelta(0):
            raise ValueError("within must be a positive number of whole seconds")
        self._reach = within // timedelta(microseconds=1)
        self._day = max(within, timedelta(days=1)) // timedelta(microseconds=1)
        self._sightings = PartitionedLog(
            spark, self._path("sightings"), _OBSERVATION_SCHEMA, "day"
        )
        self._confirmed = UpsertTable(
            spark, self._path("confirmed"), _CONFIRMED_SCHEMA, ["record_id"]
        )

    def _sightings_around(self, batch_id: int) -> DataFrame:
        """Load the feed reports a batch can confirm and the CSV records that can confirm them.

        These are within one and two days, respectively, of the batch's records for the same event.
        """
        batch_days = self._sightings.appended_values(batch_id)
        history_df = self._sightings.read(
            {day + offset for day in batch_days for offset in range(-2, 3)}
        )
        batch_events_df = (
            self._sightings.appended(batch_id)
            .groupBy("event_key")
            .agg(F.collect_set("day").alias("batch_days"))
        )
        day = F.col("day")
        margin = F.when(F.col("channel") == rules.FEED_CHANNEL, 1).otherwise(2)
        return materialize(
            join_skewed(
                history_df, batch_events_df, ["event_key"], spread_by="record_id"
            )
            .filter(
                F.arrays_overlap("batch_days", F.sequence(day - margin, day + margin))
            )
            .drop("day", "batch_days")
        )

    def _confirmed_reports(self, observations_df: DataFrame) -> DataFrame:
        is_feed = F.col("channel") == rules.FEED_CHANNEL
        has_both_channels = (F.min(is_feed) != F.max(is_feed)).alias("mixed")
        event_keys_df = (
            observations_df.groupBy("event_key").agg(has_both_channels).filter("mixed")
        )
        cross_channel_df = materialize(
            join_skewed(
                observations_df,
                event_keys_df,
                ["event_key"],
                "left_semi",
                spread_by="record_id",
            )
        )
        counts_df = _count_confirmations_by_time(cross_channel_df, self._reach)
        feed_df = cross_channel_df.filter(is_feed)
        confirmed_df = join_skewed(
            feed_df, counts_df, ["event_key", "moment"], spread_by="record_id"
        )
        return confirmed_df.drop("event_key", "moment", "channel")

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._sightings.append(batch_df, batch_id)
        with short_lived_tables():
            confirmed_df = self._confirmed_reports(self._sightings_around(batch_id))
            self._confirmed.upsert(confirmed_df, batch_id)

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        observations_df = with_event_key(validate(stream_df)).select(
            "event_key",
            "channel",
            F.unix_micros("received_at").alias("moment"),
            "record_id",
            "company_key",
            "category",
        )
        day = F.expr(f"(moment - pmod(moment, {self._day})) div {self._day}")
        return observations_df.withColumn("day", day).writeStream.foreachBatch(
            self._apply
        )

    def result(self) -> DataFrame:
        """Return one row per confirmed feed record."""
        return self._confirmed.read()
