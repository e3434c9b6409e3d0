"""Streaming jobs that maintain clean events, company profiles and alerts from landed records."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from riskframe import rules, schemas
from riskframe.operators.dedupe import KEY_PARTS, select_best_with_count, with_event_key
from riskframe.operators.validation import validate
from riskframe.plans.event_store import LOAD_VERSION, EventStore
from riskframe.plans.profile_store import IncrementalProfiles
from riskframe.storage.tables import AppendTable, UpsertTable
from riskframe.streaming.intake import with_arrival_score
from riskframe.streaming.job import (
    StreamJob,
    append_to,
    deduplicate_with_salt,
    upsert_into,
)


class BestEventsJob(StreamJob):
    """Keeps the best report of every event, replacing it whenever a better one arrives."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = (
            f"event_key binary, record_id bigint, {schemas.CLEAN_EVENT}, reports bigint"
        )
        self._events = UpsertTable(spark, self._path("events"), schema, ["event_key"])

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        reports_df = with_event_key(validate(stream_df))
        events_df = select_best_with_count(
            reports_df, "event_key", ["record_id", *schemas.EVENT_FIELDS]
        )
        return upsert_into(
            self._events, events_df.withColumnRenamed("report_count", "reports")
        )

    def result(self) -> DataFrame:
        """Return the best report for each event, with the event's report count in ``reports``."""
        return self._events.read().drop("event_key")


class LiveProfilesJob(StreamJob):
    """Merges each batch into an event store and applies the resulting changes to the profiles."""

    def __init__(
        self, spark: SparkSession, folder: str, as_of: date = rules.DEFAULT_AS_OF
    ):
        super().__init__(spark, folder)
        self._store = EventStore(spark, self._path("store"))
        self._profiles = IncrementalProfiles(spark, self._path("profiles"), as_of)

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        version = self._store.merge(batch_df, LOAD_VERSION + 1 + batch_id)
        self._profiles.apply(self._store.changes(version), version)

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self._apply)

    def result(self) -> DataFrame:
        """Return the current profiles."""
        return self._profiles.read()


class HighRiskAlertsJob(StreamJob):
    """Emits one alert per event, for the first report whose arrival score reaches ``min_score``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_score: float = rules.HIGH_RISK_THRESHOLD,
    ):
        super().__init__(spark, folder)
        self._min_score = min_score
        schema = (
            "company_key string, category string, description_key string, record_id bigint, "
            "arrival_score double"
        )
        self._alerts = AppendTable(spark, self._path("alerts"), schema)

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        high_risk_df = with_arrival_score(validate(stream_df)).filter(
            F.col("arrival_score") >= self._min_score
        )
        reports_df = with_event_key(high_risk_df).select(
            "event_key", *KEY_PARTS, "record_id", "arrival_score"
        )
        alerts_df = deduplicate_with_salt(
            reports_df, "event_key", F.hash("record_id")
        ).drop("event_key")
        return append_to(self._alerts, alerts_df)

    def result(self) -> DataFrame:
        """Return all alerts emitted so far."""
        return self._alerts.read()
