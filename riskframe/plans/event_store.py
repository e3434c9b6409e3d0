"""A store of clean events that supports incremental merges of new records."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe import schemas
from riskframe.operators.dedupe import (
    select_best_with_count,
    keep_best,
    report_sort_key,
    with_event_key,
)
from riskframe.operators.validation import split_records
from riskframe.schemas import EVENT_FIELDS
from riskframe.session import run_concurrently
from riskframe.storage import filesystem
from riskframe.storage.scratch import short_lived_tables
from riskframe.storage.tables import TARGET_BUCKET_BYTES, UpsertTable

# The event columns required to compute a company's rating.
_SCORING_INPUT_SCHEMA = "company_name string, category string, severity int, confidence double, published_at timestamp"
_SCORING_INPUT_FIELDS = tuple(
    column.split()[0] for column in _SCORING_INPUT_SCHEMA.split(", ")
)
_SCHEMA = (
    f"event_key binary, origin string, origin_id bigint, action string, {schemas.CLEAN_EVENT}, "
    f"displaced_copies boolean, replaced struct<{_SCORING_INPUT_SCHEMA}>"
)
_REPORT_COLUMNS = ("origin", "origin_id", *EVENT_FIELDS)

LOAD_VERSION = 0

# Broadcast a small batch's 32-byte keys to filter a large store without shuffling it.
SMALL_BATCH_ROWS = 250_000
LARGE_STORE_BYTES = 2**30


def _arrival_order() -> list[Column | str]:
    """Return the tie-breakers: initially loaded reports before merged ones, then lowest id."""
    return [F.col("origin") == "new", "origin_id"]


def _to_reports(events: DataFrame, origin: str, id_column: str) -> DataFrame:
    with_origin = events.withColumns(
        {"origin": F.lit(origin), "origin_id": F.col(id_column)}
    )
    return with_event_key(with_origin).select("event_key", *_REPORT_COLUMNS)


class EventStore:
    """Stores the best report for each event key.

    ``origin`` indicates whether a report came from the initial load (``stored``) or a merge
    (``new``). ``action`` indicates whether the loaded report was ``kept`` or ``updated``, or the
    event was ``inserted``. The final state does not depend on how the new records are batched.
    """

    def __init__(
        self, spark: SparkSession, folder: str, bucket_bytes: int = TARGET_BUCKET_BYTES
    ):
        def open_table(name: str, schema: str, key: str) -> UpsertTable:
            path = filesystem.join(folder, name)
            return UpsertTable(spark, path, schema, [key], bucket_bytes=bucket_bytes)

        self._spark = spark
        self._events = open_table("events", _SCHEMA, "event_key")
        self._rejects = open_table(
            "rejects", f"record_id bigint, {schemas.REJECTED_EVENT}", "record_id"
        )

    def load(self, stored_events: DataFrame) -> None:
        """Initialize an empty store with the deduplicated events from earlier loads."""
        reports = _to_reports(stored_events, "stored", "stored_id")
        deduplicated = select_best_with_count(
            reports, "event_key", _REPORT_COLUMNS, ["origin_id"]
        ).select(
            "event_key",
            *_REPORT_COLUMNS,
            F.lit("kept").alias("action"),
            (F.col("report_count") > 1).alias("displaced_copies"),
        )
        self._events.replace(deduplicated, LOAD_VERSION)

    def merge(self, raw_records: DataFrame, version: int | None = None) -> int:
        """Validate raw records and upsert those that are new or outrank the stored report.

        Writes only inserted and updated events. Reads only the buckets matching the incoming keys,
        without the description column. Returns the version written; a ``version`` that the store
        has already reached is skipped.
        """
        if version is None:
            current_versions = (
                table.version() or LOAD_VERSION
                for table in (self._events, self._rejects)
            )
            version = 1 + max(current_versions)
        with short_lived_tables():
            valid, rejects = split_records(raw_records)
            upserts = self._winners(_to_reports(valid, "new", "record_id"))
            run_concurrently(
                self._spark,
                lambda: self._events.upsert(upserts, version),
                lambda: self._rejects.upsert(rejects, version),
            )
        return version

    def _winners(self, reports: DataFrame) -> DataFrame:
        existing = self._events.buckets_of(reports).select(
            "event_key",
            report_sort_key(_arrival_order()).alias("to_beat"),
            (F.col("action") != "inserted").alias("was_loaded"),
            F.struct(*_SCORING_INPUT_FIELDS).alias("replaced"),
        )
        if (
            self._events.size_in_bytes() > LARGE_STORE_BYTES
            and reports.count() <= SMALL_BATCH_ROWS
        ):
            existing = existing.join(
                F.broadcast(reports.select("event_key")), "event_key", "semi"
            )
        action = F.when(F.col("was_loaded"), "updated").otherwise("inserted")
        return (
            keep_best(reports, "event_key", ["origin_id"])
            .join(existing, "event_key", "left")
            .filter(
                F.col("to_beat").isNull()
                | (report_sort_key(_arrival_order()) < F.col("to_beat"))
            )
            .select("event_key", *_REPORT_COLUMNS, action.alias("action"), "replaced")
        )

    def events(self) -> DataFrame:
        """Return the current events."""
        return self._events.read().select(
            "origin", "origin_id", "action", *EVENT_FIELDS
        )

    def rejects(self) -> DataFrame:
        """Return the deduplicated invalid records from all merges, with their rejection reasons."""
        return self._rejects.read()

    def changes(self, version: int) -> DataFrame:
        """Return a merge's scoring deltas: ``sign`` is 1 for upserted rows, -1 for replaced ones."""
        upserted = self._events.upserted(version)
        retractions = upserted.filter("replaced IS NOT NULL").select(
            "replaced.*", F.lit(-1)
        )
        return upserted.select(*_SCORING_INPUT_FIELDS, F.lit(1).alias("sign")).union(
            retractions
        )

    def affected_companies(self, *versions: int) -> DataFrame:
        """Return each ``company_key`` that had a report added or removed in the given versions."""
        changes = [
            (
                self._events.read(LOAD_VERSION).filter("displaced_copies")
                if version == LOAD_VERSION
                else self._events.upserted(version)
            )
            for version in versions
        ]
        changed_events = reduce(DataFrame.unionByName, changes)
        return changed_events.select(
            F.lower("company_name").alias("company_key")
        ).distinct()
