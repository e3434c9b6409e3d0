"""Streaming ingestion jobs that validate incoming records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from riskframe import rules, schemas
from riskframe.functions.dates import utc_date
from riskframe.operators.scoring import score_events
from riskframe.operators.validation import split_records
from riskframe.session import run_concurrently
from riskframe.sources.csv_files import records_of_lines
from riskframe.storage.scratch import short_lived_tables
from riskframe.storage.tables import AppendTable
from riskframe.streaming.job import StreamJob


def with_arrival_score(valid_df: DataFrame) -> DataFrame:
    """Add ``arrival_score``: the event's score as of the day it was received."""
    scored_df = score_events(valid_df, utc_date("received_at"))
    return scored_df.select(
        *valid_df.columns, F.col("event_risk_score").alias("arrival_score")
    )


class _BaseIngestJob(StreamJob):
    """Appends valid events to the ``valid`` table and rejected records to the ``rejects`` table."""

    def __init__(self, spark: SparkSession, folder: str, ids: str, event_schema: str):
        super().__init__(spark, folder)
        self.valid = AppendTable(spark, self._path("valid"), f"{ids}, {event_schema}")
        self.rejects = AppendTable(
            spark, self._path("rejects"), f"{ids}, {schemas.REJECTED_EVENT}"
        )

    def _split(self, batch_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        return split_records(batch_df)

    def _route(self, batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_tables():
            valid_df, rejected_df = self._split(batch_df)
            run_concurrently(
                batch_df.sparkSession,
                lambda: self.valid.append(valid_df, batch_id),
                lambda: self.rejects.append(rejected_df, batch_id),
            )

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self._route)


class RecordIngestJob(_BaseIngestJob):
    """Validates and scores a stream of landed records."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(
            spark,
            folder,
            schemas.ARRIVAL,
            f"{schemas.CLEAN_EVENT}, arrival_score double",
        )

    def _split(self, batch_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        valid_df, rejected_df = super()._split(batch_df)
        return with_arrival_score(valid_df), rejected_df

    def result(self) -> DataFrame:
        """Return one row per record, with its ``route`` and its rejection reason or score."""
        rejected_df = self.rejects.read().select(
            "record_id", F.lit("rejected").alias("route"), "rejection_reason"
        )
        output_cols = ("company_name", "category", "published_at", "arrival_score")
        valid_df = self.valid.read().select(
            "record_id", F.lit("valid").alias("route"), *output_cols
        )
        return rejected_df.unionByName(valid_df, allowMissingColumns=True)


class CsvIngestJob(_BaseIngestJob):
    """Validates records from the CSV files streamed by ``watch_deliveries``."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(
            spark, folder, "file_id bigint, record_no int", schemas.CLEAN_EVENT
        )

    def _split(self, batch_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        records_df = records_of_lines(batch_df)
        return super()._split(
            records_df.withColumn("channel", F.lit(rules.CSV_CHANNEL))
        )

    def result(self) -> DataFrame:
        """Return per-file record counts, computed from the output tables."""
        valid_df = self.valid.read().select("file_id", "published_at")
        rejected_df = self.rejects.read().select("file_id")
        records_df = valid_df.unionByName(rejected_df, allowMissingColumns=True)
        return records_df.groupBy("file_id").agg(
            F.count("*").alias("received"),
            F.count("published_at").alias("passed"),
            F.count_if(F.isnull("published_at")).alias("rejected"),
            F.max("published_at").alias("latest_published"),
        )
