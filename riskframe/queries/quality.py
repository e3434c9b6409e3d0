"""Data quality reports for the raw records."""

from pyspark.sql import DataFrame, SparkSession

from riskframe.queries import inputs
from riskframe.reports import duplicates, quality, sketches
from riskframe.sources.tables import read_table
from riskframe.storage import files, filesystem


def ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ingest summary counts for the raw records as a dry run."""
    return quality.summarize_ingest(inputs.read_raw_events(spark, data_dir))


def rejection_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize rejections by reason and invalid value, to show which rule or sender to fix."""
    return quality.summarize_rejections(inputs.read_raw_events(spark, data_dir))


def daily_ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count received, rejected, retained and duplicate records per day and channel."""
    return quality.summarize_daily_ingest(inputs.read_raw_events(spark, data_dir))


def source_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected, duplicate and low-confidence records and exclusive events per source."""
    return quality.summarize_source_quality(inputs.read_raw_events(spark, data_dir))


def field_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, distinct and invalid values per raw field and channel."""
    return quality.profile_fields(inputs.read_raw_events(spark, data_dir))


def arrival_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each source's arrival delay and how many records are downweighted on arrival."""
    return quality.compute_arrival_delays(inputs.read_raw_events(spark, data_dir))


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample up to 50 records per channel and validation outcome for manual review."""
    return quality.stratified_sample(inputs.read_raw_events(spark, data_dir))


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events that were reported more than once."""
    return duplicates.find_duplicate_events(inputs.valid(spark, data_dir))


def duplicate_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dropped duplicate with its surviving record and the deciding rule."""
    return duplicates.find_dropped_duplicates(inputs.valid(spark, data_dir))


def event_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sender-assigned IDs that were used for more than one event."""
    return duplicates.find_reused_event_ids(inputs.valid(spark, data_dir))


def channel_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the feed and CSV channels, flagging single-channel events and conflicts."""
    return duplicates.compare_channels(inputs.valid(spark, data_dir))


def approx_source_coverage(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write monthly sketches and use them to estimate distinct companies and events per source."""
    path = filesystem.join(inputs.resolve_output_folder(spark, output), "coverage")
    files.write(
        sketches.build_coverage_sketches(inputs.valid(spark, data_dir)), path, "parquet"
    )
    return sketches.estimate_coverage(
        files.read(spark, path, "parquet", sketches.COVERAGE_SKETCH_SCHEMA)
    )


def approx_heavy_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent companies in the raw records, with estimated counts."""
    return sketches.find_heavy_hitter_companies(
        read_table(spark, data_dir, "raw_events")
    )
