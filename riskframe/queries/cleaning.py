"""Jobs that clean and validate the raw records."""

from pyspark.sql import DataFrame, SparkSession

from riskframe.functions import parsing
from riskframe.operators.validation import validate_records, get_rejected_records
from riskframe.plans.publish import publish_clean
from riskframe.plans.results import ResultStore
from riskframe.queries import inputs
from riskframe.reports import spellings
from riskframe.sources.tables import read_table


def clean_company_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each spelling of a company name to its display name and match key."""
    return spellings.company_spellings(read_table(spark, data_dir, "raw_events"))


def clean_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each spelling of a category to its canonical category."""
    return spellings.category_spellings(read_table(spark, data_dir, "raw_events"))


def clean_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each spelling of a country to its standard name."""
    return spellings.country_spellings(read_table(spark, data_dir, "raw_events"))


def parse_published_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's publication time as a timestamp; null if unparseable."""
    return read_table(spark, data_dir, "raw_events").select(
        "record_id", parsing.parse_published_at("published_at").alias("published_ts")
    )


def parse_severity_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's severity and confidence as numbers; null if unparseable or out of range."""
    return read_table(spark, data_dir, "raw_events").select(
        "record_id",
        parsing.parse_severity("severity").alias("severity"),
        parsing.parse_confidence("confidence").alias("confidence"),
    )


def validate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned, typed records that pass validation."""
    return inputs.valid(spark, data_dir).drop("channel", "received_at")


def quarantine_rejects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the invalid records with their raw values and rejection reasons, and return them."""
    results = ResultStore(spark, inputs.resolve_output_folder(spark, output))
    results.write_rejects(
        get_rejected_records(validate_records(inputs.read_raw_events(spark, data_dir)))
    )
    return results.rejects("record_id bigint")


def publish_clean_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the validated, deduplicated events as JSON and read them back."""
    results = ResultStore(
        spark, inputs.resolve_output_folder(spark, output), event_format="json"
    )
    publish_clean(inputs.read_raw_events(spark, data_dir), results)
    return results.clean_events("record_id bigint")
