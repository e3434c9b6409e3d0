"""Read the feed's backup snapshots, each of which contains one JSON array of records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.json_text import parse_json_strict, quote_numbers
from riskframe.functions.text import is_blank
from riskframe.operators.skew import join_skewed
from riskframe.schemas import RAW_EVENT
from riskframe.sources.deliveries import filter_existing_paths, input_file_id
from riskframe.sources.json_arrays import split_json_arrays, with_preceding_count
from riskframe.storage.files import create_empty_df
from riskframe.storage.scratch import frees_scratch, materialize


def _parse_array_elements() -> Column:
    """Parse ``body`` as an array, skipping record fields. Return null if parsing fails."""
    return parse_json_strict("body", "array<struct<>>")


@frees_scratch
def read_snapshot_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read snapshot files into rows of ``pull_id`` and ``body``, skipping missing files.

    Files of any size are processed in parallel across their input splits. Each record gets its own
    ``body``, with its offset in ``records_before``. An unreadable file produces one row with only
    its first non-whitespace character, which is enough to classify the failure.
    """
    existing_paths = filter_existing_paths(spark, paths)
    if not existing_paths:
        return create_empty_df(spark, "pull_id bigint, body string, records_before int")
    parts = split_json_arrays(spark, existing_paths, input_file_id("pull_id"))
    parts = materialize(
        parts.withColumn("records", F.array_size(_parse_array_elements()))
    )
    first_char = F.min_by(
        F.regexp_substr("body", F.lit(r"\S")), F.struct("block", "serial")
    )
    is_invalid = F.bool_or(F.isnull("records")) | ~F.bool_or("is_tail")
    by_file = parts.groupBy("file_id").agg(
        first_char.alias("body"), is_invalid.alias("is_broken")
    )
    invalid_files = materialize(by_file.filter("is_broken").drop("is_broken"))
    valid_parts = join_skewed(
        parts, invalid_files, ["file_id"], "left_anti", spread_by="serial"
    )
    return (
        with_preceding_count(valid_parts, "records_before", F.col("records"))
        .select("file_id", "body", F.col("records_before").cast("int"))
        .unionByName(invalid_files.withColumn("records_before", F.lit(0)))
        .withColumnRenamed("file_id", "pull_id")
    )


def _parse_records() -> Column:
    return parse_json_strict(quote_numbers("body"), f"array<struct<{RAW_EVENT}>>")


def _parse_failure_reason() -> Column:
    return (
        F.when(is_blank("body"), "empty")
        .when(F.col("body").rlike(r"^\s*\["), "malformed")
        .otherwise("not_an_array")
    )


def _explode_numbered_records(snapshots: DataFrame, records: Column | str) -> DataFrame:
    """Explode and number the records, offset by ``records_before`` for split snapshots."""
    offset = (
        F.col("records_before") if "records_before" in snapshots.columns else F.lit(0)
    )
    return snapshots.select(
        "pull_id",
        offset.alias("before"),
        F.posexplode(records).alias("index", "record"),
    ).select(
        "pull_id", (F.col("before") + F.col("index") + 1).alias("record_no"), "record.*"
    )


def parse_snapshot_records(snapshots: DataFrame) -> DataFrame:
    """Return the raw records of every snapshot that is a valid JSON array, numbered from 1.

    Truncated snapshots are skipped entirely, even if their leading records are valid.
    """
    return _explode_numbered_records(snapshots, _parse_records())


def find_unreadable_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return the snapshots that :func:`parse_snapshot_records` skips, each with its ``problem``."""
    return snapshots.filter(_parse_array_elements().isNull()).select(
        "pull_id", _parse_failure_reason().alias("problem")
    )


def split_snapshots(snapshots: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the records and the unreadable snapshots, parsing each body only once."""
    reason = F.when(F.isnull("records"), _parse_failure_reason()).alias("problem")
    parsed = snapshots.withColumn("records", _parse_records()).select(
        "pull_id", "records", reason
    )
    parsed = materialize(parsed)
    return (
        _explode_numbered_records(parsed, "records"),
        parsed.select("pull_id", "problem").dropna(),
    )
