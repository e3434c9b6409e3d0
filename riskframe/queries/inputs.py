"""Input and output helpers shared by several jobs."""

import logging

from pyspark.sql import DataFrame, SparkSession

from riskframe.operators.scoring import build_company_profiles, score_events
from riskframe.operators.validation import validate
from riskframe.plans.results import ResultStore
from riskframe.rules import DEFAULT_AS_OF
from riskframe.sources.tables import read_table
from riskframe.storage.scratch import new_scratch_path

log = logging.getLogger(__name__)


def read_raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw records, spread across partitions because validation is expensive."""
    return read_table(spark, data_dir, "raw_events", spread=True)


def valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw records and return those that pass validation."""
    return validate(read_raw_events(spark, data_dir))


def read_stored_events(
    spark: SparkSession, data_dir: str, spread: bool = False
) -> DataFrame:
    """Read the clean events from earlier loads."""
    return read_table(spark, data_dir, "stored_events", spread)


def read_scored_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and score the stored events."""
    return score_events(read_stored_events(spark, data_dir), DEFAULT_AS_OF)


def profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build company profiles from the stored events."""
    return build_company_profiles(read_scored_events(spark, data_dir))


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if set, otherwise a new scratch path."""
    return output or new_scratch_path(spark, "output")


def report_skipped(skipped: DataFrame, name: str, output: str | None) -> None:
    """Write all skipped items to the report ``name``, and log its path if there are any."""
    results = ResultStore(
        skipped.sparkSession, resolve_output_folder(skipped.sparkSession, output)
    )
    if count := results.write_report(name, skipped).count():
        log.warning(
            "%d %s are listed in %s", count, name.replace("_", " "), results.path(name)
        )
