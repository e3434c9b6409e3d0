"""Entity resolution and near-duplicate detection jobs for company names and reports."""

from pyspark.sql import DataFrame, SparkSession

from riskframe.matching import descriptions
from riskframe.matching.meaning import deduplicate_semantically
from riskframe.matching.names import cluster_company_names
from riskframe.matching.records import cluster_records
from riskframe.queries import inputs
from riskframe.rules import DEFAULT_AS_OF
from riskframe.sources.tables import read_table


def similar_description_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of near-duplicate reports that exact deduplication misses."""
    return descriptions.reworded_pairs(
        inputs.read_stored_events(spark, data_dir, spread=True)
    )


def approx_similar_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate descriptions across all companies (syndicated or misattributed reports)."""
    return descriptions.syndicated_texts(
        inputs.read_stored_events(spark, data_dir, spread=True)
    )


def tfidf_nearest_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each event's nearest neighbor within the same company and category."""
    return descriptions.nearest_events(
        inputs.read_stored_events(spark, data_dir, spread=True)
    )


def story_level_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute company ratings, counting each cluster of near-duplicate reports once."""
    return descriptions.story_profiles(
        inputs.read_stored_events(spark, data_dir, spread=True), DEFAULT_AS_OF
    )


def semantic_event_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by semantic similarity, keeping the best report of each incident."""
    return deduplicate_semantically(
        inputs.read_stored_events(spark, data_dir, spread=True)
    )


def linked_record_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster records that are transitively linked by a shared event or sender id."""
    return cluster_records(inputs.valid(spark, data_dir))


def company_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster misspelled company names and assign each cluster a canonical name."""
    return cluster_company_names(read_table(spark, data_dir, "raw_events"))
