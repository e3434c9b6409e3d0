"""Jobs that train a model and apply it."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from riskframe.learning.from_words import estimate_severities, suggest_categories
from riskframe.learning.same_incident import score_pairs
from riskframe.learning.segments import segment_companies
from riskframe.learning.severe_events import forecast_severe_events
from riskframe.learning.topics import tag_topics
from riskframe.learning.trust import estimate_source_trust
from riskframe.queries import inputs
from riskframe.rules import DEFAULT_AS_OF
from riskframe.sources.tables import read_table


def learn_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each raw record's category with a model trained on the stored descriptions."""
    return suggest_categories(
        inputs.read_raw_events(spark, data_dir),
        inputs.read_stored_events(spark, data_dir),
    )


def learn_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each raw record's severity with a model trained on the stored descriptions."""
    return estimate_severities(
        inputs.read_raw_events(spark, data_dir),
        inputs.read_stored_events(spark, data_dir),
    )


def learn_same_incident(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that each candidate pair of events describes the same incident."""
    return score_pairs(
        read_table(spark, data_dir, "pair_labels"),
        inputs.read_stored_events(spark, data_dir),
    )


def predict_severe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's severe-event probability as of 30 days earlier, and the actual outcome."""
    return forecast_severe_events(
        inputs.read_stored_events(spark, data_dir), DEFAULT_AS_OF - timedelta(30)
    )


def company_risk_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster companies by their distribution of risk categories."""
    return segment_companies(inputs.read_stored_events(spark, data_dir))


def description_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each event a topic that is more granular than its category."""
    return tag_topics(inputs.read_stored_events(spark, data_dir, spread=True))


def source_trust(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well each source's severity ratings agree with those of other sources."""
    return estimate_source_trust(inputs.valid(spark, data_dir))
