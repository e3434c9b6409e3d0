"""Reports on company ratings computed from the stored events."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from riskframe.queries import inputs
from riskframe.reports import ratings, timeline, what_if
from riskframe.rules import DEFAULT_AS_OF


def score_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, median, standard deviation and 90th percentile of company scores."""
    return ratings.summarize_scores(inputs.profiles(spark, data_dir))


def approx_score_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of company scores and per-category event scores."""
    return ratings.compute_score_percentiles(inputs.read_scored_events(spark, data_dir))


def top_risk_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 companies with the highest risk scores."""
    return ratings.top_companies(inputs.profiles(spark, data_dir))


def top_events_per_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 events that determine each company's score."""
    return ratings.get_top_events(inputs.read_scored_events(spark, data_dir))


def company_category_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each company's categories by event count."""
    return ratings.rank_categories(inputs.read_stored_events(spark, data_dir))


def company_peer_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank companies by risk, overall and among peers with the same top category."""
    return ratings.rank_among_peers(inputs.profiles(spark, data_dir))


def country_risk_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the ratings of the companies with events in each country."""
    return ratings.compute_country_exposure(
        inputs.profiles(spark, data_dir), inputs.read_stored_events(spark, data_dir)
    )


def country_category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up event counts and scores by country, category and month, with subtotals."""
    return ratings.roll_up_scores(inputs.read_scored_events(spark, data_dir))


def top_k_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each company's ratings based on its top 5 and top 10 events."""
    return what_if.compare_top_k(inputs.read_scored_events(spark, data_dir))


def low_confidence_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ratings with and without low-confidence events."""
    return what_if.compare_without_low_confidence(
        inputs.read_scored_events(spark, data_dir)
    )


def source_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find companies that change risk level or become unrated when one source is excluded."""
    return what_if.compare_leave_one_source_out(
        inputs.read_scored_events(spark, data_dir)
    )


def merge_split_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a combined rating for company names that differ only in case."""
    return what_if.merge_name_case_variants(inputs.read_scored_events(spark, data_dir))


def risk_level_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count company transitions between risk levels over the last 30 days."""
    events = inputs.read_stored_events(spark, data_dir)
    return timeline.count_level_transitions(
        events, DEFAULT_AS_OF - timedelta(30), DEFAULT_AS_OF
    )


def risk_decay_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast when each medium- or high-risk company drops a level if no new events arrive."""
    return timeline.forecast_risk_decay(
        inputs.read_stored_events(spark, data_dir), DEFAULT_AS_OF
    )


def event_burst_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days when a company's event count spikes relative to the previous 30 days."""
    return timeline.detect_burst_days(inputs.read_stored_events(spark, data_dir))
