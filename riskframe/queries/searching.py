"""Jobs that run searches and lookups."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from riskframe import rules
from riskframe.matching.names import suggest_companies
from riskframe.operators import search
from riskframe.operators.find import find_companies, find_events
from riskframe.queries import inputs
from riskframe.sources.tables import read_table
from riskframe.storage.scratch import materialize


def _load_resolved_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    return search.resolve_event_searches(read_table(spark, data_dir, "event_searches"))


def check_event_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result and normalized arguments of each saved event search."""
    return _load_resolved_searches(spark, data_dir).drop("min_score")


def search_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the scored events that match each saved search, and report rejected searches."""
    searches = materialize(_load_resolved_searches(spark, data_dir))
    inputs.report_skipped(
        search.get_rejected_searches(searches), "refused_searches", output
    )
    return search.match_events(inputs.read_scored_events(spark, data_dir), searches)


def paged_event_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate the matches of each saved event search in a stable order, 50 per page."""
    searches = materialize(_load_resolved_searches(spark, data_dir))
    matches = search.match_events(inputs.read_scored_events(spark, data_dir), searches)
    return search.paginate_matches(matches, searches)


def search_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profiles that match each saved company search, up to its limit."""
    return search.match_companies(
        inputs.profiles(spark, data_dir),
        inputs.read_stored_events(spark, data_dir),
        read_table(spark, data_dir, "company_searches"),
    )


def companies_to_watch(
    spark: SparkSession, data_dir: str, country: str = "United States"
) -> DataFrame:
    """List by name all medium- and high-risk companies with an event in the given country."""
    return find_companies(
        inputs.profiles(spark, data_dir),
        inputs.read_stored_events(spark, data_dir),
        country=country,
        minimum_score=rules.MEDIUM_RISK_THRESHOLD,
        limit=None,
    )


def recent_high_risk_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all high-risk events that were published in the last 30 days or are future-dated."""
    start_date = rules.DEFAULT_AS_OF - timedelta(rules.RECENT_DAYS)
    scored_df = inputs.read_scored_events(spark, data_dir)
    return find_events(
        scored_df,
        min_score=rules.HIGH_RISK_THRESHOLD,
        start_date=start_date.isoformat(),
    )


def lookup_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the profile for each requested name, ignoring case, spacing and legal suffix."""
    lookups = read_table(spark, data_dir, "company_lookups", spread=True)
    return search.look_up_companies(lookups, inputs.profiles(spark, data_dir))


def suggest_company_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the most similar known companies for unmatched lookup names."""
    lookups = read_table(spark, data_dir, "company_lookups")
    return suggest_companies(lookups, inputs.read_stored_events(spark, data_dir))
