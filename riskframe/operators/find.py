"""Run single queries against saved results, using filters that support predicate pushdown."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe import rules
from riskframe.functions.cleaning import company_key
from riskframe.functions.dates import utc_month
from riskframe.operators.search import (
    MONTH_COLUMN,
    get_company_countries,
    resolve_event_searches,
    with_search_keys,
)
from riskframe.schemas import PROFILE_FIELDS

_REJECTION_MESSAGES = {
    "too_few_filters": "give at least {} of company, category, min_score, country and a date range",
    "bad_date": "a date bound must be a real time like 2026-07-03 or 2026-07-03T09:05:00Z",
}


def _create_single_row_df(spark: SparkSession, **values: Column) -> DataFrame:
    """Wrap arguments in a single row so the record cleaning rules can be applied to them once."""
    return spark.range(1, numPartitions=1).toDF("search_id").withColumns(values)


def find_events(
    scored_events: DataFrame,
    *,
    company: str | None = None,
    category: str | None = None,
    min_score: float | None = None,
    country: str | None = None,
    start_date: str | None = None,
    end_date: str | None = None,
    min_filters: int = rules.MIN_EVENT_FILTERS,
) -> DataFrame:
    """Return the scored events matching all given filters. Arguments are cleaned like records.

    Both date bounds are inclusive and count as one filter; a date without a time means midnight
    UTC. Raises ValueError for an invalid bound or fewer than ``min_filters`` filters.
    """
    string_args = {"company": company, "category": category, "country": country}
    string_args |= {"start_date": start_date, "end_date": end_date}
    search = _create_single_row_df(
        scored_events.sparkSession,
        min_score=F.lit(min_score).cast("double"),
        **{name: F.lit(value).cast("string") for name, value in string_args.items()},
    )
    epoch_bounds = {bound: F.unix_seconds(bound) for bound in ("start_ts", "end_ts")}
    criteria = (
        resolve_event_searches(search, min_filters).withColumns(epoch_bounds).first()
    )
    if criteria.status in _REJECTION_MESSAGES:
        raise ValueError(_REJECTION_MESSAGES[criteria.status].format(min_filters))
    if criteria.status != "ok":
        return scored_events.limit(0)

    published_at = F.col("published_at")
    month = F.col(MONTH_COLUMN)
    start, end = (F.timestamp_seconds(F.lit(criteria[bound])) for bound in epoch_bounds)
    conditions = {
        "category": F.col("category") == criteria.category,
        "min_score": F.col("event_risk_score") >= criteria.min_score,
        "start_ts": (published_at >= start) & (month >= utc_month(start)),
        "end_ts": (published_at <= end) & (month <= utc_month(end)),
        "country": F.col("country_key") == F.lower(F.lit(criteria.country)),
        "company_key": F.col("company_key") == criteria.company_key,
    }
    matches = with_search_keys(scored_events)
    for argument, condition in conditions.items():
        if criteria[argument] is not None:
            matches = matches.filter(condition)
    return matches.select(*scored_events.columns)


def find_companies(
    profiles: DataFrame,
    events: DataFrame,
    *,
    risk_level: str | None = None,
    country: str | None = None,
    minimum_score: float | None = None,
    limit: int | None = rules.DEFAULT_COMPANY_LIMIT,
) -> DataFrame:
    """Return up to ``limit`` profiles matching all given filters, ordered by company name.

    A company matches ``country`` if any of its ``events`` does. If ``limit`` is None or not
    positive, all matches are returned.
    """
    if risk_level:
        profiles = profiles.filter(F.col("risk_level") == risk_level.upper())
    if minimum_score is not None:
        profiles = profiles.filter(F.col("risk_score") >= minimum_score)
    if country:
        companies = get_company_countries(events).filter(
            F.col("country") == country.strip().lower()
        )
        profiles = profiles.join(companies, "company_name", "left_semi")
    sorted_profiles = profiles.orderBy("company_name")
    return (
        sorted_profiles.limit(limit)
        if limit is not None and limit > 0
        else sorted_profiles
    )


def find_company(profiles: DataFrame, name: str) -> DataFrame:
    """Return at most one profile matching ``name``, ignoring case, spacing and legal suffix."""
    lookup = _create_single_row_df(
        profiles.sparkSession, key=company_key(F.lit(name))
    ).first()
    return (
        profiles.filter(company_key("company_name") == lookup.key)
        .orderBy("company_name")
        .limit(1)
        .select(F.col("company_name").alias("name"), *PROFILE_FIELDS[1:])
    )
