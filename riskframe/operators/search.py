"""Run batches of searches and lookups using joins.

For a single query, :mod:`riskframe.operators.find` builds plain filters instead.
"""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe import rules
from riskframe.functions.cleaning import clean_category, clean_country, company_key
from riskframe.functions.dates import utc_month
from riskframe.functions.parsing import parse_date_bound
from riskframe.functions.text import or_empty, strip
from riskframe.operators.skew import top_n_per_group, join_skewed, with_row_numbers
from riskframe.schemas import PROFILE_FIELDS
from riskframe.storage.scratch import materialize

# Statuses that mark a search as invalid. An unknown category just returns no results.
REJECTION_STATUSES = ("too_few_filters", "bad_date")

MONTH_COLUMN = "published_month"
# Columns that searches filter on. They are saved with the events to enable predicate pushdown.
SEARCH_KEYS = {"company_key": "string", "country_key": "string", MONTH_COLUMN: "date"}

# Up to this threshold, Spark applies the per-search row limit before the shuffle.
_SMALL_LIMIT_THRESHOLD = 1000


def with_search_keys(events: DataFrame) -> DataFrame:
    """Add any :data:`SEARCH_KEYS` columns that are missing from ``events``."""
    keys = {
        "company_key": company_key("company_name"),
        "country_key": F.lower(or_empty("country")),
        MONTH_COLUMN: utc_month("published_at"),
    }
    return events.withColumns(
        {name: keys[name] for name in keys if name not in events.columns}
    )


def _null_if_empty(col_name: str) -> Column:
    return F.nullif(F.col(col_name), F.lit(""))


def _optional_filter(filter_col: str, condition: Column) -> Column:
    return F.col(filter_col).isNull() | condition


def resolve_event_searches(
    searches: DataFrame, min_filters: int = rules.MIN_EVENT_FILTERS
) -> DataFrame:
    """Assign each search a validation ``status`` and clean the arguments of the ``'ok'`` ones.

    A search needs at least ``min_filters`` of company, category, minimum score, country and date
    range. An empty string counts toward the minimum but does not filter any rows.
    """
    filters = [
        "company",
        "category",
        "min_score",
        "country",
        F.coalesce("start_date", "end_date"),
    ]
    filter_count = reduce(add, (F.isnotnull(column).cast("int") for column in filters))
    parsed_searches = searches.withColumns(
        {
            "known_category": clean_category(F.col("category")),
            "start_ts": parse_date_bound(F.col("start_date")),
            "end_ts": parse_date_bound(F.col("end_date")),
        }
    )

    def is_invalid(raw_col: str, parsed_col: str) -> Column:
        return _null_if_empty(raw_col).isNotNull() & F.col(parsed_col).isNull()

    status = (
        F.when(filter_count < min_filters, "too_few_filters")
        .when(is_invalid("category", "known_category"), "unknown_category")
        .when(
            is_invalid("start_date", "start_ts") | is_invalid("end_date", "end_ts"),
            "bad_date",
        )
        .otherwise("ok")
    )
    arguments = {
        "company_key": F.when(F.col("company") != "", company_key("company")),
        "category": F.col("known_category"),
        "country": F.when(F.col("country") != "", clean_country("country")),
        "start_ts": F.col("start_ts"),
        "end_ts": F.col("end_ts"),
        "min_score": F.col("min_score"),
    }
    return parsed_searches.withColumn("status", status).select(
        "search_id",
        "status",
        *(
            F.when(F.col("status") == "ok", value).alias(name)
            for name, value in arguments.items()
        ),
    )


def get_rejected_searches(resolved_searches: DataFrame) -> DataFrame:
    """Return the resolved searches that failed validation, each with its ``reason``."""
    return resolved_searches.filter(F.col("status").isin(*REJECTION_STATUSES)).select(
        "search_id", F.col("status").alias("reason")
    )


def _anchors(company: Column | str, country: Column | str) -> list[Column]:
    return [
        F.concat(F.lit("company "), company),
        F.concat(F.lit("country "), country),
        F.lit("any"),
    ]


def match_events(
    events: DataFrame, searches: DataFrame, id_column: str = "stored_id"
) -> DataFrame:
    """Return one row for each matching pair of resolved search and scored event.

    Each search is keyed by its category (or all six) and its most selective other filter. Each
    event is exploded into three join keys (its company, its country and "any"), so it joins only
    to searches that it is likely to match.
    """
    categories = F.when(
        F.col("category").isNull(), F.lit(list(rules.CATEGORIES))
    ).otherwise(F.array("category"))
    keyed_searches = searches.filter(F.col("status") == "ok").select(
        "search_id",
        F.explode(categories).alias("category"),
        F.coalesce(*_anchors("company_key", F.lower("country"))).alias("anchor"),
        F.lower("country").alias("wanted_country"),
        "min_score",
        "start_ts",
        "end_ts",
    )
    join_keys = F.array(_anchors("company_key", "country_key"))
    keyed_events = with_search_keys(events).withColumn("anchor", F.explode(join_keys))
    return (
        join_skewed(
            keyed_events, keyed_searches, ["category", "anchor"], spread_by=id_column
        )
        .filter(
            _optional_filter(
                "wanted_country", F.col("country_key") == F.col("wanted_country")
            )
        )
        .filter(
            _optional_filter(
                "min_score", F.col("event_risk_score") >= F.col("min_score")
            )
        )
        .filter(
            _optional_filter("start_ts", F.col("published_at") >= F.col("start_ts"))
        )
        .filter(_optional_filter("end_ts", F.col("published_at") <= F.col("end_ts")))
        .select("search_id", *events.columns)
    )


def paginate_matches(
    matches: DataFrame, resolved_searches: DataFrame, page_size: int = rules.PAGE_SIZE
) -> DataFrame:
    """Paginate each search's matches in ``stored_id`` order, with page numbers and totals.

    A search that is not rejected but has no matches gets one empty page.
    """
    numbered = with_row_numbers(
        matches.select("search_id", "stored_id"), ["search_id"], ["stored_id"]
    )
    pages = numbered.groupBy(
        "search_id",
        F.ceil(F.col("position") / page_size).cast("int").alias("page"),
        F.col("group_size").alias("total"),
    ).agg(F.sort_array(F.collect_list("stored_id")).alias("stored_ids"))
    empty_pages = (
        resolved_searches.filter(~F.col("status").isin(*REJECTION_STATUSES))
        .join(numbered.filter("position = 1"), "search_id", "left_anti")
        .select("search_id", F.lit(1), F.lit(0), F.array())
    )
    total_pages = F.ceil(F.col("total") / page_size).cast("int")
    return pages.union(empty_pages).select(
        "search_id",
        "page",
        "total",
        total_pages.alias("total_pages"),
        (F.col("page") < total_pages).alias("has_more"),
        "stored_ids",
    )


def get_company_countries(events: DataFrame) -> DataFrame:
    """Return the distinct company and lower-cased ``country`` pairs, excluding empty countries."""
    with_country = events.filter(F.col("country") != "")
    return with_country.select(
        "company_name", F.lower("country").alias("country")
    ).distinct()


def match_companies(
    profiles: DataFrame, events: DataFrame, searches: DataFrame
) -> DataFrame:
    """Return up to ``row_limit`` matching profiles per search, numbered in company name order.

    A search may filter by risk level, minimum score and a country in which the company has an
    event. Matching is case-insensitive, but country abbreviations are not resolved. A null limit
    defaults to 100; zero or less means no limit.
    """
    limit = F.coalesce("row_limit", F.lit(rules.DEFAULT_COMPANY_LIMIT))
    country_join_key = F.concat(
        F.lit("country "), F.lower(strip(_null_if_empty("country")))
    )
    keyed_searches = searches.select(
        "search_id",
        F.coalesce(country_join_key, F.lit("any")).alias("anchor"),
        F.upper(_null_if_empty("risk_level")).alias("wanted_level"),
        "minimum_score",
        F.when(limit > 0, limit).alias("row_limit"),
    )
    profiles = materialize(profiles)
    profiles_by_country = profiles.join(
        get_company_countries(events), "company_name"
    ).select(*PROFILE_FIELDS, F.concat(F.lit("country "), "country").alias("anchor"))
    keyed_profiles = profiles_by_country.unionByName(
        profiles.withColumn("anchor", F.lit("any"))
    )
    matches = (
        join_skewed(
            keyed_profiles, keyed_searches, ["anchor"], spread_by="company_name"
        )
        .filter(
            _optional_filter(
                "wanted_level", F.col("risk_level") == F.col("wanted_level")
            )
        )
        .filter(
            _optional_filter(
                "minimum_score", F.col("risk_score") >= F.col("minimum_score")
            )
        )
        .select("search_id", "row_limit", *PROFILE_FIELDS)
    )

    has_small_limit = (F.col("row_limit") <= _SMALL_LIMIT_THRESHOLD).eqNullSafe(True)
    small_limit_matches = top_n_per_group(
        matches.filter(has_small_limit),
        ["search_id"],
        ["company_name"],
        _SMALL_LIMIT_THRESHOLD,
        "position",
    )
    large_limit_matches = with_row_numbers(
        matches.filter(~has_small_limit), ["search_id"], ["company_name"]
    )
    return (
        small_limit_matches.unionByName(large_limit_matches.drop("group_size"))
        .filter(_optional_filter("row_limit", F.col("position") <= F.col("row_limit")))
        .select(
            "search_id",
            F.col("position").cast("int").alias("result_no"),
            *PROFILE_FIELDS,
        )
    )


def look_up_companies(lookups: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return one row per ``lookup_id`` with a ``found`` flag and the matching profile, if any.

    Matching ignores case, spacing and legal suffixes. Ties go to the first profile by name.
    """
    keyed_profiles = profiles.withColumn("company_key", company_key("company_name"))
    unique_profiles = top_n_per_group(
        keyed_profiles, ["company_key"], ["company_name"], 1, "choice"
    )
    requested_key = F.when(
        F.col("company_name").isNotNull(), company_key("company_name")
    )
    requests = lookups.select(
        "lookup_id", requested_key.alias("company_key")
    ).distinct()
    return join_skewed(
        requests, unique_profiles, ["company_key"], "left", spread_by="lookup_id"
    ).select(
        "lookup_id",
        F.col("company_name").isNotNull().alias("found"),
        F.col("company_name").alias("name"),
        *PROFILE_FIELDS[1:],
    )
