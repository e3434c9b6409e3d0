"""Score events and aggregate the scores into company profiles.

Events are pre-aggregated by company and score. There are only 10,001 possible scores, so the final
aggregation handles at most that many rows per company, regardless of its event count.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe import rules
from riskframe.functions.scoring import (
    age_in_days,
    event_score_cents,
    from_cents,
    top_k_values,
    mean_score,
    recency_weight,
    risk_level,
    to_cents,
)
from riskframe.schemas import PROFILE_FIELDS


def score_events(events: DataFrame, as_of: date | Column) -> DataFrame:
    """Add ``recency_weight`` and ``event_risk_score`` as of a fixed date or a date column."""
    weight = recency_weight(age_in_days("published_at", as_of))
    cents = event_score_cents(F.col("severity"), F.col("confidence"), weight)
    return events.withColumns(
        {"recency_weight": weight, "event_risk_score": from_cents(cents)}
    )


def count_by_score(
    events: DataFrame, group_cols: Sequence[Column | str], *aggs: Column
) -> DataFrame:
    """Compute ``event_count`` and any extra ``aggs`` per group and score in ``cents``."""
    return events.groupBy(
        *group_cols, to_cents(F.col("event_risk_score")).alias("cents")
    ).agg(F.count("*").alias("event_count"), *aggs)


def top_scores_in_cents(
    top_k: int, cents_col: str = "cents", count: str = "event_count"
) -> Column:
    """Aggregate :func:`count_by_score` output into the ``top_k`` scores, in descending order."""
    repeated_scores = F.array_repeat(
        cents_col, F.least(F.col(count), F.lit(top_k)).cast("int")
    )
    return top_k_values(F.flatten(F.collect_list(repeated_scores)), top_k)


def category_counts() -> list[Column]:
    """Return one event count aggregate per category, aliased to the category name."""
    return [
        F.count_if(F.col("category") == name).alias(name) for name in rules.CATEGORIES
    ]


def categories_by_frequency() -> Column:
    """Return the categories with nonzero :func:`category_counts`, by descending count then name."""
    entries = [
        F.struct((-F.col(name)).alias("order"), F.lit(name).alias("category"))
        for name in rules.CATEGORIES
    ]
    return F.filter(F.sort_array(F.array(*entries)), lambda entry: entry.order < 0)[
        "category"
    ]


def build_company_profiles(
    scored_events: DataFrame, top_k: int = rules.TOP_EVENTS, by: str = "company_name"
) -> DataFrame:
    """Compute ``risk_score``, ``risk_level``, ``event_count`` and ``top_categories`` per company.

    The score is the mean of the ``top_k`` highest event scores; the count and the categories
    cover all events. Company names are case-sensitive unless ``by`` names a case-normalized
    column.
    """
    return build_profiles_from_counts(
        count_by_score(scored_events, [by], *category_counts()), top_k, by
    )


def build_profiles_from_counts(
    counts: DataFrame,
    top_k: int = rules.TOP_EVENTS,
    by: str = "company_name",
    **extra_aggs: Column
) -> DataFrame:
    """Build profiles from :func:`count_by_score` output that includes :func:`category_counts`.

    Each aggregate in ``extra_aggs`` is added as a column named after its keyword.
    """
    totals = counts.groupBy(by).agg(
        mean_score(top_scores_in_cents(top_k)).alias("risk_score"),
        *(
            F.sum(count_col).alias(count_col)
            for count_col in ("event_count", *rules.CATEGORIES)
        ),
        *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
    )
    return totals.withColumns(
        {
            "risk_level": risk_level(F.col("risk_score")),
            "top_categories": F.slice(
                categories_by_frequency(), 1, rules.TOP_CATEGORIES
            ),
        }
    ).select(by, *PROFILE_FIELDS[1:], *extra_aggs)
