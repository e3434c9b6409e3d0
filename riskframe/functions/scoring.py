"""Score arithmetic.

Scores have two decimal places. They are computed in integer hundredths ("cents"), so half-up
rounding is exact and results do not depend on summation order.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskframe import rules
from riskframe.functions.dates import utc_date


def age_in_days(published_at: Column | str, as_of: date | Column) -> Column:
    """Return the days from the UTC publication date to ``as_of``; negative for future events."""
    return F.datediff(F.lit(as_of), utc_date(published_at))


def select_by_age_band(
    age: Column, fresh: Column | float, recent: Column | float, old: Column | float
) -> Column:
    """Select a value by age band. Future events count as fresh."""
    case_expr = F.when(age <= rules.FRESH_DAYS, fresh).when(
        age <= rules.RECENT_DAYS, recent
    )
    return case_expr.otherwise(old)


def recency_weight(age: Column) -> Column:
    """Return the score multiplier for an event of the given age in days."""
    return select_by_age_band(age, *rules.RECENCY_WEIGHTS)


def event_score_cents(
    severity: Column, confidence: Column, weight: Column | float
) -> Column:
    """Compute an event's score in cents, treating the confidence as an exact decimal."""
    base_cents = F.rint(severity * (rules.POINTS_PER_SEVERITY * 100) * weight).cast(
        "int"
    )
    cents = F.round(confidence.cast("decimal(26, 24)") * base_cents).cast("int")
    has_inputs = severity.isNotNull() & confidence.isNotNull()
    return F.when(has_inputs, F.least(cents, F.lit(rules.MAX_SCORE * 100)))


def to_cents(score: Column) -> Column:
    """Convert a two-decimal score to integer cents."""
    return F.rint(score * 100).cast("int")


def from_cents(cents: Column) -> Column:
    """Convert cents to a score."""
    return cents / 100


def top_k_values(cents: Column, top_k: int) -> Column:
    """Return the ``top_k`` largest values of an array in descending order."""
    return F.slice(F.sort_array(cents, asc=False), 1, top_k)


def mean_score(cents: Column | str) -> Column:
    """Return the mean of an array of cents as a score, rounded half up, or null if it is empty."""

    def accumulate(acc: Column, value: Column) -> Column:
        return F.struct((acc.total + value).alias("total"), (acc.n + 1).alias("n"))

    def compute_mean(acc: Column) -> Column:
        return from_cents(F.floor(F.try_divide(2 * acc.total + acc.n, 2 * acc.n)))

    return F.aggregate(
        cents, F.expr("struct(0L AS total, 0 AS n)"), accumulate, compute_mean
    )


def risk_level(score: Column) -> Column:
    """Classify a score as LOW, MEDIUM or HIGH. Return null for a null score."""
    return (
        F.when(score >= rules.HIGH_RISK_THRESHOLD, "HIGH")
        .when(score >= rules.MEDIUM_RISK_THRESHOLD, "MEDIUM")
        .when(score.isNotNull(), "LOW")
    )
