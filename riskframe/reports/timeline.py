"""Company ratings and event volumes over time."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe import rules
from riskframe.functions.arrays import array_sum
from riskframe.functions.dates import utc_date
from riskframe.functions.reuse import pushdown_barrier
from riskframe.functions.scoring import (
    select_by_age_band,
    event_score_cents,
    from_cents,
    top_k_values,
    mean_score,
    risk_level,
    to_cents,
)
from riskframe.operators.scoring import (
    categories_by_frequency,
    category_counts,
    top_scores_in_cents,
)

_AGE_BANDS = ("fresh", "recent", "old")


def _aggregate_company_days(
    events: DataFrame, start: date, end: date, top_k: int
) -> DataFrame:
    """Aggregate each company's events into a ``days`` array for scoring any date in the period.

    Events from the same day share a recency weight, so only that day's ``top_k`` can affect the
    score. Each entry holds those scores for every age band. Days that stay in the old band for the
    whole period collapse into one entry, as do days after it, so the period bounds the array size.
    """
    min_day = start - timedelta(rules.RECENT_DAYS + 1)
    max_day = end + timedelta(1)
    clamped_day = F.least(
        F.greatest(utc_date("published_at"), F.lit(min_day)), F.lit(max_day)
    )
    band_scores = (
        event_score_cents(F.col("severity"), F.col("confidence"), weight).alias(band)
        for band, weight in zip(_AGE_BANDS, rules.RECENCY_WEIGHTS)
    )
    return (
        events.groupBy("company_name", clamped_day.alias("day"), *band_scores)
        .agg(F.count("*").alias("event_count"))
        .groupBy("company_name", "day")
        .agg(
            F.sum("event_count").alias("event_count"),
            *(top_scores_in_cents(top_k, band).alias(band) for band in _AGE_BANDS),
        )
        .groupBy("company_name")
        .agg(F.collect_list(F.struct("day", "event_count", *_AGE_BANDS)).alias("days"))
    )


def _days_published_by(as_of: Column) -> Column:
    return F.filter("days", lambda entry: entry.day <= as_of)


def _score_as_of(days: Column, as_of: Column, top_k: int) -> Column:
    def get_band_scores(entry: Column) -> Column:
        return select_by_age_band(
            F.datediff(as_of, entry.day), *(entry[band] for band in _AGE_BANDS)
        )

    return mean_score(
        top_k_values(F.flatten(F.transform(days, get_band_scores)), top_k)
    )


def _date_range(start: date, end: date, step: timedelta) -> list[date]:
    return [start + step * n for n in range((end - start) // step + 1)]


def compute_score_history(
    events: DataFrame,
    start: date,
    end: date,
    step: timedelta = timedelta(weeks=1),
    top_k: int = rules.TOP_EVENTS,
) -> DataFrame:
    """Compute each company's point-in-time rating at every step from ``start`` to ``end``.

    ``score_change`` is the difference from the company's previous row, or null for its first row.
    """

    def build_rating(as_of: Column) -> Column:
        published_days = _days_published_by(as_of)
        event_count = array_sum(published_days["event_count"], "bigint")
        return F.struct(
            as_of.alias("as_of"),
            _score_as_of(published_days, as_of, top_k).alias("risk_score"),
            event_count.alias("event_count"),
        )

    def with_score_change(current: Column, index: Column) -> Column:
        previous = F.get("ratings", index - 1)
        change = from_cents(
            to_cents(current.risk_score) - to_cents(previous.risk_score)
        )
        return current.withField("score_change", change)

    dates = F.lit(_date_range(start, end, step))
    return (
        _aggregate_company_days(events, start, end, top_k)
        .select("company_name", F.transform(dates, build_rating).alias("ratings"))
        .select("company_name", F.inline(F.transform("ratings", with_score_change)))
        .filter("event_count > 0")
        .withColumn("risk_level", risk_level(F.col("risk_score")))
        .select(
            "company_name",
            "as_of",
            "risk_score",
            "risk_level",
            "event_count",
            "score_change",
        )
    )


def count_level_transitions(
    events: DataFrame, start: date, end: date, top_k: int = rules.TOP_EVENTS
) -> DataFrame:
    """Count companies per risk level transition between two dates; ``'NONE'`` means unrated."""

    def compute_score(day: date) -> Column:
        return _score_as_of(_days_published_by(F.lit(day)), F.lit(day), top_k)

    published_events = events.filter(utc_date("published_at") <= end)
    transitions = (
        _aggregate_company_days(published_events, start, end, top_k)
        .select(
            compute_score(start).alias("from_score"),
            compute_score(end).alias("to_score"),
        )
        .groupBy(
            F.coalesce(risk_level(F.col("from_score")), F.lit("NONE")).alias(
                "from_level"
            ),
            risk_level(F.col("to_score")).alias("to_level"),
        )
        .agg(F.count("*").alias("companies"), F.avg("to_score").alias("mean_score"))
    )
    share = F.col("companies") / F.sum("companies").over(
        Window.partitionBy("from_level")
    )
    return transitions.select(
        "from_level", "to_level", "companies", share.alias("share"), "mean_score"
    )


def forecast_risk_decay(
    events: DataFrame,
    as_of: date,
    days: int = rules.RECENT_DAYS + 1,
    top_k: int = rules.TOP_EVENTS,
) -> DataFrame:
    """Forecast when each medium- or high-risk company drops a level, assuming no new events."""
    end = as_of + timedelta(days)
    forecast_dates = F.lit(_date_range(as_of + timedelta(1), end, timedelta(1)))

    def build_rating(day: Column) -> Column:
        return F.struct(
            day.alias("day"), _score_as_of(F.col("days"), day, top_k).alias("score")
        )

    at_risk = (
        _aggregate_company_days(events, as_of, end, top_k)
        .withColumn(
            "risk_score",
            pushdown_barrier(_score_as_of(F.col("days"), F.lit(as_of), top_k)),
        )
        .filter(F.col("risk_score") >= rules.MEDIUM_RISK_THRESHOLD)
        .withColumn("risk_level", risk_level(F.col("risk_score")))
        .withColumn("forecast", F.transform(forecast_dates, build_rating))
    )
    # Scores only decrease as events age, so any level change is a downgrade.
    downgrades = F.filter(
        "forecast", lambda entry: risk_level(entry.score) != F.col("risk_level")
    )
    return at_risk.withColumn("drop", F.get(downgrades, 0)).select(
        "company_name",
        "risk_score",
        "risk_level",
        F.col("drop.day").alias("drop_date"),
        risk_level(F.col("drop.score")).alias("drop_level"),
        F.element_at("forecast", -1).score.alias("final_score"),
    )


def detect_burst_days(
    events: DataFrame, baseline_days: int = 30, factor: int = 3, min_events: int = 3
) -> DataFrame:
    """Find days when a company's event count is at least ``factor`` times its trailing mean."""
    daily = events.groupBy(
        "company_name", utc_date("published_at").alias("published_date")
    ).agg(
        F.count("*").alias("event_count"),
        F.max("severity").alias("max_severity"),
        *category_counts(),
    )
    baseline_window = (
        Window.partitionBy("company_name")
        .orderBy(F.unix_date("published_date"))
        .rangeBetween(-baseline_days, -1)
    )
    count = F.col("event_count")
    return (
        daily.withColumn(
            "prior_count", F.coalesce(F.sum(count).over(baseline_window), F.lit(0))
        )
        .filter(
            (count >= min_events)
            & (count * baseline_days >= F.col("prior_count") * factor)
        )
        .select(
            "company_name",
            "published_date",
            "event_count",
            "prior_count",
            "max_severity",
            categories_by_frequency()[0].alias("top_category"),
        )
    )
