"""Incrementally update saved scores as the as-of date advances."""

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe import rules, schemas
from riskframe.operators.scoring import build_company_profiles, score_events
from riskframe.operators.skew import join_skewed
from riskframe.plans.profile_store import profile_table
from riskframe.session import run_concurrently
from riskframe.storage import filesystem
from riskframe.storage.tables import UpsertTable


def _crosses_age_threshold(from_date: date, to_date: date) -> Column:
    """Return a predicate for events that cross an age threshold between two dates.

    It is expressed as timestamp ranges so that it can be pushed down to the scan.
    """

    def is_older_than(days: int, as_of: date) -> Column:
        return F.col("published_at") < datetime.combine(
            as_of - timedelta(days), time(), timezone.utc
        )

    def crosses_threshold(days: int) -> Column:
        return ~is_older_than(days, from_date) & is_older_than(days, to_date)

    return crosses_threshold(rules.FRESH_DAYS) | crosses_threshold(rules.RECENT_DAYS)


class AgeingScores:
    """Scored event and company profile tables, versioned by as-of date."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self.events = UpsertTable(
            spark,
            filesystem.join(folder, "scored_events"),
            f"stored_id bigint, {schemas.SCORED_EVENT}",
            ["stored_id"],
        )
        self.profiles = profile_table(spark, filesystem.join(folder, "profiles"))

    def as_of(self) -> date | None:
        """Return the latest date committed to both tables, or None if either has no version."""
        versions = (self.events.version(), self.profiles.version())
        return None if None in versions else date.fromordinal(min(versions))

    def start(self, stored_events: DataFrame, as_of: date) -> None:
        """Score all events and companies for the initial as-of date."""
        scored_events = score_events(stored_events, as_of)
        run_concurrently(
            self._spark,
            lambda: self.events.replace(scored_events, as_of.toordinal()),
            lambda: self.profiles.replace(
                build_company_profiles(scored_events), as_of.toordinal()
            ),
        )

    def advance(self, to_date: date) -> None:
        """Advance to a later date, upserting only events whose weight drops and their profiles.

        This is idempotent. A partially committed previous update is completed first.
        """
        if self.as_of() is None:
            raise ValueError("there are no scores to advance; call start() first")
        for step_date in (date.fromordinal(self.events.version()), to_date):
            if step_date > self.as_of():
                self._step(self.as_of(), step_date)

    def _step(self, from_date: date, to_date: date) -> None:
        events = self.events.read(from_date.toordinal())
        aged_events = events.filter(_crosses_age_threshold(from_date, to_date))
        self.events.upsert(score_events(aged_events, to_date), to_date.toordinal())
        affected_companies = aged_events.select("company_name").distinct()
        company_events = join_skewed(
            events,
            affected_companies,
            ["company_name"],
            "left_semi",
            spread_by="stored_id",
        )
        self.profiles.upsert(
            build_company_profiles(score_events(company_events, to_date)),
            to_date.toordinal(),
        )

    def changes(self, from_date: date, to_date: date) -> DataFrame:
        """Return old and new event and company scores for events whose recency weight dropped.

        Both dates must be as-of dates that have already been committed.
        """

        def read_event_scores(as_of: date, *columns: Column | str) -> DataFrame:
            events = self.events.read(as_of.toordinal())
            return events.filter(_crosses_age_threshold(from_date, to_date)).select(
                "stored_id", *columns
            )

        def read_company_scores(as_of: date, alias: str) -> DataFrame:
            profiles = self.profiles.read(as_of.toordinal())
            return profiles.select("company_name", F.col("risk_score").alias(alias))

        score = F.col("event_risk_score")
        event_scores = read_event_scores(
            from_date, "company_name", score.alias("old_score")
        ).join(
            read_event_scores(to_date, "recency_weight", score.alias("new_score")),
            "stored_id",
        )
        company_scores = read_company_scores(from_date, "company_old_score").join(
            read_company_scores(to_date, "company_new_score"), "company_name"
        )
        return join_skewed(
            event_scores, company_scores, ["company_name"], spread_by="stored_id"
        ).select(
            "stored_id",
            "company_name",
            F.col("recency_weight").alias("new_weight"),
            "old_score",
            "new_score",
            "company_old_score",
            "company_new_score",
        )
