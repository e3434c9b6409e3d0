"""Stored company profiles, refreshed incrementally per company."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe import rules, schemas
from riskframe.functions.scoring import to_cents
from riskframe.operators.scoring import (
    build_company_profiles,
    build_profiles_from_counts,
    score_events,
)
from riskframe.operators.skew import join_skewed
from riskframe.storage.scratch import materialize
from riskframe.storage.tables import UpsertTable

_RATING_FIELDS = schemas.PROFILE_FIELDS[1:]


def profile_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return a profile table keyed by company name."""
    return UpsertTable(spark, path, schemas.PROFILE, ["company_name"])


class IncrementalProfiles:
    """Maintains profiles from inserted and retracted events without rescanning other events.

    Each profile stores a histogram of event counts by score and category alongside its rating.
    There are only 10,001 possible scores, so the update cost is bounded even under heavy skew,
    such as one company having a third of all events.
    """

    _COUNTS = ("event_count", *rules.CATEGORIES)

    def __init__(self, spark: SparkSession, path: str, as_of: date):
        histogram_schema = ", ".join(
            f"{name} bigint" for name in ("cents", *self._COUNTS)
        )
        schema = f"{schemas.PROFILE}, tallies array<struct<{histogram_schema}>>"
        self._table = UpsertTable(spark, path, schema, ["company_name"])
        self._as_of = as_of

    def apply(self, changes: DataFrame, version: int) -> None:
        """Add or retract events according to ``sign``, deleting profiles with no events left."""
        if self._table.has_reached(version):
            return
        sign = F.col("sign")
        deltas = score_events(changes, self._as_of).select(
            "company_name",
            to_cents(F.col("event_risk_score")),
            sign,
            *(
                F.when(F.col("category") == category, sign).otherwise(0)
                for category in rules.CATEGORIES
            ),
        )
        companies = changes.select("company_name").distinct()
        counts = (
            self._table.buckets_of(companies)
            .join(companies, "company_name", "left_semi")
            .select("company_name", F.inline("tallies"))
            .union(deltas)
            .groupBy("company_name", "cents")
            .agg(*(F.sum(column).alias(column) for column in self._COUNTS))
            .filter("event_count > 0")
        )
        ratings = build_profiles_from_counts(
            counts, tallies=F.collect_list(F.struct("cents", *self._COUNTS))
        )
        profiles = companies.join(ratings, "company_name", "left")
        self._table.upsert(
            profiles, version, delete_where=F.col("event_count").isNull()
        )

    def read(self) -> DataFrame:
        """Read the current profiles."""
        return self._table.read().drop("tallies")


def _with_company_key(df: DataFrame) -> DataFrame:
    return df.withColumn("company_key", F.lower("company_name"))


def refresh_profiles(
    profiles: UpsertTable,
    events: DataFrame,
    companies: DataFrame,
    as_of: date,
    version: int,
) -> DataFrame:
    """Rescore ``companies`` from ``events``, upsert the changes as ``version`` and return a diff.

    Companies are identified by ``company_key``, because a better report can move an event to another
    spelling of the name. A profile left with no events as a result is deleted. The diff has
    one row for each profile that was ``'added'``, ``'changed'`` or ``'removed'``.
    """
    companies = materialize(companies)
    company_events = join_skewed(
        _with_company_key(events),
        companies,
        ["company_key"],
        "left_semi",
        spread_by="origin_id",
    )
    new_profiles = build_company_profiles(score_events(company_events, as_of))
    old_profiles = _with_company_key(profiles.read(version - 1)).join(
        companies, "company_key", "left_semi"
    )
    differences = materialize(
        old_profiles.select("company_name", F.struct(*_RATING_FIELDS).alias("old"))
        .join(
            new_profiles.select("company_name", F.struct(*_RATING_FIELDS).alias("new")),
            "company_name",
            "full",
        )
        .filter(~F.col("old").eqNullSafe(F.col("new")))
    )
    profiles.upsert(
        differences.select("company_name", "new.*"),
        version,
        delete_where=F.col("event_count").isNull(),
    )

    change_type = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .otherwise("changed")
    )
    diff_fields = {"score": "risk_score", "level": "risk_level", "count": "event_count"}
    return differences.select(
        "company_name",
        change_type.alias("change"),
        *(
            F.col(side)[field].alias(f"{side}_{label}")
            for label, field in diff_fields.items()
            for side in ("old", "new")
        ),
    )
