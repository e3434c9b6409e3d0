"""Ingest steps, each of which can also run as a standalone job."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from riskframe import rules
from riskframe.functions.dates import parse_as_of_date
from riskframe.operators.dedupe import BY_RECORD_ID, deduplicate
from riskframe.operators.scoring import build_company_profiles, score_events
from riskframe.operators.validation import split_records
from riskframe.plans.results import ResultStore
from riskframe.reports.ratings import summarize_scores, top_companies
from riskframe.session import run_concurrently
from riskframe.storage.scratch import short_lived_tables

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RecordCounts:
    """Record counts by outcome. ``valid_records`` is the count after deduplication."""

    received_records: int
    valid_records: int
    rejected_records: int
    duplicate_records: int


def publish_clean(
    raw_records: DataFrame,
    results: ResultStore,
    arrival_order: Sequence[str] = BY_RECORD_ID,
) -> RecordCounts:
    """Validate and deduplicate raw records, and write the rejects and the clean events.

    The records are read and parsed once, and the counts are observed during the writes.
    """
    observations = {name: Observation() for name in ("received", "rejected", "kept")}

    def observe_count(df: DataFrame, name: str) -> DataFrame:
        return df.observe(observations[name], F.count("*").alias("count"))

    with short_lived_tables(), results.together():
        valid, rejects = split_records(observe_count(raw_records, "received"))
        run_concurrently(
            results.spark,
            lambda: results.write_clean_events(
                observe_count(deduplicate(valid, arrival_order), "kept")
            ),
            lambda: results.write_rejects(observe_count(rejects, "rejected")),
        )
    received_count, rejected_count, clean_count = (
        observation.get["count"] for observation in observations.values()
    )
    counts = RecordCounts(
        received_count,
        clean_count,
        rejected_count,
        received_count - rejected_count - clean_count,
    )
    log.info("saved clean events: %s", counts)
    return counts


def _write_profiles(
    scored_events: DataFrame, results: ResultStore, top_k: int
) -> DataFrame:
    profiles = results.write_profiles(build_company_profiles(scored_events, top_k))
    results.write_profiles_csv(profiles)
    return profiles


def publish_profiles(
    events: DataFrame,
    results: ResultStore,
    as_of: date | str | None,
    top_k: int = rules.TOP_EVENTS,
) -> DataFrame:
    """Build company profiles from clean events, write them as JSON and CSV, and return them.

    An empty ``as_of`` means today in UTC.
    """
    with results.together():
        return _write_profiles(
            score_events(events, parse_as_of_date(as_of)), results, top_k
        )


def publish_scores(
    events: DataFrame,
    results: ResultStore,
    as_of: date | str | None,
    top_k: int = rules.TOP_EVENTS,
) -> DataFrame:
    """Publish the scored events and profiles atomically, and return the profiles."""
    scored_events = score_events(events, parse_as_of_date(as_of))
    with results.together():
        profiles, _ = run_concurrently(
            results.spark,
            lambda: _write_profiles(scored_events, results, top_k),
            lambda: results.write_scored_events(scored_events),
        )
    return profiles


def publish_overview(profiles: DataFrame, results: ResultStore) -> None:
    """Publish company score statistics and the ten highest-risk companies."""
    with results.together():
        run_concurrently(
            results.spark,
            lambda: results.write_report(
                "score_statistics", summarize_scores(profiles)
            ),
            lambda: results.write_report("top_companies", top_companies(profiles)),
        )
