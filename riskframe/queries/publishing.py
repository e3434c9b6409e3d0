"""Jobs that publish and update event scores and company profiles."""

from collections.abc import Mapping, Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators.search import SEARCH_KEYS
from riskframe.plans.ageing import AgeingScores
from riskframe.plans.corrections import readmit_rejects, withdraw_delivery
from riskframe.plans.event_store import LOAD_VERSION, EventStore
from riskframe.plans.history import RatingHistory
from riskframe.plans.ingest import IngestInputs, collect_and_clean, run_ingest
from riskframe.plans.profile_store import profile_table, refresh_profiles
from riskframe.plans.publish import publish_clean, publish_profiles, publish_scores
from riskframe.plans.results import ResultStore
from riskframe.queries import inputs
from riskframe.rules import CSV_CHANNEL, DEFAULT_AS_OF
from riskframe.schemas import ARRIVAL, PROFILE_FIELDS
from riskframe.session import run_concurrently
from riskframe.storage import filesystem

# Category aliases and timestamp formats that are common in rejected records.
ADDED_ALIASES = {"supplychain": "supply_chain", "sécurité": "cybersecurity"}
ADDED_TIME_FORMATS = ("yyyy-M-d'T'H:m:s", "M/d/yyyy")


def ingest_full_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: date | str | None = DEFAULT_AS_OF,
) -> DataFrame:
    """Run a full ingest of the archived feed pulls and CSV files, and return its summary."""
    results = ResultStore(spark, inputs.resolve_output_folder(spark, output))
    return run_ingest(
        partial(IngestInputs.from_tables, spark, data_dir), results, as_of
    )


def ingest_resume_after_stop(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stop the ingest after cleaning, resume from the saved events, and return the profiles."""
    output_dir = inputs.resolve_output_folder(spark, output)
    get_inputs = partial(IngestInputs.from_tables, spark, data_dir)
    collect_and_clean(get_inputs(), ResultStore(spark, output_dir))

    resumed_results = ResultStore(spark, output_dir)
    run_ingest(get_inputs, resumed_results, resume=True)
    return resumed_results.profiles()


def landed_to_company_profiles(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: date | str | None = DEFAULT_AS_OF,
) -> DataFrame:
    """Validate, deduplicate and score the raw records, and return the saved profiles."""
    results = ResultStore(spark, inputs.resolve_output_folder(spark, output))
    publish_clean(inputs.read_raw_events(spark, data_dir), results)
    return publish_scores(results.clean_events("record_id bigint"), results, as_of)


def rescore_as_of(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: date | str | None = DEFAULT_AS_OF,
) -> DataFrame:
    """Recompute and save company profiles from the stored events as of a date (today if empty)."""
    results = ResultStore(spark, inputs.resolve_output_folder(spark, output))
    return publish_profiles(inputs.read_stored_events(spark, data_dir), results, as_of)


def publish_scored_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write every stored event with its recency weight and score, and return the written rows."""
    results = ResultStore(spark, inputs.resolve_output_folder(spark, output))
    results.write_scored_events(inputs.read_scored_events(spark, data_dir))
    return results.scored_events("stored_id bigint").drop(*SEARCH_KEYS)


def reload_scored_event_arrays(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the scored events as JSON arrays and read them back."""
    results = ResultStore(spark, inputs.resolve_output_folder(spark, output), "json")
    results.write_scored_event_arrays(
        inputs.read_scored_events(spark, data_dir), "stored_id"
    )
    return results.scored_events("stored_id bigint").drop(*SEARCH_KEYS)


def export_profiles_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the company profiles as CSV and read them back."""
    results = ResultStore(spark, inputs.resolve_output_folder(spark, output))
    results.write_profiles_csv(inputs.profiles(spark, data_dir))
    return results.profiles_csv()


def restart_from_saved_results(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write scores and profiles as JSON, then build the result from the saved files only.

    Profiles are written and reloaded both as JSON Lines and as JSON arrays.
    """
    output_dir = inputs.resolve_output_folder(spark, output)
    lines_store, array_store = (
        ResultStore(spark, filesystem.join(output_dir, layout), "json")
        for layout in ("lines", "array")
    )
    run_concurrently(
        spark,
        lambda: array_store.write_profile_arrays(
            lines_store.write_profiles(inputs.profiles(spark, data_dir))
        ),
        lambda: lines_store.write_scored_events(
            inputs.read_scored_events(spark, data_dir)
        ),
    )

    profiles = array_store.profiles().withColumn("layout", F.lit("array"))
    profiles = profiles.union(
        lines_store.profiles().withColumn("layout", F.lit("lines"))
    )
    event_stats = (
        lines_store.scored_events()
        .groupBy("company_name")
        .agg(
            F.count("*").alias("reloaded_events"),
            F.max("event_risk_score").alias("max_event_score"),
        )
    )
    return profiles.join(event_stats, "company_name").select(
        "layout", *PROFILE_FIELDS, "reloaded_events", "max_event_score"
    )


def revalidate_rejects(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    aliases: Mapping[str, str] = ADDED_ALIASES,
    time_formats: Sequence[str] = ADDED_TIME_FORMATS,
) -> DataFrame:
    """Clean the raw records, revalidate the rejects with relaxed rules, and return each outcome."""
    results = ResultStore(spark, inputs.resolve_output_folder(spark, output))
    publish_clean(inputs.read_raw_events(spark, data_dir), results)
    return readmit_rejects(results, aliases, time_formats)


def withdraw_faulty_delivery(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    channel: str = CSV_CHANNEL,
    first_day: date = date(2026, 7, 18),
    last_day: date = date(2026, 7, 20),
) -> DataFrame:
    """Publish all records, roll back a date range for one channel, and report affected events."""
    results = ResultStore(spark, inputs.resolve_output_folder(spark, output))
    raw_df = inputs.read_raw_events(spark, data_dir)
    publish_clean(raw_df, results)
    publish_scores(results.clean_events(ARRIVAL), results, DEFAULT_AS_OF)
    return withdraw_delivery(results, raw_df, channel, first_day, last_day)


def merge_new_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the stored events into an event store, upsert the raw records, and return all events."""
    store = EventStore(spark, inputs.resolve_output_folder(spark, output))
    store.load(inputs.read_stored_events(spark, data_dir))
    store.merge(inputs.read_raw_events(spark, data_dir))
    return store.events()


def refresh_changed_profiles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the raw records, refresh the affected profiles, and return those that changed."""
    output_dir = inputs.resolve_output_folder(spark, output)
    store = EventStore(spark, output_dir)
    profiles = profile_table(spark, filesystem.join(output_dir, "profiles"))
    run_concurrently(
        spark,
        lambda: store.load(inputs.read_stored_events(spark, data_dir)),
        lambda: profiles.replace(inputs.profiles(spark, data_dir), LOAD_VERSION),
    )
    version = store.merge(inputs.read_raw_events(spark, data_dir))
    affected_companies = store.affected_companies(LOAD_VERSION, version)
    return refresh_profiles(
        profiles, store.events(), affected_companies, DEFAULT_AS_OF, version
    )


def roll_as_of_forward(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save scores and profiles, advance the as-of date one day, and return downweighted events."""
    next_day = DEFAULT_AS_OF + timedelta(1)
    scores = AgeingScores(spark, inputs.resolve_output_folder(spark, output))
    scores.start(inputs.read_stored_events(spark, data_dir), DEFAULT_AS_OF)
    scores.advance(next_day)
    return scores.changes(DEFAULT_AS_OF, next_day)


def risk_score_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill each company's weekly rating for the last 26 weeks, and return the history."""
    path = filesystem.join(inputs.resolve_output_folder(spark, output), "history")
    history = RatingHistory(spark, path, start=DEFAULT_AS_OF - timedelta(weeks=26))
    history.backfill(inputs.read_stored_events(spark, data_dir), until=DEFAULT_AS_OF)
    return history.read()
