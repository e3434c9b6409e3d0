"""Tests that incremental updates produce the same results as a full recompute."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from riskframe.operators.scoring import build_company_profiles, score_events
from riskframe.plans import event_store
from riskframe.plans.ageing import AgeingScores
from riskframe.plans.event_store import LOAD_VERSION, EventStore
from riskframe.plans.history import RatingHistory
from riskframe.plans.profile_store import profile_table, refresh_profiles
from riskframe.queries.sql import statement
from riskframe.sources.tables import read_table
from riskframe.storage.tables import UpsertTable
from tests.building import (
    AS_OF,
    days_ago,
    make_raw_records,
    overrides_for_score,
    stored_events,
)
from tests.comparing import assert_matches_sql, collect_rows


def recompute_profiles(events_df, as_of=AS_OF):
    return build_company_profiles(score_events(events_df, as_of))


@pytest.mark.parametrize("large_store_bytes", [2**30, 0], ids=["shuffled", "probed"])
def test_batched_merge_matches_reference_sql_and_is_idempotent(
    spark, awkward_tables, tmp_path, monkeypatch, large_store_bytes
):
    monkeypatch.setattr(event_store, "LARGE_STORE_BYTES", large_store_bytes)
    raw_df = read_table(spark, awkward_tables, "raw_events")
    store = EventStore(spark, tmp_path)
    store.load(read_table(spark, awkward_tables, "stored_events"))
    for batch in (2, 0, 1):
        store.merge(raw_df.filter(F.pmod("record_id", 3) == batch))
    assert_matches_sql(store.events(), statement("merge_new_events"), awkward_tables)
    assert_matches_sql(store.rejects(), statement("quarantine_rejects"), awkward_tables)

    assert store.affected_companies(store.merge(raw_df)).isEmpty()
    assert_matches_sql(store.events(), statement("merge_new_events"), awkward_tables)
    assert_matches_sql(store.rejects(), statement("quarantine_rejects"), awkward_tables)


def test_small_merge_into_large_store_reads_and_writes_only_affected_buckets(
    spark, tmp_path, monkeypatch
):
    store = EventStore(spark, tmp_path, bucket_bytes=8_000)
    store.load(stored_events(*({"description": f"notice {n}"} for n in range(3_000))))
    stored_files = store.events().inputFiles()
    paths_before_merge = set(tmp_path.glob("events/**/*.parquet"))
    assert len(stored_files) > 12

    files_read = []
    original_buckets_of = UpsertTable.buckets_of

    def spy_buckets_of(table, keys):
        files_read.extend((buckets_df := original_buckets_of(table, keys)).inputFiles())
        return buckets_df

    monkeypatch.setattr(UpsertTable, "buckets_of", spy_buckets_of)
    store.merge(make_raw_records({"description": "notice 7", "confidence": "0.9"}))
    assert len(files_read) == 1 and files_read[0] in stored_files
    assert len(set(tmp_path.glob("events/**/*.parquet")) - paths_before_merge) == 1
    assert collect_rows(store.events().groupBy("action").count()) == [
        ("kept", 2_999),
        ("updated", 1),
    ]


def test_refresh_profiles_writes_only_changes_and_matches_full_recompute(
    spark, tmp_path
):
    stored_df = stored_events(
        {}, {"company_name": "Quiet"}, *[{"company_name": "Copied"}] * 2
    )
    store = EventStore(spark, tmp_path)
    profiles = profile_table(spark, tmp_path / "profiles")
    store.load(stored_df)
    profiles.replace(recompute_profiles(stored_df), LOAD_VERSION)

    higher_confidence_record = {"company_name": "Orla GAS", "confidence": "0.9"}
    version = store.merge(
        make_raw_records(higher_confidence_record, {"company_name": "Quiet"})
    )
    affected_df = store.affected_companies(LOAD_VERSION, version)
    report_df = refresh_profiles(profiles, store.events(), affected_df, AS_OF, version)

    expected_changes = [
        ("Copied", "changed"),
        ("Orla GAS", "added"),
        ("Orla Gas", "removed"),
    ]
    assert collect_rows(report_df, "company_name", "change") == expected_changes
    assert collect_rows(profiles.upserted(version), "company_name") == [
        ("Copied",),
        ("Orla GAS",),
    ]
    assert collect_rows(profiles.read()) == collect_rows(
        recompute_profiles(store.events())
    )


def assert_matches_full_recompute(scores, events_df, as_of):
    assert scores.as_of() == as_of
    assert collect_rows(scores.events.read()) == collect_rows(
        score_events(events_df, as_of)
    )
    assert collect_rows(scores.profiles.read()) == collect_rows(
        recompute_profiles(events_df, as_of)
    )


def test_advancing_as_of_date_matches_full_recompute(spark, awkward_tables, tmp_path):
    events_df = read_table(spark, awkward_tables, "stored_events")
    scores = AgeingScores(spark, tmp_path)
    scores.start(events_df, AS_OF)
    for days in (1, 1, 2, 45):
        scores.advance(AS_OF + timedelta(days))
        assert_matches_full_recompute(scores, events_df, AS_OF + timedelta(days))


def test_advance_recovers_from_failure_between_table_commits(
    spark, awkward_tables, tmp_path
):
    events_df = read_table(spark, awkward_tables, "stored_events")
    scores = AgeingScores(spark, tmp_path)
    next_day = AS_OF + timedelta(1)
    scores.start(events_df, AS_OF)
    scores.advance(next_day)
    (tmp_path / "profiles" / "versions" / "1.json").unlink()
    assert scores.as_of() == AS_OF

    scores.advance(AS_OF + timedelta(2))
    assert_matches_full_recompute(scores, events_df, AS_OF + timedelta(2))


def test_rerunning_a_date_overwrites_only_that_date(spark, tmp_path):
    run_dates = [AS_OF - timedelta(days) for days in (14, 7, 0)]
    history = RatingHistory(spark, tmp_path / "history", start=run_dates[0])
    history.backfill(
        stored_events(overrides_for_score(50, published_at=days_ago(21))), until=AS_OF
    )
    history.run_date(
        stored_events(overrides_for_score(100, published_at=days_ago(21))), run_dates[1]
    )
    expected_ratings = [
        (run_dates[0], 50, None),
        (run_dates[1], 80, -20),
        (run_dates[2], 40, 0),
    ]
    assert (
        collect_rows(history.read(), "as_of", "risk_score", "score_change")
        == expected_ratings
    )

    history.run_date(stored_events(), run_dates[2])
    assert (
        collect_rows(history.read(), "as_of", "risk_score", "score_change")
        == expected_ratings[:2]
    )
    with pytest.raises(ValueError):
        history.run_date(stored_events(), AS_OF + timedelta(1))
