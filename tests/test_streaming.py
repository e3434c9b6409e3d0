"""Tests for streaming job correctness across micro-batches, restarts and crashes."""

from datetime import timedelta
from functools import partial
from random import Random
from uuid import uuid4

import pyarrow.parquet as pq
import pytest

from riskframe.queries.sql import statement
from riskframe.queries.streams import stream_high_risk_alerts
from riskframe.schemas import EVENT_FIELDS, TABLES
from riskframe.sources.deliveries import watch_deliveries
from riskframe.sources.tables import read_table
from riskframe.storage.tables import PartitionedLog
from riskframe.streaming.confirmation import CrossChannelConfirmationJob
from riskframe.streaming.events import HighRiskAlertsJob, LiveProfilesJob
from riskframe.streaming.intake import CsvIngestJob
from riskframe.streaming.monitors import (
    CompanyEpisodesJob,
    FeedHealthJob,
)
from tests.building import (
    NOON,
    RAW_DEFAULTS,
    days_ago,
    make_raw_records,
    stored_events,
    make_input_table,
)
from tests.comparing import collect_rows


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a helper that writes an input batch, runs a job and returns its result.

    Each call creates a new job instance that reuses the test's job directory.
    """
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def run_job(job_cls, table_name, batch_df):
        pq.write_table(batch_df.toArrow(), input_dir / f"{uuid4().hex}.parquet")
        job = job_cls(spark, str(tmp_path / "job"))
        job.catch_up(
            spark.readStream.schema(TABLES[table_name]).parquet(str(input_dir))
        )
        return job.result()

    return run_job


def delete_checkpoint_commit(job_dir, batch_id):
    """Simulate a crash after a batch is written but before it is committed to the checkpoint."""
    for commit_file in (job_dir / "checkpoint" / "commits").glob(f"*{batch_id}*"):
        commit_file.unlink()


def test_higher_confidence_report_retracts_previous_report_and_profile(deliver):
    run_batch = partial(deliver, LiveProfilesJob, "raw_events")
    assert collect_rows(
        run_batch(make_raw_records({"severity": "5"})), "company_name", "risk_score"
    ) == [("Orla Gas", 50)]
    replacement = {"company_name": "Orla GAS", "severity": "1", "confidence": "0.6"}
    assert collect_rows(
        run_batch(make_raw_records(replacement)), "company_name", "risk_score"
    ) == [("Orla GAS", 12)]


def test_alert_is_emitted_exactly_once(deliver, tmp_path):
    run_batch = partial(deliver, HighRiskAlertsJob, "raw_events")
    high_risk = {"severity": "5", "confidence": "0.7"}
    stale = {**high_risk, "received_at": NOON + timedelta(8)}
    assert collect_rows(
        run_batch(make_raw_records(stale, high_risk)), "record_id", "arrival_score"
    ) == [(2, 70)]
    delete_checkpoint_commit(tmp_path / "job", 0)
    duplicate = {**high_risk, "record_id": 3, "confidence": "1"}
    assert collect_rows(
        run_batch(make_raw_records(duplicate)), "record_id", "arrival_score"
    ) == [(2, 70)]


def test_late_event_merges_two_episodes(deliver):
    run_batch = partial(deliver, CompanyEpisodesJob, "stored_events")
    assert run_batch(stored_events({}, {"published_at": days_ago(4)})).count() == 2
    merged_df = run_batch(stored_events({"published_at": days_ago(2), "severity": 5}))
    assert collect_rows(merged_df) == [("Orla Gas", days_ago(4), NOON, 3, 5)]


def test_requests_are_deduplicated_across_batches(deliver):
    timeout_df = make_input_table(
        "feed_responses", [{"pull_id": 1, "page": 1, "requested_at": NOON}]
    )
    deliver(FeedHealthJob, "feed_responses", timeout_df)
    assert collect_rows(deliver(FeedHealthJob, "feed_responses", timeout_df)) == [
        (NOON, 1, 0, 1, 0, 0, 0)
    ]


def test_hot_key_confirmations_match_brute_force_join(deliver):
    rng = Random(0)
    reports = [
        {
            "record_id": i,
            "channel": rng.choice(["API", "CSV"]),
            "received_at": NOON
            + timedelta(minutes=6 * rng.randrange(1200), seconds=i % 2),
        }
        for i in range(900)
    ]
    deliver(CrossChannelConfirmationJob, "raw_events", make_raw_records(*reports[400:]))
    result_df = deliver(
        CrossChannelConfirmationJob, "raw_events", make_raw_records(*reports[:400])
    )

    expected = []
    for report in (r for r in reports if r["channel"] == "API"):
        matching_ids = [
            candidate["record_id"]
            for candidate in reports
            if candidate["channel"] == "CSV"
            and abs(candidate["received_at"] - report["received_at"])
            <= timedelta(hours=24)
        ]
        expected.append((report["record_id"], len(matching_ids), min(matching_ids)))
    assert (
        collect_rows(result_df, "record_id", "confirmations", "csv_record_id")
        == expected
    )


def test_late_record_confirmation_reads_only_nearby_day_partitions(
    deliver, monkeypatch
):
    run_batch = partial(deliver, CrossChannelConfirmationJob, "raw_events")
    assert run_batch(
        make_raw_records(*({"received_at": days_ago(n)} for n in range(1, 31)))
    ).isEmpty()

    files_read = []
    original_read = PartitionedLog.read

    def read_and_track_files(log, days):
        files_read.extend((df := original_read(log, days)).inputFiles())
        return df

    monkeypatch.setattr(PartitionedLog, "read", read_and_track_files)
    late_record = {"record_id": 99, "channel": "CSV", "received_at": days_ago(20)}
    assert collect_rows(run_batch(make_raw_records(late_record)), "record_id") == [
        (19,),
        (20,),
        (21,),
    ]
    assert len({file.split("/")[-2] for file in files_read}) == 5


def test_confirmation_scratch_tables_do_not_exceed_batch_size(deliver, scratch_rows):
    reports = [{"description": f"Loan {i}"} for i in range(20)]
    batch_df = make_raw_records(*reports, {**reports[0], "channel": "CSV"})
    result_df = deliver(CrossChannelConfirmationJob, "raw_events", batch_df)
    assert collect_rows(result_df, "record_id", "csv_record_id") == [(1, 21)]
    assert max(scratch_rows) <= 21


@pytest.mark.usefixtures("no_broadcasts")
def test_confirmation_handles_null_descriptions_duplicate_ids_and_date_gaps(deliver):
    run_batch = partial(deliver, CrossChannelConfirmationJob, "raw_events")
    columns = ("record_id", "confirmations", "csv_record_id")

    def make_report(record_id, channel, age_days, description=None):
        metadata = {
            "record_id": record_id,
            "channel": channel,
            "received_at": days_ago(age_days),
        }
        return {**metadata, "description": description}

    recent = [
        make_report(1, "API", 1),
        make_report(2, "CSV", 2, ""),
        make_report(2, "CSV", 2, "?"),
    ]
    older = [
        make_report(3, "API", 8),
        make_report(3, "API", 8),
        make_report(4, "CSV", 7),
    ]
    initial_rows = [(1, 2, 2), (3, 1, 4), (3, 1, 4)]
    assert (
        collect_rows(run_batch(make_raw_records(*recent, *older)), *columns)
        == initial_rows
    )
    assert (
        collect_rows(run_batch(make_raw_records({"company_name": None})), *columns)
        == initial_rows
    )

    late_df = make_raw_records(make_report(5, "CSV", 0), make_report(6, "CSV", 10))
    assert collect_rows(run_batch(late_df), *columns) == [(1, 3, 2), *initial_rows[1:]]


def test_each_delivered_file_is_ingested_once(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    body = "\n".join(
        [",".join(EVENT_FIELDS), ",".join(RAW_DEFAULTS.values()), "too,short"]
    )
    for file_id in (1, 2):
        (input_dir / f"file_id={file_id}").mkdir()
        (input_dir / f"file_id={file_id}" / "events.csv").write_text(body)
        job = CsvIngestJob(spark, str(tmp_path / "job"))
        job.catch_up(watch_deliveries(spark, input_dir))
    assert collect_rows(job.result()) == [(1, 2, 1, 1, NOON), (2, 2, 1, 1, NOON)]
    assert collect_rows(job.valid.read(), "file_id", "record_no") == [(1, 1), (2, 1)]
