"""End-to-end tests for the ingest pipeline and CLI, from input files to query results."""

import json
from functools import partial

import pytest

from riskframe.cli import main
from riskframe.plans.event_store import EventStore
from riskframe.plans.ingest import IngestInputs, collect_and_clean, run_ingest
from riskframe.plans.publish import RecordCounts, publish_clean
from riskframe.plans.results import ResultStore
from riskframe.queries.publishing import rescore_as_of
from riskframe.schemas import EVENT_FIELDS
from riskframe.sources.feed_client import FeedClient, Response
from riskframe.storage.files import SUCCESS_MARKER
from riskframe.storage.scratch import materialize
from riskframe.streaming.intake import RecordIngestJob
from tests.building import RAW_DEFAULTS, make_page_body, make_raw_records
from tests.comparing import collect_rows

EXPECTED_SUMMARY = ("completed", 5, 2, 2, 1, 2)


@pytest.fixture(scope="module")
def deliveries(tmp_path_factory):
    """Write backup and CSV inputs with two events, one duplicate and two invalid records."""
    input_dir = tmp_path_factory.mktemp("deliveries")
    backup = [{**RAW_DEFAULTS, "event_id": "first"}, {**RAW_DEFAULTS, "severity": 7}]
    (input_dir / "backup.json").write_text(json.dumps(backup, indent=2))
    lines = [
        ",".join(EVENT_FIELDS),
        ",".join(RAW_DEFAULTS.values()),
        'E-2,"Tarvel, Inc.",cyber,5,0.9,"July 20, 2026",uk,,Portal down',
        "E-3,Tarvel",
    ]
    (input_dir / "events.csv").write_text("\n".join(lines))
    return input_dir


@pytest.fixture
def get_inputs(spark, deliveries):
    paths = {
        "backup_path": deliveries / "backup.json",
        "csv_paths": [deliveries / "events.csv"],
    }
    return partial(IngestInputs.from_sources, spark, **paths)


def collect_all_outputs(store):
    readers = (store.rejects, store.clean_events, store.scored_events, store.profiles)
    return [collect_rows(read()) for read in (*readers, store.profiles_csv)]


def never_collect():
    raise AssertionError("the inputs were read again")


def test_ingest_summary_matches_outputs_and_rerun_is_idempotent(
    spark, get_inputs, tmp_path
):
    store = ResultStore(spark, tmp_path)
    assert collect_rows(run_ingest(get_inputs, store)) == [EXPECTED_SUMMARY]
    first_run = collect_all_outputs(store)
    assert [len(rows) for rows in first_run] == [2] * 5
    assert collect_rows(store.clean_events(), "event_id", "source") == [
        ("E-2", "CSV"),
        ("first", "Wire"),
    ]
    assert spark.read.json(store.path("score_statistics")).first().mean == 60
    assert spark.read.json(store.path("top_companies")).first().company_name == "Tarvel"

    assert collect_rows(run_ingest(get_inputs, store)) == [EXPECTED_SUMMARY]
    assert collect_all_outputs(store) == first_run


def test_live_feed_takes_precedence_over_backup(spark, get_inputs, tmp_path):
    body = make_page_body("live")
    client = FeedClient(lambda url, timeout: Response(200, body))
    store = ResultStore(spark, tmp_path)
    run_ingest(partial(get_inputs, feed_url="feed://events", client=client), store)
    assert collect_rows(store.clean_events(), "event_id") == [("E-2",), ("live",)]


def test_resume_skips_input_reads_and_matches_uninterrupted_run(
    spark, get_inputs, tmp_path
):
    baseline = ResultStore(spark, tmp_path / "unbroken")
    interrupted = ResultStore(spark, tmp_path / "stopped")
    run_ingest(get_inputs, baseline)
    collect_and_clean(get_inputs(), interrupted)
    assert interrupted.profiles().isEmpty()
    assert collect_rows(run_ingest(never_collect, interrupted, resume=True)) == [
        EXPECTED_SUMMARY
    ]
    assert collect_all_outputs(interrupted) == collect_all_outputs(baseline)


@pytest.mark.parametrize("lost", [f"clean_events/*/{SUCCESS_MARKER}", "progress.json"])
def test_resume_restarts_when_outputs_are_incomplete(spark, get_inputs, tmp_path, lost):
    store = ResultStore(spark, tmp_path)
    collect_and_clean(get_inputs(csv_paths=[]), store)
    next(tmp_path.glob(lost)).unlink()
    assert collect_rows(run_ingest(get_inputs, store, resume=True)) == [
        EXPECTED_SUMMARY
    ]


def test_record_counts_when_all_or_no_records_are_rejected(spark, tmp_path):
    store = ResultStore(spark, tmp_path)
    invalid_df, valid_df = map(
        materialize, (make_raw_records({"severity": "0"}), make_raw_records({}, {}))
    )
    assert publish_clean(invalid_df, store) == RecordCounts(1, 0, 1, 0)
    assert publish_clean(valid_df, store) == RecordCounts(2, 1, 0, 1)


@pytest.mark.parametrize("job", ["publish", "merge", "stream"])
def test_input_is_read_once_for_both_outputs(spark, tmp_path, job):
    records = make_raw_records({}, {"severity": "0"}, {"source": "Post"})
    input_dir = str(tmp_path / "inbox")
    records.write.parquet(input_dir)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    reader = spark.readStream if job == "stream" else spark.read
    raw_df = (
        reader.schema(records.schema)
        .parquet(input_dir)
        .mapInArrow(count_rows, records.schema)
    )
    if job == "publish":
        publish_clean(raw_df, ResultStore(spark, tmp_path / "job"))
    elif job == "merge":
        EventStore(spark, tmp_path / "job").merge(raw_df)
    else:
        RecordIngestJob(spark, str(tmp_path / "job")).catch_up(raw_df)
    assert rows_read.value == 3


def test_rescoring_fails_without_stored_events(spark, tmp_path):
    with pytest.raises(Exception, match="stored_events"):
        rescore_as_of(spark, str(tmp_path))


@pytest.fixture
def command(spark, capsys):
    """Provide a CLI runner that returns the exit code and the JSON rows printed to stdout."""

    def run(*args):
        exit_code = main([str(arg) for arg in args])
        return exit_code, [
            json.loads(line) for line in capsys.readouterr().out.splitlines()
        ]

    return run


def test_cli_ingests_queries_and_rescores(command, deliveries, tmp_path):
    assert command("companies", tmp_path) == (0, [])
    assert command("rescore", tmp_path) == (1, [])

    source_args = (
        "--backup",
        deliveries / "backup.json",
        "--csv",
        deliveries / "*.csv",
    )
    _, (summary,) = command("ingest", tmp_path, *source_args)
    assert tuple(summary.values()) == EXPECTED_SUMMARY

    _, (profile,) = command("companies", tmp_path, "--country", "united kingdom")
    assert (profile["company_name"], profile["risk_level"]) == ("Tarvel", "HIGH")
    _, (event,) = command("events", tmp_path, "--category", "IT", "--min-score", 90)
    assert event["published_at"] == "2026-07-20T00:00:00Z"
    assert command("events", tmp_path, "--category", "IT") == (1, [])
    assert command("company", tmp_path, "Nobody") == (1, [])

    command("rescore", tmp_path, "--as-of", "2026-12-01")
    assert command("company", tmp_path, "TARVEL ltd")[1][0]["risk_score"] == 54


def test_cli_runs_catalog_jobs(spark, command, tiny_tables, tmp_path):
    assert len(command("run", "top_risk_companies", tiny_tables, "--rows", 3)[1]) == 3
    output_args = ("--output", tmp_path / "published", "--save", tmp_path / "rows")
    assert command("run", "rescore_as_of", tiny_tables, *output_args) == (0, [])
    published = ResultStore(spark, tmp_path / "published").profiles()
    assert collect_rows(published) == collect_rows(
        spark.read.parquet(str(tmp_path / "rows"))
    )


def test_cli_watch_processes_new_files_incrementally(command, tmp_path):
    for record_id in (1, 2):
        make_raw_records({"record_id": record_id}).write.mode("append").parquet(
            str(tmp_path / "inbox")
        )
        _, (event,) = command("watch", "events", tmp_path / "inbox", tmp_path / "job")
        assert (event["record_id"], event["reports"]) == (1, record_id)


def test_backup_fallback_reads_single_file_and_rejects_multiple(spark, tmp_path):
    (tmp_path / "first.json").write_text('[{"event_id": "a"}, {"event_id": "b"}]')
    records = IngestInputs.from_sources(spark, backup_path=str(tmp_path)).records()
    assert collect_rows(records, "batch_id", "record_no", "event_id") == [
        (0, 1, "a"),
        (0, 2, "b"),
    ]

    (tmp_path / "second.json").write_text("[]")
    with pytest.raises(ValueError, match="holds several"):
        IngestInputs.from_sources(spark, backup_path=str(tmp_path))
