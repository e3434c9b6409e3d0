"""Tests for parsing feed logs, snapshots and CSV files. Malformed payloads are synthetic."""

import csv
import gzip
import io
import json
from random import Random

import pytest

from riskframe.queries.sql import statement
from riskframe.schemas import EVENT_FIELDS
from riskframe.session import settings
from riskframe.sources.collect import collect_records
from riskframe.sources.csv_files import csv_records, read_csv_records
from riskframe.sources.feed_log import FeedLog
from riskframe.sources.snapshots import (
    read_snapshot_files,
    parse_snapshot_records,
    find_unreadable_snapshots,
)
from riskframe.sources.tables import read_table
from tests.awkward_tables import random_csv_body
from tests.building import make_page_body, make_input_table
from tests.comparing import assert_matches_sql, collect_rows

pytestmark = pytest.mark.usefixtures("spark")

HEADER = ",".join(EVENT_FIELDS)


def responses(*rows):
    return make_input_table("feed_responses", rows, pull_id=1, http_status=200)


def make_table_with_bodies(name, *bodies):
    return make_input_table(name, ({"body": body} for body in bodies))


def write_delivery(base_dir, name, body):
    (base_dir / name).mkdir()
    (base_dir / name / "delivered.txt").write_bytes(body.encode())


def test_pull_uses_first_successful_attempt_per_page_and_stops_at_last_page():
    feed = FeedLog(
        responses(
            {"page": 0},
            {"page": 1, "http_status": 503, "retry_after": 4},
            {"page": 1, "body": make_page_body("cut", has_more=True)[:-9]},
            {"page": 1, "body": make_page_body("a", "b", has_more=True)},
            {"page": 2, "body": make_page_body("b")},
            {"page": 2, "body": make_page_body("again")},
            {"page": 3, "body": make_page_body("beyond")},
        )
    )
    records = collect_rows(feed.records(), "record_no", "page", "event_id")
    assert records == [(1, 1, "a"), (2, 1, "b"), (3, 2, "b")]
    assert collect_rows(feed.outcomes()) == [(1, "live", None, 2, 2, 4.5)]


def test_page_fails_after_three_attempts_by_default():
    feed = FeedLog(
        responses(
            {"page": 0},
            {"page": 1, "body": make_page_body("a", has_more=True)},
            *({"page": 2, "http_status": status} for status in (503, None, 500)),
            {"page": 2, "body": make_page_body("late")},
        )
    )
    assert collect_rows(feed.outcomes()) == [(1, "page_failed", 2, 1, 3, 2.0)]
    assert collect_rows(feed.records(), "event_id") == [("a",)]
    assert feed.records(live_only=True).isEmpty()


def test_max_attempts_is_configurable():
    failures = [{"page": 1, "http_status": 500}] * 4
    responses_df = responses(
        {"page": 0}, *failures, {"page": 1, "body": make_page_body("late")}
    )
    assert collect_rows(FeedLog(responses_df, max_attempts=5).outcomes()) == [
        (1, "live", None, 1, 4, 2.0)
    ]


@pytest.mark.parametrize("pages_per_span", [1, 2, 3])
def test_feed_log_matches_sql_regardless_of_span_size(
    spark, awkward_tables, pages_per_span
):
    feed = FeedLog(read_table(spark, awkward_tables, "feed_responses"), pages_per_span)
    assert_matches_sql(feed.records(), statement("scan_paged_feed"), awkward_tables)
    assert_matches_sql(feed.outcomes(), statement("feed_pull_outcomes"), awkward_tables)


def test_json_parsing_preserves_numeric_literals_and_strings():
    body = r"""[{"severity": 4.50, "confidence": 5E-1 , "event_id": -0, "Country": "x",
                 "extra": [1, {"a": 2}], "description": " \"n\": 1, \\", "source": "é"}, {}]"""
    records_df = parse_snapshot_records(make_table_with_bodies("feed_snapshots", body))
    fields = ("severity", "confidence", "event_id", "country", "description", "source")
    assert collect_rows(records_df, *fields) == [
        ("4.50", "5E-1", "-0", None, ' "n": 1, \\', "é"),
        (None,) * 6,
    ]


def test_unreadable_snapshots_yield_no_partial_records():
    bodies = [
        None,
        " ",
        '[{"event_id": "a"}, {"eve',
        "[{}] x",
        "[{'a': 1}]",
        "[{1: 2}]",
        '[{"event_id": "a"}],"x":1',
        '[{"event_id": "a"}],"x":[]',
        '[{"severity": NaN}]',
        "{}",
        "[]",
    ]
    snapshots_df = make_table_with_bodies("feed_snapshots", *bodies)
    assert parse_snapshot_records(snapshots_df).isEmpty()
    errors = [
        error for _, error in collect_rows(find_unreadable_snapshots(snapshots_df))
    ]
    assert errors == ["empty"] * 2 + ["malformed"] * 7 + ["not_an_array"]


def test_csv_records_match_stdlib_csv_reader():
    rng = Random(1)
    bodies = [random_csv_body(rng) for _ in range(100)]
    bodies += [
        f'{HEADER}\na 5" disk,x\n" ",""\n \n,\n""\n"""",",",\\',
        f"\N{BYTE ORDER MARK}\n{HEADER}\na",
    ]
    expected = []
    for file_id, body in enumerate(bodies, 1):
        reader = csv.reader(io.TextIOWrapper(io.BytesIO(body.encode()), "utf-8-sig"))
        records = [fields for fields in reader if fields][1:]
        expected += [
            (file_id, n, *(fields + [None] * 9)[:9])
            for n, fields in enumerate(records, 1)
        ]
    assert (
        collect_rows(csv_records(make_table_with_bodies("csv_files", *bodies)))
        == expected
    )


def test_long_values_and_large_bodies_are_not_truncated():
    long_value = 'say "1",\\\n' * 30_000
    escaped = long_value.replace('"', '""')
    csv_df = csv_records(
        make_table_with_bodies("csv_files", f'{HEADER}\n"{escaped}"\n' + "x\n" * 50_000)
    )
    json_body = json.dumps([{"event_id": long_value}] + [{"severity": 1}] * 50_000)
    for records_df in (
        csv_df,
        parse_snapshot_records(make_table_with_bodies("feed_snapshots", json_body)),
    ):
        assert records_df.count() == 50_001
        assert collect_rows(records_df.filter("record_no = 1"), "event_id") == [
            (long_value,)
        ]


def test_records_from_files_match_archived_bodies(spark, tmp_path):
    csv_text = f'\N{BYTE ORDER MARK}{HEADER}\r\né,"a\r\nb"\r\n'
    json_text = '[\n {"event_id": "é", "severity": 1.0}\n]'
    write_delivery(tmp_path, "file_id=1", csv_text)
    write_delivery(tmp_path, "pull_id=1", json_text)

    actual_df = read_csv_records(
        spark, [tmp_path / "file_id=*", tmp_path / "missing.csv"]
    )
    assert collect_rows(actual_df) == collect_rows(
        csv_records(make_table_with_bodies("csv_files", csv_text))
    )
    actual_df = parse_snapshot_records(
        read_snapshot_files(spark, [tmp_path / "pull_id=1"])
    )
    assert collect_rows(actual_df) == collect_rows(
        parse_snapshot_records(make_table_with_bodies("feed_snapshots", json_text))
    )


@pytest.mark.parametrize(
    "bytes_per_task", [2**27, 300], ids=["several files", "parts of files"]
)
def test_csv_records_and_numbering_are_independent_of_partition_size(
    spark, tmp_path, bytes_per_task
):
    rng = Random(2)
    tokens = ['"', '"', '""', ",", ",", "\n", "\r\n", "\r", "\n\n", "a", " é", "x" * 40]
    bodies = [random_csv_body(rng) for _ in range(10)]
    bodies += [f"{HEADER}\r\n" + "".join(rng.choices(tokens, k=250)) for _ in range(14)]
    bodies += [f'{HEADER}\r\na\nb,"never closed\n' + "c\r" * 400]
    bodies += [HEADER + '\n"' + "d\n\n" * 400 + '"']
    for file_id, body in enumerate(bodies, 1):
        write_delivery(tmp_path, f"file_id={file_id}", body)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": bytes_per_task}):
        actual = collect_rows(read_csv_records(spark, [tmp_path]))
    assert actual == collect_rows(
        csv_records(make_table_with_bodies("csv_files", *bodies))
    )


def test_csv_lines_are_materialized_once(spark, tmp_path, scratch_rows):
    write_delivery(tmp_path, "file_id=1", f'{HEADER}\n"a\nb"\n' + "c\n" * 50)
    assert read_csv_records(spark, [tmp_path]).count() == 51
    assert scratch_rows == [53, 1]


@pytest.mark.usefixtures("no_broadcasts")
def test_parses_irregular_headers_and_duplicate_records_across_small_splits(
    spark, tmp_path
):
    duplicates = 'a,b\n\n"c\n\nd",\n' * 12
    bodies = [
        "",
        "\n" * 150,
        HEADER,
        "\n" * 150 + f"{HEADER}\n{duplicates}",
        '"' + "unknown\n" * 30 + f'",event_id\n{duplicates}',
        'event_id,"never closed\n' + "a,b\n" * 50,
        "event_id\n" + "unquoted\n" * 30 + '"quoted"',
    ]
    for file_id, body in enumerate(bodies, 1):
        write_delivery(tmp_path, f"file_id={file_id}", body)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 64}):
        actual = collect_rows(read_csv_records(spark, [tmp_path]))
    assert actual == collect_rows(
        csv_records(make_table_with_bodies("csv_files", *bodies, None))
    )


def test_snapshot_files_split_across_tasks_match_archived_bodies(spark, tmp_path):
    rng = Random(3)
    tokens = ['"', "\\", "}", "{", "]", "[", "},{", ",", "\n", "é", "x" * 9]

    def make_record():
        text = "".join(rng.choices(tokens, k=6))
        return {
            "extra": [{"deep": {text: []}}, {}],
            "description": text,
            "severity": 1.5,
        }

    valid = [
        json.dumps([make_record() for _ in range(25)], indent=indent)
        for indent in (None, 1)
    ]
    valid += ["[]", " [ {} ]\n", '[null,{"country":"é"},null,{},null]']
    invalid = [
        valid[0][:-1],
        valid[0][:-2],
        valid[1][:900],
        valid[0] + "}",
        " ",
        "{}",
        "null",
    ]
    invalid += [
        "[{},]",
        "[{} {}]",
        "[{}][]",
        "[{} []",
        "[{},,{}]",
        '[{},{"a":NaN},{}]',
        "[{",
    ]
    (tmp_path / "pull_id=1").mkdir()
    (tmp_path / "pull_id=1" / "backup.json.gz").write_bytes(
        gzip.compress(valid[0].encode())
    )
    for pull_id, body in enumerate(valid + invalid, 2):
        write_delivery(tmp_path, f"pull_id={pull_id}", body)
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": 700,
        "spark.sql.files.openCostInBytes": 1,
    }
    with settings(spark, small_split_conf):
        actual_df = spark.createDataFrame(
            read_snapshot_files(spark, [tmp_path]).toArrow()
        )

    archived_df = make_table_with_bodies("feed_snapshots", valid[0], *valid, *invalid)
    assert collect_rows(parse_snapshot_records(actual_df)) == collect_rows(
        parse_snapshot_records(archived_df)
    )
    errors = collect_rows(find_unreadable_snapshots(actual_df))
    assert errors == collect_rows(find_unreadable_snapshots(archived_df))
    assert len(errors) == len(invalid)
    assert max(len(body or "") for (body,) in collect_rows(actual_df, "body")) < 300


def test_each_csv_file_has_its_own_header_and_file_id(spark, tmp_path):
    write_delivery(tmp_path, "monday", 'severity,extra,"event_id",Country\n4,x,a,UK')
    write_delivery(
        tmp_path, "tuesday", "\N{BYTE ORDER MARK}event_id,country,country\nb,UK,UAE"
    )
    records_df = read_csv_records(spark, [tmp_path])
    fields = ("event_id", "record_no", "severity", "country")
    assert collect_rows(records_df, *fields) == [
        ("a", 1, "4", None),
        ("b", 1, None, "UAE"),
    ]
    assert records_df.select("file_id").distinct().count() == 2


def test_missing_files_yield_no_records(spark, tmp_path):
    assert read_csv_records(spark, [tmp_path / "missing.csv"]).isEmpty()
    assert parse_snapshot_records(
        read_snapshot_files(spark, [tmp_path / "missing.json"])
    ).isEmpty()


def test_failed_pull_discards_pages_and_falls_back_to_snapshot():
    responses_df = responses(
        {"page": 0},
        {"page": 1, "body": make_page_body("live")},
        {"pull_id": 2, "page": 0},
        {"pull_id": 2, "page": 1, "body": make_page_body("partial", has_more=True)},
        {"pull_id": 3, "page": 0, "http_status": 500},
        {"pull_id": 3, "page": 1, "body": make_page_body("unhealthy")},
        {"pull_id": 9, "page": 0, "http_status": None},
    )
    snapshots_df = make_table_with_bodies(
        "feed_snapshots", *(f'[{{"event_id": "backup {n}"}}]' for n in range(1, 5))
    )
    csv_df = csv_records(make_table_with_bodies("csv_files", f"{HEADER}\nfile"))
    records_df = collect_records(responses_df, snapshots_df, csv_df)
    assert collect_rows(records_df, "channel", "batch_id", "event_id", "source") == [
        ("API", 1, "live", "Wire"),
        ("API", 2, "backup 2", "API"),
        ("API", 3, "backup 3", "API"),
        ("CSV", 1, "file", "CSV"),
    ]
