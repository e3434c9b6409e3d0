"""Tests for file I/O, versioned tables and scratch storage."""

import json
from pathlib import Path
from random import Random
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from riskframe import schemas
from riskframe.operators.scoring import score_events
from riskframe.plans.results import IncompleteResults, ResultStore
from riskframe.session import settings
from riskframe.storage import files, filesystem
from riskframe.storage.scratch import (
    frees_scratch,
    materialize,
    get_checkpoint_dir,
    short_lived_tables,
)
from riskframe.storage.tables import AppendTable, PartitionedLog, UpsertTable
from tests.building import AS_OF, make_df, stored_events
from tests.comparing import collect_rows

KEY_VALUE_SCHEMA = "key string, value int"


def pairs(**values):
    return make_df(
        KEY_VALUE_SCHEMA,
        ({"key": key, "value": value} for key, value in values.items()),
    )


def make_profiles(names):
    defaults = {"risk_score": 12.5, "risk_level": "LOW", "event_count": 2}
    rows = (
        {"company_name": name, **defaults, "top_categories": ["b", "a"]}
        for name in names
    )
    return make_df(schemas.PROFILE, rows)


def make_edge_case_names():
    rng = Random(0)
    tokens = [
        '"',
        ",",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "\\",
        "#",
        "'",
        "é",
        "🚨",
        "[",
        "null",
        "a",
    ]
    return {
        "",
        "company_name",
        *("".join(rng.choices(tokens, k=n % 4 + 1)) for n in range(800)),
    }


def get_input_dirs(df) -> set[str]:
    return {file.replace(":///", ":/").rpartition("/")[0] for file in df.inputFiles()}


def with_failing_column(df, column):
    return df.withColumn(column, F.raise_error("lost the cluster").cast("string"))


def read_part_files(directory: Path | str) -> list[str]:
    return [
        path.read_text()
        for path in Path(directory).glob("part-*")
        if path.stat().st_size
    ]


def test_append_is_idempotent_per_version(spark, tmp_path):
    table = AppendTable(spark, tmp_path, KEY_VALUE_SCHEMA)
    assert table.read().isEmpty()
    for version, df in [(0, pairs(a=1)), (1, pairs(a=2)), (1, pairs(a=3))]:
        table.append(df, version)
    assert collect_rows(table.read()) == [("a", 1), ("a", 2)]


def test_compacts_small_batches_without_rewriting_full_bucket(spark, tmp_path):
    def open_table():
        return AppendTable(
            spark, tmp_path, KEY_VALUE_SCHEMA, max_pending=2, bucket_bytes=50_000
        )

    large_df = spark.range(2_000).selectExpr(
        "sha2(string(id), 256) AS key", "-1 AS value"
    )
    open_table().append(large_df, 0)
    full_bucket_files = set(open_table().read().inputFiles())
    for version in range(1, 6):
        open_table().append(pairs(a=version), version)

    saved_df = open_table().read()
    assert collect_rows(saved_df.filter("key = 'a'")) == [
        ("a", version) for version in range(1, 6)
    ]
    assert saved_df.count() == 2_005
    assert full_bucket_files < set(saved_df.inputFiles())
    assert len(saved_df.inputFiles()) == len(full_bucket_files) + 1


@pytest.mark.parametrize(
    "bucket_bytes", [2**20, 600], ids=["one bucket", "growing buckets"]
)
def test_upserts_and_deletes_match_reference_dict_at_every_version(
    spark, tmp_path, bucket_bytes
):
    rng = Random(0)
    table = UpsertTable(
        spark,
        tmp_path,
        KEY_VALUE_SCHEMA,
        ["key"],
        max_pending=3,
        bucket_bytes=bucket_bytes,
    )
    table.replace(pairs(a=0, b=0, z=0), 0)
    history = [{"a": 0, "b": 0, "z": 0}]
    for version in range(1, 9):
        changes = {key: rng.choice([version, None]) for key in rng.sample("abcde", 3)}
        table.upsert(pairs(**changes), version, delete_where=F.col("value").isNull())
        history.append(
            {k: v for k, v in (history[-1] | changes).items() if v is not None}
        )
    table.upsert(pairs(z=99), 4)

    for version, expected in enumerate(history):
        assert dict(collect_rows(table.read(version))) == expected
    assert dict(collect_rows(table.read())) == history[-1]

    assert len(superseded := table.superseded()) >= 8
    assert get_input_dirs(table.read()).isdisjoint(superseded)


def test_compacts_small_upserts_without_rewriting_large_table(spark, tmp_path):
    table = UpsertTable(spark, tmp_path, KEY_VALUE_SCHEMA, ["key"], max_pending=2)
    table.replace(pairs(**{f"k{n}": n for n in range(5_000)}), 0)
    initial_dirs = get_input_dirs(table.read())
    for version in range(1, 6):
        changes_df = pairs(k0=-version, **{f"k{version}": None})
        table.upsert(changes_df, version, delete_where=F.col("value").isNull())
    assert (
        initial_dirs < get_input_dirs(table.read())
        and len(get_input_dirs(table.read())) == 2
    )
    assert dict(collect_rows(table.read())) == {"k0": -5} | {
        f"k{n}": n for n in range(6, 5_000)
    }


def test_partitioned_log_prunes_and_compacts_partitions(spark, tmp_path):
    log = PartitionedLog(spark, tmp_path, KEY_VALUE_SCHEMA, "value", max_pending=2)
    for version in (0, 1, 1, 2):
        log.append(pairs(a=-1, b=version), version)
    assert collect_rows(log.read([-1, 2, 7])) == [("a", -1)] * 3 + [("b", 2)]
    assert len(get_input_dirs(log.read([-1]))) == 1
    assert collect_rows(log.appended(1)) == [("a", -1), ("b", 1)]
    assert [log.appended_values(version) for version in (1, 2)] == [{-1, 1}, {-1, 2}]


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = UpsertTable(spark, tmp_path, KEY_VALUE_SCHEMA, ["key"])
    table.replace(pairs(a=1), 0)
    with pytest.raises(Exception, match="lost the cluster"):
        table.upsert(
            pairs(a=2).withColumn(
                "value", F.raise_error("lost the cluster").cast("int")
            ),
            1,
        )
    assert (table.version(), collect_rows(table.read())) == (0, [("a", 1)])


def test_uncommitted_version_is_ignored_and_can_be_rewritten(spark, tmp_path):
    table = UpsertTable(spark, tmp_path, KEY_VALUE_SCHEMA, ["key"])
    table.upsert(pairs(a=1, b=1), 0)
    (tmp_path / "versions" / "0.json").unlink()
    assert table.read().isEmpty()
    table.upsert(pairs(a=2), 0)
    assert collect_rows(table.read()) == [("a", 2)]


def test_company_names_round_trip_through_csv(spark, tmp_path):
    store = ResultStore(spark, tmp_path)
    names = make_edge_case_names()
    store.write_profiles_csv(make_profiles(["replaced"]))
    store.write_profiles_csv(make_profiles(names))
    assert collect_rows(store.profiles_csv()) == [
        (n, 12.5, "LOW", 2, "['b', 'a']") for n in sorted(names)
    ]
    for text in read_part_files(store.path("profiles_csv")):
        assert text.startswith(",".join(schemas.PROFILE_FIELDS) + "\n")


def test_json_arrays_round_trip_with_bounded_rows_per_file(spark, tmp_path):
    profiles_df = make_profiles(make_edge_case_names())
    files.write_json_arrays(profiles_df, tmp_path, "company_name", rows_per_file=100)
    assert all(len(json.loads(text)) < 150 for text in read_part_files(tmp_path))
    assert collect_rows(
        files.read_any_json(spark, tmp_path, schemas.PROFILE)
    ) == collect_rows(profiles_df)


def test_json_layout_is_detected_per_file(spark, tmp_path):
    (tmp_path / "an array [1].json").write_text(
        '\n \n[\n {"key": "a",\n "value": 1}\n]'
    )
    (tmp_path / "lines 100%.json").write_text(
        '{"key": "[", "value": 2}\n\n{"key": "c"}'
    )
    (tmp_path / "empty.json").write_text("")
    assert collect_rows(files.read_any_json(spark, tmp_path, KEY_VALUE_SCHEMA)) == [
        ("[", 2),
        ("a", 1),
        ("c", None),
    ]
    assert files.read_any_json(spark, tmp_path / "missing", KEY_VALUE_SCHEMA).isEmpty()


def test_events_are_written_with_iso_utc_timestamps_and_explicit_nulls(spark, tmp_path):
    store = ResultStore(spark, tmp_path, "json")
    events_df = stored_events({"country": None, "source": ""})
    store.write_clean_events(events_df)
    (record,) = map(json.loads, read_part_files(store.path("clean_events")))
    assert (record["published_at"], record["country"]) == ("2026-07-24T12:00:00Z", None)
    assert collect_rows(store.clean_events("stored_id bigint")) == collect_rows(
        events_df
    )


def test_missing_results_are_empty_but_missing_clean_events_raise(spark, tmp_path):
    store = ResultStore(spark, tmp_path)
    assert store.profiles().isEmpty() and store.scored_events().isEmpty()
    with pytest.raises(FileNotFoundError):
        store.clean_events()


def test_failed_publish_preserves_all_previous_results(spark, tmp_path):
    store = ResultStore(spark, tmp_path)
    scored_df = score_events(stored_events({}, {}), AS_OF)
    store.write_scored_events(scored_df)
    store.write_profiles(make_profiles(["old"]))
    with pytest.raises(Exception, match="lost the cluster"), store.together():
        store.write_profiles(make_profiles(["new"]))
        assert collect_rows(
            ResultStore(spark, tmp_path).profiles(), "company_name"
        ) == [("old",)]
        store.write_scored_events(with_failing_column(scored_df, "description"))
    assert collect_rows(store.profiles(), "company_name") == [("old",)]
    assert store.scored_events().count() == 2
    assert {Path(path).parent.name for path in store.superseded()} >= {"profiles"}


def test_reading_incomplete_results_raises(spark, tmp_path):
    store = ResultStore(spark, tmp_path)
    with pytest.raises(Exception, match="lost the cluster"):
        store.write_profiles(
            with_failing_column(materialize(make_profiles(["a"])), "risk_level")
        )
    store.write_scored_events(score_events(stored_events({}), AS_OF))
    Path(store.path("scored_events"), files.SUCCESS_MARKER).unlink()
    for read in (store.profiles, store.scored_events):
        with pytest.raises(IncompleteResults):
            read()


@pytest.mark.parametrize("as_arrays", [False, True])
def test_scored_events_round_trip_through_json_and_truncated_files_raise(
    spark, tmp_path, as_arrays
):
    store = ResultStore(spark, tmp_path, "json")
    scored_df = score_events(
        stored_events({"source": None}, {"description": ' "é"\\\n'}, {}), AS_OF
    )
    if as_arrays:
        store.write_scored_event_arrays(scored_df, "stored_id")
    else:
        store.write_scored_events(scored_df)
    assert collect_rows(
        store.scored_events("stored_id bigint"), *scored_df.columns
    ) == collect_rows(scored_df)

    output_dir = Path(store.path("scored_events"))
    (output_dir / "cut.json").write_text(read_part_files(output_dir)[0][:-9])
    with pytest.raises(Exception, match="cut.json"):
        collect_rows(store.scored_events())


def test_frees_scratch_deletes_tables_not_referenced_by_result(spark):
    intermediate_files = []

    @frees_scratch
    def materialize_twice():
        intermediate_files.extend((first_df := materialize(pairs(a=1))).inputFiles())
        return materialize(first_df.withColumn("value", F.lit(2))).distinct()

    assert collect_rows(materialize_twice()) == [("a", 2)]
    assert not any(filesystem.exists(spark, path) for path in intermediate_files)


def test_materialize_writes_to_checkpoint_dir(spark):
    df = materialize(pairs(a=1))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path for path in df.inputFiles()
    )
    assert materialize(df) is df


def test_short_lived_tables_deletes_only_tables_created_in_scope(spark):
    existing_df = materialize(pairs(a=1))
    with short_lived_tables():
        temp_df = materialize(materialize(existing_df).withColumn("value", F.lit(2)))
        temp_files = temp_df.inputFiles()
    assert not any(filesystem.exists(spark, path) for path in temp_files)
    assert collect_rows(existing_df) == [("a", 1)]


def test_write_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            files.write(pairs(a=1), path, "json")
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_settings_restores_spark_conf_on_exit(spark):
    overrides = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.files.maxRecordsPerFile": "5",
    }
    original_values = [spark.conf.get(name, None) for name in overrides]
    with settings(spark, overrides):
        assert {name: spark.conf.get(name) for name in overrides} == overrides
    assert [spark.conf.get(name, None) for name in overrides] == original_values
