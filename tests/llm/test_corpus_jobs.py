"""Tests for the built-in corpus jobs and the pipeline on sample and empty tables."""

import hashlib
import zlib
from pathlib import Path
from statistics import mean

import duckdb
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from riskframe.llm import bpe, queries, statements
from riskframe.sources.tables import read_table
from riskframe.storage.scratch import materialize
from tests.comparing import assert_same_rows, collect_dicts, collect_rows
from tests.llm.corpora import (
    make_documents,
    make_edge_case_rows,
    with_conflicting_columns,
)

TABLES = ("documents", "labels", "pages")


def load(tables, name):
    return pq.read_table(Path(tables, f"{name}.parquet"))


@pytest.mark.parametrize(
    ("job", "label", "threshold"),
    [(queries.toxicity_scores, "toxic", 0.5), (queries.quality_scores, "quality", 0.3)],
)
def test_classifiers_are_accurate_on_held_out_data_without_label_leakage(
    spark, sample_tables, tmp_path, job, label, threshold
):
    labels = load(sample_tables, "labels")
    held_out_mask = [
        zlib.crc32(str(doc_id).encode()) % 5 == 0
        for doc_id in labels["doc_id"].to_pylist()
    ]
    flipped_labels = pc.if_else(
        held_out_mask, pc.subtract(1, labels[label]), labels[label]
    )
    flipped_table = pa.table({"doc_id": labels["doc_id"], label: flipped_labels})
    pq.write_table(flipped_table, tmp_path / "labels.parquet")
    pq.write_table(load(sample_tables, "documents"), tmp_path / "documents.parquet")

    predictions = {
        row["doc_id"]: row for row in collect_dicts(job(spark, str(tmp_path)))
    }
    assert all(
        row["predicted"] == (threshold <= row["score"] <= 1)
        for row in predictions.values()
    )
    held_out_rows = labels.filter(held_out_mask).to_pylist()
    assert all(predictions[row["doc_id"]]["held_out"] for row in held_out_rows)
    assert (
        mean(
            predictions[row["doc_id"]]["predicted"] == row[label]
            for row in held_out_rows
        )
        > 0.95
    )


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (queries.quality_rule_verdicts, statements.QUALITY_RULE_VERDICTS),
        (queries.repeated_passages, statements.REPEATED_PASSAGES),
    ],
    ids=["quality rules", "repeated passages"],
)
def test_jobs_match_reference_sql(spark, tiny_tables, job, statement):
    with duckdb.connect() as connection:
        expected = connection.register("documents", load(tiny_tables, "documents")).sql(
            statement
        )
        result = job(spark, tiny_tables)
        assert result.columns == expected.columns
        assert_same_rows(collect_rows(result), expected.fetchall())


def test_tokens_decode_to_original_text(spark, tiny_tables):
    texts = collect_rows(read_table(spark, tiny_tables, "documents"), "doc_id", "text")
    digests = [
        (doc_id, hashlib.sha256(text.encode()).hexdigest()) for doc_id, text in texts
    ]
    round_trip_df = queries.token_round_trip(spark, tiny_tables)
    assert collect_rows(round_trip_df, "doc_id", "decoded_sha256") == digests


@pytest.mark.parametrize(
    "job",
    [
        queries.quality_scores,
        queries.near_duplicate_groups,
        queries.language_model_scores,
        queries.quality_rule_verdicts,
        queries.url_verdicts,
        corpus_pipeline.run,
    ],
)
def test_empty_tables_give_empty_results(spark, tiny_tables, tmp_path, job):
    for name in TABLES:
        pq.write_table(load(tiny_tables, name)[:0], tmp_path / f"{name}.parquet")
    assert job(spark, str(tmp_path)).collect() == []


def test_each_pipeline_stage_processes_its_entire_input(spark, sample_tables):
    edge_case_docs = make_documents(make_edge_case_rows(20_000)).withColumn(
        "doc_id", F.col("doc_id") + 10**6
    )
    docs = read_table(spark, sample_tables, "documents").unionByName(
        edge_case_docs, allowMissingColumns=True
    )
    stage_dfs = [with_conflicting_columns(docs)]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], sample_tables)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[1:-1])
    input_rows, non_toxic, doc_deduped, passage_deduped, mixed = (
        collect_rows(df, "doc_id", "text") for df in stage_dfs[:-1]
    )

    retained_ids = dict(non_toxic).keys()
    labels = collect_rows(read_table(spark, sample_tables, "labels"), "doc_id", "toxic")
    assert set(non_toxic) < set(input_rows)
    assert mean(doc_id in retained_ids for doc_id, toxic in labels if toxic) < 0.1
    assert mean(doc_id in retained_ids for doc_id, toxic in labels if not toxic) > 0.98

    assert set(doc_deduped) < set(non_toxic) and len(
        {text for _, text in doc_deduped}
    ) == len(doc_deduped)
    assert len(doc_deduped) < len({text for _, text in non_toxic})

    long_lines = [
        line
        for _, text in passage_deduped
        for line in set((text or "").split("\n"))
        if len(line) > 60
    ]
    assert (
        len(long_lines) == len(set(long_lines))
        and len(set(passage_deduped) & set(doc_deduped)) > len(passage_deduped) / 3
    )
    assert stage_dfs[3].filter("n_chars != length(text)").isEmpty()

    assert set(mixed) < set(passage_deduped) and len(set(mixed)) < len(mixed)
    decoded = bpe.decode("ids", queries.load_corpus_vocabulary()).cast("string")
    expected = [(doc_id, text or "") for doc_id, text in mixed]
    assert_same_rows(collect_rows(stage_dfs[-1].select("doc_id", decoded)), expected)
