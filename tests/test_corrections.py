"""Tests that corrections produce the same results as a full recompute."""

from datetime import timedelta

import pytest

from riskframe.operators.dedupe import deduplicate
from riskframe.operators.validation import split_records, validate
from riskframe.plans import corrections
from riskframe.plans.corrections import readmit_rejects, withdraw_delivery
from riskframe.plans.publish import publish_clean, publish_scores
from riskframe.plans.results import ResultStore
from riskframe.schemas import ARRIVAL
from tests.building import AS_OF, days_ago, make_raw_records
from tests.comparing import collect_rows


def test_readmit_rejects_matches_full_recompute_and_is_idempotent(spark, tmp_path):
    extra_rules = ({"geld": "financial"}, ["M/d/yyyy"])
    raw_df = make_raw_records(
        {},
        {"category": "Geld", "confidence": "0.9", "source": None},
        {"published_at": "07/03/2026"},
        {"published_at": "07/03/2026", "company_name": "Tarvel"},
        {"category": "geld", "severity": "9"},
    )
    results = ResultStore(spark, tmp_path)
    publish_clean(raw_df, results)
    outcomes = collect_rows(
        readmit_rejects(results, *extra_rules), "record_id", "outcome"
    )
    assert outcomes == [
        (2, "updated"),
        (3, "duplicate"),
        (4, "inserted"),
        (5, "rejected"),
    ]
    assert collect_rows(readmit_rejects(results, *extra_rules), "record_id") == [(5,)]

    valid_df, rejects_df = split_records(raw_df, *extra_rules)
    assert collect_rows(results.clean_events(ARRIVAL)) == collect_rows(
        deduplicate(valid_df)
    )
    assert collect_rows(results.rejects(ARRIVAL)) == collect_rows(rejects_df)


def test_successive_withdrawals_match_full_recompute_without_withdrawn_records(
    spark, tmp_path
):
    def publish_results(raw_df, subdir):
        results = ResultStore(spark, tmp_path / subdir)
        publish_clean(raw_df, results)
        publish_scores(results.clean_events(ARRIVAL), results, AS_OF)
        return results

    raw_df = make_raw_records(
        {"channel": "CSV", "confidence": "0.9"},
        {"channel": "CSV", "confidence": "0.8", "received_at": days_ago(1)},
        {"company_name": "Orla GAS"},
        {"channel": "CSV", "company_name": "Tarvel"},
        {"company_name": "Quiet"},
    )
    results = publish_results(raw_df, "corrected")
    reports = [
        collect_rows(
            withdraw_delivery(results, raw_df, "CSV", day, day),
            "record_id",
            "successor_id",
        )
        for day in (AS_OF, AS_OF - timedelta(1), AS_OF)
    ]
    assert reports == [[(1, 2), (4, None)], [(2, 3)], []]

    recomputed = publish_results(raw_df.filter("channel = 'API'"), "fresh")
    for read in (
        ResultStore.clean_events,
        ResultStore.scored_events,
        ResultStore.profiles,
    ):
        assert collect_rows(read(results)) == collect_rows(read(recomputed))


def publish(raw_df, output_dir, event_format="parquet"):
    results = ResultStore(raw_df.sparkSession, output_dir, event_format)
    publish_clean(raw_df, results)
    publish_scores(results.clean_events(ARRIVAL), results, AS_OF)
    return results


def test_withdrawal_validates_and_materializes_only_affected_records(
    spark, tmp_path, monkeypatch, scratch_rows
):
    unaffected_records = [{"company_name": f"Quiet {i}"} for i in range(10)]
    raw_df = make_raw_records(
        {"channel": "CSV"}, {}, {"description": "A plant closed."}, *unaffected_records
    )
    results = publish(raw_df, tmp_path)
    validated_ids = []

    def spy_validate(records_df):
        validated_ids.extend(collect_rows(records_df, "record_id"))
        return validate(records_df)

    monkeypatch.setattr(corrections, "validate", spy_validate)
    scratch_rows.clear()
    report_df = withdraw_delivery(results, raw_df, "CSV", AS_OF, AS_OF)
    assert collect_rows(report_df) == [(1, "Orla Gas", "replaced", 2, 30, 30)]
    assert validated_ids == [(2,)]
    assert max(scratch_rows) == 1


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize("event_format", ["parquet", "json"])
def test_successor_selection_handles_nulls_name_variants_and_duplicate_ids(
    tmp_path, event_format
):
    withdrawn_record = {"channel": "CSV", "confidence": "0.9", "description": None}
    name_variant_record = {
        "record_id": 4,
        "company_name": " orla  GAS, Ltd.",
        "description": " ?! ",
    }
    raw_df = make_raw_records(
        withdrawn_record,
        {**withdrawn_record, "category": "legal"},
        {**withdrawn_record, "company_name": "Ltd."},
        name_variant_record,
        name_variant_record,
        {"description": "", "category": "cyber"},
        {"description": "", "category": "legal", "severity": "9"},
        {"description": None, "company_name": None, "confidence": "0.8"},
        {"description": None, "company_name": "Inc"},
    )
    results = publish(raw_df, tmp_path / "corrected", event_format)
    assert collect_rows(withdraw_delivery(results, raw_df, "CSV", AS_OF, AS_OF)) == [
        (1, "Orla Gas", "replaced", 4, 46, 30),
        (2, "Orla Gas", "deleted", None, 46, 30),
        (3, "", "replaced", 9, 54, 30),
    ]
    recomputed = publish(
        raw_df.filter("channel = 'API'"), tmp_path / "fresh", event_format
    )
    for read in (ResultStore.clean_events, ResultStore.scored_events):
        assert collect_rows(read(results, ARRIVAL)) == collect_rows(
            read(recomputed, ARRIVAL)
        )
    assert collect_rows(results.profiles()) == collect_rows(recomputed.profiles())
