"""Tests for record validation and deduplication."""

import pytest

from riskframe.operators.dedupe import deduplicate
from riskframe.operators.validation import (
    validate_records,
    get_rejected_records,
    validate,
)
from riskframe.schemas import EVENT_FIELDS
from tests.building import NOON, make_raw_records
from tests.comparing import collect_rows

pytestmark = pytest.mark.usefixtures("spark")


def test_valid_record_is_normalized_and_cast():
    record = {
        "event_id": None,
        "company_name": "orla GAS, Ltd.",
        "category": "Finance",
        "severity": "4.9",
        "country": "uk",
        "description": " Two  spaces.\n",
    }
    assert collect_rows(validate(make_raw_records(record)), *EVENT_FIELDS) == [
        (
            "",
            "Orla GAS",
            "financial",
            4,
            0.5,
            NOON,
            "United Kingdom",
            "Wire",
            "Two  spaces.",
        )
    ]


def test_source_defaults_to_channel_when_null_or_empty_but_not_whitespace():
    raw_df = make_raw_records(
        {"source": None}, {"source": "", "channel": "CSV"}, {"source": "  "}
    )
    assert collect_rows(validate(raw_df), "record_id", "source") == [
        (1, "API"),
        (2, "CSV"),
        (3, ""),
    ]


def test_suffix_only_company_name_is_valid():
    assert collect_rows(
        validate(make_raw_records({"company_name": "Ltd."})), "company_name"
    ) == [("",)]


def test_rejection_reason_reports_first_failed_check():
    cases = [
        (
            {"company_name": "\xa0", "category": "?"},
            "Company name is required and cannot be blank",
        ),
        ({"category": "", "severity": "9"}, "Category is missing or invalid type"),
        ({"category": " weather"}, "Unknown category variant: ' weather'"),
        ({"severity": None, "confidence": None}, "Severity is missing"),
        ({"severity": ""}, "Invalid severity value: ''"),
        ({"confidence": None}, "Confidence is missing"),
        (
            {"confidence": "1.50", "published_at": ""},
            "Invalid confidence value: '1.50'",
        ),
        ({"published_at": ""}, "Missing or invalid date type"),
        ({"published_at": " "}, "Unsupported date format: ' '"),
    ]
    rejected_df = get_rejected_records(
        validate_records(make_raw_records(*(overrides for overrides, _ in cases), {}))
    )
    assert collect_rows(rejected_df, "record_id", "rejection_reason") == [
        (record_id, reason) for record_id, (_, reason) in enumerate(cases, 1)
    ]


def test_rejected_records_preserve_raw_values():
    raw_df = make_raw_records(
        {"company_name": " orla ltd", "severity": "7", "country": None, "event_id": ""}
    )
    assert collect_rows(
        get_rejected_records(validate_records(raw_df)), *raw_df.columns
    ) == collect_rows(raw_df)


@pytest.mark.parametrize(
    ("first", "second", "winner"),
    [
        (
            {"confidence": "0.8", "severity": "5"},
            {"confidence": "0.9", "severity": "1"},
            2,
        ),
        ({"severity": "3"}, {"severity": "4", "published_at": "2020-01-01"}, 2),
        ({"published_at": "2026-07-24"}, {"published_at": "2026-07-24 00:00:01"}, 2),
        ({"event_id": "B"}, {"event_id": "A"}, 1),
    ],
    ids=["confidence", "severity", "date", "arrival"],
)
def test_deduplicate_keeps_highest_ranked_record(first, second, winner):
    assert collect_rows(
        deduplicate(validate(make_raw_records(first, second))), "record_id"
    ) == [(winner,)]


def test_deduplicates_on_normalized_company_category_and_description():
    raw_df = make_raw_records(
        {"country": None},
        {
            "company_name": "ORLA gas Inc.",
            "category": "Finance",
            "description": "a LOAN was called-in",
        },
        {"company_name": "Orla Oil"},
        {"category": "legal"},
        {"description": "A loan was called."},
    )
    deduplicated_df = deduplicate(validate(raw_df))
    assert collect_rows(deduplicated_df, "record_id", "country") == [
        (1, ""),
        (3, "India"),
        (4, "India"),
        (5, "India"),
    ]
    assert collect_rows(deduplicate(deduplicated_df)) == collect_rows(deduplicated_df)


def test_descriptions_sharing_long_prefix_are_not_duplicates():
    prefix = "the same words " * 5_000
    raw_df = make_raw_records(
        {"description": prefix + "one"}, {"description": prefix + "two"}
    )
    assert deduplicate(validate(raw_df)).count() == 2
