"""Tests for string normalization and parsing of numbers and timestamps."""

from datetime import datetime
from random import Random

import pytest

from riskframe.functions import cleaning, parsing, text
from riskframe.rules import CATEGORIES
from tests.building import evaluate_column_function

pytestmark = pytest.mark.usefixtures("spark")


def assert_maps_to(column_fn, expected):
    assert evaluate_column_function(column_fn, expected) == expected


def assert_maps_to_null(column_fn, values):
    assert_maps_to(column_fn, dict.fromkeys(values))


def test_clean_company_normalizes_whitespace_and_case_and_strips_suffixes():
    assert_maps_to(
        cleaning.clean_company,
        {
            "  Tarvel \xa0\tPayments  ": "Tarvel Payments",
            "WESTMARK HAULAGE Pvt Ltd": "Westmark Haulage",
            "Westmark Haulage Pvt.Ltd.": "Westmark Haulage",
            "westmark haulage private  limited": "Westmark Haulage",
            "Selkin Holding Group, Ltd.": "Selkin Holding Group",
            "Müldor Werke Co., Ltd.": "Müldor Werke",
            "orla GAS, Ltd.": "Orla GAS",
            "ORLAS GAS": "Orlas GAS",
            "Orla Co-op": "Orla -op",
            "Orla Inc. Overseas": "Orla . Overseas",
            "Orla Company LLC GmbH": "Orla Company LLC Gmbh",
            "ÉCORP d'oro": "Écorp D'oro",
            "Ltd.": "",
            None: "",
        },
    )


def test_company_key_is_lowercase_display_name():
    assert_maps_to(
        cleaning.company_key, {"ORLA Gas plc": "orla gas", "DRÉMO,": "drémo"}
    )


def test_clean_category_resolves_by_alias_then_first_partial_match():
    assert_maps_to(
        cleaning.clean_category,
        {
            **{category: category for category in CATEGORIES},
            **{category.upper(): category for category in CATEGORIES},
            " Cyber_Security ": "cybersecurity",
            "SUPPLY-CHAIN": "supply_chain",
            "management": "leadership",
            "illegal": "legal_regulatory",
            "Financial Fraud": "financial",
            "IT": "cybersecurity",
            "-": "cybersecurity",
        },
    )
    assert_maps_to_null(cleaning.clean_category, ["supplychain", "weather", "", None])


def test_clean_country_returns_canonical_name_or_title_case():
    assert_maps_to(
        cleaning.clean_country,
        {
            "u.s.a.": "United States",
            " UNITED\xa0 kingdom": "United Kingdom",
            "aus": "Australia",
            "US": "Us",
            "guinea-bissau": "Guinea-Bissau",
            "\tcÔte  d'ivoire ": "Côte  D'Ivoire",
            " ": "",
            None: "",
        },
    )


def test_text_normalization_lowercases_and_strips_punctuation_and_non_ascii():
    assert_maps_to(
        text.wording,
        {
            " Data-LEAK,  at\xa0plant_7!\n": "data leak at plant 7",
            "café": "caf",
            "οκ": "",
            None: "",
        },
    )


def test_long_text_is_not_truncated():
    long_text = "word " * 100_000 + " " * 100_000 + "end"
    assert evaluate_column_function(text.wording, [long_text])[long_text] == " ".join(
        long_text.split()
    )
    assert (
        evaluate_column_function(text.strip, [f" {long_text} "])[f" {long_text} "]
        == long_text
    )


def test_parse_severity_truncates_and_validates_range():
    assert_maps_to(
        parsing.parse_severity, {"1": 1, "5.9": 5, "\xa0+3 ": 3, "4.": 4, "0.2e1": 2}
    )
    assert_maps_to_null(
        parsing.parse_severity,
        ["0.9", "6", "-2", "4d", "high", "nan", "inf", "1e999", "", None],
    )


def test_parse_confidence_preserves_precision_and_validates_range():
    assert_maps_to(
        parsing.parse_confidence, {"0": 0, "1": 1, ".125": 0.125, " 1e-2 ": 0.01}
    )
    assert_maps_to_null(
        parsing.parse_confidence, ["1.4", "-0.2", "72%", "0,72", "0.5f", "nan", ""]
    )


def test_parse_published_at_accepts_all_supported_formats():
    morning = datetime(2026, 7, 3, 9, 5)
    midnight = datetime(2026, 7, 3)
    with_time = [
        "2026-07-03T09:05:00Z",
        "2026-7-3t9:5:0z",
        " 2026-07-03 \xa009:05:00",
        "2026/07/03 09:05",
    ]
    with_offset = ["2026-07-03T09:05:00+05:30", "2026-07-03T09:05:00-0400"]
    date_only = [
        "03-07-2026",
        "July 3, 2026",
        "03 JUL 2026",
        "jul 3, 2026",
        "2026-07-03",
    ]
    assert_maps_to(
        parsing.parse_published_at,
        dict.fromkeys(with_time + with_offset, morning)
        | dict.fromkeys(date_only, midnight),
    )


def test_parse_published_at_returns_null_for_invalid_or_unsupported_input():
    assert_maps_to_null(
        parsing.parse_published_at,
        [
            *("2026-07-03T09:05:00", "2026-07-03T09:05:00.25Z", "2026-07-03 09:05:00Z"),
            *(
                "2026-07-03 09:05:00+05:30",
                "2026-07-03T09:05:00+24:00",
                "2026-07-03 09:05:60",
            ),
            *(
                "2026-02-29",
                "0000-01-01",
                "26-07-03",
                "07/03/2026",
                "3 July 2026",
                "soon",
                "",
                None,
            ),
        ],
    )


def test_parse_published_at_matches_strptime_on_random_input():
    rng = Random(0)
    formats = ["%Y-%m-%d %H:%M:%S", "%Y/%m/%d %H:%M", "%d-%m-%Y", "%Y-%m-%dT%H:%M:%SZ"]
    expected = {}
    for fmt in formats * 200:
        timestamp_str = fmt.replace("%Y", f"{rng.randint(1, 9999):04}")
        for directive, max_value in {
            "%m": 13,
            "%d": 32,
            "%H": 24,
            "%M": 60,
            "%S": 62,
        }.items():
            timestamp_str = timestamp_str.replace(
                directive, f"{rng.randint(0, max_value):0{rng.randint(1, 2)}}"
            )
        try:
            expected[timestamp_str] = datetime.strptime(timestamp_str, fmt)
        except ValueError:
            expected[timestamp_str] = None
    assert_maps_to(parsing.parse_published_at, expected)


def test_parse_date_bound_applies_utc_offset():
    assert_maps_to(
        parsing.parse_date_bound,
        {
            "2026-07-03": datetime(2026, 7, 3),
            "2026-07-03T09:05:00": datetime(2026, 7, 3, 9, 5),
            "2026-07-03T09:05:00+05:30": datetime(2026, 7, 3, 3, 35),
            "2026-07-03T09:05:00-00:30": datetime(2026, 7, 3, 9, 35),
        },
    )
    assert_maps_to_null(
        parsing.parse_date_bound, ["2026-7-3", "2026-02-30", "2026-07-03Z", "", None]
    )
