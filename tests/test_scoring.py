"""Event scores, company profiles and their summary."""

from datetime import date, datetime, timezone
from decimal import ROUND_HALF_UP, Decimal
from random import Random

import pytest
from pyspark.sql import functions as F

from riskframe.functions.dates import parse_as_of_date
from riskframe.operators.scoring import build_company_profiles, score_events
from riskframe.reports.ratings import summarize_scores, top_companies
from tests.building import AS_OF, days_ago, overrides_for_score, stored_events
from tests.comparing import collect_rows

pytestmark = pytest.mark.usefixtures("spark")


def build_profiles(*events, **options):
    return build_company_profiles(
        score_events(stored_events(*events), AS_OF), **options
    )


def test_weight_steps_down_after_seven_and_thirty_calendar_days():
    weights = {-1: 1.0, 0: 1.0, 7.5: 1.0, 7.501: 0.8, 30.5: 0.8, 30.501: 0.6, 900: 0.6}
    scored = score_events(
        stored_events(*({"published_at": days_ago(age)} for age in weights)), AS_OF
    )
    assert collect_rows(scored, "stored_id", "recency_weight") == list(
        enumerate(weights.values(), 1)
    )


def test_scores_round_half_up_in_decimal_arithmetic():
    random = Random(0)
    events, expected = [], []
    for _ in range(2_000):
        severity = random.randint(1, 5)
        confidence = round(random.random(), random.choice([2, 4, 5, 6, 17]))
        age, weight = random.choice([(0, "1"), (10, "0.8"), (50, "0.6")])
        exact = severity * 20 * Decimal(repr(confidence)) * Decimal(weight)
        events.append(
            {
                "severity": severity,
                "confidence": confidence,
                "published_at": days_ago(age),
            }
        )
        expected.append(float(exact.quantize(Decimal("0.01"), ROUND_HALF_UP)))
    scored = score_events(stored_events(*events), AS_OF)
    assert collect_rows(scored, "stored_id", "event_risk_score") == list(
        enumerate(expected, 1)
    )


def test_scores_are_capped_and_never_invented():
    scored = score_events(
        stored_events({"severity": 9, "confidence": 1.0}, {"confidence": None}), AS_OF
    )
    assert collect_rows(scored, "event_risk_score") == [(100.0,), (None,)]


def test_a_company_scores_the_mean_of_its_highest_events():
    events = [overrides_for_score(score) for score in range(95, 35, -5)]
    assert collect_rows(build_profiles(*events)) == [
        ("Orla Gas", 72.5, "HIGH", 12, ["financial"])
    ]
    assert collect_rows(build_profiles(*events, top_k=5), "risk_score") == [(85.0,)]


def test_equal_scores_each_count():
    events = (
        [overrides_for_score(90)] * 4
        + [overrides_for_score(50)] * 40
        + [overrides_for_score(10)]
    )
    assert collect_rows(build_profiles(*events), "risk_score", "event_count") == [
        (66.0, 45)
    ]


def test_the_level_follows_the_rounded_score():
    companies = {"a": [39.99], "b": [39.99, 40], "c": [69.99], "d": [69.99, 70]}
    events = (
        overrides_for_score(score, company_name=name)
        for name in companies
        for score in companies[name]
    )
    assert collect_rows(build_profiles(*events), "risk_score", "risk_level") == [
        (39.99, "LOW"),
        (40.0, "MEDIUM"),
        (69.99, "MEDIUM"),
        (70.0, "HIGH"),
    ]


def test_top_categories_go_by_count_and_then_by_name():
    categories = [
        "supply_chain",
        "supply_chain",
        "leadership",
        "financial",
        "cybersecurity",
    ]
    profiles = build_profiles(*({"category": category} for category in categories))
    assert collect_rows(profiles, "top_categories") == [
        (["supply_chain", "cybersecurity", "financial"],)
    ]


def test_letter_case_splits_profiles_unless_the_caller_folds_it():
    scored = score_events(stored_events({}, {"company_name": "Orla GAS"}), AS_OF)
    assert build_company_profiles(scored).count() == 2
    folded = build_company_profiles(
        scored.withColumn("key", F.lower("company_name")), by="key"
    )
    assert collect_rows(folded, "key", "event_count") == [("orla gas", 2)]


def test_summary_and_top_list():
    scores = {"d": 10, "c": 20, "b": 50, "a": 50}
    profiles = build_profiles(
        *(
            overrides_for_score(score, company_name=name)
            for name, score in scores.items()
        )
    )
    assert collect_rows(summarize_scores(profiles)) == [(32.5, 35.0, 17.85, 50.0)]
    top = top_companies(profiles, 3)
    assert collect_rows(top, "risk_rank", "company_name") == [
        (1, "a"),
        (2, "b"),
        (3, "c"),
    ]


def test_as_of_arguments():
    before = datetime.now(timezone.utc).date()
    assert (
        before
        <= parse_as_of_date("")
        <= parse_as_of_date(None)
        <= datetime.now(timezone.utc).date()
    )
    assert parse_as_of_date("2026-01-02") == date(2026, 1, 2)
    with pytest.raises(ValueError):
        parse_as_of_date("02.01.2026")
