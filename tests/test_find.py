"""Tests for event and company lookups on saved results."""

import pytest

from riskframe.operators.find import find_companies, find_company, find_events
from riskframe.operators.scoring import build_company_profiles, score_events
from riskframe.plans.results import ResultStore
from tests.building import AS_OF, days_ago, overrides_for_score, stored_events
from tests.comparing import collect_rows


@pytest.fixture(scope="module")
def scored(spark, tmp_path_factory):
    events_df = stored_events(
        overrides_for_score(80, country="United States"),
        overrides_for_score(20, category="leadership", country=None),
        overrides_for_score(90, company_name="Orla GAS", published_at=days_ago(23.5)),
        overrides_for_score(0, company_name="Tarvel", published_at=days_ago(24)),
    )
    results = ResultStore(spark, tmp_path_factory.mktemp("results"))
    results.write_scored_events(score_events(events_df, AS_OF))
    return results.scored_events("stored_id bigint")


@pytest.mark.parametrize(
    ("filters", "expected"),
    [
        ({"company": " orla gas, LTD", "category": "Finance"}, [1, 3]),
        ({"company": "Orla Gas", "category": "weather"}, []),
        ({"min_score": 72, "country": ""}, [1, 3]),
        ({"min_score": 0, "country": "usa"}, [1]),
        ({"min_score": 0, "start_date": "2026-07-01"}, [1, 2, 3]),
        ({"min_score": 0, "end_date": "2026-07-01"}, [3, 4]),
        ({"min_score": 0, "start_date": "2026-07-01T02:00:00+14:00"}, [1, 2, 3, 4]),
        ({"min_score": 0, "start_date": "2026-07-02", "end_date": "2026-07-01"}, []),
    ],
)
def test_event_filters(scored, filters, expected):
    assert collect_rows(find_events(scored, **filters), "stored_id") == [
        (n,) for n in expected
    ]


@pytest.mark.parametrize(
    "filters",
    [
        {"company": "Orla Gas"},
        {"start_date": "2026-07-01", "end_date": "2026-07-02"},
        {"min_score": 1, "start_date": "last week"},
        {"min_score": 1, "end_date": "2026-02-30"},
    ],
)
def test_find_events_raises_on_too_few_filters_or_invalid_date(scored, filters):
    with pytest.raises(ValueError):
        find_events(scored, **filters)


@pytest.mark.parametrize(
    ("filters", "expected"),
    [
        ({}, ["Orla GAS", "Orla Gas", "Tarvel"]),
        ({"risk_level": "high"}, ["Orla GAS"]),
        ({"risk_level": "severe"}, []),
        ({"minimum_score": 50}, ["Orla GAS", "Orla Gas"]),
        ({"country": " INDIA ", "minimum_score": 0}, ["Orla GAS", "Tarvel"]),
        ({"country": "USA"}, []),
        ({"limit": 1}, ["Orla GAS"]),
        ({"limit": -1}, ["Orla GAS", "Orla Gas", "Tarvel"]),
    ],
)
def test_company_filters(scored, filters, expected):
    companies_df = find_companies(build_company_profiles(scored), scored, **filters)
    assert [row.company_name for row in companies_df.collect()] == expected


def test_find_company_returns_first_matching_profile(scored):
    profiles_df = build_company_profiles(scored)
    assert collect_rows(find_company(profiles_df, "orla  gas inc.")) == [
        ("Orla GAS", 72, "HIGH", 1, ["financial"])
    ]
    assert find_company(profiles_df, "Orla Gaz").isEmpty()
