"""Tests for sketches and stratified sampling against exact results."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from riskframe.queries import inputs, quality, ratings
from riskframe.queries.sql import statement
from riskframe.reports.quality import stratified_sample
from riskframe.reports.sketches import find_heavy_hitter_companies
from tests.building import make_raw_records
from tests.comparing import collect_rows, run_sql

pytestmark = pytest.mark.usefixtures("no_broadcasts")


@pytest.fixture(params=["awkward_tables", "sample_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_approx_percentiles_are_observed_scores_within_rank_error(spark, tables):
    populations = defaultdict(list)
    for category, score in collect_rows(
        inputs.read_scored_events(spark, tables), "category", "event_risk_score"
    ):
        populations[category].append(score)
    populations["companies"] = [
        row[1] for row in collect_rows(inputs.profiles(spark, tables))
    ]

    estimates = collect_rows(ratings.approx_score_percentiles(spark, tables))
    assert [row[:2] for row in estimates] == sorted(
        (name, len(scores)) for name, scores in populations.items()
    )
    for name, size, *percentiles in estimates:
        for quantile, value in zip((0.5, 0.9, 0.99), percentiles):
            assert value in populations[name]
            assert (
                sum(score < value for score in populations[name])
                <= (quantile + 0.001) * size + 1
            )
            assert (
                sum(score <= value for score in populations[name])
                >= (quantile - 0.001) * size - 1
            )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_size(spark):
    bucket = F.col("id") % 1_000
    company_name = (
        F.when(bucket < 150, "Velmor Freight")
        .when(bucket < 330, "VELMOR  freight Ltd.")
        .when(bucket < 335, "Just Heavy")
        .when(bucket < 338, "Too Light")
        .when(bucket < 340, "Inc.")
        .when(bucket < 990, F.concat(F.lit("Firm "), "id"))
    )
    heavy_hitters = collect_rows(
        find_heavy_hitter_companies(
            spark.range(200_000).select(company_name.alias("company_name"))
        )
    )
    total = 197_600
    assert heavy_hitters == [
        ("just heavy", pytest.approx(1_000, abs=0.001 * total), total),
        ("velmor freight", pytest.approx(66_000, abs=0.001 * total), total),
    ]


def test_review_sample_has_exact_stratum_sizes_and_weights(spark, tables):
    _, records = run_sql(
        "SELECT record_id, channel, coalesce(failed_check, 'valid') "
        f"FROM ({statement('parts/landed_checked')})",
        tables,
    )
    stratum_sizes = Counter(record[1:] for record in records)
    sample_df = quality.review_sample(spark, tables)
    assert collect_rows(sample_df.drop("record_id")) == [
        (*stratum, row_number, size, size / min(size, 50))
        for stratum, size in sorted(stratum_sizes.items())
        for row_number in range(1, min(size, 50) + 1)
    ]
    sampled_rows = collect_rows(sample_df, "record_id", "channel", "outcome")
    assert len(set(sampled_rows)) == len(sampled_rows) and set(sampled_rows) <= set(
        records
    )


def test_stratified_sample_is_uniform_and_independent_of_row_order():
    raw_df = make_raw_records(*[{}] * 4_000)
    sampled_ids = collect_rows(stratified_sample(raw_df, 400), "record_id")
    assert sampled_ids == collect_rows(
        stratified_sample(raw_df.orderBy(F.desc("record_id")), 400), "record_id"
    )
    quartile_counts = Counter((record_id - 1) // 1_000 for (record_id,) in sampled_ids)
    assert all(70 < count < 130 for count in quartile_counts.values())
