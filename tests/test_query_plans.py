"""Tests for physical plan properties that affect job scalability."""

import re
from random import Random

import pyarrow.parquet as pq
import pytest

from riskframe.operators.dedupe import deduplicate
from riskframe.operators.find import find_events
from riskframe.plans.results import ResultStore
from riskframe.queries import inputs, ratings, searching
from riskframe.schemas import TABLES
from riskframe.sources.tables import read_table
from tests.building import make_arrow_table


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_plan_nodes(plan, name):
    return len(re.findall(rf"^\(\d+\) {name}\b", plan, re.MULTILINE))


def test_cleaning_uses_one_scan_and_one_shuffle_with_map_side_deduplication(
    spark, tiny_tables, plan_of
):
    plan = plan_of(deduplicate(inputs.valid(spark, tiny_tables)))
    assert [
        count_plan_nodes(plan, name)
        for name in ("Scan", "Exchange", "WindowGroupLimit")
    ] == [1, 1, 2]
    assert "Python" not in plan


def test_filters_do_not_duplicate_date_parsing(spark, tiny_tables, plan_of):
    plan = plan_of(
        inputs.valid(spark, tiny_tables).filter("published_at > '2026-01-01'")
    )
    assert plan.count("d-M-yyyy") == 1


def test_profiles_use_one_column_pruned_scan_and_no_join(spark, tiny_tables, plan_of):
    plan = plan_of(inputs.profiles(spark, tiny_tables))
    assert count_plan_nodes(plan, "Scan") == 1 and "Join" not in plan
    read_columns = re.findall(r"(\w+):", re.search("ReadSchema: (.*)", plan)[1])
    assert read_columns == [
        "company_name",
        "category",
        "severity",
        "confidence",
        "published_at",
    ]


@pytest.mark.parametrize(("rows_per_group", "shuffles"), [(None, 1), (1, 0)])
def test_only_unsplittable_files_are_repartitioned(
    spark, tmp_path, plan_of, rows_per_group, shuffles
):
    cores = spark.sparkContext.defaultParallelism
    large_rows = (
        {"file_id": n, "body": Random(n).randbytes(2**21).hex()} for n in range(cores)
    )
    table = make_arrow_table(TABLES["csv_files"], large_rows)
    pq.write_table(table, tmp_path / "csv_files.parquet", row_group_size=rows_per_group)
    plan = plan_of(read_table(spark, tmp_path, "csv_files", spread=True))
    assert count_plan_nodes(plan, "Exchange") == (shuffles if cores > 1 else 0)


def test_top_companies_query_avoids_global_sort(spark, tiny_tables, plan_of):
    plan = plan_of(ratings.top_risk_companies(spark, tiny_tables))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize("job", [searching.search_events, searching.search_companies])
def test_searches_use_equi_joins_without_broadcast(spark, tiny_tables, plan_of, job):
    assert not re.search(
        "Cartesian|NestedLoop|Broadcast", plan_of(job(spark, tiny_tables))
    )


def test_event_search_uses_partition_pruning_and_predicate_pushdown(
    spark, tiny_tables, tmp_path, plan_of
):
    store = ResultStore(spark, tmp_path)
    store.write_scored_events(inputs.read_scored_events(spark, tiny_tables))
    filters = {"category": "Finance", "min_score": 70, "start_date": "2026-07-03"}
    plan = plan_of(find_events(store.scored_events(), **filters))
    assert re.search(r"PushedFilters: .*EqualTo\(category,financial", plan)
    assert re.search(r"PartitionFilters: .*published_month#\d+ >= 2026-07-01", plan)
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(event_risk_score", plan)

    plan = plan_of(
        find_events(store.scored_events(), company="Orla GAS Ltd", country="uk")
    )
    assert re.search(r"PushedFilters: .*EqualTo\(country_key,united kingdom", plan)
    assert re.search(r"PushedFilters: .*EqualTo\(company_key,orla gas", plan)
    assert "regexp" not in plan


def test_scored_event_file_count_depends_on_data_size_not_task_count(
    spark, tiny_tables, tmp_path
):
    store = ResultStore(spark, tmp_path)
    store.write_scored_events(
        inputs.read_scored_events(spark, tiny_tables).repartition(32)
    )
    saved_df = store.scored_events()
    assert (
        len(saved_df.inputFiles())
        == saved_df.select("published_month").distinct().count()
    )
