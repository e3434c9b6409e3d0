"""Helpers for comparing jobs with reference SQL, and tests of every job on empty tables."""

from importlib.resources import files

import pytest

from riskframe.queries import sql
from riskframe.queries.catalog import get_jobs
from tests.comparing import assert_matches_sql

JOBS = get_jobs()
JOBS_WITH_SQL = [name for name in JOBS if files(sql).joinpath(f"{name}.sql").is_file()]


def assert_job_matches_sql(spark, name, tables):
    assert_matches_sql(JOBS[name](spark, tables), sql.statement(name), tables)


@pytest.mark.parametrize("name", JOBS)
def test_empty_tables_produce_no_rows_or_zero_counts(spark, name, empty_tables):
    zeros = (0, 0, 0, 0, 0)
    summaries = {
        "ingest_full_refresh": [("completed", *zeros)],
        "ingest_summary": [zeros],
    }
    summaries["feed_attempt_limits"] = [
        (attempts, 0, 0, *zeros) for attempts in (1, 2, 3)
    ]
    assert JOBS[name](spark, empty_tables).collect() == summaries.get(name, [])
