"""Every job that has a SQL statement returns the same rows as DuckDB running it,
on the regular tables and on the odd copy (nulls, repeated rows, repeated keys)."""

import os

import pytest

from starmart import jobs
from starmart.plans.sql import expected_sql, jobs_with_sql
from tests.compare import assert_same_rows, run_sql


@pytest.fixture(scope="session")
def odd_dir(sf001) -> str:
    return os.path.join(os.path.dirname(sf001), "odd")


@pytest.mark.parametrize("name", jobs_with_sql())
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_job_matches_sql(spark, sf001, odd_dir, which, name):
    data_dir = sf001 if which == "sf0.01" else odd_dir
    df = getattr(jobs, name)(spark, data_dir)
    got = [tuple(r) for r in df.collect()]
    cols, want = run_sql(expected_sql(name), data_dir)
    assert df.columns == cols, f"{name}: columns {df.columns} vs {cols}"
    assert_same_rows(got, want, name)
