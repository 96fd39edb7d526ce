"""Every batch job with a SQL statement of its result agrees with DuckDB."""

import pytest

from hostalerts.plans import expected_sql, jobs
from tests.compare import assert_same_rows, duck

JOBS = sorted(expected_sql.BY_QUERY)


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql_sf001(spark, sf001, name):
    rows = getattr(jobs, name)(spark, sf001).collect()
    assert_same_rows([tuple(r) for r in rows], duck(sf001, expected_sql.BY_QUERY[name]))


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql_odd(spark, odd, name):
    rows = getattr(jobs, name)(spark, odd).collect()
    assert_same_rows([tuple(r) for r in rows], duck(odd, expected_sql.BY_QUERY[name]))
