"""Every job with an SQL statement of its result returns exactly what the SQL returns."""

import pytest

from rollcall.plans import feed_jobs, job_sql, job_sql_names, people_jobs, pipeline_jobs, recrawl_jobs, roster_jobs
from tests.compare import diff, duckdb_over, rows_of_duckdb, rows_of_spark
from tests.conftest import table_dirs

TABLES = ["feed_people", "registry_people", "feed_pages", "feed_people_before", "registry_people_before", "feed_recrawl"]
MODULES = (roster_jobs, people_jobs, feed_jobs, recrawl_jobs, pipeline_jobs)


def job(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    return None


CASES = [n for n in job_sql_names() if job(n) is not None]


def test_every_sql_has_a_job():
    assert set(job_sql_names()) == set(CASES)


@pytest.mark.parametrize("tables_dir", table_dirs())
@pytest.mark.parametrize("name", CASES)
def test_job_equals_job_sql(spark, tables_dir, name):
    got = rows_of_spark(job(name)(spark, tables_dir))
    want = rows_of_duckdb(duckdb_over(tables_dir, TABLES), job_sql(name))
    assert got == want, diff(got, want)
