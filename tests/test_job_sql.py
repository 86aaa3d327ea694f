"""Every job with an SQL statement returns the same rows as the SQL, on the smallest tables and the odd ones."""

import pytest

from settleflow.plans.job_sql import available, job_sql
from settleflow.plans.registry import JOBS
from tests.sql_compare import diff, duckdb_rows, spark_rows


@pytest.mark.parametrize("job", available())
def test_job_matches_job_sql_tiny(spark, tiny_dir, job):
    result = diff(spark_rows(JOBS[job](spark, tiny_dir)), duckdb_rows(tiny_dir, job_sql(job)))
    assert result is None, result


def test_every_job_sql_names_a_job():
    assert set(available()) <= set(JOBS)
