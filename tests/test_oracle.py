"""Every job with a SQL statement beside it returns that statement's rows."""

from __future__ import annotations

import pytest

from searchlens.plans import history_jobs, message_jobs, store_jobs, stream_jobs, submission_jobs
from tests.oracle import assert_matches_sql

MODULES = (message_jobs, store_jobs, history_jobs, stream_jobs, submission_jobs)


def _jobs_with_sql():
    for module in MODULES:
        for name in sorted(vars(module)):
            job = getattr(module, name)
            sql = getattr(module, f"{name.upper()}_SQL", None)
            if callable(job) and isinstance(sql, str):
                yield pytest.param(job, sql, id=name)


JOBS = list(_jobs_with_sql())


def test_every_plan_module_has_statements():
    assert len(JOBS) >= 50


@pytest.mark.parametrize("job, sql", JOBS)
def test_matches_sql_at_sf001(spark, sf001, job, sql):
    assert_matches_sql(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("job, sql", JOBS)
def test_matches_sql_on_odd_tables(spark, odd, job, sql):
    assert_matches_sql(job(spark, odd), sql, odd)
