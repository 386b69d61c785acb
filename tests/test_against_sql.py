"""Test that every job with a SQL equivalent returns the same result as its reference query."""

import pytest

from adsift.cli import JOBS
from adsift.plans import (
    advertisers_sql,
    coverage_sql,
    crawls_sql,
    feeds_sql,
    frontier_sql,
    monitoring_sql,
    phones_sql,
    records_sql,
    stores_sql,
    workbooks_sql,
)
from adsift.streaming import streams_sql
from tests.support import assert_same_rows

SQL_MODULES = (
    advertisers_sql,
    coverage_sql,
    crawls_sql,
    feeds_sql,
    frontier_sql,
    monitoring_sql,
    phones_sql,
    records_sql,
    stores_sql,
    streams_sql,
    workbooks_sql,
)
SQL_BY_JOB = {
    name.lower(): sql
    for module in SQL_MODULES
    for name, sql in vars(module).items()
    if name.lower() in JOBS
}


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_reference_sql(spark, tables, job):
    expected = tables.sql(SQL_BY_JOB[job])
    result = JOBS[job](spark, str(tables)).toArrow()
    assert [(field.name, field.type.id) for field in result.schema] == [
        (field.name, field.type.id) for field in expected.schema
    ]
    assert expected.num_rows
    assert_same_rows(result, expected)


@pytest.mark.parametrize(
    "job", ["fetch_status_rollup", "category_summary", "reset_row_index"]
)
def test_job_matches_reference_sql_on_empty_tables(spark, new_tables, job):
    new_tables.add(page_fetches=[], ad_records=[])
    assert_same_rows(JOBS[job](spark, str(new_tables)), new_tables.sql(SQL_BY_JOB[job]))
