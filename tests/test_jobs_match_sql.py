"""Check each deterministic job against its reference SQL on the test tables, edge-case rows and empty input."""

import pytest

from millwatch.catalog import jobs
from tests.support import (
    assert_same_rows,
    run_jobs_concurrently,
    run_sql,
    get_sql_by_job,
)

SQL_BY_JOB = get_sql_by_job()


@pytest.fixture(scope="module")
def on_tables(request, spark, data_dir):
    yield from run_jobs_concurrently(request, spark, data_dir)


@pytest.fixture(scope="module")
def on_odd_rows(request, small_blocks, odd_dir):
    yield from run_jobs_concurrently(request, small_blocks, odd_dir)


@pytest.fixture(scope="module")
def on_no_rows(request, small_blocks, empty_dir):
    yield from run_jobs_concurrently(request, small_blocks, empty_dir)


@pytest.mark.parametrize("name", SQL_BY_JOB)
def test_matches_sql_on_test_tables(name, on_tables, data_dir):
    expected = run_sql(SQL_BY_JOB[name], data_dir)
    assert len(expected)
    assert_same_rows(on_tables[name].result(), expected)


@pytest.mark.parametrize("name", SQL_BY_JOB)
def test_matches_sql_on_edge_cases_with_small_blocks(name, on_odd_rows, odd_dir):
    expected = run_sql(SQL_BY_JOB[name], odd_dir)
    assert len(expected)
    assert_same_rows(on_odd_rows[name].result(), expected)


@pytest.mark.parametrize("name", jobs(inputs=("data_dir",)))
def test_handles_empty_input(name, on_no_rows, empty_dir):
    result = on_no_rows[name].result()
    assert_same_rows(
        result,
        (
            run_sql(SQL_BY_JOB[name], empty_dir)
            if name in SQL_BY_JOB
            else result.slice(0, 0)
        ),
    )
