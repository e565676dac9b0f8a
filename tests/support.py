"""Helpers that run a job's SQL and compare results."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from importlib import import_module
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import SparkSession

import millwatch
from millwatch.catalog import jobs

RELATIVE_TOLERANCE = 1e-8

# Statistics are rounded to 9 decimals, and the two engines may round ties in different directions.
ABSOLUTE_TOLERANCE = 5e-9


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL over views of the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                f"{table_path}/*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
        return pa.table(connection.sql(sql))


def _needs_tolerance(data_type: pa.DataType) -> bool:
    return pa.types.is_floating(data_type) or pa.types.is_nested(data_type)


def _flatten_to_numpy(column: pa.ChunkedArray) -> np.ndarray:
    while pa.types.is_nested(column.type):
        column = pc.list_flatten(column)
    return column.cast(pa.float64()).to_numpy()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same columns and rows, ignoring row order and comparing floats with tolerance."""
    assert actual.column_names == expected.column_names
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    sortable_fields = [
        field for field in actual.schema if not pa.types.is_nested(field.type)
    ]
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(
            sortable_fields, key=lambda field: _needs_tolerance(field.type)
        )
    ]
    actual = actual.sort_by(sort_keys)
    expected = expected.sort_by(sort_keys)
    for field in actual.schema:
        actual_col, expected_col = actual[field.name], expected[field.name]
        if _needs_tolerance(field.type):
            is_close = np.isclose(
                _flatten_to_numpy(actual_col),
                _flatten_to_numpy(expected_col),
                RELATIVE_TOLERANCE,
                ABSOLUTE_TOLERANCE,
                equal_nan=True,
            )
            matches = (
                is_close.reshape(len(actual_col), -1).all(axis=1)
                if len(actual_col)
                else is_close
            )
            matches &= (
                actual_col.is_null().to_numpy() == expected_col.is_null().to_numpy()
            )
        else:
            matches = np.array(
                [
                    a == b
                    for a, b in zip(actual_col.to_pylist(), expected_col.to_pylist())
                ],
                dtype=bool,
            )
        mismatches = np.flatnonzero(~matches)
        assert not len(mismatches), (
            f"{field.name} differs in {len(mismatches)} rows: {actual_col[mismatches[0]]} instead of {expected_col[mismatches[0]]} "
            f"in {actual.slice(mismatches[0], 1).to_pylist()[0]}"
        )


def get_sql_by_job() -> dict[str, str]:
    """Return the SQL for each job that defines it in a constant with the job's uppercased name."""
    root = Path(millwatch.__file__).parent
    modules = [
        import_module(f"millwatch.{path.parent.name}.{path.stem}")
        for path in root.glob("*/*_sql.py")
    ]
    constants = {
        name: value for module in modules for name, value in vars(module).items()
    }
    return {
        name: constants[name.upper()] for name in jobs() if name.upper() in constants
    }


def run_jobs_concurrently(
    request: pytest.FixtureRequest, spark: SparkSession, data_dir: str
) -> Iterator[dict[str, Future]]:
    """Run the jobs of all selected tests that use the requesting fixture in a thread pool; yield futures by job name."""
    test_items = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    jobs_by_name = jobs()

    def run_job(name: str) -> pa.Table:
        return jobs_by_name[name](spark, data_dir).toArrow()

    pool = ThreadPoolExecutor(5)
    yield {
        name: pool.submit(run_job, name)
        for name in (item.callspec.params["name"] for item in test_items)
    }
    pool.shutdown(cancel_futures=True)
