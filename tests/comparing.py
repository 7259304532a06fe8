"""Helpers for comparing a job's output with its reference SQL."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa

from hpcledger.plans.statements import build_statement
from hpcledger.sources.tables import SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run SQL in DuckDB against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')"
            )
        return pa.table(connection.sql(sql))


def run_reference_sql(job_name: str, data_dir: str) -> pa.Table:
    """Run a job's reference SQL against the input tables in ``data_dir``."""
    return run_sql(build_statement(job_name), data_dir)


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order. Floats get a tolerance, as summation order varies."""
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [name for name in actual.column_names if name not in float_columns]
    sort_keys = [(name, "ascending") for name in exact_columns + float_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    if not all(actual[name].equals(expected[name]) for name in exact_columns):
        for actual_row, expected_row in zip(
            actual.select(exact_columns).to_pylist(),
            expected.select(exact_columns).to_pylist(),
            strict=True,
        ):
            assert actual_row == expected_row, f"{actual_row} != {expected_row}"
    for name in float_columns:
        assert actual[name].is_null().equals(expected[name].is_null()), name
        np.testing.assert_allclose(
            actual[name], expected[name], rtol=1e-9, atol=1e-6, err_msg=name
        )
