"""Compare a job's result with its DuckDB reference query."""

from __future__ import annotations

from importlib import import_module
from importlib.util import find_spec
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa

from votemart.jobs import Job


def get_reference_sql(job: Job) -> str | None:
    """Return the SQL constant named after ``job`` from its sibling ``_sql`` module, or None if there is none."""
    module_name = f"{job.__module__}_sql"
    return (
        getattr(import_module(module_name), job.__name__.upper(), None)
        if find_spec(module_name)
        else None
    )


def connect_duckdb(input_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``input_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(input_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def assert_equal_rows(
    result: pa.Table, reference_sql: str, connection: duckdb.DuckDBPyConnection
) -> None:
    """Assert that column names, types and rows match, ignoring row order. Doubles use a relative tolerance."""

    def fetch_rows(sql: str) -> list[tuple]:
        return connection.execute(sql).fetchall()

    connection.register("actual", result)
    connection.execute(f"CREATE OR REPLACE TABLE expected AS {reference_sql}")
    tables = ("actual", "expected")
    actual_schema, expected_schema = (
        [row[:2] for row in fetch_rows(f"DESCRIBE {table}")] for table in tables
    )
    assert actual_schema == expected_schema, f"{actual_schema} != {expected_schema}"

    exact_columns = ", ".join(
        f'"{name}"' for name, data_type in expected_schema if data_type != "DOUBLE"
    )
    extra, missing = (
        fetch_rows(
            f"SELECT {exact_columns} FROM {left} EXCEPT ALL SELECT {exact_columns} FROM {right} LIMIT 5"
        )
        for left, right in (tables, reversed(tables))
    )
    assert not extra and not missing, f"unexpected rows {extra}, missing rows {missing}"
    for name in (name for name, data_type in expected_schema if data_type == "DOUBLE"):
        actual, expected = (
            np.array(
                fetch_rows(f'SELECT "{name}" FROM {table} ORDER BY {exact_columns}'),
                float,
            )
            for table in tables
        )
        np.testing.assert_allclose(actual, expected, rtol=1e-9, err_msg=name)


def assert_matches_sql(result: pa.Table, reference_sql: str, input_dir: str) -> None:
    """Assert that ``result`` matches the output of ``reference_sql`` on the tables in ``input_dir``."""
    with connect_duckdb(input_dir) as connection:
        assert_equal_rows(result, reference_sql, connection)
