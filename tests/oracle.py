"""Validate results against their reference SQL definitions, using DuckDB as the test oracle."""

from pathlib import Path

import duckdb
import pyarrow as pa

from termloom.definitions import sql_definition
from termloom.schemas import TABLE_SCHEMAS


def connect(folder: Path | str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in TABLE_SCHEMAS:
        connection.execute(f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'")
    return connection


def query_expected_rows(name: str, folder: Path | str) -> list[tuple]:
    return connect(folder).execute(sql_definition(name)).fetchall()


def assert_matches_oracle(result: pa.Table, name: str, folder: Path | str) -> None:
    """Assert that the result's schema and rows, including duplicates, match the reference SQL."""
    connection = connect(folder)
    connection.register("actual", result)
    connection.execute(f"CREATE TABLE expected AS {sql_definition(name)}")

    def get_schema(table: str) -> list[tuple]:
        return [row[:2] for row in connection.execute(f"DESCRIBE {table}").fetchall()]

    def sample_row_diff(left: str, right: str) -> list[tuple]:
        return connection.execute(
            f"FROM {left} EXCEPT ALL FROM {right} LIMIT 3"
        ).fetchall()

    assert get_schema("actual") == get_schema("expected"), (
        get_schema("actual"),
        get_schema("expected"),
    )
    unexpected = sample_row_diff("actual", "expected")
    missing = sample_row_diff("expected", "actual")
    assert (
        not unexpected and not missing
    ), f"unexpected: {unexpected}\nmissing: {missing}"
