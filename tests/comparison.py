"""Helpers for comparing Spark results with DuckDB results over the same tables."""

from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame

from loanloom.statements import build_statement


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
    return connection


def fetch(data_dir: str, name: str, query: str = "SELECT * FROM result") -> list[tuple]:
    """Run ``query`` with the named SQL statement as the ``result`` CTE and return its rows."""
    with connect(data_dir) as connection:
        return connection.execute(
            f"WITH result AS ({build_statement(name)}) {query}"
        ).fetchall()


def assert_matches_sql_result(result_df: DataFrame, data_dir: str, name: str) -> None:
    """Assert that the schema and rows, including duplicates, match the named SQL statement.

    Column order matters. Doubles are compared with a tolerance; all other values must be equal.
    """
    with connect(data_dir) as connection:
        connection.register("actual", result_df.toArrow())
        connection.execute(f"CREATE TEMP TABLE expected AS {build_statement(name)}")

        def fetch_rows(query: str) -> list[tuple]:
            return connection.execute(query).fetchall()

        schema = [column[:2] for column in fetch_rows("DESCRIBE expected")]
        assert [column[:2] for column in fetch_rows("DESCRIBE actual")] == schema
        exact_exprs = ", ".join(
            f'"{column}" IS NULL' if dtype == "DOUBLE" else f'"{column}"'
            for column, dtype in schema
        )
        for left, right in (("actual", "expected"), ("expected", "actual")):
            extra_rows = fetch_rows(
                f"SELECT {exact_exprs} FROM {left} EXCEPT ALL SELECT {exact_exprs} FROM {right}"
            )
            assert (
                not extra_rows
            ), f"{len(extra_rows)} rows only in {left}, such as {extra_rows[:3]}"
        for column in (column for column, dtype in schema if dtype == "DOUBLE"):
            query_template = f'SELECT "{column}" FROM {{}} WHERE "{column}" IS NOT NULL ORDER BY {exact_exprs}'
            actual, expected = (
                [value for (value,) in fetch_rows(query_template.format(table))]
                for table in ("actual", "expected")
            )
            assert actual == pytest.approx(expected, rel=1e-7, abs=1e-9), column
