"""Helpers for building small test DataFrames and comparing results."""

import math
from pathlib import Path

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

from hitscope.operators.materialize import create_local_df
from hitscope.plans import sql
from hitscope.schema import to_ddl
from hitscope.sources.tables import TABLE_TYPES


def make_df(spark, rows: list[dict], table: str = "tracks") -> DataFrame:
    """Create a multi-partition DataFrame from the rows, using the given table's schema."""
    column_types = TABLE_TYPES[table]
    return create_local_df(
        spark,
        [[row[name] for name in column_types] for row in rows],
        to_ddl(column_types),
    ).repartition(3)


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    return sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def sort_rows(rows) -> list[tuple]:
    def sort_key(value):
        if isinstance(value, float):
            return (2, 0) if math.isnan(value) else (1, float(f"{value:.7g}"))
        return (0, 0) if value is None else (1, value)

    return sorted(rows, key=lambda row: [sort_key(value) for value in row])


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection and load each table from the data directory."""
    connection = duckdb.connect()
    for table in TABLE_TYPES:
        path = Path(data_dir, f"{table}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE TABLE {table} AS FROM read_parquet('{files}')")
    return connection


def run_reference_sql(query_name: str, data_dir: str) -> pd.DataFrame:
    """Run the named reference SQL query in DuckDB and return the result."""
    return connect_duckdb(data_dir).execute(sql.statement(query_name)).df()


def assert_same_rows(
    actual: list[tuple], expected: list[tuple], tolerance: float = 1e-9
) -> None:
    """Assert that the rows match in any order, comparing floats within a tolerance and treating NaNs as equal."""

    def values_equal(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return (
                math.isclose(left, right, rel_tol=1e-9, abs_tol=tolerance)
                or math.isnan(left)
                and math.isnan(right)
            )
        return type(left) is type(right) and left == right

    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        assert len(actual_row) == len(expected_row) and all(
            map(values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(
    df: DataFrame, query_name: str, data_dir: str, tolerance: float = 1e-9
) -> None:
    """Assert that the DataFrame has the same columns and rows as the named reference SQL query."""
    expected = connect_duckdb(data_dir).execute(sql.statement(query_name))
    assert df.columns == [column[0] for column in expected.description]
    assert_same_rows(collect_sorted_tuples(df), expected.fetchall(), tolerance)


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
