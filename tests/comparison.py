"""Helpers for comparing a job's output with its DuckDB reference query."""

import math
from functools import cache

import duckdb
from pyspark.sql import DataFrame

from tagloom.plans.warehouse import DATASETS
from tagloom.statements import build_statement

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "VARCHAR[]": "array<string>"}


@cache
def _connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in DATASETS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def run_reference_query(query_name: str, data_dir) -> duckdb.DuckDBPyRelation:
    return _connect_duckdb(str(data_dir)).cursor().sql(build_statement(query_name))


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame's rows as tuples, sorted by their non-float values."""
    return sort_rows(map(tuple, df.select(*columns or df.columns).collect()))


def sort_rows(rows) -> list[tuple]:
    def sort_key(row):
        return [
            (value is not None, value) for value in row if not isinstance(value, float)
        ]

    return sorted(rows, key=sort_key)


def assert_matches_reference(result_df: DataFrame, query_name: str, data_dir) -> None:
    expected = run_reference_query(query_name, data_dir)
    expected_types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert result_df.dtypes == list(zip(expected.columns, expected_types, strict=True))
    actual_rows = collect_rows(result_df)
    expected_rows = sort_rows(expected.fetchall())
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} should be {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _values_match(actual, wanted) -> bool:
    if isinstance(actual, float) and isinstance(wanted, float):
        return math.isclose(actual, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return actual == wanted
