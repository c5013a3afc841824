"""Order-insensitive table comparisons with a tolerance for floating-point values."""

import glob
import math
import os

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from matchlytics.schemas import TABLES


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as db:
        for name in TABLES:
            path = f"{data_dir}/{name}.parquet"
            files = glob.glob(f"{path}/*.parquet" if os.path.isdir(path) else path)
            if files:
                db.read_parquet(files).create_view(name)
        return db.sql(sql).to_arrow_table()


def to_sorted_rows(table: DataFrame | pa.Table | list) -> list[tuple]:
    """Return the rows as tuples, in a sort order that is robust to floating-point noise."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        table = zip(*(column.to_pylist() for column in table.columns))

    def sort_key(row: tuple) -> tuple:
        exact_values = [
            repr(value) if not isinstance(value, float) else "" for value in row
        ]
        return exact_values, [
            round(value, 6) for value in row if isinstance(value, float)
        ]

    return sorted(map(tuple, table), key=sort_key)


def assert_same_rows(actual, expected, tolerance: float = 1e-8) -> None:
    """Assert that the rows match in any order; floats may differ by the absolute ``tolerance``."""

    def values_match(a, b) -> bool:
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=1e-12, abs_tol=tolerance)
        return a == b

    actual = to_sorted_rows(actual)
    expected = to_sorted_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(values_match, row, expected_row)
        ), (row, expected_row)


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``result`` has the same column names, types and rows as the SQL output."""
    actual = result.toArrow()
    expected = run_sql(sql, data_dir)
    schemas = [
        [(field.name, field.type) for field in t.schema] for t in (actual, expected)
    ]
    assert schemas[0] == schemas[1], schemas
    assert_same_rows(actual, expected)
