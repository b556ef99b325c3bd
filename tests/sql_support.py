"""Helpers for comparing query results against equivalent DuckDB SQL."""

import importlib.util
import math

import duckdb
import pyarrow as pa

from claimlens.plans.catalogue import Query, all_queries
from claimlens.schema import INPUT_TABLES


def get_queries_with_sql() -> dict[str, tuple[Query, str]]:
    """Pair each query with the same-named SQL constant in its sibling ``_sql`` module, if any."""
    pairs = {}
    for name, query in all_queries().items():
        sql_module_name = f"{query.__module__}_sql"
        sql_module = importlib.util.find_spec(
            sql_module_name
        ) and importlib.import_module(sql_module_name)
        if hasattr(sql_module, name.upper()):
            pairs[name] = query, getattr(sql_module, name.upper())
    return pairs


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        return pa.table(connection.sql(sql))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    assert actual.column_names == expected.column_names
    assert _get_column_types(actual) == _get_column_types(expected)
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        pairs = {name: (actual_row[name], expected_row[name]) for name in expected_row}
        mismatches = {
            name: pair for name, pair in pairs.items() if not _values_match(*pair)
        }
        assert not mismatches, f"{mismatches} in {str(expected_row)[:300]}"


def _get_column_types(table: pa.Table) -> dict[str, str]:
    return {field.name: str(field.type).partition("<")[0] for field in table.schema}


def _sort_key(row: dict) -> tuple:
    non_float_reprs = [
        repr(value) for value in row.values() if not isinstance(value, float)
    ]
    return (
        non_float_reprs,
        [value if value == value else math.inf for value in _get_float_values(row)],
        repr(row),
    )


def _get_float_values(row: dict) -> list[float]:
    return [value for value in row.values() if isinstance(value, float)]


def _values_match(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-11) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
