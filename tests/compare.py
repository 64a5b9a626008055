"""Helpers for comparing query results against DuckDB SQL run on the same tables."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def connect(data_dir: Path | str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for table in Path(data_dir).glob("*.parquet"):
        files = table / "*.parquet" if table.is_dir() else table
        connection.execute(f"CREATE VIEW {table.stem} AS FROM read_parquet('{files}')")
    return connection


def query_records(data_dir: Path | str, sql: str) -> list[dict]:
    with connect(data_dir) as connection:
        result = connection.execute(sql)
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, row, strict=True)) for row in result.fetchall()]


def collect_records(df: DataFrame) -> list[dict]:
    return [row.asDict(recursive=True) for row in df.collect()]


def assert_same_records(actual: list[dict], expected: list[dict]) -> None:
    """Assert that columns and rows match, ignoring row order and small floating-point error."""

    def sort_key(record: dict) -> str:
        return repr(
            [value for value in record.values() if not isinstance(value, float)]
        )

    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-11)
        return left == right and type(left) is type(right)

    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    sorted_records = (sorted(records, key=sort_key) for records in (actual, expected))
    for row, expected_row in zip(*sorted_records, strict=True):
        assert list(row) == list(
            expected_row
        ), f"columns {list(row)}, expected {list(expected_row)}"
        mismatches = {
            name: (row[name], expected_row[name])
            for name in row
            if not values_match(row[name], expected_row[name])
        }
        assert not mismatches, f"(actual, expected): {mismatches} in {row}"


def assert_matches_sql(df: DataFrame, data_dir: Path | str, sql: str) -> None:
    try:
        assert_same_records(collect_records(df), query_records(data_dir, sql))
    except AssertionError as error:
        error.add_note(f"on the tables in {data_dir}")
        raise


def groups_of(nodes: Iterable, edges: Iterable[tuple]) -> list[set]:
    """Return the connected components, using a simple reference implementation."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            smaller, larger = sorted((components[a], components[b]), key=len)
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return list({id(members): members for members in components.values()}.values())
