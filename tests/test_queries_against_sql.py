"""Check that every query with a SQL equivalent returns the same rows as that SQL in DuckDB."""

import shutil
from functools import partial
from importlib import import_module

import pytest

from caseload.operators.frames import run_concurrently
from caseload.quality import queries as quality
from caseload.quality.duckdb_sql import QUALITY_VERDICTS_SQL
from caseload.schemas import STATE_SCHEMA
from tests.compare import assert_matches_sql
from tests.made_up import stamp, write_parquet

PACKAGES = (
    "sources",
    "models",
    "quality",
    "dashboard",
    "analytics",
    "plans",
    "streaming",
)


def queries_with_sql():
    for package in PACKAGES:
        statements = vars(import_module(f"caseload.{package}.duckdb_sql"))
        module = import_module(f"caseload.{package}.queries")
        for name, query in vars(module).items():
            sql = statements.get(f"{name.upper()}_SQL")
            if sql and getattr(query, "__module__", None) == module.__name__:
                yield pytest.param(query, sql, id=name)


@pytest.mark.parametrize(("query", "sql"), list(queries_with_sql()))
def test_query_matches_reference_sql(
    spark, typical_tables, awkward_tables, empty_tables, query, sql
):
    def assert_parity(tables: str) -> None:
        assert_matches_sql(query(spark, tables), tables, sql)

    # Run concurrently, since each query uses only one or two cores on tables this small.
    table_dirs = (typical_tables, awkward_tables, empty_tables)
    run_concurrently(spark, *(partial(assert_parity, tables) for tables in table_dirs))


def test_quality_report_statuses_match_reference_sql(spark, tables):
    report_df = quality.quality_report(spark, tables)
    assert_matches_sql(report_df.drop("detail"), tables, QUALITY_VERDICTS_SQL)


_WATERMARK_STATE = {
    "id": 1,
    "watermark_updated_at": stamp(22),
    "watermark_unique_key": "5",
}
_STATE_VARIANTS = {
    "no state": [],
    "half a watermark": [
        {**_WATERMARK_STATE, "watermark_unique_key": None, "covered_from": "2025-10-06"}
    ],
    "window not covered": [{**_WATERMARK_STATE, "covered_from": "2025-11-15T00:00:00"}],
}
_STATE_DEPENDENT_QUERIES = ("keyset_delta", "reconcile_versions", "extract_run_audit")


@pytest.mark.parametrize("state", _STATE_VARIANTS)
@pytest.mark.parametrize(
    ("query", "sql"),
    [case for case in queries_with_sql() if case.id in _STATE_DEPENDENT_QUERIES],
)
def test_query_matches_reference_sql_across_extract_states(
    spark, awkward_tables, tmp_path, state, query, sql
):
    tables = shutil.copytree(awkward_tables, tmp_path / "tables")
    write_parquet(
        tables / "extract_state.parquet", _STATE_VARIANTS[state], STATE_SCHEMA
    )
    assert_matches_sql(query(spark, str(tables)), tables, sql)
