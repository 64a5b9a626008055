"""Tests for warehouse roll-forward and drift repair against plain Python reference results."""

from datetime import timedelta
from itertools import groupby

import pytest

from caseload.functions.duckdb_sql import time_sql
from caseload.functions.text import SPACE_SEPARATORS
from caseload.plans import queries, roll_forward
from caseload.plans.repair import repair_drift
from caseload.sources.feed import SourceError
from caseload.sources.saved_tables import SavedTables
from caseload.storage.request_table import read_requests
from tests.compare import query_records
from tests.made_up import (
    NOW,
    make_landed_row,
    make_request,
    stamp,
    stored,
    write_tables,
)
from tests.test_remote import STALE_RESPONSE, make_remote_source


def test_roll_forward_matches_sequential_loads(spark, awkward_tables):
    def read_sorted_records(table_name: str, order_by: str) -> list[dict]:
        sql = f"SELECT *, {time_sql('created_date')} AS created FROM {table_name} ORDER BY {order_by}"
        return query_records(awkward_tables, sql)

    table, expected = {
        row["unique_key"]: row for row in read_sorted_records("raw_requests", "1")
    }, []
    landed_rows = read_sorted_records(
        "landed_pages", "run_id, page_no, _sys_updated_at NULLS FIRST"
    )
    for run_id, rows in groupby(landed_rows, key=lambda row: row["run_id"]):
        rows = list(rows)
        cutoff = min(row["loaded_at"] for row in rows).date() - timedelta(days=30)
        merged = table | {row["unique_key"]: row for row in rows}
        n_inserted = len(merged) - len(table)
        n_updated = (
            len({(row["page_no"], row["unique_key"]) for row in rows}) - n_inserted
        )
        table = {
            key: row
            for key, row in merged.items()
            if (row["created"] or NOW).date() >= cutoff
        }
        dated_rows = [row for row in table.values() if row["created"]]
        statuses = [(row["status"] or "").strip(SPACE_SEPARATORS) for row in dated_rows]
        n_open = sum(status not in ("Closed", "Unspecified", "") for status in statuses)
        counts = len(merged) - len(table), len(table), len(dated_rows), n_open or None
        expected.append(
            (run_id, f"{cutoff}T00:00:00", len(rows), n_inserted, n_updated, *counts)
        )

    assert queries.roll_warehouse_forward(spark, awkward_tables).collect() == expected


def test_run_that_fails_before_prune_resumes_without_merging_again(
    spark, tmp_path, monkeypatch
):
    def simulate_cluster_failure(*_args):
        raise OSError("the cluster is gone")

    old = stored("old", created_date="2025-10-01")
    new = make_landed_row(25, 1, "new")
    tables = SavedTables(
        spark, write_tables(tmp_path, raw_requests=[old], landed_pages=[new])
    )
    warehouse = tables.restore()
    with monkeypatch.context() as patch, pytest.raises(OSError, match="gone"):
        patch.setattr(roll_forward, "prune", simulate_cluster_failure)
        list(roll_forward.roll_forward(warehouse, tables.landed_pages()))
    assert read_requests(warehouse.snapshot()).count() == 2
    assert warehouse.runs.read().first().status == "failed"

    (result,) = roll_forward.roll_forward(warehouse, tables.landed_pages())
    assert (
        result.run.rows_pruned
        == read_requests(warehouse.snapshot()).first()._load_count
        == 1
    )
    assert list(roll_forward.roll_forward(warehouse, tables.landed_pages())) == []


def test_repair_fixes_only_drift_that_incremental_load_cannot_detect(spark, tmp_path):
    watermark = {"watermark_updated_at": stamp(20), "watermark_unique_key": "m"}
    folder = write_tables(
        tmp_path,
        extract_state=[{"id": 1, **watermark, "covered_from": "2025-11-01T00:00:00"}],
        raw_requests=[stored(key) for key in ("same", "gone", "missed", "pending")],
        source_requests=[
            make_request("same"),
            make_request("missed", status=None),
            make_request("pending", status="Closed", _sys_updated_at=stamp(20)),
            make_request("m", _sys_updated_at=stamp(20)),
            make_request("too old", created_date="2025-10-31"),
            make_request("undated", created_date=None),
        ],
    )
    tables = SavedTables(spark, folder)
    warehouse = tables.restore(state=True)
    with pytest.raises(SourceError):
        repair_drift(warehouse, make_remote_source(spark, lambda query: STALE_RESPONSE))
    assert repair_drift(warehouse, tables.source(), NOW) == (1, 1, 1)
    assert repair_drift(warehouse, tables.source(), NOW) == (0, 0, 0)

    snapshot = warehouse.snapshot()
    repaired_df = read_requests(snapshot).select("unique_key", "status", "_load_count")
    assert sorted(repaired_df.collect()) == [
        ("m", "Open", 1),
        ("missed", None, 2),
        ("pending", "Open", 1),
        ("same", "Open", 1),
    ]
    assert snapshot.state == tables.state()
