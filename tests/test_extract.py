"""Tests for the incremental load, covering failures, window changes and reruns."""

import json
from dataclasses import asdict, replace
from datetime import timedelta

import pytest

from caseload.operators.frames import create_local_df
from caseload.plans import maintenance
from caseload.plans.extract import ExtractRun, preview_extract, run_extract
from caseload.positions import (
    ExtractState,
    Watermark,
    make_run_id,
    get_resume_watermark,
)
from caseload.schemas import SOURCE_SCHEMA
from caseload.sources.feed import ChangeBatch, SourceError, TableSource
from caseload.storage.files import Location
from caseload.storage.request_table import read_requests
from caseload.storage.run_log import require_latest_run
from caseload.storage.warehouse import Snapshot, Warehouse
from tests.compare import assert_same_records, collect_records
from tests.made_up import NOW, make_request, stamp

LATER = NOW + timedelta(hours=1)
WINDOW_START = "2025-10-31T00:00:00"


class FakeSource(TableSource):
    """In-memory source that serves the given rows and reports the given batch status."""

    def __init__(self, spark, rows: list[dict], status: str = "success"):
        super().__init__(spark, "listed rows")
        self._rows = create_local_df(spark, rows, SOURCE_SCHEMA)
        self._status = status

    def read(self):
        return self._rows

    def changes(self, window_start, after, about_rows=None):
        return ChangeBatch(super().changes(window_start, after).rows, self._status)


def table(warehouse) -> dict[str, dict]:
    return {
        row["unique_key"]: row
        for row in collect_records(read_requests(warehouse.snapshot()))
    }


def test_first_run_backfills_and_later_runs_are_incremental(spark, warehouse, tmp_path):
    rows = [make_request(key, closed_date="2025-11-12") for key in (1, 2, 3)]
    first = run_extract(warehouse, FakeSource(spark, rows), page_size=2, now=NOW).run
    assert (first.mode, first.pages, first.rows_inserted) == ("backfill", 2, 3)
    assert warehouse.snapshot().state == (Watermark(stamp(19), "3"), WINDOW_START)

    source = FakeSource(
        spark, [make_request(1, _sys_updated_at=stamp(20)), rows[2], make_request(4)]
    )
    second = run_extract(warehouse, source, now=LATER)
    assert (second.run.mode, second.run.rows_inserted, second.run.rows_updated) == (
        "incremental",
        1,
        1,
    )
    assert require_latest_run(warehouse.runs.read()) == second.run
    requests = table(warehouse)
    assert sorted(requests) == ["1", "2", "3", "4"]
    assert requests["1"]["closed_date"] is None
    assert (requests["1"]["_first_loaded_at"], requests["1"]["_load_count"]) == (NOW, 2)

    table_dirs = warehouse.snapshot().tables
    assert run_extract(warehouse, source, now=LATER).run.rows_fetched == 0
    assert warehouse.snapshot().tables == table_dirs
    assert table(warehouse) == requests
    assert sorted(
        warehouse.landing.read().select("run_id", "page_no", "unique_key").collect()
    ) == [
        *(
            (first.run_id, page_no, key)
            for page_no, key in ((1, "1"), (1, "2"), (2, "3"))
        ),
        *((second.run.run_id, 1, key) for key in "14"),
    ]

    second.write(Location(spark, tmp_path / "run.json"))
    assert json.loads((tmp_path / "run.json").read_text())["rows_stored"] == 4


def test_resumes_from_last_successful_commit_after_failure(
    spark, warehouse, monkeypatch
):
    source = FakeSource(spark, [make_request(key) for key in range(7)])
    original_commit = Snapshot.commit

    def fail_on_second_commit(snapshot):
        if snapshot.version == 1:
            raise OSError("storage is gone")
        original_commit(snapshot)

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="storage is gone"
    ):
        patch.setattr(Snapshot, "commit", fail_on_second_commit)
        run_extract(warehouse, source, page_size=2, pages_per_commit=1, now=NOW)

    failed = require_latest_run(warehouse.runs.read())
    assert (failed.status, failed.pages, failed.rows_inserted) == ("failed", 1, 2)
    assert failed.watermark_after == f"{stamp(19)}|1"
    assert sorted(table(warehouse)) == ["0", "1"]
    assert warehouse.landing.read().count() == 4

    resumed = run_extract(
        Warehouse(spark, warehouse.root), source, page_size=2, now=LATER
    ).run
    assert (resumed.status, resumed.mode, resumed.rows_fetched) == (
        "success",
        "incremental",
        5,
    )
    assert [row["_load_count"] for row in table(warehouse).values()] == [1] * 7


def test_rerun_only_prunes_when_unfinished_run_committed_all_pages(spark, warehouse):
    source = FakeSource(
        spark, [make_request("old"), make_request("recent", created_date="2025-11-28")]
    )
    with ExtractRun(warehouse, source, now=NOW) as first:
        first.commit_through(first.fetch())
    second = run_extract(warehouse, source, window_days=7, now=LATER).run
    assert (first.run.status, second.rows_fetched, second.rows_pruned) == (
        "failed",
        0,
        1,
    )


def test_run_is_logged_before_loading(spark, warehouse):
    with ExtractRun(warehouse, FakeSource(spark, []), now=NOW):
        entry = require_latest_run(warehouse.runs.read())
        assert (entry.status, entry.finished_at) == ("running", None)


def test_commit_size_does_not_affect_rows_or_counters(spark, tmp_path):
    versions = ((1, 19), (2, 19), (1, 20), (1, 21), (3, 21), (2, 22), (4, 22))
    source = FakeSource(
        spark, [make_request(key, _sys_updated_at=stamp(day)) for key, day in versions]
    )
    results = []
    for pages_per_commit in (None, 1):
        warehouse = Warehouse(spark, tmp_path / str(pages_per_commit))
        options = {
            "page_size": 2,
            "pages_per_commit": pages_per_commit,
            "run_id": "20251130T0",
        }
        run = run_extract(warehouse, source, now=NOW, **options).run
        results.append(
            [asdict(replace(run, finished_at=None)), *table(warehouse).values()]
        )

    assert_same_records(*results)
    assert (
        run.rows_fetched,
        run.rows_duplicate_in_run,
        run.rows_inserted,
        run.rows_updated,
    ) == (7, 3, 4, 2)


def test_widening_window_backfills_pruned_requests(spark, warehouse):
    source = FakeSource(
        spark, [make_request("old"), make_request("recent", created_date="2025-11-28")]
    )
    run_extract(warehouse, source, now=NOW)
    assert maintenance.prune(warehouse, window_days=7, now=NOW) == (1, 1)
    assert maintenance.prune(warehouse, window_days=30, now=NOW) == (0, 1)
    assert warehouse.snapshot().state.covered_from == "2025-11-23T00:00:00"

    assert run_extract(warehouse, source, now=LATER).run.mode == "backfill"
    assert sorted(table(warehouse)) == ["old", "recent"]


def test_commits_fetched_rows_when_feed_is_interrupted(spark, warehouse):
    stale = run_extract(
        warehouse, FakeSource(spark, [make_request(1)], "stale_source"), now=NOW
    )
    assert (stale.run.status, stale.rows_stored) == ("stale_source", 1)

    with pytest.raises(SourceError):
        run_extract(
            warehouse, FakeSource(spark, [make_request(2)], "failed"), now=LATER
        )
    assert require_latest_run(warehouse.runs.read()).status == "failed"
    assert warehouse.snapshot().state.watermark.key == "2"


@pytest.mark.parametrize("window_days", [7, 60])
def test_failed_run_skips_prune_and_preserves_state(spark, warehouse, window_days):
    run_extract(warehouse, FakeSource(spark, [make_request("old")]), now=NOW)
    state = warehouse.snapshot().state
    ten_days_later = NOW + timedelta(days=10)
    with pytest.raises(SourceError):
        failing_source = FakeSource(spark, [], "failed")
        run_extract(
            warehouse, failing_source, window_days=window_days, now=ten_days_later
        )
    assert (list(table(warehouse)), warehouse.snapshot().state) == (["old"], state)
    assert warehouse.landing.read().count() == 1


def test_widening_window_on_stale_source_preserves_watermark(spark, warehouse):
    run_extract(warehouse, FakeSource(spark, [make_request(1)]), now=NOW)
    state = warehouse.snapshot().state
    run_extract(
        warehouse, FakeSource(spark, [], "stale_source"), window_days=60, now=LATER
    )
    assert warehouse.snapshot().state == state


@pytest.mark.parametrize("status", ["success", "stale_source", "failed"])
def test_dry_run_reports_source_status_for_empty_batch(spark, warehouse, status):
    source = FakeSource(spark, [], status)
    planned = preview_extract(warehouse.snapshot(), source, now=NOW).first()
    assert (planned.status, planned.rows_to_insert) == (status, 0)


def test_incremental_load_writes_only_changes_and_prune_writes_no_data(
    spark, warehouse, tmp_path
):
    def list_data_files() -> set:
        return set((tmp_path / "warehouse/tables").rglob("*.parquet"))

    rows = [
        make_request(day, created_date=f"2025-11-{day:02d}T08:00")
        for day in range(1, 30)
    ]
    run_extract(warehouse, FakeSource(spark, rows), now=NOW)
    backfill_files = list_data_files()
    updated_row = make_request(
        1, created_date="2025-11-20T08:00", _sys_updated_at=stamp(30)
    )
    second = run_extract(
        warehouse, FakeSource(spark, [updated_row]), window_days=27, now=LATER
    )
    (new_file,) = list_data_files() - backfill_files

    assert (second.run.rows_updated, second.run.rows_pruned, second.rows_stored) == (
        1,
        1,
        28,
    )
    assert spark.read.parquet(str(new_file)).count() == 1
    assert maintenance.prune(warehouse, window_days=26, now=LATER) == (1, 27)
    assert list_data_files() == backfill_files | {new_file}
    assert table(warehouse)["1"]["_load_count"] == 2


def test_resumes_from_watermark_only_when_window_is_covered():
    watermark = Watermark(stamp(19), "5")
    assert (
        get_resume_watermark(ExtractState(watermark, WINDOW_START), WINDOW_START)
        == watermark
    )
    assert (
        get_resume_watermark(
            ExtractState(watermark, "2025-11-01T00:00:00"), WINDOW_START
        )
        is None
    )
    assert get_resume_watermark(ExtractState(None, WINDOW_START), WINDOW_START) is None
    assert get_resume_watermark(None, WINDOW_START) is None


def test_run_ids_sort_by_time_and_are_unique_within_a_second():
    assert make_run_id(NOW, "api") != make_run_id(NOW, "api")
    assert make_run_id(NOW, "fixture") < make_run_id(NOW + timedelta(seconds=1), "api")
