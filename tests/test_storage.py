"""Tests for commits, the request table, the landing zone, the run log and scratch space."""

import shutil
import tempfile
from datetime import timedelta
from pathlib import Path
from random import Random

import pytest

from caseload.operators.frames import create_local_df
from caseload.plans import maintenance
from caseload.positions import ExtractState, Watermark
from caseload.schemas import PAGE_SCHEMA, REQUEST_SCHEMA, RUN_SCHEMA
from caseload.storage import daily_table, request_table, scratch
from caseload.storage.files import Location
from caseload.storage.landing import LandingZone
from caseload.storage.run_log import RunLog
from caseload.storage.warehouse import CommitConflictError, Warehouse
from tests.compare import assert_same_records, collect_records
from tests.made_up import NOW, make_landed_row, run, stored, write_parquet


def requests(spark, *rows: dict):
    return create_local_df(spark, rows, REQUEST_SCHEMA)


def pages(spark, *rows: dict):
    return create_local_df(spark, rows, PAGE_SCHEMA)


def keys(df) -> list[str]:
    return sorted(row.unique_key for row in df.collect())


def test_rows_and_state_are_committed_atomically(spark, warehouse):
    write_snapshot = warehouse.snapshot()
    request_table.merge(write_snapshot, requests(spark, stored(1)))
    write_snapshot.state = ExtractState(Watermark("a|b", "é"), "2025-10-31T00:00:00")
    before = warehouse.snapshot()
    write_snapshot.commit()
    after = warehouse.snapshot()

    assert (keys(request_table.read_requests(before)), before.state) == ([], None)
    assert (keys(request_table.read_requests(after)), after.state) == (
        ["1"],
        write_snapshot.state,
    )
    assert spark.catalog.listTables() == []
    with pytest.raises(CommitConflictError):
        before.commit()


def test_copied_warehouse_reads_its_own_files(spark, warehouse, tmp_path):
    snapshot = warehouse.snapshot()
    request_table.merge(snapshot, requests(spark, stored(1)))
    snapshot.commit()
    copy_path = shutil.copytree(tmp_path / "warehouse", tmp_path / "the team's copy")

    restored_df = request_table.read_requests(Warehouse(spark, copy_path).snapshot())
    assert keys(restored_df) == ["1"]
    assert all("copy" in file for file in restored_df.inputFiles())


@pytest.mark.parametrize(
    "layer_share", [0, 1_000], ids=["into the bulk", "among themselves"]
)
def test_merge_and_prune_match_in_place_updates_for_each_compaction_strategy(
    spark, warehouse, monkeypatch, layer_share
):
    monkeypatch.setattr(request_table, "_MAX_LAYERS", 3)
    monkeypatch.setattr(request_table, "_MAX_LAYER_SHARE", layer_share)
    rng, expected = Random(layer_share), {}
    dates = [
        "2025-11-01",
        " 2025-11-05",
        "2025-11-05 00:00",
        "2025-11-09T08:00",
        "unknown",
    ]
    for step, day in enumerate([None, 5, None, 9, 1, 5, None, 1]):
        audit = dict.fromkeys(
            ("_first_loaded_at", "_last_loaded_at"), NOW + timedelta(hours=step)
        )
        changes = [
            stored(
                key,
                created_date=rng.choice(dates),
                status=rng.choice(["a", None]),
                **audit,
            )
            for key in rng.sample("abcdefghijklmnop", 7)
        ]
        initial_count = len(expected)
        for row in changes:
            existing = expected.get(row["unique_key"], row | {"_load_count": 0})
            preserved = {"_first_loaded_at": existing["_first_loaded_at"]}
            expected[row["unique_key"]] = (
                row | preserved | {"_load_count": existing["_load_count"] + 1}
            )
        merged_count, cutoff = len(expected), f"2025-11-0{day or 0}"
        expected = {
            key: row
            for key, row in expected.items()
            if row["created_date"].strip() >= cutoff
        }

        snapshot, window_start = warehouse.snapshot(), day and f"{cutoff}T00:00:00"
        counts = request_table.merge(snapshot, requests(spark, *changes), window_start)
        snapshot.commit()
        assert (counts.inserted, counts.rows_pruned, counts.rows_stored) == (
            merged_count - initial_count,
            merged_count - len(expected),
            len(expected),
        )
        assert_same_records(
            collect_records(request_table.read_requests(snapshot)),
            list(expected.values()),
        )
        assert all(len(folders) <= 3 for folders in snapshot.tables.values())


def test_daily_table_rewrites_only_affected_partitions(spark, warehouse, monkeypatch):
    monkeypatch.setattr(daily_table, "_MAX_FOLDERS_PER_DAY", 2)
    table = daily_table.DayPartitionedTable(
        "numbers", "id bigint", "nullif(id DIV 10, 0)"
    )
    snapshot = warehouse.snapshot()
    table.append(snapshot, spark.range(5, 30, 10))
    day1_path, day2_path, _ = map(str, snapshot.folders("numbers"))
    for row_id in (11, 12, 13):
        table.append(snapshot, spark.range(row_id, row_id + 1))
    snapshot.commit()

    assert sorted(row.id for row in table.read(snapshot).collect()) == [
        5,
        11,
        12,
        13,
        15,
        25,
    ]
    assert table.read(snapshot, {"none"}).collect() == [(5,)]
    assert len(snapshot.folders("numbers")) == 4
    assert {day1_path, day2_path} & set(map(str, warehouse.reclaimable())) == {
        day1_path
    }


def test_only_superseded_folders_are_reclaimable(spark, warehouse):
    snapshot, committed_folders = warehouse.snapshot(), []
    for _ in range(3):
        snapshot.replace("numbers", spark.range(1))
        snapshot.commit()
        committed_folders += map(str, snapshot.folders("numbers"))
    snapshot.replace("numbers", spark.range(1))

    assert (
        list(map(str, warehouse.reclaimable(keep_commits=2))) == committed_folders[:1]
    )
    assert all(Location(spark, folder).exists() for folder in committed_folders)


def test_landing_a_page_again_overwrites_only_that_page(spark, warehouse):
    warehouse.landing.land(
        pages(
            spark,
            make_landed_row(25, 1, "a"),
            make_landed_row(25, 2, "b"),
            make_landed_row(26, 1, "c"),
        )
    )
    warehouse.landing.land(pages(spark, make_landed_row(25, 1, "d")))
    assert keys(warehouse.landing.read()) == ["b", "c", "d"]


def test_retention_deletes_expired_runs_from_temporary_landing_zone(spark):
    folder = scratch.create_temp_folder(spark, "test")
    zone = LandingZone(folder)
    assert zone.expire(NOW) == []

    zone.land(
        pages(
            spark,
            make_landed_row(22, 1, "old"),
            make_landed_row(23, 1, "at the cutoff"),
        )
    )
    zone.land_bundle(
        pages(spark, make_landed_row(29, 1, "old bundle")), "20251101T000000Z-answers"
    )
    assert [expired.exists() for expired in zone.expire(NOW)] == [False, False]
    assert keys(zone.read()) == ["at the cutoff"]


def test_retention_soft_deletes_expired_runs_in_user_provided_folder(spark, warehouse):
    warehouse.landing.land(
        pages(spark, make_landed_row(22, 1, "old"), make_landed_row(29, 1, "new"))
    )
    maintenance.replay(warehouse, warehouse.landing.read())
    (expired,) = warehouse.expire_landing(NOW)

    assert keys(warehouse.landing.read()) == ["new"]
    assert expired.exists()
    assert list(map(str, warehouse.reclaimable())) == [expired.path]


def test_run_expires_only_after_all_pages_are_merged(spark, warehouse):
    warehouse.landing.land(pages(spark, make_landed_row(21, 1, "a")))
    assert warehouse.expire_landing(NOW) == []

    maintenance.replay(warehouse, warehouse.landing.read())
    (expired,) = maintenance.vacuum_warehouse(warehouse, NOW)
    assert "run_id=20251121" in expired.path and expired.exists()
    warehouse.landing.land(pages(spark, make_landed_row(21, 2, "late")))
    assert warehouse.reclaimable() == []


def test_file_overwrite_is_atomic(spark, tmp_path):
    def yield_chunk_then_fail():
        yield "[1,"
        raise OSError("the query failed")

    file = Location(spark, tmp_path / "live.json")
    for value in ("old", "new"):
        file.write_json(value)
    with pytest.raises(OSError, match="query failed"):
        file.write_text(yield_chunk_then_fail())
    assert file.read_json() == "new"
    assert len(Location(spark, tmp_path).children(hidden_too=True)) == 1


def test_scratch_uses_shared_directory_and_deletes_only_its_own_folders(
    spark, tmp_path
):
    folder = scratch.create_temp_folder(spark, "test")
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or tempfile.gettempdir()
    assert folder.path.startswith(Location(spark, shared_dir).qualified().path)

    assert not scratch.delete_if_temporary(Location(spark, tmp_path))
    assert not scratch.delete_if_temporary(
        folder / "../../../../../../.." / str(tmp_path).lstrip("/")
    )
    assert Path(tmp_path).exists()
    assert scratch.delete_if_temporary(folder)


def test_run_log_reads_files_with_and_without_status_column(spark, tmp_path):
    legacy_schema = RUN_SCHEMA.removesuffix(", status string")
    write_parquet(tmp_path / "old.parquet", [run(run_id="old")], legacy_schema)
    entries = [
        run(run_id="new", status="running"),
        run(run_id="new", status="failed", finished_at=NOW),
    ]
    write_parquet(tmp_path / "new.parquet", entries, RUN_SCHEMA)

    log_df = RunLog(Location(spark, tmp_path)).read()
    assert dict(log_df.select("run_id", "status").collect()) == {
        "old": "success",
        "new": "failed",
    }
