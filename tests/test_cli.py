"""Tests for the exit codes and output files of the CLI commands."""

import json
from datetime import timedelta

import pytest

from caseload.cli import BAD_DATA, CRASHED, OK, main
from caseload.dashboard.export import DATASETS
from caseload.functions.duckdb_sql import substitute_tables
from caseload.models.duckdb_sql import RESOLUTION_TIME_SQL
from caseload.models.marts import MARTS, RESOLUTION
from caseload.plans import refresh
from caseload.plans.duckdb_sql import EXTRACT_BACKFILL_SQL
from caseload.sources.saved_tables import SavedTables
from caseload.storage.request_table import read_requests
from caseload.storage.warehouse import Warehouse
from tests import made_up
from tests.compare import assert_matches_sql
from tests.made_up import NOW

pytestmark = pytest.mark.usefixtures("spark")


def caseload(command: str, *flags: str, **options) -> int:
    option_args = (
        f"--{name.replace('_', '-')}={value}" for name, value in options.items()
    )
    return main([command, *flags, *option_args])


def read(path):
    return json.loads(path.read_text())


def test_refresh_after_restore_publishes_all_outputs(typical_tables, tmp_path):
    out = tmp_path / "out"
    source = f"{typical_tables}/source_requests.parquet"
    warehouse_options = {"warehouse": tmp_path / "warehouse"}
    assert caseload("restore", input=typical_tables, **warehouse_options) == OK
    assert (
        caseload("refresh", source=source, out=out, now=NOW, **warehouse_options) == OK
    )

    report = read(out / "quality_report.json")
    lag = report["checks"][0]["metrics"]["lag_hours"]
    assert (report["run_id"], lag) == (
        read(out / "extract_run.json")["run_id"],
        round(lag, 2),
    )
    assert (out / "quality_report.md").read_text().count("\n| ") == 2 + 6
    assert read(out / "dashboard/quality.json") == report

    exported = {name: read(out / f"dashboard/{name}.json") for name in DATASETS}
    sort_keys = [
        (record["day"], record["borough"]) for record in exported["daily_by_borough"]
    ]
    assert sort_keys == sorted(sort_keys)
    assert exported["resolution_by_agency"][-1]["median_hours"] is None
    assert exported.pop("meta").keys() >= {"data_as_of", "generated_at_utc"}

    assert (
        caseload(
            "export",
            out=out / "dashboard",
            quality=out / "absent.json",
            **warehouse_options,
        )
        == OK
    )
    assert {name: read(out / f"dashboard/{name}.json") for name in exported} == exported
    assert read(out / "dashboard/quality.json") is None

    assert caseload("summary", out=out / "summary.json", **warehouse_options) == OK
    summary = read(out / "summary.json")
    assert summary["runs"][-1]["run_id"] == report["run_id"]
    assert summary["top_complaint_types"] == exported["top_complaint_types"][:5]

    assert (
        caseload(
            "reconcile", source=source, out=out / "drift.json", **warehouse_options
        )
        == OK
    )
    drift = read(out / "drift.json")
    assert len(drift["differing_days"]) == drift["days_different"] > 0


def test_rerun_completes_refresh_that_crashed_after_load(
    spark, awkward_tables, warehouse, tmp_path, monkeypatch
):
    def failing_build(_warehouse):
        raise OSError("the cluster is gone")

    source = SavedTables(spark, awkward_tables).source().name
    options = {
        "warehouse": warehouse.root,
        "source": source,
        "out": tmp_path / "out",
        "now": NOW,
    }
    with monkeypatch.context() as patch:
        patch.setattr(refresh, "build", failing_build)
        assert caseload("refresh", **options) == CRASHED
    assert caseload("refresh", **options) == OK

    assert read(tmp_path / "out/extract_run.json")["rows_fetched"] == 0
    expected_sql = substitute_tables(
        RESOLUTION_TIME_SQL, raw_requests=EXTRACT_BACKFILL_SQL
    )
    resolution_df = warehouse.snapshot().read(RESOLUTION, MARTS[RESOLUTION].schema)
    assert_matches_sql(resolution_df, awkward_tables, expected_sql)


def test_failed_build_keeps_loaded_rows_without_publishing_dashboard(spark, tmp_path):
    tables = made_up.write_tables(
        tmp_path,
        raw_requests=[made_up.stored(1, created_date=None)],
        source_requests=[made_up.make_request(2, _sys_updated_at=made_up.stamp(30))],
    )
    warehouse_options = {"warehouse": tmp_path / "warehouse"}
    caseload("restore", input=tables, **warehouse_options)
    source = tmp_path / "source_requests.parquet"
    assert (
        caseload(
            "refresh", source=source, out=tmp_path / "out", now=NOW, **warehouse_options
        )
        == BAD_DATA
    )

    (failure,) = (
        test for test in read(tmp_path / "out/data_tests.json") if test["n_failures"]
    )
    assert (failure["model"], failure["column_name"]) == (
        "raw_requests",
        "created_date",
    )
    assert not (tmp_path / "out/dashboard").exists()
    assert read(tmp_path / "out/dashboard_held_back/meta.json")["n_requests"] == 1
    assert (
        read_requests(
            Warehouse(spark, warehouse_options["warehouse"]).snapshot()
        ).count()
        == 2
    )


def test_quality_exit_code_distinguishes_bad_data_from_crash(tmp_path):
    made_up.write_tables(tmp_path, source_requests=[made_up.make_request(1)])
    warehouse_options = {"warehouse": tmp_path / "warehouse"}
    assert (
        caseload("quality", "--offline", out=tmp_path, **warehouse_options) == CRASHED
    )

    for now, expected in ((NOW - timedelta(days=11), OK), (NOW, BAD_DATA)):
        caseload(
            "extract",
            source=tmp_path / "source_requests.parquet",
            now=now,
            **warehouse_options,
        )
        assert (
            caseload("quality", "--offline", out=tmp_path, **warehouse_options)
            == expected
        )
    statuses = {
        check["name"]: check["status"]
        for check in read(tmp_path / "quality_report.json")["checks"]
    }
    assert (statuses["freshness"], statuses["source_count"]) == ("fail", "info")


def test_export_from_missing_warehouse_fails_without_writing(tmp_path):
    assert (
        caseload("export", warehouse=tmp_path / "nowhere", out=tmp_path / "out")
        == CRASHED
    )
    assert not (tmp_path / "out").exists()


def test_maintenance_commands_print_results(typical_tables, tmp_path, capsys):
    def run_command(command: str, **options) -> list[str]:
        assert caseload(command, warehouse=tmp_path / "warehouse", **options) == OK
        return capsys.readouterr().out.splitlines()

    feed_options = {
        "source": f"{typical_tables}/source_requests.parquet",
        "now": "2025-11-30T02:30-05:00",
    }
    planned, actual = (
        json.loads(*run_command(command, **feed_options))
        for command in ("dry-run", "extract")
    )
    assert (actual["rows_inserted"], actual["started_at"]) == (
        planned["rows_to_insert"],
        NOW.isoformat(),
    )
    test_names = [json.loads(line)["test"] for line in run_command("build")]
    assert (len(test_names), len(set(test_names))) == (26, 3 + 5)
    assert set(json.loads(*run_command("repair", **feed_options)).values()) == {0}

    prune_result = json.loads(*run_command("prune", window_days=7, now=NOW))
    assert (
        0
        < prune_result["rows_pruned"]
        == actual["rows_inserted"] - prune_result["rows_stored"]
    )
    superseded = run_command("compact", keep_commits=1, now=NOW)
    assert run_command("reclaimable", keep_commits=1) == superseded
    assert [folder.split("/")[-2] for folder in superseded] == [
        "request_layers",
        "requests",
    ]


def test_offline_refresh_runs_end_to_end_from_saved_sample(typical_tables, tmp_path):
    feed_options = {"source": f"{typical_tables}/source_requests.parquet", "now": NOW}
    sample_dir = tmp_path / "sample"
    out = tmp_path / "out"
    assert (
        caseload("make-fixture", out=sample_dir, row_limit=1, **feed_options)
        == BAD_DATA
    )
    assert caseload("make-fixture", out=sample_dir, **feed_options) == OK
    assert (
        caseload(
            "offline-refresh", input=sample_dir, warehouse=tmp_path / "own", out=out
        )
        == OK
    )
    assert read(out / "dashboard/meta.json")["n_requests"] > 0

    assert caseload("profile", out=out / "profile.json", days=2, **feed_options) == OK
    assert read(out / "profile.json")["updated_since"] == "2025-11-28T00:00:00"


def test_batch_stream_and_replay_produce_identical_requests(
    spark, awkward_tables, tmp_path
):
    input_dir = tmp_path / "inbox"
    SavedTables(spark, awkward_tables).answers().write.parquet(str(input_dir))
    assert caseload("load-answers", input=input_dir, warehouse=tmp_path / "batch") == OK
    assert (
        caseload("stream-answers", input=input_dir, warehouse=tmp_path / "stream") == OK
    )
    assert caseload("stream-merge", warehouse=tmp_path / "stream") == OK
    assert (
        caseload(
            "replay", input=tmp_path / "batch/landing", warehouse=tmp_path / "replay"
        )
        == OK
    )

    batch_rows, stream_rows, replay_rows = (
        read_requests(Warehouse(spark, tmp_path / name).snapshot())
        .orderBy("unique_key")
        .collect()
        for name in ("batch", "stream", "replay")
    )
    assert batch_rows == stream_rows == replay_rows != []
