"""Test the data models against known results, and build behaviour when data tests fail."""

import json
from datetime import datetime, timedelta

import pytest

from caseload.dashboard.export import export_dashboard
from caseload.models import data_tests, marts
from caseload.models.build import build, published_models
from caseload.models.model_set import Models
from caseload.operators.frames import create_local_df
from caseload.quality.report import run_checks
from caseload.schemas import REQUEST_SCHEMA
from caseload.storage.files import Location
from caseload.storage.request_table import REQUESTS
from caseload.storage.run_log import Run
from tests.compare import collect_records
from tests.made_up import run, stored

OLD_CREATED_AT = datetime(2025, 10, 10, 9)


def make_closed_request(
    key: str, hours: int, created: datetime = OLD_CREATED_AT, **overrides
) -> dict:
    closed_date = (created + timedelta(hours=hours)).isoformat()
    return stored(
        key,
        created_date=created.isoformat(),
        closed_date=closed_date,
        status="Closed",
        **overrides,
    )


REQUEST_ROWS = [
    *(make_closed_request(f"quick{hours}", hours) for hours in (2, 5, 6, 9, 40)),
    stored("waiting", created_date=OLD_CREATED_AT.isoformat()),
    make_closed_request("too young", 1, created=datetime(2025, 11, 12)),
    make_closed_request("backwards", -1),
    make_closed_request("named all", 7, agency="ROADS", complaint_type="(all)"),
    make_closed_request(
        "clocks back", 3, created=datetime(2025, 11, 2, 0, 30), agency="ROADS"
    ),
    stored("newest", created_date="2025-11-19T12:00:00", agency="WATER"),
    stored("a day old", created_date="2025-11-18T12:00:00.999", agency="WATER"),
    stored("undated", created_date="soon"),
]


@pytest.fixture
def models(spark):
    return Models(create_local_df(spark, REQUEST_ROWS, REQUEST_SCHEMA))


def load(warehouse, rows: list[dict]) -> None:
    snapshot = warehouse.snapshot()
    snapshot.replace(REQUESTS, create_local_df(warehouse.spark, rows, REQUEST_SCHEMA))
    snapshot.commit()


def test_resolution_hours_are_dst_aware_and_non_negative(models):
    enriched_by_key = {
        row["unique_key"]: row for row in collect_records(models.enriched)
    }
    assert "undated" not in enriched_by_key
    assert enriched_by_key["clocks back"]["resolution_hours"] == 4.0
    assert enriched_by_key["backwards"]["has_invalid_closed_date"]
    assert enriched_by_key["backwards"]["resolution_hours"] is None


def test_open_requests_rank_last_and_type_named_all_is_distinct_from_rollup(models):
    assert sorted(map(tuple, models.resolution_time.collect())) == [
        ("PARKS", "(all)", True, 6, 5, 1 / 6, 6.0, None),
        ("PARKS", "Fallen Branch", False, 6, 5, 1 / 6, 6.0, None),
        ("ROADS", "(all)", False, 1, 1, 0.0, 7.0, 7.0),
        ("ROADS", "(all)", True, 2, 2, 0.0, 4.0, 7.0),
        ("ROADS", "Fallen Branch", False, 1, 1, 0.0, 4.0, 4.0),
    ]


def test_lower_min_age_includes_more_recent_requests(models):
    mart_df = Models(models.requests, min_age_days=7).resolution_time
    assert mart_df.filter("agency = 'PARKS' AND is_rollup").first().n_requests == 7


def test_age_bucket_lower_bound_is_inclusive(models):
    assert sorted(
        models.backlog_aging.select("agency", "age_bucket", "n_open").collect()
    ) == [
        ("PARKS", "30d+", 1),
        ("WATER", "1-3d", 1),
        ("WATER", "<1d", 1),
    ]


@pytest.mark.parametrize(
    ("mart", "damage", "failing_test"),
    [
        (marts.VOLUME, "n_requests + 1 AS n_requests", "daily_volume_reconciles"),
        (marts.VOLUME, "DATE '2025-01-01' AS created_day", "mart_grains_unique"),
        (marts.VOLUME, "string(NULL) AS borough", "not_null"),
        (marts.BACKLOG, "0L AS n_open", "backlog_reconciles"),
        (marts.BACKLOG, "'ages' AS age_bucket", "accepted_values"),
        (
            marts.RESOLUTION,
            "double(NULL) AS median_hours",
            "resolution_median_censoring",
        ),
        (marts.RESOLUTION, "0D AS p90_hours", "resolution_quantiles_ordered"),
    ],
)
def test_corrupted_mart_fails_only_expected_data_test(
    models, mart, damage, failing_test
):
    corrupt_df = getattr(models, mart).selectExpr(
        f"* EXCEPT ({damage.split()[-1]})", damage
    )
    tests = [test for test in data_tests.ALL_TESTS if test.model == mart]
    results = collect_records(
        data_tests.run_tests(models.using(**{mart: corrupt_df}), tests)
    )
    assert [result["test"] for result in results if result["status"] != "pass"] == [
        failing_test
    ]


def test_build_publishes_on_warning_and_keeps_previous_marts_on_failure(warehouse):
    def count_published_requests() -> int:
        return sum(
            row.n_requests for row in published_models(warehouse).daily_volume.collect()
        )

    load(warehouse, [stored(1), stored(2, status="On Hold")])
    warn_build = build(warehouse)
    assert (warn_build.status, warn_build.held_back, count_published_requests()) == (
        "warn",
        [],
        2,
    )

    load(warehouse, [stored(1), stored(1), stored(2)])
    failed_build = build(warehouse)
    assert (failed_build.status, count_published_requests()) == ("fail", 2)
    assert set(failed_build.held_back) >= set(marts.MARTS)
    assert failed_build.models.daily_volume.first().n_requests == 3


def test_extreme_sentinel_dates_do_not_fail_jobs(warehouse, tmp_path):
    dates = ("0000-01-01", "0001-01-01", "1582-10-10", "9999-12-31T23:59:59")
    load(
        warehouse,
        [stored(date, created_date=date, closed_date=dates[-1]) for date in dates],
    )
    build_result = build(warehouse)
    export_dashboard(build_result.models, Location(warehouse.spark, tmp_path))

    assert build_result.status == "pass"
    assert run_checks(build_result.models, Run(**run()), None).overall == "pass"
    assert json.loads((tmp_path / "meta.json").read_text())["n_requests"] == 3


def test_failing_mart_does_not_block_publishing_other_marts(warehouse, monkeypatch):
    original_fn = marts.backlog_aging
    monkeypatch.setattr(
        marts, "backlog_aging", lambda df: original_fn(df).union(original_fn(df))
    )
    load(warehouse, REQUEST_ROWS)

    assert build(warehouse).held_back == [marts.BACKLOG]
    assert warehouse.snapshot().tables.keys() & marts.MARTS == {
        marts.VOLUME,
        marts.RESOLUTION,
    }
