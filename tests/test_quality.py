"""Test the data quality checks at their threshold boundaries."""

from datetime import date, timedelta

import pytest

from caseload.operators.frames import create_local_df
from caseload.quality import load_checks, queries, volume
from caseload.schemas import SOURCE_SCHEMA
from caseload.sources.feed import TableSource
from caseload.storage.run_log import EmptyRunLogError, Run
from tests import made_up
from tests.made_up import NOW

MONDAY = date(2025, 10, 6)


def make_monday_counts(spark, counts_by_week: dict[int, int]):
    rows = [
        {"created_day": MONDAY + timedelta(weeks=week), "n_requests": n}
        for week, n in counts_by_week.items()
    ]
    return create_local_df(spark, rows, "created_day date, n_requests bigint")


@pytest.mark.parametrize(
    ("hours", "microseconds", "status"),
    [
        (-1, 0, "pass"),
        (36, 0, "pass"),
        (36, 1, "warn"),
        (72, 0, "warn"),
        (72, 1, "fail"),
    ],
)
def test_freshness_thresholds_are_exclusive(spark, hours, microseconds, status):
    updated_at = NOW - timedelta(hours=hours, microseconds=microseconds)
    totals_df = create_local_df(
        spark,
        [{"source_updated_at_utc": updated_at}],
        "source_updated_at_utc timestamp_ntz",
    )
    assert load_checks.check_freshness(totals_df, NOW).first().status == status


@pytest.mark.parametrize(
    ("counts", "status", "weeks"),
    [
        ({0: 100, 1: 100}, "info", None),
        ({0: 100, 1: 100, 2: 75}, "pass", 2),
        ({0: 100, 1: 100, 2: 126}, "warn", 2),
        ({0: 100, 1: 100, 2: 10, 3: 70}, "pass", 3),
        ({0: 9_000, 1: 100, 3: 100, 5: 100}, "pass", 2),
    ],
)
def test_volume_check_compares_only_latest_day_to_four_week_baseline(
    spark, counts, status, weeks
):
    result = volume.check_volume(make_monday_counts(spark, counts)).first()
    assert (result.status, result.baseline_weeks) == (status, weeks)


def test_duplicates_warn_only_above_one_percent(spark):
    runs_df = spark.sql(
        "FROM VALUES (0, 0), (100, 1), (99, 1) AS runs(rows_fetched, rows_duplicate_in_run)"
    )
    assert [row.status for row in load_checks.check_duplicates(runs_df).collect()] == [
        "pass",
        "pass",
        "warn",
    ]


def test_source_count_check_reports_status_and_difference(spark, tmp_path):
    rows = [made_up.make_request(key) for key in range(1_000)]
    source = TableSource(
        spark, made_up.write_parquet(tmp_path / "source.parquet", rows, SOURCE_SCHEMA)
    )

    def run_check(stored_count: int, source, **run_overrides) -> tuple:
        result_df = load_checks.check_source_count(
            spark.range(stored_count), Run(**made_up.run(**run_overrides)), source
        )
        return tuple(result_df.select("status", "difference").first())

    assert run_check(999, source) == ("pass", -1)
    assert run_check(1_002, source) == ("warn", 2)
    assert run_check(1, source, window_start="2030") == ("warn", 1)
    assert run_check(1, None) == ("info", None)
    assert run_check(1, TableSource(spark, tmp_path / "nowhere")) == ("warn", None)


@pytest.mark.parametrize("check", [queries.check_freshness, queries.quality_report])
def test_check_raises_on_empty_run_log(spark, tmp_path, check):
    with pytest.raises(EmptyRunLogError):
        check(spark, made_up.write_tables(tmp_path))


@pytest.mark.parametrize(
    "query", [queries.reconcile_report, queries.reconcile_keys, queries.reconcile_daily]
)
def test_reconciliation_is_empty_without_feed_run(spark, tmp_path, query):
    tables = made_up.write_tables(
        tmp_path,
        raw_requests=[made_up.stored(1)],
        extract_runs=[made_up.run(source="fixture")],
    )
    assert query(spark, tables).isEmpty()
