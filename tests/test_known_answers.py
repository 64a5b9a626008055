"""Tests that check queries on small synthetic datasets against hand-computed results."""

from datetime import date, datetime, timedelta

import pytest

from caseload.analytics import queries as analytics
from caseload.dashboard import queries as dashboard
from caseload.quality import queries as quality
from caseload.streaming import queries as streaming
from tests.made_up import (
    SAVED_RUN,
    answer,
    make_landed_row,
    make_request,
    run,
    stamp,
    stored,
    write_tables,
)


def november(day: int) -> date:
    return date(2025, 11, day)


def closed(key, hours: float, created: str = "2025-11-05T08:00", **overrides) -> dict:
    closed_at = datetime.fromisoformat(created) + timedelta(hours=hours)
    dates = {"created_date": created, "closed_date": closed_at.isoformat()}
    return stored(key, status="Closed", **dates, **overrides)


def collect_sorted_tuples(df, *columns: str) -> list[tuple]:
    def round_if_float(value):
        return round(value, 6) if isinstance(value, float) else value

    selected_df = df.select(*columns or df.columns)
    return [
        tuple(map(round_if_float, row))
        for row in selected_df.orderBy(*selected_df.columns).collect()
    ]


@pytest.fixture
def ask(spark, tmp_path):
    """Return a query runner that collects sorted rows, reusing the last tables if given none."""

    def run_query(query, *columns: str, **tables: list[dict]) -> list[tuple]:
        if tables:
            write_tables(tmp_path, **{"extract_runs": [run()]} | tables)
        return collect_sorted_tuples(query(spark, str(tmp_path)), *columns)

    return run_query


@pytest.fixture(scope="module")
def city(tmp_path_factory):
    """Write requests for three agencies.

    FAST closed 30 requests in 1 to 30 hours, HALF closed 15 of its 30, and TINY is one request
    below the minimum sample size.
    """
    requests = [
        *(
            closed(f"f{n}", n, agency="FAST", complaint_type="Noise")
            for n in range(1, 31)
        ),
        *(closed(f"h{n}", 48, agency="HALF", complaint_type="Leak") for n in range(15)),
        *(
            stored(n, agency="HALF", complaint_type="Leak", borough="Kings")
            for n in range(15)
        ),
        *(
            closed(f"t{n}", 1, agency="TINY", complaint_type="Rats", borough="?")
            for n in range(29)
        ),
        stored(
            "latest",
            agency="TINY",
            complaint_type="Tree",
            created_date="2025-11-24T08:00",
        ),
    ]
    return write_tables(tmp_path_factory.mktemp("city"), raw_requests=requests)


EXPECTED_DAILY = [
    (november(5), "QUEENS", 45),
    (november(5), "UNSPECIFIED", 29),
    (november(10), "BROOKLYN", 15),
]
FAST = (30, 30, 0, 15, 27)
HALF = (30, 15, 0.5, 48, None)
EXPECTED_DASHBOARD = {
    dashboard.dashboard_meta: [
        (datetime(2025, 11, 24, 8), november(5), datetime(2025, 11, 19, 2, 10), 90, 16)
    ],
    dashboard.daily_by_borough: [*EXPECTED_DAILY, (november(24), "QUEENS", 1)],
    dashboard.daily_chart: EXPECTED_DAILY[::2],
    dashboard.top_complaint_types: [
        (1, "Leak", 30),
        (2, "Noise", 30),
        (3, "Rats", 29),
        (4, "Tree", 1),
    ],
    dashboard.resolution_by_agency: [(1, "FAST", *FAST), (2, "HALF", *HALF)],
    dashboard.resolution_top_types: [
        (1, "FAST", "Noise", *FAST),
        (2, "HALF", "Leak", *HALF),
    ],
    dashboard.resolution_chart: [
        ("FAST", "median", 1, "FAST (0% open)", 30, 15, 15, 27),
        ("FAST", "p90", 1, "FAST (0% open)", 30, 27, 15, 27),
        ("HALF", "median", 2, "HALF (50% open)", 30, 48, 48, 48),
    ],
    dashboard.backlog_by_agency: [("HALF", 5, "14-30d", 15), ("TINY", 1, "<1d", 1)],
    dashboard.backlog_chart: [
        ("HALF", 5, "14-30d", 15, 15, 1),
        ("TINY", 1, "<1d", 1, 1, 2),
    ],
    dashboard.dashboard_tiles: [(90, 16, november(5), 60, 45, 25)],
}


@pytest.mark.parametrize("query", EXPECTED_DASHBOARD)
def test_dashboard_query_returns_expected_rows(spark, city, query):
    assert collect_sorted_tuples(query(spark, city)) == EXPECTED_DASHBOARD[query]


def test_normalizes_borough_names(ask):
    expected = {
        None: "UNSPECIFIED",
        "\tQUEENS": "UNSPECIFIED",
        " the bronx\xa0": "BRONX",
        "Kings": "BROOKLYN",
        "New  York": "UNSPECIFIED",
        "New York": "MANHATTAN",
        "richmond": "STATEN ISLAND",
    }
    source_rows = [
        make_request(key, borough=name) for key, name in enumerate([*expected] * 2)
    ]
    actual = ask(quality.borough_mapping_audit, source_requests=source_rows)
    assert actual == [(*names, 2) for names in expected.items()]


@pytest.mark.parametrize(("updated", "last_day"), [("05:00:00", 11), ("04:59:59", 10)])
def test_day_is_complete_once_publish_lag_elapses_after_local_day_end(
    ask, updated, last_day
):
    # Each request is published 24 hours after creation. Nov 11 local ends on Nov 12 at 05:00 UTC.
    requests = [
        stored(
            day,
            created_date=f"2025-11-{day}T00:00",
            _sys_created_at=f"2025-11-{day + 1}T05:00:00Z",
            _sys_updated_at=f"2025-11-13T{updated}Z",
        )
        for day in (10, 11, 12)
    ]
    actual = ask(
        quality.complete_days, "created_day", "lag_hours", raw_requests=requests
    )
    assert actual == [(november(day), 24) for day in range(10, last_day + 1)]


def test_lateness_thresholds_of_72_hours_and_7_days_are_exclusive(ask):
    # The run read the source on Nov 20 at 07:30 UTC, seven days after 02:30 local time on Nov 13.
    def make_published_request(
        key, created: str, published_at: str | None, **overrides
    ) -> dict:
        timestamps = {
            "created_date": f"2025-11-13T{created}",
            "_sys_created_at": published_at and f"2025-11-{published_at}",
        }
        return stored(key, **timestamps, **overrides)

    requests = [
        make_published_request(1, "02:30", "13T17:30", _load_count=2),
        make_published_request(2, "02:30", "16T07:30"),
        make_published_request(3, "02:30", "16T17:30"),
        make_published_request(4, "02:29:59", None, _load_count=2),
        make_published_request(
            5, "02:29:59", None, _load_count=2, _last_run_id="an earlier run"
        ),
    ]
    assert ask(quality.check_late_arriving, raw_requests=requests) == [
        (3, 72, 80, 0.333333, 2, 1)
    ]


def test_counts_updates_per_streamed_page(ask):
    seven_days_old = {"created_date": "2025-11-18T02:30"}
    pages = [
        make_landed_row(25, 1, "known", _sys_updated_at=stamp(18)),
        make_landed_row(25, 1, "new", **seven_days_old),
        make_landed_row(25, 1, "new", **seven_days_old, _sys_updated_at=stamp(21)),
        make_landed_row(25, 2, "new", **seven_days_old, _sys_updated_at=stamp(20)),
        make_landed_row(25, 2, "known", _sys_updated_at=stamp(18)),
    ]
    actual = ask(
        streaming.stream_late_updates,
        raw_requests=[stored("known")],
        landed_pages=pages,
    )
    assert [row[1:] for row in actual] == [(1, 2, 1, 1, 1), (2, 2, 2, 1, 1)]


def test_reconciliation_detects_mismatches_when_totals_match(ask):
    watermark = {"watermark_updated_at": stamp(20), "watermark_unique_key": "b"}
    tables = {
        "extract_state": [
            {"id": 1, **watermark, "covered_from": "2025-10-06T00:00:00"}
        ],
        "raw_requests": [stored("a"), stored("b"), stored("c"), stored("deleted")],
        "source_requests": [
            make_request("a"),
            make_request("b", _sys_updated_at=stamp(20), agency=None),
            make_request("c", _sys_updated_at=stamp(20)),
            make_request("skipped", created_date="2025-10-06T00:00:00"),
            make_request("before the window", created_date="2025-10-05T23:59:59"),
        ],
    }
    (report,) = ask(quality.reconcile_report, **tables)
    assert report[2:] == (4, 4, 1, ["skipped"], 1, ["deleted"], 2, 2)
    assert ask(quality.reconcile_daily) == [
        ("2025-10-06", 0, 1, -1),
        ("2025-11-10", 4, 3, 1),
    ]
    assert ask(
        quality.reconcile_versions, "unique_key", "changed_columns", "is_pending"
    ) == [
        ("b", ["_sys_updated_at", "agency"], False),
        ("c", ["_sys_updated_at"], True),
    ]
    assert ask(quality.changed_column_counts) == [
        ("_sys_updated_at", 1, 1),
        ("agency", 0, 1),
    ]


def test_stored_request_audits(ask):
    requests = [
        closed(1, -1, latitude="n/a"),
        closed(2, 0, latitude="40,7", _load_count=3),
        stored(3, agency="water", latitude="4e1"),
        stored(4, created_date="someday", _last_run_id="unlogged"),
    ]
    actual = ask(quality.closed_before_created, raw_requests=requests)
    assert actual == [("(all)", 3, 1), ("PARKS", 2, 1), ("WATER", 1, 0)]
    assert set(ask(quality.parse_loss_profile)) >= {
        ("created_date", 0, 3, 1, "someday"),
        ("latitude", 1, 1, 2, "40,7"),
        ("longitude", 4, 0, 0, None),
    }
    history = ask(
        quality.run_log_history, "run_id", "is_latest", "n_requests", "n_updated"
    )
    assert history == [(SAVED_RUN, True, 3, 1)]


def test_reports_violations_in_landed_pages(ask):
    pages = [
        make_landed_row(25, 1, "a"),
        make_landed_row(25, 1, "a"),
        make_landed_row(25, 2, "a", status=" "),
    ]
    pages.append(make_landed_row(25, 2, "b", status="open", created_date=None))
    assert [
        row[1:] for row in ask(quality.validate_landed_rows, landed_pages=pages)
    ] == [
        (1, "a", "unique_key_unique", "error", 2),
        (2, "b", "created_date_not_null", "error", 1),
        (2, "b", "status_accepted", "warn", 1),
    ]


def test_source_profiling_queries(ask):
    days = (19, 20, 22, 22, 21, 21)
    source_rows = [
        make_request(key, _sys_updated_at=stamp(day)) for key, day in enumerate(days)
    ]
    stale_flags = {1: "TRUE", 2: "false", 29: None, 30: "true"}
    responses = [
        answer("run", minute, 1, "[]", out_of_date=flag)
        for minute, flag in stale_flags.items()
    ]
    assert ask(
        quality.profile_update_batches,
        source_requests=source_rows,
        api_responses=responses,
    ) == [
        (1, stamp(21), 2, 3, 5, 1),
        (2, stamp(22), 2, 3, 5, 1),
        (3, stamp(20), 1, 3, 5, 1),
    ]
    expected_staleness = [(november(30), 7, 3, 1, 0.333333), (november(30), 8, 1, 1, 1)]
    assert ask(quality.replica_staleness) == expected_staleness
    expected_ages = [(8, 1, 0.166667), (9, 1, 0.333333), (10, 2, 0.666667), (11, 2, 1)]
    assert ask(quality.last_change_ages) == expected_ages


def test_agency_backlog_and_resolution_metrics(ask):
    requests = [
        closed(1, 10),
        closed(2, 24),
        closed(3, 40),
        stored(4, created_date="2025-11-05T08:00"),
        stored(5, created_date="2025-11-05T08:00"),
        stored("young", created_date="2025-11-19T08:00"),
        stored("closed, but when?", created_date="2025-11-20T08:00", status="Closed"),
    ]
    assert [
        row[1:] for row in ask(analytics.backlog_by_day, raw_requests=requests)
    ] == [
        (november(5), 5, 1, 4),
        (november(6), 0, 1, 3),
        (november(7), 0, 1, 2),
        (november(19), 1, 0, 3),
    ]
    assert ask(analytics.closed_only_bias) == [("PARKS", 5, 0.4, 40, 3, 24, 0.4)]
    assert [row[1:] for row in ask(analytics.resolution_survival_curve)] == [
        (0, 6, 1, 0, 0.833333),
        (1, 5, 2, 1, 0.5),
        (15, 2, 0, 2, 0.5),
    ]


def test_transition_duration_is_measured_from_start_of_previous_status(ask):
    versions = [
        ("a", 20, "Open"),
        ("a", 21, "Closed"),
        ("a", 22, "Open"),
        ("a", 23, " Closed"),
    ]
    versions += [("b", 22, "Closed"), ("b", 22, "Closed")]
    pages = [
        make_landed_row(25, 1, key, _sys_updated_at=stamp(day), status=status)
        for key, day, status in versions
    ]
    actual = ask(
        analytics.status_transitions,
        raw_requests=[*map(stored, "ab")],
        landed_pages=pages,
    )
    assert actual == [("Closed", "Open", 1, 1, 24), ("Open", "Closed", 3, 2, 48)]
