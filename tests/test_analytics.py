"""Compare incident clusters with an all-pairs reference, and approximate queries with exact results."""

import math

import pytest

from caseload.analytics import queries
from caseload.analytics.duckdb_sql import (
    INCIDENT_LINKS_SQL,
    KEYS_PER_RUN_SQL,
    PUBLICATION_LAGS_SQL,
)
from caseload.models.duckdb_sql import RANKED_HOURS_SQL, STAGE_REQUESTS_SQL
from tests.compare import groups_of, collect_records, query_records


@pytest.fixture(params=["large", "awkward", "empty"])
def tables(request):
    return request.getfixturevalue(f"{request.param}_tables")


def within_one_percent_of_rank(sorted_values: list, quantile: float) -> list:
    min_rank = max(math.floor((quantile - 0.01) * len(sorted_values)), 1)
    return sorted_values[
        min_rank - 1 : math.ceil((quantile + 0.01) * len(sorted_values))
    ]


def test_incident_clusters_match_connected_components(spark, tables):
    created_at_by_key = {
        row["unique_key"]: row["created_at_utc"]
        for row in query_records(tables, STAGE_REQUESTS_SQL)
    }
    edges = [tuple(edge.values()) for edge in query_records(tables, INCIDENT_LINKS_SQL)]
    expected = []
    for component in groups_of(created_at_by_key, edges):
        earliest_key = min(component, key=lambda key: (created_at_by_key[key], key))
        expected += [(key, earliest_key, len(component)) for key in component]
    assert sorted(queries.incident_clusters(spark, tables).collect()) == sorted(
        expected
    )


def test_resolution_time_approx_is_within_error_bounds(spark, tables):
    exact = {
        tuple(row.values())[:3]: row["hours"]
        for row in query_records(tables, RANKED_HOURS_SQL)
    }
    estimates = queries.resolution_time_approx(spark, tables).collect()
    assert sorted(row[:3] for row in estimates) == sorted(exact)
    for row in estimates:
        hours = exact[row[:3]]
        assert (row.n_requests, row.n_closed) == (
            len(hours),
            len(hours) - hours.count(None),
        )
        assert row.median_hours in within_one_percent_of_rank(hours, 0.5)
        assert row.p90_hours in within_one_percent_of_rank(hours, 0.9)


def test_publication_lag_approx_is_within_error_bounds(spark, tables):
    exact = {
        row["period"]: row["hours"]
        for row in query_records(tables, PUBLICATION_LAGS_SQL)
    }
    estimates = queries.publication_lag_approx(spark, tables).collect()
    assert sorted(row.period for row in estimates) == sorted(exact)
    for row in estimates:
        hours = exact[row.period]
        assert (row.n_rows, row.share_late) == (
            len(hours),
            sum(h > 72 for h in hours) / len(hours),
        )
        assert row.p50_hours in within_one_percent_of_rank(hours, 0.5)
        assert row.p90_hours in within_one_percent_of_rank(hours, 0.9)


def test_distinct_requests_approx_is_within_error_bounds(spark, tables):
    estimates = collect_records(
        queries.distinct_requests_approx(spark, tables).orderBy("run_id")
    )
    for estimate, exact in zip(
        estimates, query_records(tables, KEYS_PER_RUN_SQL), strict=True
    ):
        for column in ("n_keys", "n_keys_so_far"):
            exact[column] = pytest.approx(exact[column], rel=0.05, abs=2)
        assert estimate == exact
