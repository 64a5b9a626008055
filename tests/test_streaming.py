"""Streaming tests for micro-batch boundaries, crashes, redelivery and writes by other jobs."""

from functools import partial
from itertools import chain

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from caseload.models.increments import get_latest_creation_time
from caseload.models.marts import BACKLOG, MARTS, VOLUME
from caseload.models.model_set import Models
from caseload.operators.frames import create_local_df
from caseload.plans.duckdb_sql import REPLAY_LANDED_PAGES_SQL
from caseload.plans.extract import run_extract
from caseload.plans.maintenance import prune
from caseload.schemas import (
    PAGE_KEY,
    PAGE_SCHEMA,
    REQUEST_SCHEMA,
    SOURCE_COLUMNS,
    SOURCE_SCHEMA,
)
from caseload.sources.feed import TableSource
from caseload.sources.saved_tables import SavedTables
from caseload.storage.files import Location
from caseload.storage.request_table import read_requests
from caseload.storage.warehouse import Snapshot
from caseload.streaming import duckdb_sql, followers
from caseload.streaming.ingest import start_ingesting
from caseload.streaming.merge import start_merging
from caseload.streaming.update_batches import read_profile, start_profiling
from caseload.streaming.version_log import read_versions, start_version_log
from tests.compare import assert_matches_sql, assert_same_records, collect_records
from tests.made_up import (
    NOW,
    make_landed_row,
    make_request,
    stamp,
    stored,
    write_parquet,
)

start_merging_with_handlers = partial(start_merging, followers=followers.ALL)


@pytest.fixture
def crash(monkeypatch):
    """Return a helper that runs a stream and fails its next batch just before or after commit."""

    def run_until_crash(start_stream, after_commit: bool) -> None:
        original_commit = Snapshot.commit

        def inject_failure(snapshot):
            if after_commit:
                original_commit(snapshot)
            raise OSError("the machine is gone")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="gone"
        ):
            patch.setattr(Snapshot, "commit", inject_failure)
            start_stream().awaitTermination()

    return run_until_crash


def land(warehouse, *rows: dict) -> None:
    warehouse.landing.land(create_local_df(warehouse.spark, rows, PAGE_SCHEMA))


def assert_marts_match_full_rebuild(warehouse) -> None:
    snapshot = warehouse.snapshot()
    rebuilt = Models(read_requests(snapshot))
    for mart in (VOLUME, BACKLOG):
        actual_df = snapshot.read(mart, MARTS[mart].schema)
        assert_same_records(
            collect_records(actual_df), collect_records(getattr(rebuilt, mart))
        )


def test_streams_process_each_page_exactly_once_across_crashes(
    spark, awkward_tables, crash
):
    tables = SavedTables(spark, awkward_tables)
    warehouse = tables.restore()
    pages_df = tables.landed_pages()
    start_fns = [
        partial(fn, warehouse)
        for fn in (start_merging_with_handlers, start_version_log, start_profiling)
    ]
    batch_col = F.expr(
        "CASE WHEN day(loaded_at) > 23 THEN 3 WHEN day(loaded_at) * page_no > 21 THEN 2 ELSE 1 END"
    )
    for batch_no, after_commit in ((1, None), (2, True), (3, False)):
        warehouse.landing.land(pages_df.filter(batch_col == batch_no))
        for start_stream in start_fns:
            if after_commit is not None:
                crash(start_stream, after_commit)
            start_stream().awaitTermination()

    snapshot = warehouse.snapshot()
    metrics_df = followers.PAGE_METRICS.read(snapshot)
    for actual_df, sql in (
        (read_requests(snapshot), REPLAY_LANDED_PAGES_SQL),
        (
            snapshot.read(VOLUME, MARTS[VOLUME].schema),
            duckdb_sql.STREAM_DAILY_VOLUME_SQL,
        ),
        (
            snapshot.read(BACKLOG, MARTS[BACKLOG].schema),
            duckdb_sql.STREAM_OPEN_BACKLOG_SQL,
        ),
        (metrics_df, duckdb_sql.STREAM_LATE_UPDATES_SQL),
        (read_versions(snapshot), duckdb_sql.STREAM_VERSION_LOG_SQL),
        (read_profile(snapshot), duckdb_sql.STREAM_UPDATE_BATCHES_SQL),
    ):
        assert_matches_sql(actual_df, awkward_tables, sql)


def test_skips_duplicate_page_and_merges_late_page(warehouse):
    for batch in (
        [make_landed_row(25, 2, "a")],
        [make_landed_row(25, 2, "a")],
        [make_landed_row(25, 1, "b")],
    ):
        land(warehouse, *batch)
        start_merging(warehouse).awaitTermination()
    load_counts_df = read_requests(warehouse.snapshot()).select(
        "unique_key", "_load_count"
    )
    assert dict(load_counts_df.collect()) == {"a": 1, "b": 1}


def test_page_older_than_retention_period_is_processed_once_per_stream(warehouse):
    def land_and_process(*rows: dict) -> None:
        land(warehouse, *rows)
        warehouse.expire_landing(NOW)
        for start_stream in (
            start_merging_with_handlers,
            start_version_log,
            start_profiling,
        ):
            start_stream(warehouse).awaitTermination()

    late_row = make_landed_row(
        21, 2, "late", created_date="2025-11-02", _sys_updated_at=stamp(3)
    )
    land_and_process(make_landed_row(21, 1, "early"))
    initial_partitions = {
        path for path in chain(*warehouse.snapshot().tables.values()) if "=" in path
    }
    land_and_process(make_landed_row(21, 1, "early"), late_row)
    land_and_process(late_row)

    snapshot = warehouse.snapshot()
    assert [row._load_count for row in read_requests(snapshot).collect()] == [1, 1]
    assert [row.n_rows for row in read_profile(snapshot).collect()] == [1, 1]
    assert (
        read_versions(snapshot).count()
        == followers.PAGE_METRICS.read(snapshot).count()
        == 2
    )
    assert_marts_match_full_rebuild(warehouse)
    assert len(initial_partitions) == 5
    assert initial_partitions <= set(chain(*snapshot.tables.values()))


def test_skips_pages_already_merged_by_batch_load(spark, warehouse, tmp_path):
    source = TableSource(
        spark, write_parquet(tmp_path / "feed", [make_request("a")], SOURCE_SCHEMA)
    )
    run_extract(warehouse, source, now=NOW)
    start_merging(warehouse).awaitTermination()
    assert read_requests(warehouse.snapshot()).first()._load_count == 1


def test_marts_handle_decreasing_latest_creation_time_and_external_prune(warehouse):
    land(
        warehouse,
        make_landed_row(25, 1, "newest", created_date="2025-11-24", status="Closed"),
        make_landed_row(25, 1, "waiting"),
        make_landed_row(25, 1, "ancient", created_date="2025-01-01"),
    )
    start_merging_with_handlers(warehouse).awaitTermination()
    land(warehouse, make_landed_row(26, 1, "newest", created_date="unknown"))
    start_merging_with_handlers(warehouse).awaitTermination()
    assert_marts_match_full_rebuild(warehouse)

    assert prune(warehouse, now=NOW).rows_pruned == 1
    land(warehouse, make_landed_row(27, 1, "new"))
    start_merging_with_handlers(warehouse).awaitTermination()
    assert_marts_match_full_rebuild(warehouse)


def test_closed_requests_set_backlog_as_of_time_without_being_counted(warehouse):
    def merge_and_get_max_age(*rows: dict) -> float:
        land(warehouse, *rows)
        start_merging(warehouse, [followers.follow_backlog]).awaitTermination()
        snapshot = warehouse.snapshot()
        assert followers._BACKLOG_BY_SECOND.read(snapshot).count() == 1
        (backlog_row,) = snapshot.read(BACKLOG, MARTS[BACKLOG].schema).collect()
        return backlog_row.max_age_days

    def make_closed_row(run_day: int, key: str, day: int) -> dict:
        return make_landed_row(
            run_day, 1, key, created_date=f"2025-11-{day}T08:00", status="Closed"
        )

    assert (
        merge_and_get_max_age(
            make_landed_row(25, 1, "waiting"),
            make_closed_row(25, "a", 20),
            make_closed_row(25, "b", 18),
        )
        == 10
    )
    assert merge_and_get_max_age(make_closed_row(26, "b", 15)) == 10
    assert merge_and_get_max_age(make_closed_row(27, "a", 12)) == 5


@pytest.mark.parametrize(
    "created", ["2025-11-20T23:59:59", "\t2025-11-20", "0001-01-01", "9999-12-31 23:59"]
)
def test_latest_creation_time_lower_bound_is_inclusive(spark, created):
    requests_df = create_local_df(
        spark, [stored("a", created_date=created)], REQUEST_SCHEMA
    )
    latest = get_latest_creation_time(requests_df).first().clock
    assert (
        latest is not None
        and get_latest_creation_time(requests_df, since=latest).first().clock == latest
    )


def test_running_stream_picks_up_pages_from_initially_empty_landing_zone(warehouse):
    query = start_merging(warehouse, every="100 milliseconds")
    try:
        land(warehouse, make_landed_row(25, 1, "a"))
        bundle_df = create_local_df(
            warehouse.spark,
            [make_landed_row(26, 1, "b"), make_landed_row(26, 1, None)],
            PAGE_SCHEMA,
        )
        warehouse.landing.land_bundle(bundle_df, "20251126T000000Z-answers")
        for _ in range(2):
            query.processAllAvailable()
    finally:
        query.stop()
    merged_rows = read_requests(warehouse.snapshot()).collect()
    assert sorted(row.unique_key for row in merged_rows) == ["a", "b"]


def test_responses_are_ingested_exactly_once_when_retries_span_batches(
    spark, awkward_tables, warehouse, tmp_path, crash
):
    responses_df = SavedTables(spark, awkward_tables).answers()
    inbox = Location(spark, tmp_path / "inbox")
    start_stream = partial(start_ingesting, warehouse, inbox)
    for lower, upper, after_commit in (
        (0, 22, False),
        (23, 43, True),
        (44, 74, False),
        (75, 200, True),
    ):
        batch_df = responses_df.filter(
            f"10 * page_no + attempt BETWEEN {lower} AND {upper}"
        )
        batch_df.write.parquet(inbox.path, mode="append")
        crash(start_stream, after_commit)
        start_stream().awaitTermination()

    landed_df = warehouse.landing.read().select(*PAGE_KEY, "row_no", *SOURCE_COLUMNS)
    assert_matches_sql(
        landed_df, awkward_tables, duckdb_sql.STREAM_INGEST_RESPONSES_SQL
    )
