"""Check physical plans for optimizations that affect cluster performance."""

import re

import pytest

from caseload.analytics import queries as analytics
from caseload.dashboard import queries as dashboard
from caseload.models.queries import load_models
from caseload.operators.merge import deduplicate_feed_run, deduplicate_pages
from caseload.quality import queries as quality
from caseload.quality.reconcile import compare_keys
from caseload.sources import queries as sources
from caseload.sources.saved_tables import SavedTables
from caseload.storage import request_table, scratch
from caseload.storage.page_lists import MERGED_PAGES, claim_unprocessed_pages
from caseload.streaming.merge import apply_merge, plan_merge


@pytest.fixture
def plan_of(capsys, setting):
    """Disable automatic broadcast joins and provide a helper that returns physical plan text."""
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.maxMetadataStringLength", "2000")

    def explain(df) -> str:
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return explain


def test_window_and_watermark_predicates_are_pushed_down(
    spark, typical_tables, plan_of
):
    (pushed_filters,) = re.findall(
        r"PushedFilters: (.*)ReadSchema",
        plan_of(sources.keyset_delta(spark, typical_tables)),
    )
    for predicate in (
        "GreaterThanOrEqual(created_date",
        "GreaterThan(_sys_updated_at",
        "GreaterThan(unique_key",
    ):
        assert predicate in pushed_filters


def test_mart_prunes_columns_and_parses_each_once(spark, typical_tables, plan_of):
    plan = plan_of(load_models(spark, typical_tables).daily_volume)
    assert (
        "ReadSchema: struct<created_date:string,complaint_type:string,borough:string>"
        in plan
    )
    assert (plan.count("RLIKE"), plan.count("Exchange")) == (1, 1)


def test_response_body_is_parsed_once_without_shuffle(spark, typical_tables, plan_of):
    plan = plan_of(sources.parse_response_rows(spark, typical_tables))
    assert (plan.count("from_json"), plan.count("Exchange")) == (1, 0)


def test_merge_and_key_comparison_do_not_shuffle_bucketed_table(
    spark, typical_tables, plan_of
):
    tables = SavedTables(spark, typical_tables)
    snapshot = tables.restore().snapshot()
    request_table.compact(snapshot)
    stored_df = request_table.read_requests(snapshot)
    changes_df = deduplicate_pages(tables.landed_pages())

    assert len(stored_df.inputFiles()) == snapshot.buckets[request_table.REQUESTS].count
    joined_df = request_table.join_existing_rows(snapshot, changes_df, "full")
    assert plan_of(joined_df).count("Exchange") == plan_of(changes_df).count("Exchange")
    assert (
        plan_of(compare_keys(stored_df, tables.source().read())).count("Exchange") == 1
    )


def test_feed_run_deduplication_shuffles_once(spark, typical_tables, plan_of):
    df = (
        SavedTables(spark, typical_tables)
        .landed_pages()
        .selectExpr("*", "hash(*) AS row_no")
    )
    assert plan_of(deduplicate_feed_run(df)).count("Exchange") == 1


def test_batch_shuffles_are_salted_and_downstream_reads_avoid_table_scan(
    spark, typical_tables, plan_of
):
    tables = SavedTables(spark, typical_tables)
    snapshot = tables.restore().snapshot()
    temp_dir = scratch.create_temp_folder(spark, "test")
    claim_unprocessed_pages(
        snapshot, MERGED_PAGES, tables.landed_pages().where("page_no = 1"), temp_dir
    )
    pages_df = claim_unprocessed_pages(
        snapshot, MERGED_PAGES, tables.landed_pages(), temp_dir, tables.runs()
    )
    assert all(
        "_salt" in keys for keys in re.findall("Exchange (.*)", plan_of(pages_df))
    )

    merge = plan_merge(snapshot, pages_df, temp_dir)
    assert "raw_requests" not in plan_of(merge.old_rows.unionByName(merge.new_rows))


def test_batch_writes_long_text_columns_only_to_target_table(
    spark, typical_tables, plan_of
):
    tables = SavedTables(spark, typical_tables)
    snapshot = tables.restore().snapshot()
    temp_dir = scratch.create_temp_folder(spark, "test")
    merge = apply_merge(snapshot, plan_merge(snapshot, tables.landed_pages(), temp_dir))

    for subdir in temp_dir.children():
        assert "descriptor" not in spark.read.parquet(subdir.path).columns
    assert "Exchange" not in plan_of(merge.new_rows)


@pytest.mark.parametrize("query", [quality.check_volume, dashboard.dashboard_tiles])
def test_requests_are_staged_once(spark, typical_tables, plan_of, query):
    assert "raw_requests" not in plan_of(query(spark, typical_tables))


def test_hot_keys_are_partially_deduplicated_before_shuffle(
    spark, typical_tables, plan_of
):
    before_shuffle = plan_of(sources.dedupe_latest(spark, typical_tables)).partition(
        "Exchange"
    )[2]
    assert re.search(r"WindowGroupLimit .* Partial", before_shuffle)


def test_exact_quantiles_scan_input_once(spark, typical_tables, plan_of):
    mart_df = load_models(spark, typical_tables).resolution_time
    mart_df.collect()
    assert "ReusedExchange" in plan_of(mart_df)


@pytest.mark.parametrize(
    "query",
    [
        dashboard.dashboard_tiles,
        dashboard.daily_chart,
        dashboard.resolution_chart,
        quality.check_late_arriving,
        quality.check_volume,
        quality.run_log_history,
        analytics.status_transitions,
    ],
)
def test_plan_has_no_nested_loop_joins_or_python_udfs(
    spark, typical_tables, plan_of, query
):
    plan = plan_of(query(spark, typical_tables))
    assert not re.search("Cartesian|NestedLoop|Python|Pandas", plan)
