"""Predefined queries that replay saved rows through a stream and return its stored output.

Each query writes about half of the input, runs the stream until it catches up, writes the rest,
and restarts the stream from its checkpoint.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from caseload.models import increments
from caseload.models.build import write_model
from caseload.models.marts import BACKLOG, MARTS, VOLUME
from caseload.models.model_set import Models
from caseload.operators.frames import run_concurrently
from caseload.plans.maintenance import prune
from caseload.schemas import PAGE_KEY, SOURCE_COLUMNS
from caseload.sources.saved_tables import AS_OF, SavedTables
from caseload.storage import request_table, scratch
from caseload.storage.warehouse import Warehouse
from caseload.streaming import followers, update_batches, version_log
from caseload.streaming.ingest import start_ingesting
from caseload.streaming.merge import (
    MergeHandler,
    apply_merge,
    plan_merge,
    start_merging,
)

_PIVOT_CANDIDATES = 101


def _split_near_median(df: DataFrame, sort_keys: Sequence[str]) -> list[DataFrame]:
    """Split `df` into an earlier and a later part at the approximate median of `sort_keys`."""
    keys_df = df.select(*sort_keys).distinct()
    candidates = sorted(keys_df.orderBy(F.xxhash64(*sort_keys)).take(_PIVOT_CANDIDATES))
    if not candidates:
        return [df]
    pivot = candidates[len(candidates) // 2]
    is_before_pivot = F.struct(*sort_keys) < F.struct(
        *(F.lit(pivot[name]).alias(name) for name in sort_keys)
    )
    # Struct comparisons do not enable file skipping, so add the implied bound on the leading key.
    leading_key = F.col(sort_keys[0])
    bound = pivot[sort_keys[0]]
    return [
        df.filter(is_before_pivot & (leading_key.isNull() | (leading_key <= bound))),
        df.filter(~is_before_pivot & (F.lit(bound is None) | (leading_key >= bound))),
    ]


def _stream_pages(
    tables: SavedTables,
    warehouse: Warehouse,
    start_query: Callable[[Warehouse], StreamingQuery],
) -> Warehouse:
    for pages in _split_near_median(tables.landed_pages(), PAGE_KEY):
        warehouse.landing.land(pages)
        start_query(warehouse).awaitTermination()
    return warehouse


def _merged(spark: SparkSession, sf_dir: str, *handlers: MergeHandler) -> Warehouse:
    tables = SavedTables(spark, sf_dir)
    return _stream_pages(
        tables, tables.restore(), partial(start_merging, followers=handlers)
    )


def _build_incremental_mart(
    spark: SparkSession, sf_dir: str, handler: MergeHandler, mart: str
) -> DataFrame:
    snapshot = _merged(spark, sf_dir, handler).snapshot()
    if mart in snapshot.in_step:
        return snapshot.read(mart, MARTS[mart].schema)
    # No pages arrived, so no micro-batch ran to write the mart.
    return write_model(snapshot, Models(request_table.read_requests(snapshot)), mart)


def stream_merge_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the request table after a streaming merge of landed pages and retention pruning."""
    warehouse = _merged(spark, sf_dir)
    prune(warehouse, now=AS_OF)
    return request_table.read_requests(warehouse.snapshot())


def stream_daily_volume(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the volume mart, maintained incrementally from a stream of request upserts."""
    return _build_incremental_mart(spark, sf_dir, followers.follow_daily_volume, VOLUME)


def stream_open_backlog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the backlog mart, maintained incrementally as requests arrive, close and reopen."""
    return _build_incremental_mart(spark, sf_dir, followers.follow_backlog, BACKLOG)


def stream_late_updates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return per-page metrics on updates to existing and old requests, and version regressions."""
    snapshot = _merged(spark, sf_dir, followers.follow_late_updates).snapshot()
    return followers.PAGE_METRICS.read(snapshot)


def stream_version_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the deduplicated request versions from a stream that includes replays."""
    tables = SavedTables(spark, sf_dir)
    warehouse = _stream_pages(
        tables, tables.empty_warehouse(), version_log.start_version_log
    )
    return version_log.read_versions(warehouse.snapshot())


def stream_update_batches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the running profile of the source's update batches."""
    tables = SavedTables(spark, sf_dir)
    warehouse = _stream_pages(
        tables, tables.empty_warehouse(), update_batches.start_profiling
    )
    return update_batches.read_profile(warehouse.snapshot())


def stream_ingest_responses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return rows landed from streamed responses, except those stale or after their run stopped."""
    tables = SavedTables(spark, sf_dir)
    warehouse = tables.empty_warehouse()
    inbox = scratch.create_temp_folder(spark, "inbox")
    for responses_df in _split_near_median(
        tables.answers(), ("page_no", "attempt", "run_id")
    ):
        responses_df.write.parquet(inbox.path, mode="append")
        start_ingesting(warehouse, inbox).awaitTermination()
    return warehouse.landing.read().selectExpr(*PAGE_KEY, "row_no", *SOURCE_COLUMNS)


def daily_volume_increment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge landed pages as one batch, update the stored volume mart, and return changed rows."""
    tables = SavedTables(spark, sf_dir)
    snapshot = tables.restore().snapshot()
    merge_plan = plan_merge(snapshot, tables.landed_pages())
    previous_counts_df, merge = run_concurrently(
        spark,
        lambda: write_model(snapshot, Models(merge_plan.table), VOLUME),
        lambda: apply_merge(snapshot, merge_plan),
    )
    updated_counts_df = scratch.materialize(
        increments.apply_count_deltas(
            previous_counts_df, merge.old_rows, merge.new_rows, increments.volume_groups
        )
    )
    snapshot.replace(VOLUME, increments.get_updated_counts(updated_counts_df))
    snapshot.in_step = [VOLUME]
    snapshot.commit()
    return updated_counts_df.filter("n_change != 0")
