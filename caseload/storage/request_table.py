"""Merge-on-read request table holding the most recently loaded row for each key.

The base table is bucketed by key, so a merge shuffles only the changes. A merge also writes only
the changed rows, as a delta that supersedes older rows with the same keys. Pruning is
metadata-only: the commit records a retention cutoff for each directory. `compact` rewrites the
result as a new base table, and runs automatically only once enough deltas have accumulated.
"""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from caseload.operators.bloom_filter import possibly_among
from caseload.operators.frames import aggregate, observe_metrics, collect_single_row
from caseload.operators.merge import is_before_window, build_upserted_rows
from caseload.operators.ordering import first_per_group
from caseload.positions import ExtractState
from caseload.schemas import (
    KEY,
    LOAD_METADATA_COLUMNS,
    REQUEST_SCHEMA,
    SOURCE_COLUMNS,
    VALUE_COLUMNS,
)
from caseload.storage.warehouse import BucketSpec, Snapshot

REQUESTS = "requests"
_DELTAS = "request_layers"

_MAX_LAYERS = 8
_MAX_LAYER_SHARE = 0.25
_FILTER_BLOCKS = 1 << 19

_COLUMNS = (*SOURCE_COLUMNS, *LOAD_METADATA_COLUMNS)


class PruneCounts(NamedTuple):
    """Counts of the rows removed and retained by a prune."""

    rows_pruned: int
    rows_stored: int


class MergeCounts(NamedTuple):
    """Metrics collected during a merge.

    `inserted` counts new keys. `page_keys` counts each key once per page that contains it, and
    `run_keys` counts the keys not previously seen in the run that delivered them.
    """

    inserted: int
    page_keys: int
    run_keys: int
    rows_pruned: int
    rows_stored: int


def read_requests(snapshot: Snapshot) -> DataFrame:
    """Return the current row for each request."""
    requests_df = _read_base(snapshot)
    deltas_df = _read_latest_deltas(snapshot)
    if deltas_df is not None:
        requests_df = requests_df.join(deltas_df.select(KEY), KEY, "left_anti").union(
            deltas_df
        )
    return requests_df.filter("_counts").drop("_counts")


def join_existing_rows(
    snapshot: Snapshot, changes_df: DataFrame, how: str = "left", thinned: bool = False
) -> DataFrame:
    """Join `changes_df` (one row per key) to the current rows, adding `old_<column>` columns.

    A `full` join also returns unchanged rows. Unused columns are pruned from the scan.
    For a left join, `thinned` uses a Bloom filter of the changed keys to drop most unmatched stored
    rows before the shuffle or sort, at the cost of reading `changes_df` twice.
    """
    hash_expr = f"xxhash64({KEY}) AS _hash"

    def filter_and_prefix(rows: DataFrame, prefix: str) -> DataFrame:
        if thinned and how == "left":
            rows, key_hashes_df = rows.selectExpr(
                "*", hash_expr
            ), changes_df.selectExpr(hash_expr)
            rows = possibly_among(rows, key_hashes_df, "_hash", _FILTER_BLOCKS).drop(
                "_hash"
            )
        return rows.toDF(KEY, *(f"{prefix}_{column}" for column in rows.columns[1:]))

    deltas_df = _read_latest_deltas(snapshot)
    joined_df, old_value_sql = changes_df, "if(bulk__counts, bulk_{0}, NULL)"
    if deltas_df is not None:
        joined_df = joined_df.join(filter_and_prefix(deltas_df, "layer"), KEY, how)
        old_value_sql = f"CASE WHEN layer__counts THEN layer_{{0}} WHEN layer__counts IS NULL THEN {old_value_sql} END"
    return joined_df.join(
        filter_and_prefix(_read_base(snapshot), "bulk"), KEY, how
    ).selectExpr(
        *changes_df.columns,
        *(
            f"{old_value_sql.format(column)} AS old_{column}"
            for column in (*VALUE_COLUMNS, *LOAD_METADATA_COLUMNS)
        ),
    )


def merge(
    snapshot: Snapshot, changes_df: DataFrame, window_start: str | None = None
) -> MergeCounts:
    """Upsert `changes_df` (one row per key), then prune to `window_start`.

    Metrics are collected in the same pass.
    """
    write_rows = overwrite
    if not (snapshot.folders(REQUESTS) or snapshot.folders(_DELTAS)):
        write_rows = _overwrite_table
        changes_df = _repartition_by_key(changes_df)
    in_source = "_load_count IS NOT NULL"
    in_target = "old__load_count IS NOT NULL"
    is_pruned = is_before_window(
        window_start, f"if({in_source}, created_date, old_created_date)"
    )
    observation = Observation()
    joined_df = observe_metrics(
        join_existing_rows(snapshot, changes_df, "full").withColumn(
            "_leaves", is_pruned
        ),
        observation,
        inserted=f"count_if({in_source} AND NOT {in_target})",
        page_keys="coalesce(sum(_load_count), 0)",
        run_keys=f"count_if({in_source} AND _last_run_id IS DISTINCT FROM old__last_run_id)",
        rows_pruned="count_if(_leaves)",
        rows_stored=f"count_if(({in_source} OR {in_target}) AND NOT _leaves)",
    )
    write_rows(snapshot, build_upserted_rows(joined_df.filter(in_source)))
    if window_start is not None:
        _set_retention_cutoff(snapshot, window_start)
    return MergeCounts(**observation.get)


def overwrite(snapshot: Snapshot, rows: DataFrame) -> DataFrame:
    """Write `rows` as a delta that replaces existing rows by key, and read it back.

    A row with a `_load_count` of 0 is a tombstone that deletes its key.
    """
    if len(snapshot.folders(_DELTAS)) >= _MAX_LAYERS:
        _compact_deltas(snapshot)
    snapshot.append(_DELTAS, rows.selectExpr(*_COLUMNS))
    snapshot.in_step = []
    delta_folder = snapshot.folders(_DELTAS)[-1]
    return snapshot.warehouse.spark.read.schema(REQUEST_SCHEMA).parquet(
        delta_folder.path
    )


def prune(snapshot: Snapshot, window_start: str) -> PruneCounts:
    """Logically delete requests created before `window_start`, without rewriting any files."""
    flagged_df = read_requests(snapshot).withColumn(
        "leaves", is_before_window(window_start)
    )
    counts = aggregate(
        flagged_df,
        [],
        rows_pruned="count_if(leaves)",
        rows_stored="count_if(NOT leaves)",
    )
    counts = PruneCounts(**collect_single_row(counts))
    _set_retention_cutoff(snapshot, window_start)
    if counts.rows_pruned:
        snapshot.in_step = []
    return counts


def compact(snapshot: Snapshot) -> None:
    """Rewrite the table, if needed, so that its files hold only the current row for each key."""
    is_compact = (
        snapshot.buckets.get(REQUESTS) == _bucket_spec(snapshot.warehouse.spark)
        and not snapshot.folders(_DELTAS)
        and not snapshot.kept_from
    )
    if not is_compact:
        synced_tables = snapshot.in_step
        _overwrite_table(snapshot, _repartition_by_key(read_requests(snapshot)))
        snapshot.in_step = synced_tables


def _repartition_by_key(rows: DataFrame) -> DataFrame:
    return rows.repartition(_bucket_spec(rows.sparkSession).count, KEY)


def _overwrite_table(snapshot: Snapshot, in_buckets: DataFrame) -> None:
    snapshot.replace(REQUESTS, in_buckets, _bucket_spec(snapshot.warehouse.spark))
    snapshot.forget(_DELTAS)
    snapshot.in_step = []


def _set_retention_cutoff(snapshot: Snapshot, window_start: str) -> None:
    """Record the retention cutoff for every directory and advance `covered_from` to match.

    If the two diverged, a wider window would appear to be covered already, and the pruned requests
    would never be fetched again.
    """
    for folder in (
        *snapshot.tables.get(REQUESTS, ()),
        *snapshot.tables.get(_DELTAS, ()),
    ):
        snapshot.kept_from[folder] = max(
            window_start, snapshot.kept_from.get(folder, "")
        )
    watermark, covered_from = snapshot.state or (None, window_start)
    snapshot.state = ExtractState(watermark, max(window_start, covered_from))


def _bucket_spec(spark: SparkSession) -> BucketSpec:
    """Return a spec with one bucket per shuffle partition, so that changes are co-partitioned."""
    get_conf = spark.conf.get
    n_partitions = get_conf(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    n_partitions = n_partitions or get_conf("spark.sql.shuffle.partitions")
    max_buckets = get_conf("spark.sql.sources.bucketing.maxBuckets")
    return BucketSpec(KEY, min(int(n_partitions), int(max_buckets)))


def _marked(
    rows: DataFrame, cutoff: str | None, not_deleted_sql: str = "true"
) -> DataFrame:
    """Add a `_counts` flag that is true for rows that are neither pruned nor tombstones."""
    return rows.withColumn(
        "_counts", F.expr(not_deleted_sql) & ~is_before_window(cutoff)
    )


def _read_base(snapshot: Snapshot) -> DataFrame:
    (folder,) = snapshot.tables.get(REQUESTS, [None])
    return _marked(
        snapshot.read(REQUESTS, REQUEST_SCHEMA), snapshot.kept_from.get(folder)
    )


def _read_latest_deltas(snapshot: Snapshot) -> DataFrame | None:
    """Return the latest delta row for each key, including pruned rows and tombstones."""
    reader = snapshot.warehouse.spark.read.schema(REQUEST_SCHEMA)
    folders = zip(
        snapshot.tables.get(_DELTAS, ()), snapshot.folders(_DELTAS), strict=True
    )
    delta_dfs = [
        _marked(
            reader.parquet(folder.path),
            snapshot.kept_from.get(name),
            "_load_count != 0",
        )
        for name, folder in folders
    ]
    if len(delta_dfs) < 2:
        return delta_dfs[0] if delta_dfs else None
    sequenced_dfs = (
        df.selectExpr("*", f"{index} AS _turn") for index, df in enumerate(delta_dfs)
    )
    return first_per_group(
        reduce(DataFrame.union, sequenced_dfs), [KEY], ["_turn DESC"]
    ).drop("_turn")


def _compact_deltas(snapshot: Snapshot) -> None:
    """Compact the deltas into one, or into the base table if they exceed the size threshold."""
    delta_bytes, base_bytes = (
        sum(folder.size() for folder in snapshot.folders(name))
        for name in (_DELTAS, REQUESTS)
    )
    if delta_bytes > _MAX_LAYER_SHARE * base_bytes:
        compact(snapshot)
    else:
        load_count = F.expr("if(_counts, _load_count, 0)")
        deltas_df = _read_latest_deltas(snapshot).withColumn("_load_count", load_count)
        snapshot.replace(_DELTAS, deltas_df.drop("_counts"))
