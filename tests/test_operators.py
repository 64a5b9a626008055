"""Test the distributed operators against naive Python reference implementations."""

import math
from collections import defaultdict
from itertools import combinations, groupby
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from caseload.operators.components import connected_components
from caseload.operators.counters import compute_page_counters, with_table_size
from caseload.operators.frames import aggregate, create_local_df
from caseload.operators.ordering import NumberedRows, top_n_by_weight
from caseload.operators.proximity import cluster_points
from caseload.operators.quantiles import (
    interpolated_quantiles,
    nearest_rank,
    order_statistics,
)
from caseload.operators.skew import with_group_aggregates
from caseload.operators.spells import build_validity_intervals
from caseload.plans.maintenance import replay
from caseload.schemas import SOURCE_COLUMNS
from caseload.sources.saved_tables import SavedTables
from caseload.storage.request_table import read_requests
from tests.compare import assert_same_records, groups_of, collect_records


def test_numbers_rows_across_range_partitions_with_skewed_sort_key(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(5_000).selectExpr(
        "if(id % 10 < 8, 'hot', string(id % 7)) AS stamp",
        "string(id * 7919 % 5003) AS key",
    )
    numbered = NumberedRows(df, ["stamp", "key"], "n")
    expected = [(*row, n) for n, row in enumerate(sorted(df.collect()), start=1)]

    assert numbered.total == 5_000
    assert len(numbered.between(1, 5_000).inputFiles()) == 8
    for first, last in (
        (1, 5_000),
        (1, 1),
        (620, 3_333),
        (5_000, 5_000),
        (5_001, 5_000),
    ):
        assert (
            sorted(numbered.between(first, last).collect())
            == expected[first - 1 : last]
        )


@pytest.mark.parametrize("count", [1, 10, 15, 2_000])
def test_top_n_by_weight_matches_full_sort(spark, count):
    df = spark.range(1_000).selectExpr("id", "id % 100 + 1 AS n")
    expected = sorted(df.collect(), key=lambda row: (-row.n, row.id))[:count]
    assert top_n_by_weight(df, "n", count, "id").collect() == expected


def test_group_aggregates_spread_hot_key_across_partitions(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.enabled", "false")
    skewed_df = spark.range(8_000).selectExpr("id", "if(id < 7990, -1, id) AS name")
    result_df = with_group_aggregates(skewed_df, ["name"], "id", size="count(*)")

    assert dict(result_df.groupBy("size").count().collect()) == {7_990: 7_990, 1: 10}
    partition_counts = result_df.groupBy(F.spark_partition_id()).count().collect()
    assert max(row["count"] for row in partition_counts) < 1_600


def test_order_statistics_match_full_sort(spark):
    random = Random(3)
    groups = {
        f"{size}/{spread}": [
            None if random.random() < null_rate else random.randint(-spread, spread)
            for _ in range(size)
        ]
        for size in (1, 2, 3, 10, 70, 101, 2_000)
        for spread, null_rate in ((2, 0.5), (5_000, 0.05), (10**9, 0.2))
    }
    rows = [
        {"name": name, "value": value}
        for name, group in groups.items()
        for value in group
    ]
    df = create_local_df(spark, rows, "name string, value bigint")
    ranks = {"median": nearest_rank(50), "p90": nearest_rank(90), "least": "1"}
    histogram_df = aggregate(df, ["name", "value"], frequency="count(*)")

    expected = []
    for name, group in groups.items():
        n = len(group)
        sorted_values = sorted(group, key=lambda v: math.inf if v is None else v)
        stats = {
            "median": sorted_values[(n - 1) // 2],
            "p90": sorted_values[(9 * n - 1) // 10],
            "least": sorted_values[0],
        }
        expected.append({"name": name, "n": n, "open": group.count(None), **stats})
    result_df = order_statistics(
        histogram_df, ["name"], ranks, {"open": "value IS NULL"}
    )
    assert_same_records(collect_records(result_df), expected)


def test_quantiles_interpolate_across_buckets(spark):
    values = [-90_000, 3, 3, 4_095, 4_096, 700_000]
    df = create_local_df(spark, [{"value": value} for value in values], "value bigint")
    histogram_df = aggregate(df, ["value"], frequency="count(*)")
    actual = interpolated_quantiles(
        histogram_df, [], {"p10": 10, "p50": 50, "p90": 90}, {}
    ).first()
    assert list(actual) == pytest.approx([6, *np.percentile(values, [10, 50, 90])])


def test_bulk_merge_matches_sequential_page_upserts(spark, awkward_tables):
    tables = SavedTables(spark, awkward_tables)
    expected = {row["unique_key"]: row for row in collect_records(tables.requests())}
    pages, counters = defaultdict(list), []
    for row in collect_records(tables.landed_pages()):
        pages[row["run_id"], row["page_no"]].append(row)

    for (run_id, page_no), rows in sorted(pages.items()):
        rows.sort(
            key=lambda row: (row["_sys_updated_at"] is not None, row["_sys_updated_at"])
        )
        latest_by_key = {row["unique_key"]: row for row in rows}
        n_matched = len(latest_by_key.keys() & expected.keys())
        counts = {
            "rows_fetched": len(rows),
            "rows_inserted": len(latest_by_key) - n_matched,
            "rows_updated": n_matched,
        }
        counters.append({"run_id": run_id, "page_no": page_no, **counts})
        for key, row in latest_by_key.items():
            existing = expected.get(
                key, {"_first_loaded_at": row["loaded_at"], "_load_count": 0}
            )
            expected[key] = {
                **{column: row[column] for column in SOURCE_COLUMNS},
                "_first_loaded_at": existing["_first_loaded_at"],
                "_last_loaded_at": row["loaded_at"],
                "_last_run_id": run_id,
                "_load_count": existing["_load_count"] + 1,
            }

    warehouse = tables.restore()
    replay(warehouse, tables.landed_pages())
    assert replay(warehouse, tables.landed_pages()) is None
    merged_df = read_requests(warehouse.snapshot())
    assert_same_records(collect_records(merged_df), list(expected.values()))
    assert_same_records(
        collect_records(
            compute_page_counters(tables.landed_pages(), tables.requests())
        ),
        counters,
    )


@pytest.mark.parametrize("chunk", ["''", "left(at, 2)", "at"])
def test_validity_intervals_are_independent_of_chunking(spark, chunk):
    random = Random(5)
    histories = {
        str(key): [
            (f"{ts:03d}", random.choice(values))
            for ts in sorted(random.sample(range(300), n))
        ]
        for key, (n, values) in enumerate(
            [(1, "a"), (2, "ab"), (80, "a"), (80, "ab"), (200, "aaaaaaab")]
        )
    }
    expected = []
    for key, history in histories.items():
        runs = [
            list(run) for _, run in groupby(history, key=lambda version: version[1])
        ]
        for i, (run, next_run) in enumerate(
            zip(runs, [*runs[1:], [(None, None)]], strict=True), 1
        ):
            expected.append(
                (key, i, run[0][1], run[0][0], next_run[0][0], len(run), next_run[0][1])
            )

    versions = [
        {"key": k, "at": ts, "value": v}
        for k, rows in histories.items()
        for ts, v in rows
    ]
    result_df = build_validity_intervals(
        create_local_df(spark, versions, "key string, at string, value string"), chunk
    )
    assert sorted(map(tuple, result_df.collect())) == expected


def test_connected_components_on_chain_star_and_random_graphs(spark):
    random = Random(7)
    edges = [
        *((n, n + 1) for n in range(1_500)),
        *((2_000, 2_001 + n) for n in range(500)),
        *(tuple(random.sample(range(3_000, 3_600), 2)) for _ in range(300)),
    ]
    edges_df = create_local_df(
        spark, [{"a": a, "b": b} for a, b in edges], "a bigint, b bigint"
    )
    components = defaultdict(set)
    for node, component_id in connected_components(edges_df).collect():
        components[component_id].add(node)

    nodes = {node for edge in edges for node in edge}
    assert sorted(map(sorted, components.values())) == sorted(
        map(sorted, groups_of(nodes, edges))
    )
    assert all(component_id in members for component_id, members in components.items())


def scattered(random: Random) -> list[tuple]:
    return [
        (random.choice("pq"), *(random.uniform(-4, 4) for _ in "xyz"))
        for _ in range(400)
    ]


def on_the_boundary(random: Random) -> list[tuple]:
    """Generate points on a grid spaced at the distance threshold, up to floating-point error."""
    return [
        ("p", *(0.1 + 0.3 + random.randrange(-5, 5) for _ in "xyz")) for _ in range(150)
    ]


def facing_slopes(random: Random) -> list[tuple]:
    """Generate dense points on pairs of parallel planes.

    Each pair's bounding boxes are within the distance threshold of each other, but few or none of
    their points are.
    """
    points = []
    for group, shift in (("apart", 1.004), ("touching", 0.997)):
        for offset in (0, shift):
            coords = (
                (random.uniform(-0.1, 0.1), random.uniform(-0.1, 0.1))
                for _ in range(150)
            )
            points += [
                (group, offset + u, offset + v, offset - u - v) for u, v in coords
            ]
    return points + [points[0]] * 100


@pytest.mark.parametrize("layout", [scattered, on_the_boundary, facing_slopes])
def test_clusters_match_brute_force_pairwise_comparison(spark, layout):
    points = {f"{n:04d}": point for n, point in enumerate(layout(Random(11)))}
    edges = [
        (a, b)
        for (a, p), (b, q) in combinations(points.items(), 2)
        if p[0] == q[0]
        and all(abs(u - v) <= 1.0 for u, v in zip(p[1:], q[1:], strict=True))
    ]
    expected = {
        (
            member,
            min(cluster, key=lambda point_id: (points[point_id][1], point_id)),
            len(cluster),
        )
        for cluster in groups_of(points, edges)
        for member in cluster
    }

    rows = [
        dict(zip(("id", "kind", "u", "v", "w"), (n, *p), strict=True))
        for n, p in points.items()
    ]
    points_df = create_local_df(
        spark, rows, "id string, kind string, u double, v double, w double"
    )
    result_df = cluster_points(points_df, ["kind"], dict.fromkeys("uvw", 1.0), ["u"])
    assert sorted(map(tuple, result_df.collect())) == sorted(expected)


def test_table_size_accumulates_across_chunks_of_long_runs(spark):
    counters_df = spark.range(20_000).selectExpr(
        "string(id DIV 10000) AS run_id",
        "int(id % 10000 + 1) AS page_no",
        "2L AS rows_inserted",
    )
    sizes = (
        with_table_size(counters_df, spark.range(5))
        .orderBy("run_id", "page_no")
        .collect()
    )
    assert [row.rows_stored for row in sizes] == list(range(7, 40_007, 2))
