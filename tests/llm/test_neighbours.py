import math

import numpy as np
import pyarrow as pa
import pytest

from caseload.llm.neighbours import NeighbourIndex
from caseload.llm.projection_forest import ProjectionForest
from caseload.llm.regions import Regions
from tests.llm.made_up import make_df

VECTOR_SCHEMA = "vec_id long, embedding array<float>"


def test_each_tree_indexes_every_vector_and_visits_its_leaf_first():
    rng = np.random.default_rng(1)
    forest = ProjectionForest.grow(
        rng.normal(size=(333, 8)), n_trees=3, leaf_size=10, random=rng
    )
    for idx, vector in enumerate(forest.vectors):
        leaves = list(forest.leaves(vector))
        assert all(idx in leaf for leaf in leaves[:3])
        assert np.bincount(np.concatenate(leaves)).tolist() == [3] * 333


def test_search_scans_few_candidates_for_clustered_vectors():
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(80, 24)).repeat(50, axis=0) + rng.normal(
        0, 0.1, (4_000, 24)
    )
    forest = ProjectionForest.grow(vectors, n_trees=8, leaf_size=32, random=rng)
    candidates, _ = forest.search(
        vectors[0], forest.budget_for(0.96, 10, rng), wanted=11
    )
    assert len(candidates) < 400


def make_clustered_vectors(n_clusters, cluster_size):
    rng = np.random.default_rng(4)
    centroids = rng.normal(size=(n_clusters, 16)).repeat(cluster_size, axis=0)
    return (centroids + rng.normal(0, 0.05, centroids.shape)).astype(np.float32)


def test_clustered_query_probes_few_regions_starting_with_its_own():
    vectors = pa.array(make_clustered_vectors(100, 80).tolist())
    regions = Regions(vectors[::2], count=64, k=10, recall=0.99)
    (assignments,), (probes,) = regions.holding(vectors), regions.around(vectors)
    assert set(assignments) == set(range(64))
    assert [region_ids[0] for region_ids in probes] == assignments.tolist() and len(
        probes[0]
    ) <= 16
    assert regions.around(pa.array([[1.0, 2.0]])) == [[[0]]]


def test_recall_holds_when_most_regions_are_pruned(spark):
    vectors = make_clustered_vectors(60, 50)
    vectors_df = make_df(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
    result = (
        NeighbourIndex(vectors_df, shard_values=2_000)
        .search(vectors_df.where("vec_id % 30 = 0"))
        .collect()
    )
    ground_truth = {
        (query_id, neighbour_id)
        for query_id in range(0, len(vectors), 30)
        for neighbour_id in np.argsort(
            np.linalg.norm(vectors - vectors[query_id], axis=1)
        )[1:11]
    }
    assert len(result) == len(ground_truth)
    assert (
        np.mean([(row.query_id, row.vec_id) in ground_truth for row in result]) >= 0.9
    )


def test_recall_against_brute_force_with_many_duplicate_vectors(spark):
    vectors = np.random.default_rng(3).normal(size=(6_000, 32)).astype(np.float32)
    vectors[::3] = vectors[0]
    vectors_df = make_df(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
    index = NeighbourIndex(vectors_df, leaf_size=16, shard_values=50_000)
    result = (
        index.search(vectors_df.where("vec_id % 50 = 0"))
        .orderBy("query_id", "rank")
        .toPandas()
    )

    recalls = []
    for query_id, neighbours in result.groupby("query_id"):
        distances = np.linalg.norm(vectors.astype(float) - vectors[query_id], axis=1)
        distances[query_id] = np.inf
        ground_truth = np.argsort(distances, kind="stable")[:10].tolist()
        assert neighbours["rank"].tolist() == list(range(1, 11))
        assert neighbours.score.tolist() == pytest.approx(
            sorted(distances[neighbours.vec_id]), rel=1e-12
        )
        if query_id % 3:
            recalls.append(neighbours.vec_id.isin(ground_truth).mean())
        else:
            assert neighbours.vec_id.tolist() == ground_truth
    assert len(recalls) == 80 and np.mean(recalls) >= 0.9


@pytest.mark.parametrize("shard_values", [1_000, 6])
def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark, shard_values):
    valid_rows = [
        (0, [1, 1]),
        (3, [1, 2]),
        (2, [2, 1]),
        (2, [2, 1]),
        (2, [9, 9]),
        (4, [4, 5]),
    ]
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, math.nan],
        [1, -math.inf],
        [1, 1, 1],
    ]
    vectors_df = make_df(
        spark,
        [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1, 1])],
        VECTOR_SCHEMA,
    )
    vectors_df = vectors_df.selectExpr("*", "'a' AS shard", "'b' AS score", "'c' AS id")
    result = (
        NeighbourIndex(vectors_df, shard_values=shard_values)
        .search(vectors_df)
        .collect()
    )
    assert {row.query_id for row in result} == {0, 2, 3, 4} and len(result) == 12
    assert sorted(result)[:3] == [(0, 1, 2, 1.0), (0, 2, 3, 1.0), (0, 3, 4, 5.0)]
