"""Approximate nearest neighbour search by Euclidean distance, using random-projection forests.

A tree fitted on a sample partitions the space into regions. Each region's vectors are
hash-partitioned into shards of bounded size, and a forest is built per shard. Queries are routed in
blocks to the shards of nearby regions, leaf candidates are ranked by exact distance, and the
per-shard top results are merged.
"""

import io
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseload.llm import arrays
from caseload.llm.batches import (
    Columns,
    arrow_schema,
    map_groups,
    to_arrow_table,
    with_computed_columns,
)
from caseload.llm.projection_forest import ProjectionForest
from caseload.llm.regions import Regions, group_by_dimension
from caseload.operators.broadcasts import broadcast_if_small
from caseload.operators.frames import aggregate
from caseload.operators.ordering import top_n_by_weight
from caseload.storage.scratch import materialize

N_NEIGHBOURS = 10
RECALL = 0.96
N_TREES = 16
LEAF_SIZE = 64
SHARD_VALUES = 1 << 19
SAMPLE_VALUES = 1 << 23

_SAMPLED_PER_REGION = 256
# Misses allowed from unvisited regions, as a fraction of the misses allowed within the forests.
_CROSS_REGION_MISS_SHARE = 0.25
_RESULT_SCHEMA = "query_id long, vec_id long, score double"


class NeighbourIndex:
    """An index of all rows with a non-null id and a valid vector, materialized in scratch space.

    Vectors that are null, all zero, or have a null or non-finite component are excluded, and only
    vectors of the same dimension are compared. Each shard holds about `shard_values` components.
    It checks 64 of its own vectors against brute force to calibrate how many leaves a search must
    visit to reach the target `recall` at `k`. Duplicate vectors in a shard are stored as one point.

    Regions are fitted on a sample of at most `sample_values` components, selected by id hash.
    Region routing may miss an additional 25% on top of the neighbours that the shards miss.
    """

    def __init__(
        self,
        rows: DataFrame,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
        k: int = N_NEIGHBOURS,
        recall: float = RECALL,
        n_trees: int = N_TREES,
        leaf_size: int = LEAF_SIZE,
        shard_values: int = SHARD_VALUES,
        sample_values: int = SAMPLE_VALUES,
    ):
        self._columns = (id_column, vector_column)
        self._k = k
        self._shard_values = shard_values

        def build_forests(key: tuple, shard: pa.Table) -> Iterator[Columns]:
            rng = np.random.default_rng(key)
            for ids, vectors in _group_ids_by_dimension(shard):
                points, point_indices = np.unique(vectors, axis=0, return_inverse=True)
                point_indices, ids = np.unique(np.stack([point_indices, ids]), axis=1)
                offsets = point_indices.searchsorted(np.arange(len(points) + 1))
                forest = ProjectionForest.grow(points, n_trees, leaf_size, rng)
                buffer = io.BytesIO()
                np.savez(
                    buffer, forest.budget_for(recall, k, rng), ids, offsets, *forest
                )
                yield [[value] for value in (*key, vectors.shape[1], buffer.getvalue())]

        rows = self._usable(rows)
        self._regions = self._fit_regions(rows, recall, sample_values)
        with_region = with_computed_columns(
            rows, "vector", self._regions.holding, "region long"
        )
        sharded, self._shard_counts = self._dealt(with_region, "shard")
        schema = "region long, shard long, length int, forest binary"
        forests = map_groups(sharded, ["region", "shard"], build_forests, schema)
        self._forests = materialize(forests, large_rows=True)

    def search(self, queries: DataFrame) -> DataFrame:
        """Return each query's approximate `k` nearest rows: `query_id`, `rank`, `vec_id`, `score`.

        `queries` must have the same id and vector columns as the indexed rows. The score is the
        exact double-precision distance, with ties broken by the smaller id. A query never matches
        its own id. For duplicate ids, the minimum distance between their rows is used. Other
        columns are ignored.
        """
        k = self._k
        result_schema = arrow_schema(_RESULT_SCHEMA)

        def search_block(forests, block):
            forests_by_dim = dict(
                zip(
                    *(forests[c].to_pylist() for c in ("length", "forest")), strict=True
                )
            )
            results = [
                to_arrow_table(
                    _search_shard(forests_by_dim[vectors.shape[1]], ids, vectors, k),
                    result_schema,
                )
                for ids, vectors in _group_ids_by_dimension(block)
                if vectors.shape[1] in forests_by_dim
            ]
            return pa.concat_tables([result_schema.empty_table(), *results])

        routes = with_computed_columns(
            self._usable(queries), "vector", self._regions.around, "regions array<long>"
        )
        probes = materialize(routes).selectExpr(
            "id", "vector", "explode(regions) AS region"
        )
        probes, block_counts = self._dealt(probes, "block")
        group_keys = ["region", "shard", "block"]
        forests = _replicate_rows(self._forests, block_counts, "block").groupBy(
            group_keys
        )
        blocks = _replicate_rows(probes, self._shard_counts, "shard").groupBy(
            group_keys
        )
        candidates = forests.cogroup(blocks).applyInArrow(search_block, _RESULT_SCHEMA)
        rank = "row_number() OVER (PARTITION BY query_id ORDER BY score, vec_id)"
        ranked = aggregate(
            candidates, ["query_id", "vec_id"], score="min(score)"
        ).selectExpr("query_id", f"{rank} AS rank", "vec_id", "score")
        return ranked.filter(F.col("rank") <= k)

    def _usable(self, rows: DataFrame) -> DataFrame:
        id_column, vector_column = self._columns
        return rows.select(
            F.col(id_column).cast("long").alias("id"),
            F.col(vector_column).alias("vector"),
        ).filter(
            "id IS NOT NULL AND exists(vector, x -> x != 0) "
            "AND forall(vector, x -> abs(x) < double('infinity'))"
        )

    def _fit_regions(
        self, rows: DataFrame, recall: float, sample_values: int
    ) -> Regions:
        """Fit about one region per shard, or larger regions if the sample is too small."""
        n_values, max_dimension = rows.selectExpr(
            "coalesce(sum(size(vector)), 1)", "coalesce(max(size(vector)), 1)"
        ).first()
        n_regions = ceil(n_values / self._shard_values)
        sample_size = min(
            n_regions * _SAMPLED_PER_REGION, sample_values // max_dimension
        )
        sample = top_n_by_weight(
            rows, "1 / abs(xxhash64(id) + 0.5D)", sample_size, "id", "vector"
        )
        region_recall = 1 - (1 - recall) * _CROSS_REGION_MISS_SHARE
        return Regions(sample.toArrow()["vector"], n_regions, self._k, region_recall)

    def _dealt(self, rows: DataFrame, group_column: str) -> tuple[DataFrame, DataFrame]:
        """Hash each region's rows into bounded groups; return the rows and `n_groups` per region.

        A region skewed by a heavily duplicated vector gets more groups.
        """
        n_groups_expr = f"ceil(sum(size(vector)) / {self._shard_values:d})"
        group_counts = broadcast_if_small(
            aggregate(rows, ["region"], n_groups=n_groups_expr)
        )
        with_group = rows.join(group_counts, "region", "left").selectExpr(
            *rows.columns, f"pmod(xxhash64(id), n_groups) AS {group_column}"
        )
        return with_group, group_counts


def _replicate_rows(
    rows: DataFrame, group_counts: DataFrame, group_column: str
) -> DataFrame:
    """Replicate each row across all `n_groups` groups of its region."""
    explode_expr = f"explode(sequence(0L, n_groups - 1)) AS {group_column}"
    return rows.join(group_counts, "region").selectExpr(*rows.columns, explode_expr)


def _group_ids_by_dimension(rows: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the ids and vector matrix for each distinct vector dimension."""
    for indices, vectors in group_by_dimension(rows["vector"]):
        yield rows["id"].to_numpy()[indices], vectors


def _search_shard(
    serialized: bytes, query_ids: np.ndarray, queries: np.ndarray, k: int
) -> Columns:
    budget, ids, offsets, *forest_arrays = np.load(io.BytesIO(serialized)).values()
    forest = ProjectionForest(*forest_arrays)
    # Among duplicates of a point, only the smallest ids can be in the top k.
    n_copies = np.minimum(np.diff(offsets), k + 1)
    results = []
    for query_id, query in zip(query_ids, queries, strict=True):
        points, distances = forest.search(query, int(budget), wanted=k + 1)
        candidates = ids[arrays.concat_ranges(offsets[points], n_copies[points])]
        distances = distances.repeat(n_copies[points])
        nearest = {}
        for i in np.lexsort((candidates, distances)):
            if candidates[i] != query_id:
                nearest.setdefault(int(candidates[i]), float(distances[i]))
            if len(nearest) == k:
                break
        results += [(int(query_id), *neighbour) for neighbour in nearest.items()]
    return [[row[column] for row in results] for column in range(3)]
