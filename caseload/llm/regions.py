"""Top level of the neighbour index: a random-projection tree that partitions space into regions.

The tree is fitted on a sample and sent to every task. Each vector belongs to one region, and each
query probes the top-ranked regions in the priority queue, so nearby vectors are searched together.
"""

from collections.abc import Iterator
from itertools import islice
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from caseload.llm.batches import Columns
from caseload.llm.projection_forest import ProjectionForest

# Each region needs enough sampled vectors to answer a query on its own, plus a safety margin.
_SAMPLED_PER_NEIGHBOUR = 4


def group_by_dimension(
    vectors: pa.Array | pa.ChunkedArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and vector matrix for each distinct vector dimension."""
    dimensions = pc.list_value_length(vectors).to_numpy()
    for dimension in np.unique(dimensions):
        indices = np.flatnonzero(dimensions == dimension)
        values = pc.list_flatten(vectors.take(indices)).to_numpy().astype(np.float64)
        yield indices, values.reshape(-1, dimension)


class Regions:
    """About `count` regions per vector dimension in `sample`; unseen dimensions get one region.

    Each query probes as many regions as the sampled vectors need to reach `recall` at `k` within
    the sample. This is conservative, because neighbours in the full dataset are even closer.
    """

    def __init__(
        self, sample: pa.Array | pa.ChunkedArray, count: int, k: int, recall: float
    ):
        self._trees: dict[int, tuple[ProjectionForest, int]] = {}
        rng = np.random.default_rng(0)
        for _, vectors in group_by_dimension(sample):
            points = np.unique(vectors, axis=0)
            leaf_size = max(ceil(len(points) / count), _SAMPLED_PER_NEIGHBOUR * (k + 1))
            tree = ProjectionForest.grow(points, 1, leaf_size, rng)
            self._trees[points.shape[1]] = tree.planes_only(), tree.budget_for(
                recall, k, rng
            )

    def holding(self, vectors: pa.Array) -> Columns:
        """Return the region id of each vector."""
        regions = np.zeros(len(vectors), np.int64)
        for indices, matrix, tree, _ in self._with_trees(vectors):
            regions[indices] = tree.leaf_of(matrix)
        return [regions]

    def around(self, queries: pa.Array) -> Columns:
        """Return the list of regions to probe for each query."""
        regions = [[0]] * len(queries)
        for indices, matrix, tree, n_probes in self._with_trees(queries):
            for i, query in zip(indices, matrix, strict=True):
                regions[i] = [
                    leaf for _, leaf in islice(tree.ranked_leaves(query), n_probes)
                ]
        return [regions]

    def _with_trees(
        self, vectors: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, ProjectionForest, int]]:
        for indices, matrix in group_by_dimension(vectors):
            if matrix.shape[1] in self._trees:
                yield indices, matrix, *self._trees[matrix.shape[1]]
