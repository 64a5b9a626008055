"""A random-projection forest over a bounded number of vectors, with best-first search.

Each node splits its vectors at the median of their projections onto a random direction. All trees
share one priority queue, ordered by the sum of squared distances from the query to the hyperplanes
crossed to reach a node, so the search always continues in the tree with the most promising leaf.
"""

import heapq
from collections.abc import Iterator
from itertools import islice, pairwise
from math import ceil, log2
from typing import NamedTuple

import numpy as np

_PROBES = 64


class ProjectionForest(NamedTuple):
    """Array-backed balanced binary trees. Node `n` has children `2n` and `2n + 1`."""

    vectors: np.ndarray
    directions: np.ndarray
    medians: np.ndarray
    members: np.ndarray

    @classmethod
    def grow(
        cls,
        vectors: np.ndarray,
        n_trees: int,
        leaf_size: int,
        random: np.random.Generator,
    ) -> "ProjectionForest":
        """Index distinct vectors. Each direction connects the two centroids of a random split."""
        n_vectors, dimensions = vectors.shape
        depth = max(ceil(log2(n_vectors / max(leaf_size, 2))), 0)
        directions = np.zeros((n_trees, 1 << depth, dimensions))
        medians = np.zeros((n_trees, 1 << depth))
        members = np.tile(np.arange(n_vectors, dtype=np.int32), (n_trees, 1))
        for tree, order in enumerate(members):
            for level in range(depth):
                bounds = np.arange((1 << level) + 1) * n_vectors >> level
                for node, (start, end) in enumerate(pairwise(bounds), 1 << level):
                    points = vectors[order[start:end]]
                    direction = _choose_split_direction(points, random)
                    projections = points @ direction
                    sort_indices = np.argsort(projections, kind="stable")
                    order[start:end] = order[start:end][sort_indices]
                    middle = (
                        (2 * (node - (1 << level)) + 1) * n_vectors >> level + 1
                    ) - start
                    directions[tree, node] = direction
                    medians[tree, node] = projections[
                        sort_indices[middle - 1 : middle + 1]
                    ].mean()
        return cls(vectors, directions, medians, members)

    def planes_only(self) -> "ProjectionForest":
        """Return the forest without its vectors; `leaf_of` and `ranked_leaves` still work."""
        return self._replace(vectors=np.zeros(0), members=np.zeros(0, np.int32))

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's leaf index in the first tree."""
        directions = self.directions[0]
        medians = self.medians[0]
        nodes = np.ones(len(vectors), np.int64)
        for _ in range(len(medians).bit_length() - 1):
            nodes = 2 * nodes + (
                np.einsum("ij,ij->i", directions[nodes], vectors) > medians[nodes]
            )
        return nodes - len(medians)

    def ranked_leaves(self, query: np.ndarray) -> Iterator[tuple[int, int]]:
        """Yield the tree index and leaf index of every leaf in best-first order."""
        n_trees, n_leaves = self.medians.shape
        queue = [(0.0, tree, 1) for tree in range(n_trees)]
        while queue:
            cost, tree, node = heapq.heappop(queue)
            directions = self.directions[tree]
            medians = self.medians[tree]
            while node < n_leaves:
                margin = float(directions[node].dot(query) - medians[node])
                node = 2 * node + (margin > 0)
                heapq.heappush(queue, (cost + margin * margin, tree, node ^ 1))
            yield tree, node - n_leaves

    def leaves(self, query: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the vector indices of each leaf, in `ranked_leaves` order."""
        n_vectors = len(self.vectors)
        n_leaves = self.medians.shape[1]
        for tree, leaf in self.ranked_leaves(query):
            yield self.members[
                tree, leaf * n_vectors // n_leaves : (leaf + 1) * n_vectors // n_leaves
            ]

    def search(
        self, query: np.ndarray, budget: int, wanted: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate indices and their exact distances from the best `budget` leaves.

        More leaves are visited if those contain fewer than `wanted` vectors.
        """
        leaves = self.leaves(query)
        seen = np.zeros(len(self.vectors), bool)
        seen[np.concatenate(list(islice(leaves, budget)))] = True
        while np.count_nonzero(seen) < min(wanted, len(seen)):
            seen[next(leaves)] = True
        candidates = np.flatnonzero(seen)
        return candidates, _distances(self.vectors[candidates], query)

    def budget_for(self, recall: float, k: int, random: np.random.Generator) -> int:
        """Estimate the number of leaves needed to reach `recall` at `k`, using a sample of the
        indexed vectors as queries and brute-force search as ground truth."""
        n_vectors = len(self.vectors)
        leaves_needed = [len(self.members)]
        for query in self.vectors[random.permutation(n_vectors)[:_PROBES]]:
            missing = set(
                np.argsort(_distances(self.vectors.copy(), query))[1 : k + 1].tolist()
            )
            for n_visited, leaf in enumerate(self.leaves(query), 1):
                found = missing.intersection(leaf.tolist())
                leaves_needed += [n_visited] * len(found)
                missing -= found
                if not missing:
                    break
        return max(ceil(np.quantile(leaves_needed, recall)), len(self.members))


def _choose_split_direction(
    points: np.ndarray, random: np.random.Generator
) -> np.ndarray:
    """Split along the axis of two random points; return the unit vector between the centroids."""
    first, second = points[random.choice(len(points), 2, replace=False)]
    projections = points @ (first - second)
    above_mean = projections > projections.mean()
    direction = (above_mean - above_mean.mean()) @ points
    return direction / (np.linalg.norm(direction) or 1.0)


def _distances(points: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Return Euclidean distances to `query`. Overwrites `points` in place."""
    points -= query
    return np.sqrt(np.einsum("ij,ij->i", points, points))
