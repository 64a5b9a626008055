"""Exact Jaccard search over a bounded number of shingle sets, using an R-tree of count vectors.

Shingles are hashed into groups, and each set is represented by a vector of its shingle counts per
group (Zhang, Li, Wang, Zhang, Xing and Yuan, ICDE 2017). Two sets share at most the smaller count
in each group, so the sum of the element-wise minima is an upper bound on their overlap. Applied to
the upper corner of a bounding box, the same sum bounds the overlap with every vector in the box.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from caseload.llm import arrays
from caseload.llm.hashing import Words, window_hashes

GROUPS = 256
FANOUT = 16


class ShingleSets:
    """The distinct shingles of each text, stored as indices into a `vocabulary` of hashes.

    ASCII letters are lowercased. A text shorter than the shingle width becomes a single shingle.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray, width: int):
        words = Words(texts, lower_case=True)
        lengths = np.diff(words.offsets)
        counts = np.maximum(lengths - width + 1, 0)
        hashes = [
            window_hashes(words.hashes, width)[
                arrays.concat_ranges(words.offsets[:-1], counts)
            ]
        ]
        short_rows = np.flatnonzero((lengths > 0) & (counts == 0))
        for start, length in zip(
            words.offsets[short_rows], lengths[short_rows], strict=True
        ):
            hashes.append(window_hashes(words.hashes[start : start + length], length))
        row_ids = np.append(np.repeat(np.arange(len(texts)), counts), short_rows)

        self.vocabulary, shingle_ids = arrays.factorize(np.concatenate(hashes))
        entries = arrays.distinct(row_ids << 32 | shingle_ids)
        self.rows = entries >> 32
        self.members = entries & 0xFFFFFFFF
        self.sizes = np.bincount(self.rows, minlength=len(texts))
        self.offsets = arrays.lengths_to_offsets(self.sizes)

    def count_vectors(self, n_groups: int = GROUPS) -> np.ndarray:
        """Return each set's count vector. Shingles unique to a set cannot overlap and are skipped."""
        is_shared = np.bincount(self.members)[self.members] > 1
        group_ids = (self.vocabulary % n_groups).astype(np.intp)[
            self.members[is_shared]
        ]
        counts = np.bincount(
            self.rows[is_shared] * n_groups + group_ids,
            minlength=len(self.sizes) * n_groups,
        )
        return counts.reshape(-1, n_groups).astype(
            np.min_scalar_type(counts.max(initial=0))
        )


class CountTree:
    """A bulk-loaded R-tree. Nodes store their bounding box's upper corner and minimum set size."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray):
        self._order = _spatial_sort(points, np.arange(len(points)))
        self._levels = [(points[self._order], sizes[self._order])]
        while len(self._levels[0][1]) > FANOUT:
            corners, min_sizes = self._levels[0]
            starts = np.arange(0, len(min_sizes), FANOUT)
            parents = np.maximum.reduceat(corners, starts), np.minimum.reduceat(
                min_sizes, starts
            )
            self._levels.insert(0, parents)

    def search(
        self, point: np.ndarray, size: int, percent: int, mask: np.ndarray
    ) -> np.ndarray:
        """Return the sets in `mask` that may meet the similarity threshold, highest bound first."""
        nodes = np.zeros(1, np.intp)
        for depth, (corners, min_sizes) in enumerate(self._levels, 1):
            nodes = (nodes[:, None] * FANOUT + np.arange(FANOUT)).ravel()
            nodes = nodes[nodes < len(min_sizes)]
            if depth == len(self._levels):
                nodes = nodes[mask[self._order[nodes]]]
            overlap = np.minimum(corners[nodes], point).sum(axis=1, dtype=np.int64)
            union = size + np.maximum(min_sizes[nodes] - overlap, 0)
            may_match = 100 * overlap >= percent * union
            nodes = nodes[may_match]
            bounds = overlap[may_match] / union[may_match]
        return self._order[nodes[np.argsort(-bounds, kind="stable")]]


def _spatial_sort(points: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Order points into tight bounding boxes by recursively splitting along the widest axis."""
    if len(indices) <= FANOUT:
        return indices
    subtree_size = FANOUT
    while subtree_size * FANOUT < len(indices):
        subtree_size *= FANOUT
    split_axis = np.ptp(points[indices], axis=0).argmax()
    indices = indices[np.argsort(points[indices, split_axis], kind="stable")]
    mid = max(len(indices) // subtree_size // 2, 1) * subtree_size
    return np.concatenate(
        [_spatial_sort(points, indices[:mid]), _spatial_sort(points, indices[mid:])]
    )


class SimilarSetFinder:
    """Finds sets with a Jaccard similarity of at least `percent`. All sets must be non-empty."""

    def __init__(self, sets: ShingleSets, percent: int):
        self._sets, self._percent = sets, percent
        self._points = sets.count_vectors()
        self._tree = CountTree(self._points, sets.sizes)
        self._marked = np.zeros(len(sets.vocabulary), bool)

    def links(self, sides: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each set, its matches among earlier sets on other `sides`, and the similarities."""
        for probe in range(len(sides)):
            yield probe, *self._verified(
                probe, self._candidates(probe, sides != sides[probe])
            )

    def merged(self, labels: np.ndarray, sides: np.ndarray) -> np.ndarray:
        """Return the minimum label in each set's connected component.

        Sets are connected by equal labels and by matches across `sides`. Already connected sets
        are not compared, so near duplicates need only one comparison each.
        """
        labels = labels.copy()
        for probe in range(len(labels)):
            candidates = self._candidates(
                probe, (labels != labels[probe]) & (sides != sides[probe])
            )
            batch_size = 1
            while len(candidates):
                matches, _ = self._verified(probe, candidates[:batch_size])
                candidates = candidates[batch_size:]
                batch_size = 4 * batch_size
                if len(matches):
                    labels_to_merge = labels[np.append(matches, probe)]
                    labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
                    candidates = candidates[labels[candidates] != labels[probe]]
        return labels

    def _candidates(self, probe: int, mask: np.ndarray) -> np.ndarray:
        mask[probe:] = False
        return self._tree.search(
            self._points[probe], self._sets.sizes[probe], self._percent, mask
        )

    def _verified(
        self, probe: int, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        sets = self._sets
        probe_shingles = sets.members[sets.offsets[probe] : sets.offsets[probe + 1]]
        sizes = sets.sizes[candidates]
        self._marked[probe_shingles] = True
        is_shared = self._marked[
            sets.members[arrays.concat_ranges(sets.offsets[candidates], sizes)]
        ]
        self._marked[probe_shingles] = False
        overlap = arrays.segment_sums(is_shared, arrays.lengths_to_offsets(sizes))
        union = len(probe_shingles) + sizes - overlap
        is_match = 100 * overlap >= self._percent * union
        return candidates[is_match], overlap[is_match] / union[is_match]
