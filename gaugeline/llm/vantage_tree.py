"""A vantage-point tree for maximum inner product search (Yianilos, 1993; Bachrach et al., 2014).

An extra coordinate projects all vectors onto a sphere, where a larger inner product with a query
means a smaller distance. The tree is implicit: each node covers a contiguous slice of the vectors,
with the half closer to its vantage point first. Node ``n`` has children ``2n`` and ``2n + 1``.
"""

from __future__ import annotations

import io
import math
from dataclasses import dataclass

import numpy as np

from gaugeline.llm.arrays import concat_ranges, run_offsets

# Tolerances that exceed the rounding error of a cosine or a distance on the unit sphere.
_COSINE_SLACK, _DISTANCE_SLACK = 1e-12, 1e-6
_PRUNING_FACTORS = (8.0, 5.0, 3.0, 2.0, 1.5, 1.2)
_TRIAL_QUERIES = 64


@dataclass(frozen=True)
class VantageTree:
    """An index of vectors in tree order, with the vantage point of each internal node.

    ``shells`` holds, for each node, the minimum and maximum distance from its vectors to its
    parent's vantage point.
    """

    ids: np.ndarray
    vectors: np.ndarray
    vantages: np.ndarray
    shells: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray, leaf_size: int) -> VantageTree:
        """Build a tree from one or more vectors. The result is independent of input order."""
        points = _project_to_unit_sphere(vectors)
        num_leaves = 2 ** max(math.ceil(math.log2(len(ids) / max(leaf_size, 2))), 0)
        order = np.argsort(ids)
        rng = np.random.default_rng(len(ids))
        vantages = np.zeros((num_leaves, points.shape[1]))
        shells = np.zeros((2 * num_leaves, 2))
        for node in range(1, num_leaves):
            node_slice = _node_slice(node, len(ids))
            members = order[node_slice]
            vantages[node] = points[rng.choice(members)]
            distances = _cosine_to_euclidean(points[members] @ vantages[node])
            distance_order = np.argsort(distances, kind="stable")
            order[node_slice] = members[distance_order]
            left_size = _node_slice(2 * node, len(ids)).stop - node_slice.start
            for side, half in enumerate(
                np.split(distances[distance_order], [left_size])
            ):
                shells[2 * node + side] = half[0], half[-1]
        return cls(ids[order], vectors[order], vantages, shells)

    def to_bytes(self) -> bytes:
        """Serialize the tree as a NumPy archive."""
        archive = io.BytesIO()
        np.savez(archive, **vars(self))
        return archive.getvalue()

    @classmethod
    def from_bytes(cls, archive: bytes) -> VantageTree:
        """Deserialize a tree written by ``to_bytes``."""
        return cls(**np.load(io.BytesIO(archive)))

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, pruning_factor: float
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return query ids, vector ids and inner products of each query's top ``k`` matches.

        A vector with the same id as the query is excluded.
        """
        query_idx, row_idx = BatchTreeSearch(self, query_ids, queries, k).run(
            pruning_factor
        )
        # Sum in a fixed order so that identical vectors get exactly the same score.
        scores = np.zeros(len(query_idx))
        for query_dim, vector_dim in zip(
            queries.T.astype(np.float64), self.vectors.T.astype(np.float64)
        ):
            scores += query_dim[query_idx] * vector_dim[row_idx]
        order = np.lexsort((self.ids[row_idx], -scores, query_idx))
        top_k = order[concat_ranges(0, np.diff(run_offsets(query_idx[order]))) < k]
        return query_ids[query_idx[top_k]], self.ids[row_idx[top_k]], scores[top_k]

    def tuned_factor(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, target_recall: float
    ) -> float:
        """Return the largest pruning factor that reaches ``target_recall`` on a query sample."""
        sample = np.argsort(query_ids)[:: math.ceil(len(query_ids) / _TRIAL_QUERIES)]

        def find_pairs(factor: float) -> set[tuple[int, int]]:
            return set(
                zip(*self.search(query_ids[sample], queries[sample], k, factor)[:2])
            )

        exact_pairs = find_pairs(1.0)
        min_hits = target_recall * len(exact_pairs)
        return next(
            (
                factor
                for factor in _PRUNING_FACTORS
                if len(find_pairs(factor) & exact_pairs) >= min_hits
            ),
            1.0,
        )


class BatchTreeSearch:
    """Traverses a tree with a batch of queries, so each leaf scan is one matrix multiplication."""

    def __init__(
        self, tree: VantageTree, ids: np.ndarray, queries: np.ndarray, k: int
    ) -> None:
        self.tree, self.ids = tree, ids
        self.points = _project_to_unit_sphere(tree.vectors)
        queries = queries.astype(np.float64)
        self.queries = np.pad(
            queries / np.linalg.norm(queries, axis=1)[:, None], ((0, 0), (0, 1))
        )
        # Running top-k cosine similarities per query, with the smallest in the first column.
        self.best = np.full((len(ids), k), -np.inf)
        self.found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self.comparisons = 0

    def run(self, pruning_factor: float) -> tuple[np.ndarray, np.ndarray]:
        """Return the (query, vector) indices of the top-k matches, including ties.

        A node is pruned when ``pruning_factor`` times the triangle-inequality lower bound on the
        distance to its vectors exceeds the distance to the query's current k-th neighbour.
        """
        num_leaves = len(self.tree.vantages)
        shells = self.tree.shells
        initial_leaves = self._homes()
        for leaf in np.unique(initial_leaves).tolist():
            self._scan(leaf, np.flatnonzero(initial_leaves == leaf))
        stack = [(1, np.arange(len(self.ids)), np.zeros(len(self.ids)))]
        while stack:
            node, active, lower_bound = stack.pop()
            in_range = pruning_factor * (
                lower_bound - _DISTANCE_SLACK
            ) <= _cosine_to_euclidean(self.best[active, 0])
            active = active[in_range]
            lower_bound = lower_bound[in_range]
            if node >= num_leaves:
                self._scan(node, active[initial_leaves[active] != node])
            elif len(active):
                distance = _cosine_to_euclidean(
                    self.queries[active] @ self.tree.vantages[node]
                )
                for child in (2 * node, 2 * node + 1):
                    child_bound = np.maximum(
                        shells[child, 0] - distance, distance - shells[child, 1]
                    )
                    stack.append((child, active, np.maximum(lower_bound, child_bound)))
        query_idx, row_idx, cosines = map(np.concatenate, zip(*self.found))
        is_top_k = cosines >= self.best[query_idx, 0] - _COSINE_SLACK
        return query_idx[is_top_k], row_idx[is_top_k]

    def _homes(self) -> np.ndarray:
        """Return the leaf each query falls into, which gives a tight initial search radius."""
        nodes = np.ones(len(self.ids), np.int64)
        while nodes[0] < len(self.tree.vantages):
            distance = _cosine_to_euclidean(
                (self.queries * self.tree.vantages[nodes]).sum(axis=1)
            )
            nodes = 2 * nodes + (distance > self.tree.shells[2 * nodes, 1])
        return nodes

    def _scan(self, leaf: int, active: np.ndarray) -> None:
        leaf_slice = _node_slice(leaf, len(self.points))
        cosines = self.queries[active] @ self.points[leaf_slice].T
        not_self = self.ids[active, None] != self.tree.ids[leaf_slice]
        cosines[~not_self] = -np.inf
        k = self.best.shape[1]
        self.best[active] = np.partition(np.hstack([self.best[active], cosines]), -k)[
            :, -k:
        ]
        query_idx, row_idx = np.nonzero(
            not_self & (cosines >= self.best[active, :1] - _COSINE_SLACK)
        )
        self.found.append(
            (active[query_idx], leaf_slice.start + row_idx, cosines[query_idx, row_idx])
        )
        self.comparisons += cosines.size


def _node_slice(node: int, num_vectors: int) -> slice:
    depth = node.bit_length() - 1
    position = node - (1 << depth)
    return slice(position * num_vectors >> depth, (position + 1) * num_vectors >> depth)


def _project_to_unit_sphere(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    norms = np.linalg.norm(vectors, axis=1)
    return np.column_stack(
        [vectors / norms.max(), np.sqrt(1 - (norms / norms.max()) ** 2)]
    )


def _cosine_to_euclidean(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))
