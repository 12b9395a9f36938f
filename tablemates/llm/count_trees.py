"""Segment trees over term counts with deduplicated subtrees, and L1 distances between them.

Most terms are rare, so the same small count patterns recur within and across trees. Hash-consing stores
each pattern once. Two trees are compared by traversing them in lockstep, with node pairs memoized so that
each is expanded only once. The traversal runs level by level so that it can be vectorized in NumPy.
"""

from typing import NamedTuple

import numpy as np


class TreeDistances(NamedTuple):
    """The distance for each pair of trees and the number of distinct node pairs evaluated."""

    values: np.ndarray
    n_priced: int


class CountForest:
    """Trees with ``2 ** height`` leaves, built from sparse positive counts. Node 0 of each level is all zeros."""

    def __init__(
        self,
        n_trees: int,
        height: int,
        tree_ids: np.ndarray,
        positions: np.ndarray,
        counts: np.ndarray,
    ):
        self.leaf_counts, nodes = np.unique(np.append(0, counts), return_inverse=True)
        self.children: list[np.ndarray] = []
        keys = tree_ids.astype(np.int64) << height | positions
        for _ in range(height):
            parent_keys, parent_idx = np.unique(keys >> 1, return_inverse=True)
            pairs = np.zeros((len(parent_keys) + 1, 2), np.int64)
            pairs[parent_idx + 1, keys & 1] = nodes[1:]
            _, first_idx, nodes = np.unique(
                pairs[:, 0] << 32 | pairs[:, 1], return_index=True, return_inverse=True
            )
            self.children.append(pairs[first_idx])
            keys = parent_keys
        self.roots = np.zeros(n_trees, np.int64)
        self.roots[keys] = nodes[1:]

    @property
    def n_nodes(self) -> int:
        """The number of distinct nodes across all trees."""
        return len(self.leaf_counts) + sum(map(len, self.children))

    def distances(
        self,
        left: np.ndarray,
        right: np.ndarray,
        scales: np.ndarray,
        weights: np.ndarray,
    ) -> TreeDistances:
        """Compute the L1 distance between the leaf weights of each pair of trees.

        A leaf of tree t has weight ``weights[scales[t], leaf]``. The cost of a node pair therefore depends only on
        the nodes and their scales, and is reused across trees. Identical nodes at the same scale cost zero.
        """
        pairs = np.stack(
            [scales[left], scales[right], self.roots[left], self.roots[right]]
        )
        shape = (len(weights), len(weights), self.n_nodes, self.n_nodes)
        levels = []
        for children in [*reversed(self.children), None]:
            differs = (pairs[0] != pairs[1]) | (pairs[2] != pairs[3])
            distinct_keys, inverse = np.unique(
                np.ravel_multi_index(pairs[:, differs], shape), return_inverse=True
            )
            levels.append((differs, inverse, len(distinct_keys)))
            pairs = np.stack(np.unravel_index(distinct_keys, shape))
            if children is not None:
                pairs = np.vstack(
                    [pairs[:2].repeat(2, axis=1), children[pairs[2:]].reshape(2, -1)]
                )

        costs = np.abs(weights[pairs[0], pairs[2]] - weights[pairs[1], pairs[3]])
        for height, (differs, inverse, _) in enumerate(reversed(levels)):
            distinct_costs = costs[::2] + costs[1::2] if height else costs
            costs = np.zeros(len(differs), np.int64)
            costs[differs] = distinct_costs[inverse]
        return TreeDistances(costs, sum(n_distinct for *_, n_distinct in levels))
