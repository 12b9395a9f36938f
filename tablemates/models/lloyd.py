"""Lloyd's k-means iteration on a bounded block of sparse points, vectorized across restarts.

Each iteration assigns every point to its nearest centroid. While a cluster is empty, it also samples a point to
seed that cluster, with probability proportional to weight times squared distance, as in k-means++. Iterations repeat
until no assignment changes. Centroids are stored as sums, and sampling takes the minimum of exponential keys that
are computed independently per point, so merging the results of several blocks exactly matches a single block.

A block that contains complete groups tracks each point's margin: the gap between the distances to its nearest and
second-nearest centroids. By the triangle inequality, a margin shrinks by at most the distance the centroids move, so
a point's distances are recomputed only once its margin is exhausted (Hamerly, SDM 2010), and never in a restart that
has converged. This pruning does not change the clusters.

Arrays are indexed by point or by column, then by restart, then by cluster.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

RESTARTS = 10
MAX_STEPS = 2000
# Values and sums are rounded to this many decimals so that results do not depend on summation order.
DECIMALS = 6
# Quantization steps per unit for comparing distances. The factor e keeps simple fractions off rounding boundaries.
_GRID = math.e * 1e9
# A squared distance below this fraction of the sum of the two squared norms is treated as rounding error.
_NOISE = 1e-14


class KMeansConvergenceError(RuntimeError):
    """Raised when assignments are still changing after ``MAX_STEPS`` iterations."""


class Centroids(NamedTuple):
    """Each cluster's weighted ``sums`` per column, and the sum of their ``squares`` at each group's anchor column."""

    sums: np.ndarray
    squares: np.ndarray


class AssignmentStep(NamedTuple):
    """Per-point result of an assignment step.

    ``labels`` holds the nearest cluster, ``vacancies`` the group's first empty cluster, and ``clocks`` the
    sampling key. The point with the smallest key seeds the empty cluster.
    """

    labels: np.ndarray
    vacancies: np.ndarray
    clocks: np.ndarray


class PointBlock:
    """Distinct points with ``features``, ``weight`` and a hash (``lot``), sorted by their ``groups``.

    A column is one feature of one group. Every point starts with an unnamed constant feature of value 1. It does
    not affect distances, and its column, the group's anchor column, sums to the weight of each cluster. Each
    restart's result is independent of which other ``restarts`` run with it.
    """

    def __init__(
        self,
        points: pa.Table,
        groups: np.ndarray,
        k: int,
        restarts: Sequence[int] = range(RESTARTS),
    ):
        features = points["features"].combine_chunks()
        names, values = features.flatten().flatten()
        encoded = names.dictionary_encode(null_encoding="encode")
        self.k = k
        self.restarts = np.array(restarts)
        self.values = values.to_numpy()
        self.weights = points["weight"].to_numpy()
        self.lots = points["lot"].to_numpy().view(np.uint64)
        self.owners = np.repeat(np.arange(len(points)), pc.list_value_length(features))
        keys, self.columns = np.unique(
            groups[self.owners] << 32 | encoded.indices.to_numpy(), return_inverse=True
        )
        self.names = encoded.dictionary.take(keys & 0xFFFFFFFF)
        self._firsts = np.flatnonzero(np.diff(self.owners, prepend=-1))
        self._sizes = np.diff(self._firsts, append=len(self.values))
        self._anchors = self.columns[self._firsts]
        self._squares = np.add.reduceat(self.values**2, self._firsts)

    def no_centres(self) -> Centroids:
        """Return the initial state, in which all clusters are empty."""
        return Centroids(*np.zeros((2, len(self.names), len(self.restarts), self.k)))

    def step(self, centroids: Centroids) -> AssignmentStep:
        """Assign points to their nearest centroids and compute sampling keys for seeding an empty cluster.

        Only points at a nonzero distance from their centroid are seed candidates.
        """
        distances = self._distances(centroids)
        labels = distances.argmin(axis=2)
        is_empty = np.isinf(distances)
        rates = (
            self.weights[:, None]
            * np.take_along_axis(distances, labels[:, :, None], axis=2)[:, :, 0]
        )
        empty_clusters = is_empty.argmax(axis=2)
        sampling_keys = np.full(rates.shape, np.inf)
        if (
            is_candidate := is_empty.any(axis=2) & (rates > 0) & np.isfinite(rates)
        ).any():
            sampling_keys[is_candidate] = (
                -np.log(
                    ((self.hashes(empty_clusters)[is_candidate] >> 11) + 0.5) / 2**53
                )
                / rates[is_candidate]
            )
        return AssignmentStep(labels, empty_clusters, sampling_keys)

    def sums(self, labels: np.ndarray) -> np.ndarray:
        """Return the weighted sum of each column in each cluster."""
        shape = len(self.names), len(self.restarts), self.k
        flat_indices = (
            self.columns[:, None] * shape[1] + np.arange(shape[1])
        ) * self.k + labels[self.owners]
        weighted_values = np.repeat(self.values * self.weights[self.owners], shape[1])
        return np.bincount(
            flat_indices.ravel(), weighted_values, math.prod(shape)
        ).reshape(shape)

    def hashes(self, labels: np.ndarray) -> np.ndarray:
        """Hash each combination of point, restart and given cluster label."""
        mixed = self.lots[:, None] + (labels * RESTARTS + self.restarts).astype(
            np.uint64
        )
        for _ in range(3):
            mixed = (mixed ^ mixed >> 32) * np.uint64(0x9E3779B97F4A7C15)
        return mixed

    def settle(self) -> Centroids:
        """Iterate until convergence and return the centroids. The block must contain complete groups."""
        anchors, group_starts, point_to_group = np.unique(
            self._anchors, return_index=True, return_inverse=True
        )
        centroids = self.no_centres()
        labels = np.full((len(self.weights), len(self.restarts)), -1)
        # A margin below this tolerance may be due to rounding.
        tolerance = 4 * math.sqrt(1 / _GRID + 2 * _NOISE * self._squares.max())
        has_empty_cluster = True
        for _ in range(MAX_STEPS):
            prev_labels = labels
            if has_empty_cluster:
                labels, empty_clusters, sampling_keys = self.step(centroids)
                is_seed = np.isfinite(sampling_keys) & (
                    sampling_keys
                    == np.minimum.reduceat(sampling_keys, group_starts)[point_to_group]
                )
                labels[is_seed] = empty_clusters[is_seed]
                sums = self.sums(labels)
                margins = np.zeros(labels.shape)
            else:
                labels = prev_labels.copy()
                to_recheck = np.nonzero(margins <= tolerance)
                labels[to_recheck], margins[to_recheck] = self.nearest(
                    centroids, *to_recheck
                )
                self._move(sums, prev_labels, labels)
            has_changed = np.logical_or.reduceat(labels != prev_labels, group_starts)
            if not has_changed.any():
                return centroids
            prev_centroids = centroids
            centroids = Centroids(sums.round(DECIMALS), np.zeros(sums.shape))
            centroids.squares[anchors] = np.add.reduceat(centroids.sums**2, anchors)
            if not (
                has_empty_cluster := (centroids.sums[anchors][has_changed] <= 0).any()
            ):
                margins -= np.where(
                    has_changed,
                    _centroid_shift(prev_centroids.sums, centroids.sums, anchors),
                    -np.inf,
                )[point_to_group]
        raise KMeansConvergenceError(f"k-means did not settle in {MAX_STEPS} steps")

    def nearest(
        self, centroids: Centroids, points: np.ndarray, runs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the nearest cluster and its margin over the second nearest for each given (point, restart) pair."""
        entries, pairs, offsets = self._entries(points)
        sums, squares = (array.reshape(-1, self.k) for array in centroids)
        rows = self.columns[entries] * len(self.restarts) + runs[pairs]
        dot_products = np.add.reduceat(
            sums.take(rows, axis=0) * self.values[entries, None], offsets
        )
        anchor_values = (array.take(rows[offsets], axis=0) for array in (sums, squares))
        distances = _quantized_distances(
            self._squares[points, None], dot_products, *anchor_values
        )
        nearest_index = np.arange(len(points)), distances.argmin(axis=1)
        min_distances, distances[nearest_index] = distances[nearest_index], np.inf
        return nearest_index[1], (
            np.sqrt(distances.min(axis=1)) - np.sqrt(min_distances)
        ) / math.sqrt(_GRID)

    def best_labels(self, centroids: Centroids) -> np.ndarray:
        """Return each point's 1-based cluster label from its group's lowest-cost restart, taking the first on ties."""
        weights = centroids.sums[self._anchors]
        points = np.arange(len(self.weights))
        explained = (
            centroids.squares[self._anchors] / np.where(weights > 0, weights, 1)
        ).sum(axis=2)
        best_run = (
            explained >= explained.max(axis=1, keepdims=True) * (1 - 1e-12)
        ).argmax(axis=1)
        return (weights[points, best_run] > 0).cumsum(axis=1)[
            points, self.step(centroids).labels[points, best_run]
        ]

    def _distances(self, centroids: Centroids) -> np.ndarray:
        dot_products = np.add.reduceat(
            centroids.sums[self.columns] * self.values[:, None, None], self._firsts
        )
        return _quantized_distances(
            self._squares[:, None, None],
            dot_products,
            *(array[self._anchors] for array in centroids),
        )

    def _entries(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the points' feature entry indices, each entry's position in ``points``, and each point's offset."""
        sizes = self._sizes[points]
        positions = np.repeat(np.arange(len(points)), sizes)
        offsets = np.cumsum(sizes) - sizes
        return (
            np.arange(len(positions)) + (self._firsts[points] - offsets)[positions],
            positions,
            offsets,
        )

    def _move(
        self, sums: np.ndarray, prev_labels: np.ndarray, labels: np.ndarray
    ) -> None:
        """Update ``sums`` in place for the points whose assignment changed from ``prev_labels`` to ``labels``."""
        points, runs = np.nonzero(labels != prev_labels)
        entries, pairs, _ = self._entries(points)
        weighted_values = self.values[entries] * self.weights[points[pairs]]
        for sign, clusters in ((-1, prev_labels), (1, labels)):
            np.add.at(
                sums,
                (self.columns[entries], runs[pairs], clusters[points, runs][pairs]),
                sign * weighted_values,
            )


def _quantized_distances(
    point_sq_norms: np.ndarray,
    dot_products: np.ndarray,
    weights: np.ndarray,
    squares: np.ndarray,
) -> np.ndarray:
    """Return squared distances in grid units from ``dot_products`` with the cluster sums; infinite if it is empty."""
    inv_weights = 1 / np.where(weights > 0, weights, 1)
    sq_norms = point_sq_norms + squares * inv_weights * inv_weights
    distances = sq_norms - 2 * dot_products * inv_weights
    return np.where(
        weights > 0,
        np.rint(distances * _GRID) * (distances > _NOISE * sq_norms),
        np.inf,
    )


def _centroid_shift(
    prev_sums: np.ndarray, new_sums: np.ndarray, anchors: np.ndarray
) -> np.ndarray:
    """Return the sum of the two largest centroid displacements for each group and restart."""
    n_columns = np.diff(anchors, append=len(new_sums))

    def compute_means(sums: np.ndarray) -> np.ndarray:
        return sums / np.where(sums[anchors] > 0, sums[anchors], 1).repeat(
            n_columns, axis=0
        )

    shifts = np.sqrt(
        np.add.reduceat(
            (compute_means(new_sums) - compute_means(prev_sums)) ** 2, anchors
        )
    )
    return np.sort(shifts, axis=2)[:, :, -2:].sum(axis=2)
