"""Compare k-means with distance bounds against naive Lloyd iterations that recompute every distance."""

import numpy as np
import pyarrow as pa
import pytest

from tablemates.models import lloyd
from tests.support import spy_on

VECTOR_GENERATORS = {
    "ticks": lambda rng, n: rng.integers(2, size=(n, 8)),
    "ties on a line": lambda rng, n: rng.integers(12, size=(n, 1)),
    "blobs": lambda rng, n: (
        rng.normal(size=(n, 3)) + 3 * rng.integers(3, size=(n, 1))
    ).round(3),
    "far from the origin": lambda rng, n: 100_000 + rng.integers(9, size=(n, 2)),
    "almost equal": lambda rng, n: rng.integers(40, size=(n, 2)) * 1e-5,
    "all equally far apart": lambda rng, n: np.eye(n),
}


def make_block(groups: list[np.ndarray], k: int) -> lloyd.PointBlock:
    rng, groups = np.random.default_rng(0), [
        np.unique(group, axis=0) for group in groups
    ]
    features = [
        [
            {"name": None, "value": 1.0},
            *({"name": str(i), "value": float(x)} for i, x in enumerate(vector) if x),
        ]
        for group in groups
        for vector in group
    ]
    weights = rng.integers(1, 4, len(features)) * 1.0
    random_keys = rng.integers(2**62, size=len(features))
    group_ids = np.repeat(range(len(groups)), [*map(len, groups)])
    return lloyd.PointBlock(
        pa.table({"features": features, "weight": weights, "lot": random_keys}),
        group_ids,
        k,
    )


def run_naive_lloyd(block: lloyd.PointBlock) -> tuple[lloyd.Centroids, int]:
    """Run Lloyd's algorithm without distance bounds and return the final centroids and iteration count."""
    group_offsets = np.flatnonzero(block.names.is_null())
    groups = [block.owners[block.columns == offset] for offset in group_offsets]
    centroids = block.no_centres()
    label_history = [None]
    while True:
        labels, empty_clusters, sampling_keys = block.step(centroids)
        for points in groups:
            for run, seed_point in enumerate(
                points[sampling_keys[points].argmin(axis=0)]
            ):
                if np.isfinite(sampling_keys[seed_point, run]):
                    labels[seed_point, run] = empty_clusters[seed_point, run]
        if np.array_equal(labels, label_history[-1]):
            return centroids, len(label_history)
        label_history.append(labels)
        centroids.sums[:] = block.sums(labels).round(lloyd.DECIMALS)
        centroids.squares[group_offsets] = np.add.reduceat(
            centroids.sums**2, group_offsets
        )


@pytest.mark.parametrize("k", [1, 2, 5, 9])
@pytest.mark.parametrize("shape", VECTOR_GENERATORS)
def test_distance_bounds_do_not_change_centroids(shape, k):
    rng = np.random.default_rng(k)
    block = make_block(
        [
            VECTOR_GENERATORS[shape](rng, size)
            for size in (1, 2, 3, 120, *rng.integers(4, 40, 25))
        ],
        k,
    )
    assert np.array_equal(block.settle(), run_naive_lloyd(block)[0])


def test_bounds_skip_most_distance_computations(monkeypatch):
    block = make_block(
        [VECTOR_GENERATORS["blobs"](np.random.default_rng(1), 3000)], k=5
    )
    recompute_counts = spy_on(
        monkeypatch, block, "nearest", lambda _, centroids, points, runs: len(points)
    )
    centroids, n_iterations = run_naive_lloyd(block)
    assert np.array_equal(block.settle(), centroids)
    n_pairs = len(block.weights) * lloyd.RESTARTS
    assert len(recompute_counts) == n_iterations - block.k > 20
    assert (
        sum(recompute_counts) < len(recompute_counts) * n_pairs / 4
        and recompute_counts[-1] < n_pairs / 50
    )
