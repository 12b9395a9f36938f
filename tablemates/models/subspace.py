"""Compute the top two principal axes of sparse points by matrix-free subspace iteration.

Each iteration multiplies a few probe vectors by the implicit scatter matrix, using only non-zero features. The best
directions in the search subspace become the new estimate, and their residuals become the next probes. Retaining
the previous estimate gives convergence similar to conjugate gradients (Knyazev, SIAM J. Sci. Comput. 2001).
The products are sums over points, so partial results from blocks of points can be aggregated in any order.
"""

from typing import NamedTuple

import numpy as np

# With at most this many features, the initial probes span the full space and one iteration is exact.
WIDTH = 16
MAX_STEPS = 1000
# Convergence tolerances for an axis's residual, relative to its variance and to the raw sum of squares.
TOLERANCE, ROUNDING = 1e-10, 1e-14
# Variance below this fraction of the raw second moments along an axis is treated as rounding error.
VARIANCE_EPSILON = 1e-12


class NotConvergedError(RuntimeError):
    """Raised when the axes do not converge within ``MAX_STEPS`` iterations."""


class SparsePoints(NamedTuple):
    """Weighted points in sparse coordinate (COO) format, with one row per point and one column per feature."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    weights: np.ndarray

    def along(self, directions: np.ndarray) -> np.ndarray:
        """Return the dot product of each point with each column of ``directions``."""
        return _sum_by_key(
            self.rows,
            self.values[:, None] * directions[self.columns],
            len(self.weights),
        )

    def moments(self, probes: np.ndarray) -> np.ndarray:
        """Return each feature's weighted sum, sum of squares and row of the uncentered scatter times ``probes``."""
        factors = np.column_stack(
            [np.ones(len(self.values)), self.values, self.along(probes)[self.rows]]
        )
        return _sum_by_key(
            self.columns,
            (self.weights[self.rows] * self.values)[:, None] * factors,
            len(probes),
        )


class PrincipalAxes(NamedTuple):
    """Two principal ``directions`` as columns (zero if without variance), and the projected mean as ``origin``."""

    directions: np.ndarray
    origin: np.ndarray

    def place(self, points: SparsePoints) -> np.ndarray:
        """Project the points onto the two axes, centered on the mean."""
        return points.along(self.directions) - self.origin


class Subspace(NamedTuple):
    """An orthonormal ``basis`` and the ``images`` of its non-probe columns under the scatter matrix."""

    basis: np.ndarray
    images: np.ndarray

    @classmethod
    def start(cls, size: int) -> "Subspace":
        """Create a deterministic initial subspace for ``size`` features."""
        probes = (
            np.eye(size)
            if size <= WIDTH
            else np.linalg.qr(np.random.default_rng(0).normal(size=(size, WIDTH))).Q
        )
        return cls(probes, np.empty((size, 0)))

    @property
    def probes(self) -> np.ndarray:
        """The basis vectors whose ``moments`` are needed for the next iteration."""
        return self.basis[:, self.images.shape[1] :]

    def step(self, moments: np.ndarray, count: float) -> "Subspace | Axes":
        """Iterate once on the summed moments of ``count`` points, returning the next subspace or converged axes."""
        sums = moments[:, 0]
        sum_squares = moments[:, 1]
        products = moments[:, 2:]
        images = np.hstack(
            [self.images, products - np.outer(sums, sums @ self.probes) / count]
        )
        variances, rotation = (
            part[..., : -WIDTH - 1 : -1]
            for part in np.linalg.eigh(self.basis.T @ images)
        )
        estimate = self.basis @ rotation
        residuals = images @ rotation - estimate * variances
        residual_norms = np.linalg.norm(residuals[:, :2], axis=0)
        if (
            len(rotation) == len(sums)
            or (
                residual_norms
                <= TOLERANCE * variances[:2] + ROUNDING * sum_squares.sum()
            ).all()
        ):
            return _build_axes(estimate[:, :2], variances[:2], sums, sum_squares, count)
        basis_transform = np.linalg.qr(
            np.hstack([rotation, np.eye(len(rotation), WIDTH)])
        ).Q
        basis = self.basis @ basis_transform
        probes = np.linalg.qr(np.hstack([basis, residuals])).Q[:, basis.shape[1] :]
        return Subspace(np.hstack([basis, probes]), images @ basis_transform)


def fit_principal_axes(points: SparsePoints, size: int) -> PrincipalAxes:
    """Iterate until the principal axes converge. The points must fit in a single task."""
    state = Subspace.start(size)
    for _ in range(MAX_STEPS):
        if isinstance(
            state := state.step(points.moments(state.probes), points.weights.sum()),
            PrincipalAxes,
        ):
            return state
    raise NotConvergedError(f"The axes did not settle in {MAX_STEPS} steps")


def _build_axes(
    estimate: np.ndarray,
    variances: np.ndarray,
    sums: np.ndarray,
    sum_squares: np.ndarray,
    count: float,
) -> PrincipalAxes:
    """Build the axes, choosing each sign so that the entry with the largest magnitude is positive."""
    directions = np.zeros((len(sums), 2))
    for axis, (variance, direction) in enumerate(zip(variances, estimate.T)):
        if variance > VARIANCE_EPSILON * max(count, direction**2 @ sum_squares):
            directions[:, axis] = direction * np.sign(
                direction[np.abs(direction).round(9).argmax()]
            )
    return PrincipalAxes(directions, sums @ directions / count)


def _sum_by_key(keys: np.ndarray, values: np.ndarray, n_keys: int) -> np.ndarray:
    n_columns = values.shape[1]
    flat_indices = keys[:, None].astype(np.intp) * n_columns + np.arange(n_columns)
    return np.bincount(
        flat_indices.ravel(), values.ravel(), n_keys * n_columns
    ).reshape(n_keys, n_columns)
