"""Arithmetic on feature vectors stored as arrays of doubles."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Number of sparse vector features that count as one row in size estimates.
FEATURES_PER_ROW = 32


def dot(a: Column | str, b: Column | str) -> Column:
    """Compute the dot product of two vectors."""
    return _array_sum(F.zip_with(a, b, lambda x, y: x * y))


def squared_distance(a: Column | str, b: Column | str) -> Column:
    """Compute the squared Euclidean distance between two vectors."""
    return _array_sum(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)))


def sparse_vector(
    dense: Column | str | None = None, ones: Column | str | None = None
) -> Column:
    """Build a sparse vector of ``(name, value)`` structs, storing only non-zero features to save space.

    Features from ``dense`` are named by index. ``ones`` is an ordered array of feature names whose value is 1.
    """

    def make_feature(name: Column, value: Column) -> Column:
        return F.struct(
            name.cast("string").alias("name"), value.cast("double").alias("value")
        )

    parts = (
        []
        if dense is None
        else [F.transform(dense, lambda value, index: make_feature(index, value))]
    )
    parts += (
        []
        if ones is None
        else [F.transform(ones, lambda name: make_feature(name, F.lit(1)))]
    )
    return F.filter(F.concat(*parts), lambda feature: feature["value"] != 0)


def sparse_row_equivalents(features: str) -> Column:
    """Aggregate function: estimate the size of a group's sparse vectors as an equivalent row count."""
    return F.sum(F.greatest(F.ceil(F.size(features) / FEATURES_PER_ROW), F.lit(1)))


def binary_variance(mean: Column | str) -> Column:
    """Compute the total variance (mean squared distance from the mean) of binary vectors from their ``mean`` alone."""
    return _array_sum(F.transform(mean, lambda p: p * (1 - p)))


def mean_vector(vector: str, size: int, weight: str = "1") -> Column:
    """Aggregate function: compute the weighted mean of a vector column, using one partial sum per element."""
    mean_exprs = ", ".join(
        f"sum({weight} * {vector}[{i}]) / sum({weight})" for i in range(size)
    )
    return F.expr(f"CAST(array({mean_exprs}) AS array<double>)")


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
