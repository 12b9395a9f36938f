"""Skew-resistant joins that split hot keys across tasks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemates.functions.text import quoted


def skew_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames so that adaptive query execution (AQE) can always split hot keys.

    Spark splits a skewed join only if both sides come straight from a shuffle and nothing
    downstream relies on their partitioning. Joining to an aggregate over the same key, or grouping
    by the key afterwards, silently disables the split and leaves the hot key in one task. A null-safe
    comparison uses its own partitioning expressions, so this join never shares a shuffle with
    adjacent operators. Spark can still broadcast a small side.

    As in ``groupBy``, null keys match each other: filter them from one side to prevent this.
    The result keeps the key columns of ``left``.
    """
    keys = [on] if isinstance(on, str) else list(on)
    right_aliases = {key: f"_right_key_{i}" for i, key in enumerate(keys)}
    condition = " AND ".join(
        f"{quoted(key)} <=> {alias}" for key, alias in right_aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(right_aliases), F.expr(condition), how
    ).drop(*right_aliases.values())


def with_group_aggregates(
    df: DataFrame, group_by: str | Sequence[str], *aggregates: Column
) -> DataFrame:
    """Join per-group aggregates to every row, avoiding a window that would process each group in one task."""
    keys = [group_by] if isinstance(group_by, str) else list(group_by)
    return skew_join(df, df.groupBy(*map(quoted, keys)).agg(*aggregates), keys)


def rows_with_duplicate_key(df: DataFrame, key: str) -> DataFrame:
    """Return all rows whose ``key`` value occurs more than once."""
    duplicate_keys = (
        df.groupBy(quoted(key)).agg(F.count("*").alias("_rows")).filter("_rows > 1")
    )
    return skew_join(df, duplicate_keys, key, "left_semi")
