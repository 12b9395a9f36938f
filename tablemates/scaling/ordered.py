"""Prefix scans over groups of any size: row indexes, running totals and as-of joins.

A window sorts each group in a single task, so group sizes are checked first. Regular groups use a
plain window. Hot groups are range-partitioned into slices, and each slice is scanned independently,
then merged with the aggregate of the group's preceding slices. Both paths produce the same rows.
Without a key, the whole table is treated as one hot group.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tablemates.functions.text import quoted
from tablemates.scaling.joins import skew_join
from tablemates.scaling.lineage import materialize
from tablemates.scaling.tasks import split_hot_keys
from tablemates.session import max_group_rows, shuffle_partitions

Order = Sequence[Column | str]


class _Scan(NamedTuple):
    """A window aggregate and a function that merges its partial results for consecutive row ranges."""

    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]


_TOTAL = _Scan(
    aggregate=F.sum,
    merge=lambda acc, value: F.coalesce(acc, F.lit(0)) + F.coalesce(value, F.lit(0)),
)
_LAST_KNOWN = _Scan(
    aggregate=lambda value: F.last(value, ignorenulls=True),
    merge=lambda acc, value: F.coalesce(value, acc),
)


def group_sizes(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the row count of each group as ``_rows``."""
    return df.groupBy(*map(quoted, keys)).agg(F.count("*").alias("_rows"))


def with_row_index(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    name: str,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Add a zero-based row index within each group. ``order_by`` must be unique within a group.

    Pass already materialized ``group_sizes`` as ``sizes`` to avoid an extra pass over the data.
    The sizes may be overestimates and may omit groups known to fit in one task.
    """
    return _scan(df, keys, order_by, F.lit(1), _TOTAL, name, sizes)


def with_exclusive_prefix_sum(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    value: Column,
    name: str,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Add the sum of ``value`` over the group's preceding rows, or 0 if none. See ``with_row_index`` for ``sizes``."""
    return _scan(df, keys, order_by, value, _TOTAL, name, sizes)


def with_previous_value(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    value: Column,
    name: str,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Add the last non-null ``value`` from the group's preceding rows. See ``with_row_index`` for ``sizes``."""
    return _scan(df, keys, order_by, value, _LAST_KNOWN, name, sizes)


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    time_col: str,
    left_id: str,
    right_id: str,
    name: str,
    forward: bool = False,
) -> DataFrame:
    """Join each left row to the nearest right row by ``time_col`` with the same key, as the struct ``name``.

    By default, match the last row at or before it, breaking ties by highest ``right_id``. With ``forward``,
    match the first row at or after it, breaking ties by lowest ``right_id``. Both sides are unioned into
    one timeline, so no candidate pairs are generated.
    """
    right_rows = right.select(
        *on,
        time_col,
        F.lit(False).alias("_asks"),
        F.col(right_id).alias("_tie"),
        F.struct("*").alias("_offer")
    )
    timeline = materialize(
        left.withColumn("_asks", F.lit(True)).unionByName(
            right_rows, allowMissingColumns=True
        )
    )
    direction = F.desc if forward else F.asc
    order_by = [direction(time_col), "_asks", direction("_tie"), left_id]
    # Count only potentially hot keys; counting every key would shuffle almost as many rows as the input has.
    sizes = group_sizes(split_hot_keys(timeline, on)[1], on) if on else None
    matched = with_previous_value(timeline, on, order_by, F.col("_offer"), name, sizes)
    return matched.filter("_asks").drop("_asks", "_tie", "_offer")


def _scan(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    value: Column,
    scan: _Scan,
    name: str,
    sizes: DataFrame | None = None,
) -> DataFrame:
    if not keys:
        return _scan_in_slices(
            df.withColumn("_all", F.lit(0)), ["_all"], order_by, value, scan, name
        ).drop("_all")
    window_expr = scan.merge(
        F.lit(None), scan.aggregate(value).over(_preceding_rows_window(keys, *order_by))
    )
    hot_keys = _find_hot_keys(group_sizes(df, keys) if sizes is None else sizes)
    if hot_keys is None:
        return df.withColumn(name, window_expr)
    regular_df, hot_df = (
        skew_join(df, F.broadcast(hot_keys), keys, how)
        for how in ("left_anti", "left_semi")
    )
    return regular_df.withColumn(name, window_expr).union(
        _scan_in_slices(hot_df, keys, order_by, value, scan, name)
    )


def _find_hot_keys(sizes: DataFrame) -> DataFrame | None:
    """Return the keys of groups too large for one task, or ``None`` if there are none.

    A hot group must also exceed a quarter of the average shuffle partition, so there are fewer
    than four per partition regardless of input size.
    """
    spark = sizes.sparkSession
    max_rows, total_rows = sizes.agg(F.max("_rows"), F.sum("_rows")).fillna(0).first()
    threshold = max(max_group_rows(spark), total_rows / (4 * shuffle_partitions(spark)))
    return (
        materialize(sizes.filter(F.col("_rows") > threshold).drop("_rows"))
        if max_rows > threshold
        else None
    )


def _scan_in_slices(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    value: Column,
    scan: _Scan,
    name: str,
) -> DataFrame:
    sort_cols = [*map(quoted, keys), *order_by]
    slice_keys = [*keys, "_slice"]
    # Range boundaries are resampled on each evaluation, so materialize the slices before using them twice.
    slices = materialize(
        df.repartitionByRange(shuffle_partitions(df.sparkSession), *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumns(
            {"_slice": F.spark_partition_id(), "_line": F.monotonically_increasing_id()}
        )
        .withColumn(
            "_within",
            scan.aggregate(value).over(_preceding_rows_window(slice_keys, "_line")),
        )
    )
    # Safe to broadcast: one row per slice plus one per hot group is fewer than five per shuffle partition.
    slice_prefixes = (
        slices.groupBy(*map(quoted, slice_keys))
        .agg(
            F.max_by(scan.merge(F.col("_within"), value), "_line").alias(
                "_slice_result"
            )
        )
        .withColumn(
            "_carried",
            scan.aggregate(F.col("_slice_result")).over(
                _preceding_rows_window(keys, "_slice")
            ),
        )
    )
    return (
        skew_join(slices, F.broadcast(slice_prefixes.drop("_slice_result")), slice_keys)
        .withColumn(name, scan.merge(F.col("_carried"), F.col("_within")))
        .drop("_slice", "_line", "_within", "_carried")
    )


def _preceding_rows_window(keys: Sequence[str], *order_by: Column | str) -> WindowSpec:
    return (
        Window.partitionBy(*map(quoted, keys))
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
