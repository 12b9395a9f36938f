"""Utilities for splitting groups into bounded-size blocks and processing them with NumPy."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, IntegerType, StructField, StructType

from tablemates.scaling.joins import skew_join, with_group_aggregates
from tablemates.session import max_group_rows, shuffle_partitions

PAIR_BLOCK_ROWS = 500
# Skew detection: hash buckets per shuffle partition, and the multiple of the mean size that a hot bucket exceeds.
BUCKETS_PER_PARTITION, HOT_FACTOR = 16, 4


def repartition_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by key across all shuffle partitions, ahead of work that is expensive for its input size.

    Adaptive query execution (AQE) would otherwise coalesce small partitions and leave most cores idle.
    """
    return df.repartition(shuffle_partitions(df.sparkSession), *keys)


def split_hot_keys(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Split into rows whose group fits in one task, repartitioned by key, and rows with potentially hot keys.

    Rows are counted per hash bucket, so detecting hot keys takes one scan and a minimal shuffle.
    """
    spark = df.sparkSession
    n_buckets = BUCKETS_PER_PARTITION * shuffle_partitions(spark)
    bucket = F.pmod(F.xxhash64(*keys), F.lit(n_buckets))
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    threshold = max(
        max_group_rows(spark), HOT_FACTOR * sum(bucket_sizes.values()) / n_buckets
    )
    hot_buckets = [
        bucket_id for bucket_id, size in bucket_sizes.items() if size > threshold
    ]
    is_hot = bucket.isin(hot_buckets) if hot_buckets else F.lit(False)
    return repartition_by_key(df.where(~is_hot), keys), df.where(is_hot)


def apply_in_one_shuffle(
    df: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, Callable], DataFrame],
) -> DataFrame:
    """Apply ``transform(rows, with_aggregates)``, whose groups must each fall within one value of ``keys``.

    ``with_aggregates(rows, group_keys, **aggregates)`` adds per-group aggregates to every row. Regular keys are
    shuffled once, however often the transform groups them. Hot keys use joins, which AQE can split.
    """

    def aggregate_with_window(
        rows: DataFrame, group_keys: Sequence[str], **aggregates: Column
    ) -> DataFrame:
        return rows.withColumns(
            {
                name: agg.over(Window.partitionBy(*group_keys))
                for name, agg in aggregates.items()
            }
        )

    def aggregate_with_join(
        rows: DataFrame, group_keys: Sequence[str], **aggregates: Column
    ) -> DataFrame:
        return with_group_aggregates(
            rows, group_keys, *(agg.alias(name) for name, agg in aggregates.items())
        )

    regular_df, hot_df = split_hot_keys(df, keys)
    return transform(regular_df, aggregate_with_window).unionByName(
        transform(hot_df, aggregate_with_join)
    )


def group_for_arrow(df: DataFrame, keys: Sequence[str]) -> GroupedData:
    """Repartition and group for ``applyInArrow``. The caller must ensure that group sizes are bounded."""
    return repartition_by_key(df, keys).groupBy(*keys)


def with_group_labels(
    df: DataFrame,
    keys: Sequence[str],
    label_fn: Callable[[pa.Table], np.ndarray | pa.Array],
    name: str,
    dtype: DataType = IntegerType(),
) -> DataFrame:
    """Add a column computed by applying ``label_fn`` to each bounded-size group."""
    # Pack the columns into a struct so that they pass through regardless of their names.
    packed = df.select(*keys, F.struct("*").alias("_row"))
    schema = StructType([packed.schema["_row"], StructField(name, dtype)])
    # Timestamps arrive tagged with the session time zone and must be returned tagged as UTC.
    row_type = to_arrow_type(schema["_row"].dataType)

    def label_group(group: pa.Table) -> pa.Table:
        rows = group["_row"].combine_chunks().cast(row_type)
        return pa.table(
            [
                rows,
                pa.array(
                    label_fn(pa.Table.from_struct_array(rows)), to_arrow_type(dtype)
                ),
            ],
            ["_row", name],
        )

    return (
        group_for_arrow(packed, keys)
        .applyInArrow(label_group, schema)
        .select("_row.*", name)
    )


def with_tiles(
    df: DataFrame, keys: Sequence[str], id_col: str, block_rows: int
) -> DataFrame:
    """Replicate rows so that every pair in a group shares a ``tile`` of at most about ``2 * block_rows`` rows.

    Each group is hashed by ``id_col`` into blocks, and a tile is an unordered pair of ``block`` numbers.
    A group that fits in one block forms a single tile and is not replicated.
    """
    with_block_counts = with_group_aggregates(
        df, keys, F.ceil(F.count("*") / block_rows).alias("_blocks")
    )
    tiles_sql = (
        "transform(sequence(0, _blocks - 1), other -> sort_array(array(block, other)))"
    )
    return (
        with_block_counts.withColumn("block", F.pmod(F.xxhash64(id_col), "_blocks"))
        .withColumn("tile", F.explode_outer(F.expr(tiles_sql)))
        .drop("_blocks")
    )


def pairs_in_tiles(df: DataFrame, keys: Sequence[str], id_col: str) -> DataFrame:
    """Return all row pairs within each group as structs ``a`` and ``b``, where ``a`` has the lower ``id_col``.

    Intended for inherently pairwise results. Bounded-size tiles distribute a large group's pairs across tasks.
    """
    tiled = with_tiles(
        df.withColumn("_row", F.struct("*")), keys, id_col, PAIR_BLOCK_ROWS
    )
    tiled = repartition_by_key(
        tiled.select(*keys, "tile", "block", "_row"), [*keys, "tile"]
    )
    a, b = (tiled.toDF(*keys, "tile", f"block_{side}", side) for side in "ab")
    pairs = a.join(b.hint("merge"), [*keys, "tile"]).where(
        "block_a != block_b OR tile[0] = tile[1]"
    )
    return pairs.where(F.col("a")[id_col] < F.col("b")[id_col]).select(*keys, "a", "b")


def salted_join(
    large_df: DataFrame,
    small_df: DataFrame,
    on: Sequence[str],
    id_col: str,
    block_rows: int,
) -> DataFrame:
    """Perform a salted many-to-many inner join, for hot keys whose output is much larger than their input.

    AQE splits by input size and would miss this skew. For each key, ``large_df`` rows are hashed by ``id_col``
    into blocks of about ``block_rows``, and ``small_df`` rows are replicated to every block.
    """
    block_counts = large_df.groupBy(*on).agg(
        F.ceil(F.count("*") / block_rows).alias("_blocks")
    )
    salted = skew_join(large_df, block_counts, on).withColumn(
        "_salt", F.pmod(F.xxhash64(id_col), "_blocks")
    )
    replicated = skew_join(small_df, block_counts, on).withColumn(
        "_salt", F.expr("explode_outer(sequence(0, _blocks - 1))")
    )
    join_keys = [*on, "_blocks", "_salt"]
    return (
        repartition_by_key(salted, join_keys)
        .join(replicated.hint("merge"), join_keys)
        .drop("_blocks", "_salt")
    )


def to_matrix(table: pa.Table, column: str) -> np.ndarray:
    """Convert a column of equal-length arrays to a matrix with one row per table row."""
    values = table[column].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return values.astype(float).reshape(len(table), len(values) // len(table))


def factorize_column(table: pa.Table, column: str) -> np.ndarray:
    """Encode a column as zero-based integer codes, one per distinct value; null gets its own code."""
    return (
        table[column]
        .combine_chunks()
        .dictionary_encode(null_encoding="encode")
        .indices.to_numpy()
    )
