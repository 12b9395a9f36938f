"""Fit one k-means model per group, handling millions of small groups and a few very large ones together.

MLlib fits one model at a time, may leave clusters empty, and gives results that depend on the
partitioning. Here every group runs the ``lloyd`` iterations over all its vectors, with the same restarts and
convergence criterion. A group within ``spark.tablemates.maxGroupRows`` is fitted in a single task. A larger one is
split into blocks whose partial sums Spark merges after each iteration. Both paths produce the same clusters.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemates.functions.vectors import sparse_row_equivalents
from tablemates.models import lloyd
from tablemates.models.lloyd_blocks import cluster_blocks
from tablemates.scaling.joins import skew_join, with_group_aggregates
from tablemates.scaling.lineage import materialize, write_scratch_table
from tablemates.scaling.tasks import factorize_column, with_group_labels
from tablemates.session import max_group_rows, shuffle_partitions

# Small groups are passed to NumPy in batches of about this many rows; one call per group would be mostly overhead.
_ROWS_PER_BATCH = 1000


def kmeans_per_group(
    points: DataFrame,
    by: Sequence[str],
    k: int | Column,
    seed: int,
    weight: Column | None = None,
) -> DataFrame:
    """Add a 1-based ``cluster_no`` by clustering each group's ``features``, a ``functions.vectors.sparse_vector``.

    Each group gets ``k`` non-empty clusters, or one per distinct vector if there are fewer. Identical vectors share
    a cluster, and every point is assigned to its nearest centroid. ``k`` may be an expression over the grouping key.
    If ``by`` is empty, all rows form one group. Raises ``KMeansConvergenceError`` rather than returning an
    unconverged result.
    """
    if isinstance(k, int) and k < 1:
        raise ValueError("k must be at least 1")
    rounded = f"transform(features, feature -> struct(feature.name, round(feature.value, {lloyd.DECIMALS}) AS value))"
    features = F.expr(
        f"array_prepend({rounded}, struct(string(NULL) AS name, 1D AS value))"
    )
    point = F.struct(
        features.alias("features"),
        F.xxhash64(F.lit(seed), "features").alias("lot"),
        F.lit(1 if weight is None else weight).cast("double").alias("weight"),
    )
    by = [*by, "_k"]
    points = materialize(
        points.withColumns({"_k": F.lit(k), "_point": point}).drop("features")
    )
    spark = points.sparkSession
    sizes = points.groupBy(*by).agg(
        sparse_row_equivalents("_point.features").alias("load")
    )
    max_size, total_size = sizes.agg(F.max("load"), F.sum("load")).fillna(0).first()
    n_batches = max(total_size // _ROWS_PER_BATCH, shuffle_partitions(spark))
    if max_size <= max_group_rows(spark):
        return _cluster_locally(points, by, n_batches).drop("_k", "_point")
    large_groups = sizes.filter(F.col("load") > max_group_rows(spark))
    large_groups = write_scratch_table(
        large_groups.select(*by, F.monotonically_increasing_id().alias("_group"))
    )
    local_results = _cluster_locally(
        skew_join(points, large_groups, by, "left_anti"), by, n_batches
    )
    return local_results.unionByName(
        _cluster_distributed(skew_join(points, large_groups, by))
    ).drop("_k", "_point")


def _cluster_locally(points: DataFrame, by: Sequence[str], n_batches: int) -> DataFrame:
    def cluster_batch(batch: pa.Table) -> np.ndarray:
        rows = pa.Table.from_struct_array(batch["_point"])
        groups = np.unique(
            np.column_stack([factorize_column(batch, key) for key in by]),
            axis=0,
            return_inverse=True,
        )[1]
        dedup_keys = np.column_stack([groups, rows["lot"]])
        _, first_indices, row_to_point = np.unique(
            dedup_keys, axis=0, return_index=True, return_inverse=True
        )
        weights = pa.array(np.bincount(row_to_point, rows["weight"]))
        distinct = (
            rows.drop_columns("weight")
            .take(first_indices)
            .append_column("weight", weights)
        )
        block = lloyd.PointBlock(
            distinct, groups[first_indices], batch["_k"][0].as_py()
        )
        return block.best_labels(block.settle())[row_to_point]

    batched = points.withColumn("_batch", F.pmod(F.xxhash64(*by), F.lit(n_batches)))
    return with_group_labels(
        batched, ["_batch", "_k"], cluster_batch, "cluster_no"
    ).drop("_batch")


def _cluster_distributed(points: DataFrame) -> DataFrame:
    distinct = points.groupBy(
        F.col("_group").alias("group"),
        F.col("_k").alias("k"),
        "_point.features",
        "_point.lot",
    )
    n_blocks = F.ceil(
        sparse_row_equivalents("features") / max_group_rows(points.sparkSession)
    ).alias("n_blocks")
    blocks = (
        with_group_aggregates(
            distinct.agg(F.sum("_point.weight").alias("weight")), "group", n_blocks
        )
        .groupBy("group", "k", F.pmod("lot", "n_blocks").alias("block"))
        .agg(F.collect_list(F.struct("features", "lot", "weight")).alias("points"))
    )
    labels = cluster_blocks(blocks).toDF("_group", "_lot", "cluster_no")
    return skew_join(
        points.withColumn("_lot", F.col("_point.lot")), labels, ["_group", "_lot"]
    ).drop("_group", "_lot")
