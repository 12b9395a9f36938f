"""Per-group principal component analysis (PCA) that scales with the number of groups, points and features.

Each group runs the ``subspace`` iteration on sparse vectors. Groups within ``spark.tablemates.maxGroupRows`` run
in a single task. Larger groups are split into blocks, whose moments Spark aggregates in each iteration.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablemates.functions.vectors import sparse_row_equivalents, sparse_vector
from tablemates.models.subspace import (
    MAX_STEPS,
    WIDTH,
    PrincipalAxes,
    NotConvergedError,
    SparsePoints,
    Subspace,
    fit_principal_axes,
)
from tablemates.scaling.joins import skew_join
from tablemates.scaling.lineage import Scratch, materialize, write_scratch_table
from tablemates.scaling.tasks import factorize_column, to_matrix, with_group_labels
from tablemates.session import max_group_rows, shuffle_partitions

# Small groups are passed to NumPy in batches of about this many rows to amortize the per-call overhead.
_ROWS_PER_BATCH = 1000
# Flattened state matrices of a large group. ``directions`` holds the probes, or the axes once ``origin`` is set.
_MATRIX_COLUMNS = ("directions", "origin", "basis", "images")
_STATE_SCHEMA = "_group long, count long, " + ", ".join(
    f"{name} array<double>" for name in _MATRIX_COLUMNS
)


def with_principal_coordinates(
    points: DataFrame, group_col: str, size: int
) -> DataFrame:
    """Replace ``features`` (arrays of length ``size``) with ``x`` and ``y`` on the group's top two principal axes.

    Raises ``NotConvergedError`` if the axes do not converge.
    """
    sparse_features = sparse_vector("features").cast(
        "array<struct<name: int, value: double>>"
    )
    points = materialize(
        points.withColumn("features", sparse_features).withColumn(
            "_lot", F.xxhash64("features")
        )
    )
    spark = points.sparkSession
    group_sizes = points.groupBy(group_col).agg(
        sparse_row_equivalents("features").alias("load"), F.count("*").alias("count")
    )
    max_load, total_load = (
        group_sizes.agg(F.max("load"), F.sum("load")).fillna(0).first()
    )
    n_batches = max(total_load // _ROWS_PER_BATCH, shuffle_partitions(spark))
    if max_load <= max_group_rows(spark):
        return _project_locally(points, group_col, n_batches).drop("features", "_lot")
    n_blocks = F.ceil(F.col("load") / max_group_rows(spark)).alias("_blocks")
    large_groups = group_sizes.select(
        group_col, "count", n_blocks, F.monotonically_increasing_id().alias("_group")
    ).filter("_blocks > 1")
    large_groups = write_scratch_table(large_groups)
    local_result = _project_locally(
        skew_join(points, large_groups, group_col, "left_anti"), group_col, n_batches
    )
    distributed_result = _project_distributed(
        skew_join(points, large_groups.drop("count"), group_col), large_groups, size
    )
    return local_result.unionByName(distributed_result).drop("features", "_lot")


def _to_sparse_points(features: pa.Array, weights: np.ndarray) -> SparsePoints:
    columns, values = (field.to_numpy() for field in features.flatten().flatten())
    return SparsePoints(
        np.repeat(np.arange(len(features)), pc.list_value_length(features)),
        columns,
        values,
        weights,
    )


def _project_locally(points: DataFrame, group_col: str, batches: int) -> DataFrame:
    def project_batch(batch: pa.Table) -> pa.Array:
        # Axes with equal variance are not unique, so sum points in a fixed order to keep task retries deterministic.
        group_ids = factorize_column(batch, group_col)
        features = batch["features"].combine_chunks()
        coordinates = np.empty((2, len(batch)))
        for rows in np.split(
            np.lexsort([batch["_lot"], group_ids]), np.bincount(group_ids).cumsum()[:-1]
        ):
            group_points = _to_sparse_points(features.take(rows), np.ones(len(rows)))
            active_features, columns = np.unique(
                group_points.columns, return_inverse=True
            )
            group_points = group_points._replace(columns=columns)
            coordinates[:, rows] = (
                fit_principal_axes(group_points, max(len(active_features), 1))
                .place(group_points)
                .T
            )
        return pa.StructArray.from_arrays(list(coordinates), ["x", "y"])

    batched = points.withColumn("_batch", F.pmod(F.xxhash64(group_col), F.lit(batches)))
    projected = with_group_labels(
        batched,
        ["_batch"],
        project_batch,
        "_place",
        StructType.fromDDL("x double, y double"),
    )
    return projected.select("*", "_place.*").drop("_batch", "_place")


def _project_distributed(points: DataFrame, groups: DataFrame, size: int) -> DataFrame:
    def update_state(state: pa.Table, moment_sums: pa.Table) -> pa.Table:
        return _update_subspace(state, moment_sums, size)

    def init_state(group: pa.Table) -> pa.Table:
        return _to_state_row(group, Subspace.start(size))

    distinct_points = points.groupBy(
        "_group", F.pmod("_lot", "_blocks").alias("block"), "_lot", "features"
    ).count()
    moments_agg = F.array(
        *(F.expr(f"coalesce(sum(get(moments, {i})), 0)") for i in range(WIDTH + 2))
    ).alias("moments")
    with Scratch() as scratch:
        blocks = distinct_points.groupBy("_group", "block").agg(
            F.expr("collect_list((_lot, features, count)) AS points")
        )
        blocks, converged_states = scratch.write(blocks), []
        checkpoint = active = scratch.write(
            groups.groupBy("_group").applyInArrow(init_state, _STATE_SCHEMA)
        )
        for _ in range(MAX_STEPS):
            blocks_with_state = skew_join(
                blocks, active.select("_group", "directions", "origin"), "_group"
            )
            partial_moments = blocks_with_state.mapInArrow(
                partial(_compute_partial_moments, size),
                "_group long, feature int, moments array<double>",
            )
            moment_sums = (
                partial_moments.groupBy("_group", "feature")
                .agg(moments_agg)
                .groupBy("_group")
            )
            checkpoint = scratch.write(
                active.groupBy("_group")
                .cogroup(moment_sums)
                .applyInArrow(update_state, _STATE_SCHEMA),
                checkpoint,
            )
            active, converged = checkpoint.filter(
                "size(origin) = 0"
            ), checkpoint.filter("size(origin) > 0")
            n_converged, n_groups = checkpoint.agg(
                F.expr("count_if(size(origin) > 0)"), F.count("*")
            ).first()
            converged_states += [scratch.write(converged)] if n_converged else []
            if n_converged == n_groups:
                blocks_with_state = skew_join(
                    blocks, reduce(DataFrame.union, converged_states), "_group"
                )
                coordinates = blocks_with_state.mapInArrow(
                    partial(_place, size), "_group long, _lot long, x double, y double"
                )
                return skew_join(
                    points, write_scratch_table(coordinates), ["_group", "_lot"]
                ).drop("_group", "_blocks")
    raise NotConvergedError(f"The axes did not settle in {MAX_STEPS} steps")


def _blocks(
    size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[int, pa.Array, SparsePoints, PrincipalAxes]]:
    """Yield the group ID, feature hashes, points and projection directions of each block."""
    for batch in batches:
        for row, group_id in enumerate(batch["_group"].to_pylist()):
            hashes, features, weights = batch["points"][row].values.flatten()
            directions, origin = (
                batch[name][row].values.to_numpy() for name in PrincipalAxes._fields
            )
            yield group_id, hashes, _to_sparse_points(
                features, weights.to_numpy()
            ), PrincipalAxes(directions.reshape(size, -1), origin)


def _compute_partial_moments(
    size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for group_id, _, block, probes in _blocks(size, batches):
        active_features = np.unique(block.columns)
        moments = pa.array(
            list(block.moments(probes.directions)[active_features]),
            pa.list_(pa.float64()),
        )
        yield pa.record_batch(
            {
                "_group": np.full(len(active_features), group_id),
                "feature": active_features,
                "moments": moments,
            }
        )


def _place(size: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for group_id, hashes, block, axes in _blocks(size, batches):
        x, y = axes.place(block).T
        yield pa.record_batch(
            {"_group": np.full(len(hashes), group_id), "_lot": hashes, "x": x, "y": y}
        )


def _update_subspace(state: pa.Table, moment_sums: pa.Table, size: int) -> pa.Table:
    subspace = Subspace(
        *(
            state[name][0].values.to_numpy().reshape(size, -1)
            for name in ("basis", "images")
        )
    )
    moments = np.zeros((size, WIDTH + 2))
    if len(moment_sums):
        moments[moment_sums["feature"].to_numpy()] = to_matrix(moment_sums, "moments")
    return _to_state_row(
        state,
        subspace.step(
            moments[:, : subspace.probes.shape[1] + 2], state["count"][0].as_py()
        ),
    )


def _to_state_row(group: pa.Table, state: Subspace | PrincipalAxes) -> pa.Table:
    matrices = state._asdict() | (
        {"directions": state.probes} if isinstance(state, Subspace) else {}
    )
    flattened = {
        name: pa.array([matrices.get(name, np.empty(0)).ravel()])
        for name in _MATRIX_COLUMNS
    }
    return pa.table({"_group": group["_group"], "count": group["count"]} | flattened)
