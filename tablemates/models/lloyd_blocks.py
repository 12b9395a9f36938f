"""Distributed ``lloyd`` iterations for groups split into blocks, whose partial sums Spark merges after each iteration.

The state is a table of sums keyed by ``group``, feature ``name`` and ``slot``, which encodes a cluster and a restart.
The sums carry a ``digest`` of the assignment that produced them. A restart whose digest is unchanged has converged
and is removed from the state, and the blocks of a group with no active restarts are no longer sent to Python.

A state within the size limit is broadcast to all tasks, so an iteration shuffles no points. A larger state is joined
to the blocks, each of which receives only the sums of its own features. If the partial results (reports) of all
blocks together also fit the limit, they are aggregated without a shuffle, and an iteration is a single stage.
"""

from collections.abc import Iterator, Mapping
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tablemates.models import lloyd
from tablemates.models.lloyd import RESTARTS, PointBlock, Centroids
from tablemates.scaling.joins import skew_join
from tablemates.scaling.lineage import Scratch, write_scratch_table
from tablemates.session import max_group_rows

# Sum rows hold only a few numbers, so the per-task row limit is multiplied by this factor.
SUMS_PER_ROW = 50
_SUM = {
    "name": pa.string(),
    "slot": pa.int64(),
    "total": pa.float64(),
    "digest": pa.int64(),
}
# A block emits one row per partial sum, plus one per restart that needs a seed (``race``), holding its candidate's
# sampling key (``clock``) and the ``changes`` to apply to the sums if that candidate is selected.
_RACE = {
    "race": pa.int64(),
    "clock": pa.float64(),
    "changes": pa.list_(pa.struct(_SUM)),
}
_REPORT = pa.schema({"group": pa.int64()} | _SUM | _RACE)


def cluster_blocks(blocks: DataFrame) -> DataFrame:
    """Cluster the points in ``blocks``, which has columns ``group``, ``k``, ``block`` and ``points``.

    Returns each point's ``group``, hash (``lot``) and ``cluster_no``.
    """
    with Scratch() as scratch:
        blocks = scratch.write(blocks)
        names = F.explode(F.array_distinct(F.flatten("points.features")["name"])).alias(
            "name"
        )
        block_features = blocks.select("group", "k", "block", names)
        blocks_per_feature = block_features.groupBy("group", "k", "name").count()
        # In addition to its k sums, a feature has at most two changes per seed candidate.
        n_sums, n_reported = blocks_per_feature.selectExpr(
            f"{RESTARTS} * sum(k)", f"{RESTARTS} * sum((k + 2) * count)"
        ).first()
        limit = SUMS_PER_ROW * max_group_rows(blocks.sparkSession)
        schema = "group long, lot long, cluster_no int"
        if n_sums <= limit:
            shared = _fit_with_broadcast_sums(
                blocks, has_few_reports=n_reported <= limit
            )
            return write_scratch_table(
                blocks.mapInArrow(partial(_label, shared), schema)
            )
        block_features = scratch.write(block_features.drop("k"))
        blocks_with_sums = _join_cluster_sums(
            blocks,
            block_features,
            _fit_with_joined_sums(blocks, block_features, scratch),
        )
        return write_scratch_table(
            blocks_with_sums.mapInArrow(partial(_label, {}), schema)
        )


def _fit_with_broadcast_sums(
    blocks: DataFrame, has_few_reports: bool
) -> dict[int, pa.Table]:
    shared, converged_states, digests = {}, [], {}
    for _ in range(lloyd.MAX_STEPS):
        active_blocks = (
            blocks.where(f"group IN ({', '.join(map(str, shared))})")
            if shared
            else blocks
        )
        reports = _step(active_blocks, shared)
        step_sums = (
            _with_winners(reports.toArrow())
            if has_few_reports
            else _merge_partial_sums(reports).toArrow()
        )
        prev_digests, digests, state = (
            digests,
            _digests_by_run(step_sums),
            _aggregate_state_locally(step_sums),
        )
        is_converged = np.isin(
            _get_run_ids(state),
            [run for run, _ in digests.items() & prev_digests.items()],
        )
        converged_states.append(state.filter(is_converged))
        if not (shared := _split_by_group(state.filter(~is_converged))):
            return _split_by_group(pa.concat_tables(converged_states))
    raise lloyd.KMeansConvergenceError(
        f"k-means did not settle in {lloyd.MAX_STEPS} steps"
    )


def _fit_with_joined_sums(
    blocks: DataFrame, block_features: DataFrame, scratch: Scratch
) -> DataFrame:
    active_blocks = blocks
    converged_states = []
    state = None
    digests = None
    run_keys = ["group", "restart"]
    for _ in range(lloyd.MAX_STEPS):
        state = scratch.write(
            _aggregate_state_distributed(_merge_partial_sums(_step(active_blocks, {}))),
            replaces=state,
        )
        new_digests = state.groupBy(*run_keys).agg(F.bit_xor("digest").alias("new"))
        prev_digests = (
            new_digests.limit(0) if digests is None else digests
        ).selectExpr(*run_keys, "new AS old")
        digests = scratch.write(
            new_digests.join(prev_digests, run_keys, "left"), replaces=digests
        )
        n_converged, n_restarts = digests.agg(
            F.expr("count_if(new = old)"), F.count("*")
        ).first()
        converged_runs = digests.where("new = old").select(run_keys)
        converged_states += (
            [scratch.write(skew_join(state, converged_runs, run_keys, "left_semi"))]
            if n_converged
            else []
        )
        if n_converged == n_restarts:
            return reduce(DataFrame.union, converged_states)
        active_blocks = _join_cluster_sums(
            blocks,
            block_features,
            skew_join(state, converged_runs, run_keys, "left_anti"),
        )
    raise lloyd.KMeansConvergenceError(
        f"k-means did not settle in {lloyd.MAX_STEPS} steps"
    )


def _join_cluster_sums(
    blocks: DataFrame, block_features: DataFrame, state: DataFrame
) -> DataFrame:
    block_sums = skew_join(block_features, state, ["group", "name"]).groupBy(
        "group", "block"
    )
    return blocks.join(
        block_sums.agg(F.expr("collect_list((name, slot, total, is_square)) AS known")),
        ["group", "block"],
    )


def _split_by_group(state: pa.Table) -> dict[int, pa.Table]:
    order = np.argsort(state["group"])
    groups, starts = np.unique(state["group"].take(order), return_index=True)
    return {
        group: state.take(rows)
        for group, rows in zip(groups.tolist(), np.split(order, starts[1:]))
    }


def _digests_by_run(step_sums: pa.Table) -> dict[int, int]:
    runs, row_to_run = np.unique(_get_run_ids(step_sums), return_inverse=True)
    digests = np.zeros(len(runs), np.int64)
    np.bitwise_xor.at(digests, row_to_run, step_sums["digest"].to_numpy())
    return dict(zip(runs.tolist(), digests.tolist()))


def _get_run_ids(sums: pa.Table) -> np.ndarray:
    """Encode each row's (group, restart) pair as a single integer ID."""
    return sums["group"].to_numpy() * RESTARTS + _get_restart_ids(sums)


def _get_restart_ids(sums: pa.Table) -> np.ndarray:
    return sums["slot"].to_numpy() % RESTARTS


def _step(blocks: DataFrame, shared: Mapping[int, pa.Table]) -> DataFrame:
    """Run one iteration and return each block's partial sums and seed candidates."""
    return blocks.mapInArrow(
        partial(_compute_partial_sums, shared), from_arrow_schema(_REPORT)
    )


def _merge_partial_sums(reports: DataFrame) -> DataFrame:
    """Aggregate the blocks' partial sums, emitting the changes from each selected seed as additional rows."""
    return (
        reports.groupBy("group", "race", "name", "slot")
        .agg(
            *map(
                F.expr,
                [
                    "sum(total) AS total",
                    "bit_xor(digest) AS digest",
                    "min_by(changes, clock) AS won",
                ],
            )
        )
        .selectExpr(
            "group", "inline(coalesce(won, array((name, slot, total, digest))))"
        )
    )


def _with_winners(reports: pa.Table) -> pa.Table:
    """Select seeds like ``_merge_partial_sums``, but on the driver, for reports within the size limit.

    Summation is left to ``_aggregate_state_locally``.
    """
    candidates = reports.filter(reports["race"].is_valid()).sort_by("clock")
    seeds = candidates.take(
        np.unique(
            candidates["group"].to_numpy() * RESTARTS + candidates["race"].to_numpy(),
            return_index=True,
        )[1]
    )
    changes = seeds["changes"].combine_chunks()
    sums = reports.filter(reports["race"].is_null()).select(["group", *_SUM])
    change_columns = [
        seeds["group"].take(pc.list_parent_indices(changes)),
        *changes.flatten().flatten(),
    ]
    return pa.concat_tables([sums, pa.table(change_columns, schema=sums.schema)])


def _aggregate_state_distributed(step_sums: DataFrame) -> DataFrame:
    """Compute the cluster sums after an iteration, and the sum of their squares per slot."""
    sums = step_sums.groupBy("group", "name", "slot")
    sums = sums.agg(
        F.expr(f"round(sum(total), {lloyd.DECIMALS}) AS total"),
        F.expr("bit_xor(digest) AS digest"),
    )
    return sums.groupingSets(
        [["group", "name", "slot"], ["group", "slot"]], "group", "name", "slot"
    ).agg(
        F.expr(f"slot % {RESTARTS} AS restart"),
        F.expr("grouping(name) = 1 AS is_square"),
        F.expr("if(grouping(name) = 1, sum(total * total), sum(total)) AS total"),
        F.expr("if(grouping(name) = 1, bit_xor(digest), 0) AS digest"),
    )


def _aggregate_state_locally(step_sums: pa.Table) -> pa.Table:
    """Compute the cluster sums and the sum of their squares per slot on the driver.

    Used for a state within the size limit, where two more Spark aggregations would double the iteration time.
    """
    sums = step_sums.group_by(["group", "slot", "name"], use_threads=False).aggregate(
        [("total", "sum")]
    )
    totals = sums["total_sum"].to_numpy().round(lloyd.DECIMALS)
    sums = sums.drop_columns("total_sum").append_column("total", pa.array(totals))
    squares = sums.append_column("square", pa.array(totals**2)).group_by(
        ["group", "slot"], use_threads=False
    )
    squares = squares.aggregate([("square", "sum")]).rename_columns(
        {"square_sum": "total"}
    )
    state = pa.concat_tables([sums, squares], promote_options="default")
    return state.append_column(
        "is_square", pa.array(np.arange(len(state)) >= len(sums))
    )


def _blocks(
    shared: Mapping[int, pa.Table], batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[int, PointBlock, Centroids]]:
    """Yield each row's group, ``PointBlock`` and centroids, limited to the restarts that have sums.

    The first iteration has no sums, so it uses all restarts with empty clusters.
    """
    for batch in batches:
        for row, (group, k) in enumerate(
            zip(batch["group"].to_pylist(), batch["k"].to_pylist())
        ):
            points = pa.Table.from_struct_array(batch["points"][row].values)
            state = shared.get(group)
            if "known" in batch.column_names:
                state = pa.Table.from_struct_array(batch["known"][row].values)
            restarts = (
                range(RESTARTS) if state is None else np.unique(_get_restart_ids(state))
            )
            block = PointBlock(points, np.zeros(len(points), np.int64), k, restarts)
            centroids = np.array(block.no_centres())
            if state is not None:
                state = state.filter(pc.is_in(state["name"], block.names))
                is_square = state["is_square"].cast(pa.int8())
                columns = pc.index_in(state["name"], block.names)
                slots = (
                    np.searchsorted(restarts, _get_restart_ids(state)),
                    state["slot"].to_numpy() // RESTARTS,
                )
                centroids[is_square.to_numpy(), columns.to_numpy(), *slots] = state[
                    "total"
                ]
            yield group, block, Centroids(*centroids)


def _compute_partial_sums(
    shared: Mapping[int, pa.Table], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for group, block, centroids in _blocks(shared, batches):
        step = block.step(centroids)
        sums = block.sums(step.labels)
        columns, runs, clusters = sums.nonzero()
        digests = np.zeros(len(runs), np.uint64)
        digests[np.unique(runs, return_index=True)[1]] = np.bitwise_xor.reduce(
            block.hashes(step.labels)
        )
        slots = clusters * RESTARTS + block.restarts[runs]
        sum_columns = (
            block.names.take(columns),
            slots,
            sums[sums != 0],
            digests.view(np.int64),
        )
        null_columns = (pa.nulls(len(slots), dtype) for dtype in _RACE.values())
        yield pa.record_batch(
            [np.full(len(slots), group), *sum_columns, *null_columns], _REPORT
        )
        yield pa.RecordBatch.from_pylist(
            [
                {"group": group} | candidate
                for candidate in _propose_seed_candidates(block, step)
            ],
            _REPORT,
        )


def _propose_seed_candidates(
    block: PointBlock, step: lloyd.AssignmentStep
) -> Iterator[dict]:
    """Yield the block's seed candidate for each restart with an empty cluster.

    The candidate is the point with the smallest sampling key. Its ``changes`` move it into the empty cluster.
    """
    for run, point in enumerate(step.clocks.argmin(axis=0)):
        if np.isfinite(sampling_key := step.clocks[point, run]):
            entry_mask, restart = block.owners == point, block.restarts[run]
            names, weighted_values = (
                block.names.take(block.columns[entry_mask]).to_pylist(),
                block.values[entry_mask] * block.weights[point],
            )
            changes = [
                {
                    "name": name,
                    "slot": cluster * RESTARTS + restart,
                    "total": sign * value,
                    "digest": 0,
                }
                for sign, cluster in (
                    (-1, step.labels[point, run]),
                    (1, step.vacancies[point, run]),
                )
                for name, value in zip(names, weighted_values)
            ]
            changes[0]["digest"] = block.lots[point].view(np.int64)
            yield {"race": restart, "clock": sampling_key, "changes": changes}


def _label(
    shared: Mapping[int, pa.Table], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for group, block, centroids in _blocks(shared, batches):
        labels = block.best_labels(centroids).astype(np.int32)
        point_hashes = block.lots.view(np.int64)
        yield pa.record_batch(
            {
                "group": np.full(len(point_hashes), group),
                "lot": point_hashes,
                "cluster_no": labels,
            }
        )
