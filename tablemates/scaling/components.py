"""Connected components by randomised contraction.

Each iteration merges every node into the locally reachable node with the lowest hash, using a new salt
each time. The graph shrinks by a constant factor per iteration, so chains of any length take a logarithmic
number of iterations (Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020).
Local reachability follows all edges in a bounded-size partition, which avoids the final, nearly empty
iterations. A high-degree node costs one partial aggregate; its neighbours are never collected in one task.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemates.scaling.joins import skew_join
from tablemates.scaling.lineage import Scratch, write_scratch_table
from tablemates.session import max_group_rows

# Multiplier on the per-task row limit: an edge is only two values, far smaller than a typical row.
EDGES_PER_ROW = 20


def with_component_id(
    df: DataFrame, node: Column, edges: DataFrame, name: str
) -> DataFrame:
    """Add a component ID that rows share if and only if their ``node`` values are connected.

    ``edges`` has the columns ``a`` and ``b``. The ID is one of the component's nodes, and an isolated
    node is its own ID.
    """
    return relabel(df.withColumn(name, node), name, connected_components(edges))


def connected_components(
    edges: DataFrame,
    store: Callable[[DataFrame], DataFrame] = write_scratch_table,
    most_edges: float = math.inf,
) -> DataFrame:
    """Map each non-isolated ``node`` in the edges ``(a, b)`` to its component ``label``, persisted with ``store``.

    ``most_edges`` is an upper bound on the edge count, if known. If it fits in one task, the edges are not staged.
    """
    graph = edges.select("a", "b").filter("a != b")
    edges_per_task = EDGES_PER_ROW * max_group_rows(edges.sparkSession)
    if most_edges <= edges_per_task:
        return store(_lowest_in_tasks(graph.repartition(1), 0))
    with Scratch() as scratch:
        mappings, graph = [], scratch.write(graph)
        while (n_tasks := math.ceil(graph.count() / edges_per_task)) > 1:
            mappings.append(
                scratch.write(
                    _label_by_min_neighbour(
                        graph.repartition(n_tasks, "a", "b"), len(mappings)
                    )
                )
            )
            contracted = relabel(
                relabel(graph, "a", mappings[-1]), "b", mappings[-1]
            ).filter("a != b")
            graph = scratch.write(
                contracted.selectExpr(
                    "least(a, b) AS a", "greatest(a, b) AS b"
                ).distinct(),
                graph,
            )

        labels = _lowest_in_tasks(graph.coalesce(1), len(mappings))
        while mappings:
            labels = relabel(mappings.pop(), "label", labels)
        return store(labels)


def relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its label from ``labels``, leaving unmatched values unchanged."""
    joined = skew_join(df, labels.toDF(column, "_label"), column, "left")
    return joined.withColumn(column, F.coalesce("_label", column)).drop("_label")


def _draw(node: str, salt: int) -> Column:
    return F.xxhash64(F.lit(salt), node)


def _label_by_min_neighbour(edges: DataFrame, salt: int) -> DataFrame:
    min_hash_label = F.min_by("label", F.struct(_draw("label", salt), "label"))
    return (
        _lowest_in_tasks(edges, salt).groupBy("node").agg(min_hash_label.alias("label"))
    )


def _lowest_in_tasks(edges: DataFrame, salt: int) -> DataFrame:
    hashed = edges.select(
        "a", "b", _draw("a", salt).alias("draw_a"), _draw("b", salt).alias("draw_b")
    )
    return hashed.mapInArrow(
        _find_local_component_roots, edges.toDF("node", "label").schema
    )


def _find_local_component_roots(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Label each node with the lowest-hash node reachable through this partition's edges."""
    if not (batches := list(batches)):
        return
    batch = pa.concat_batches(batches)
    endpoints = pa.concat_arrays([batch["a"], batch["b"]]).dictionary_encode()
    codes = endpoints.indices.to_numpy()
    hashes = np.zeros(len(endpoints.dictionary), np.int64)
    hashes[codes] = np.concatenate([batch["draw_a"], batch["draw_b"]])
    hash_order = hashes.argsort()
    nodes = endpoints.dictionary.take(hash_order)
    edges = hash_order.argsort()[codes].reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[edges[0]] != root[edges[1]]).any():
        np.minimum.at(root, root[edges].max(axis=0), root[edges].min(axis=0))
        while (root != root[root]).any():
            root = root[root]
    yield pa.record_batch([nodes, nodes.take(root)], ["node", "label"])
