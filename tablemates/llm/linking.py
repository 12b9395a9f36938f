"""Build verified links and clusters from candidate buckets, without materializing all pairs in a bucket.

A ``node`` represents one distinct text. ``members`` has one row of ``bucket``, ``node`` and ``n_bytes`` per
bucket membership, and ``payloads`` has each node's ``payload`` of that many bytes. Nodes are partitioned
into blocks of bounded size, and a task processes a tile of one or two blocks. It compares only nodes that share
a bucket and are not yet connected, so a group of n near duplicates costs about n comparisons.

``label_within_blocks`` connects most of every group in one pass. ``find_remaining_links`` then considers every
pair of differently labelled nodes that share a bucket, so that no link is missed.
"""

import math
from collections.abc import Callable, Iterator
from enum import Enum, auto
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemates.llm.batches import to_flat_view, row_sums
from tablemates.scaling.components import connected_components, relabel
from tablemates.scaling.joins import skew_join, with_group_aggregates
from tablemates.scaling.lineage import Scratch
from tablemates.scaling.tasks import group_for_arrow
from tablemates.session import max_group_rows

# Takes a task's payloads and returns a function that maps two arrays of row indices to a mask of matching pairs.
Comparer = Callable[[pa.Array], Callable[[np.ndarray, np.ndarray], np.ndarray]]
# Either a stored payload table, or a function that builds one from a single-column DataFrame of the required nodes.
Payloads = DataFrame | Callable[[DataFrame], DataFrame]

BLOCK_ROWS = 512
BLOCK_BYTES = 2 << 20
_MAX_ROWS_PER_BATCH = 64
_EASY_FAILURES_PER_ROW = 4
_LIKELIEST_PARTNERS = 8
# Average load factor of a shared block. Small groups share blocks, as one UDF call each would be mostly overhead.
_SHARED_BLOCK_LOAD = 1 / 16


class LinkSearchMode(Enum):
    """Which links a task searches for."""

    EASY_LINKS = auto()
    CONNECTING_LINKS = auto()
    EVERY_LINK = auto()


class SetOverlaps:
    """Computes intersection sizes between one set and every set in an Arrow list array."""

    def __init__(self, sets: pa.Array):
        values, self._offsets = to_flat_view(sets)
        encoded = pa.array(values).dictionary_encode()
        self._codes = encoded.indices.to_numpy().astype(np.intp)
        self._n_values = len(encoded.dictionary)
        self.sizes = np.diff(self._offsets)

    def of(self, row: int) -> np.ndarray:
        """Return the size of each set's intersection with the set at index ``row``."""
        is_member = np.zeros(self._n_values, bool)
        is_member[self._codes[self._offsets[row] : self._offsets[row + 1]]] = True
        return row_sums(is_member[self._codes], self._offsets)


def label_within_blocks(
    members: DataFrame, payloads: Payloads, comparer: Comparer
) -> DataFrame:
    """Return rows of ``node`` and ``label``, where nodes with the same label are connected by verified links.

    Nodes are only compared within a block, and a block with many mismatches is deferred. When a group spans several
    blocks, the lowest nodes of some of its buckets are replicated to all of them; a single one might be an outlier.
    """
    with Scratch() as scratch:
        nodes = _assign_blocks(members.withColumn("label", F.col("node")), scratch)
        assignments = nodes.select(
            F.explode(F.array("node", "home", "second_home")).alias("node"), "block"
        ).distinct()
        tiled_nodes = skew_join(assignments, nodes.drop("block"), "node").withColumn(
            "tile", F.array("block", "block")
        )
        return connected_components(
            _compare_in_tiles(
                tiled_nodes, nodes, payloads, comparer, LinkSearchMode.EASY_LINKS
            )
        )


def find_remaining_links(
    members: DataFrame,
    payloads: Payloads,
    comparer: Comparer,
    scratch: Scratch,
    every_link: bool = False,
) -> DataFrame:
    """Find links ``(a, b)`` between members whose ``label`` differs.

    Returns enough links to connect them, or each link exactly once if ``every_link`` is set.

    Two blocks are compared only if they share a bucket, and only on the nodes in it. Nodes with a bucket's
    majority label need no comparison with each other, so they are paired only with blocks containing other labels.
    """
    nodes = _assign_blocks(members, scratch)
    memberships = nodes.select("node", "block", F.inline("places"))
    bucket_blocks = memberships.withColumn(
        "in_majority",
        F.explode(F.array_distinct(F.array(F.lit(False), ~F.col("in_majority")))),
    )
    bucket_blocks = bucket_blocks.groupBy("bucket", "in_majority").agg(
        F.sort_array(F.collect_set("block")).alias("blocks")
    )
    target_blocks = skew_join(
        memberships, bucket_blocks, ["bucket", "in_majority"]
    ).groupBy("node")
    target_blocks = target_blocks.agg(
        F.array_distinct(F.flatten(F.collect_set("blocks"))).alias("blocks")
    )
    tiles = F.transform("blocks", lambda other: F.sort_array(F.array("block", other)))
    tiled_nodes = skew_join(nodes, target_blocks, "node").withColumn(
        "tile", F.explode(tiles)
    )
    mode = LinkSearchMode.EVERY_LINK if every_link else LinkSearchMode.CONNECTING_LINKS
    return _compare_in_tiles(tiled_nodes, nodes, payloads, comparer, mode)


def with_classes(
    df: DataFrame, labels: DataFrame, links: DataFrame, output_col: str
) -> DataFrame:
    """Add a cluster id to rows of ``doc_id`` and ``node``: the lowest ``doc_id`` connected by ``labels`` and ``links``.

    ``is_first`` flags the rows with that id. If the id has several texts in the cluster, only one text is flagged.
    """
    components = connected_components(links.union(labels.toDF("a", "b")))
    labelled = relabel(df.withColumn("label", F.col("node")), "label", components)
    sort_key = F.struct(F.isnull("doc_id").alias("has_no_id"), "doc_id", "node")
    clustered = with_group_aggregates(labelled, "label", F.min(sort_key).alias("first"))
    return clustered.withColumns(
        {output_col: F.col("first.doc_id"), "is_first": sort_key == F.col("first")}
    ).drop("label", "first")


def _assign_blocks(members: DataFrame, scratch: Scratch) -> DataFrame:
    """Assign a ``home`` and a ``block`` to each node that shares a bucket with another label.

    Returns one row per node, with those buckets in ``places``. ``home`` is the lowest node across those buckets,
    so near duplicates usually share it. When such a group needs several blocks, nodes that have the majority
    label in all their buckets are partitioned separately from the rest.
    """
    label_counts = members.groupBy("bucket", "label").agg(
        F.count("*").alias("nodes"), F.min("node").alias("first")
    )
    buckets = label_counts.groupBy("bucket").agg(
        F.max(F.struct("nodes", "label"))["label"].alias("majority"),
        F.min("first").alias("first"),
        F.count("*").alias("labels"),
    )
    membership = F.struct(
        "bucket", (F.col("label") == F.col("majority")).alias("in_majority")
    )
    nodes = scratch.write(
        skew_join(members, buckets.filter("labels > 1"), "bucket")
        .groupBy("node", "label", "n_bytes")
        .agg(
            F.min("first").alias("home"),
            F.max("first").alias("second_home"),
            F.collect_set(membership).alias("places"),
        )
        .withColumn("leads", F.array_min("places.in_majority"))
    )
    block_rows = min(BLOCK_ROWS, max_group_rows(members.sparkSession))
    load = F.least(
        F.greatest(F.col("n_bytes") / BLOCK_BYTES, F.lit(1 / block_rows)), F.lit(1.0)
    ).cast("decimal(9, 8)")
    load_totals = F.sum(load).alias("load"), F.sum(
        F.when(F.col("leads"), load).otherwise(0)
    ).alias("leading")
    n_blocks = F.ceil(
        F.when(F.col("leads"), F.col("leading")).otherwise(
            F.col("load") - F.col("leading")
        )
    )
    salt = F.when(
        F.col("load") > 1,
        F.struct("leads", F.pmod(F.xxhash64("node"), n_blocks.cast("long"))),
    )
    n_shared_blocks = math.ceil(
        float(nodes.agg(F.sum(load)).first()[0] or 1) / _SHARED_BLOCK_LOAD
    )
    shared_block = F.when(
        F.col("load") <= _SHARED_BLOCK_LOAD,
        F.pmod(F.xxhash64("home"), F.lit(n_shared_blocks)),
    )
    block = F.coalesce(shared_block, F.xxhash64("home", salt))
    assigned_nodes = with_group_aggregates(nodes, "home", *load_totals).withColumn(
        "block", block
    )
    return scratch.write(
        assigned_nodes.drop("n_bytes", "leads", "load", "leading"), replaces=nodes
    )


def _resolve_payloads(nodes: DataFrame, payloads: Payloads) -> DataFrame:
    return (
        payloads if isinstance(payloads, DataFrame) else payloads(nodes.select("node"))
    )


def _compare_in_tiles(
    tiled_nodes: DataFrame,
    nodes: DataFrame,
    payloads: Payloads,
    comparer: Comparer,
    mode: LinkSearchMode,
) -> DataFrame:
    def compare_tile(tile: pa.Table) -> pa.Table:
        # Start with the node in the most buckets: it best represents its group and links to most of it.
        return _link_tile(
            tile.sort_by([("n_buckets", "descending"), ("node", "ascending")]),
            comparer,
            mode,
        )

    assignments = tiled_nodes.selectExpr(
        "tile", "block", "node", "label", "places.bucket", "size(places) AS n_buckets"
    )
    node_payloads = _resolve_payloads(nodes, payloads).select("node", "payload")
    # A payload function has just grouped by node, and a plain join reuses that shuffle. Skew is limited
    # here, as a node has at most one row per block.
    joined = (
        skew_join(assignments, node_payloads, "node")
        if isinstance(payloads, DataFrame)
        else assignments.join(node_payloads, "node")
    )
    return group_for_arrow(joined, ["tile"]).applyInArrow(
        compare_tile, "a long, b long"
    )


def _link_tile(tile: pa.Table, comparer: Comparer, mode: LinkSearchMode) -> pa.Table:
    """Compare each row in turn with the pending rows, until all pending rows have the same label."""
    nodes = tile["node"].to_numpy()
    blocks = tile["block"].to_numpy()
    labels = np.unique(tile["label"], return_inverse=True)[1]
    is_pending = np.ones(len(nodes), bool)
    overlaps = SetOverlaps(tile["bucket"].combine_chunks())
    are_linked = comparer(tile["payload"].combine_chunks())
    is_single_block = len(set(tile["tile"][0].as_py())) == 1

    def iter_candidate_pairs() -> Iterator[np.ndarray]:
        while (
            is_minority := is_pending
            & (labels != np.bincount(labels, is_pending).argmax())
        ).any():
            is_pending[row := is_minority.argmax()] = False
            is_candidate = (
                is_pending
                & (labels != labels[row])
                & (is_single_block | (blocks != blocks[row]))
            )
            if is_candidate.any() and len(
                others := np.flatnonzero(n_shared := is_candidate * overlaps.of(row))
            ):
                yield np.column_stack(
                    [
                        np.full_like(others, row),
                        others[np.argsort(-n_shared[others], kind="stable")],
                    ]
                )

    def verify_and_link(pairs: np.ndarray) -> np.ndarray:
        pairs = pairs[labels[pairs[:, 0]] != labels[pairs[:, 1]]]
        is_match = are_linked(*pairs.T) if len(pairs) else np.empty(0, bool)
        for row, other in pairs[is_match].tolist():
            if labels[row] != labels[other]:
                links.append((row, other))
                if mode is not LinkSearchMode.EVERY_LINK:
                    labels[labels == labels[other]] = labels[row]
        return is_match

    pairs_by_row = iter_candidate_pairs()
    links = []
    batch_size = 1
    mismatch_budget = (
        _EASY_FAILURES_PER_ROW * len(nodes)
        if mode is LinkSearchMode.EASY_LINKS
        else math.inf
    )
    while mismatch_budget > 0 and (batch := list(islice(pairs_by_row, batch_size))):
        # Links make later comparisons redundant, so compare the candidates that share the most buckets first, and
        # grow the batch size only while most comparisons are mismatches.
        tiers = slice(_LIKELIEST_PARTNERS), slice(_LIKELIEST_PARTNERS, None)
        is_match = np.concatenate(
            [
                verify_and_link(np.concatenate([pairs[tier] for pairs in batch]))
                for tier in tiers
            ]
        )
        batch_size = (
            min(4 * batch_size, _MAX_ROWS_PER_BATCH) if is_match.mean() < 0.5 else 1
        )
        mismatch_budget -= np.count_nonzero(~is_match)
    endpoints = nodes[np.array(links, np.intp).reshape(-1, 2)]
    return pa.table({"a": endpoints[:, 0], "b": endpoints[:, 1]})
