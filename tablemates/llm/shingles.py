"""Hash word shingles to 64 bits and count how many of each text's shingles also occur in other texts."""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tablemates.llm.batches import (
    FlatView,
    lengths_to_offsets,
    offsets_to_row_indices,
    run_starts,
    splitmix64,
    iter_slices,
    window_hashes,
    word_hashes,
)
from tablemates.scaling.tasks import group_for_arrow
from tablemates.session import shuffle_partitions

SHINGLES_PER_SHARD = 2_500_000
_POSTING_SLICE_BYTES = 4 << 20
# Sentinel owner for a shingle that occurs in multiple texts.
_MULTIPLE_OWNERS = np.iinfo(np.int64).min


def shingle_sets(texts: pa.Array, width: int) -> FlatView:
    """Return the hashes of each text's distinct ``width``-word shingles, after ASCII lowercasing.

    A text with fewer than ``width`` words has one shingle, and a text with no words has none.
    """
    words, offsets = word_hashes(pc.ascii_lower(texts))
    hashes = splitmix64(window_hashes(words, width))
    sets = []
    for start, end in pairwise(offsets.tolist()):
        if end - start >= width:
            sorted_hashes = np.sort(hashes[start : end - width + 1])
            sets.append(sorted_hashes[run_starts(sorted_hashes)])
        else:
            sets.append(
                splitmix64(window_hashes(words[start:end], max(end - start, 1)))
            )
    return np.concatenate(sets), lengths_to_offsets([*map(len, sets)])


def shared_shingle_counts(texts: DataFrame, width: int, n_shingles: int) -> DataFrame:
    """Return ``n_shared``, an upper bound on the number of shingles each node shares with other nodes.

    The input has ``node`` and ``text`` columns. The bound is exact except for rare hash collisions and nodes with
    multiple rows. Nodes with no shared shingles are omitted. Shingles are deduplicated within each slice of texts
    and shuffled to shards as packed arrays, so a passage that occurs in every document does not create a hot key.
    The shard count scales with the corpus's ``n_shingles``. Each shard's partial counts are then packed in the
    same way and shuffled by node.
    """
    n_shards = max(
        shuffle_partitions(texts.sparkSession),
        math.ceil(n_shingles / SHINGLES_PER_SHARD),
    )

    def count_shard(shard: pa.Table) -> pa.Table:
        return _count_shard(shard, n_shards)

    postings = texts.mapInArrow(
        partial(_emit_shingle_postings, width=width, n_shards=n_shards),
        "shard long, shingles binary, owners binary, tally binary",
    )
    partial_counts = group_for_arrow(postings, ["shard"]).applyInArrow(
        count_shard, "shard long, tally binary"
    )
    return group_for_arrow(partial_counts, ["shard"]).applyInArrow(
        _sum_partial_counts, "node long, n_shared long"
    )


def _emit_shingle_postings(
    batches: Iterator[pa.RecordBatch], width: int, n_shards: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row per slice and shard, containing the distinct shingles and their owners.

    One row per slice also carries the slice's partial counts in ``tally``.
    """
    for batch in batches:
        for rows in iter_slices(batch["text"], _POSTING_SLICE_BYTES):
            shingles, offsets = shingle_sets(batch["text"][rows], width)
            if not len(shingles):
                continue
            shingles, owners, partial_counts = _merge_owners(
                shingles,
                batch["node"][rows].to_numpy()[offsets_to_row_indices(offsets)],
            )
            # The high 32 bits select the shard and the low 32 bits are shuffled. Sorting by owner improves compression.
            shards = ((shingles >> 32) * n_shards >> 32).astype(np.int64)
            order, starts = np.argsort(shards << 32 | owners & 0xFFFFFFFF), run_starts(
                shards
            )
            packed_counts = [b""] * len(starts)
            packed_counts[int(shingles[0]) % len(starts)] = partial_counts.tobytes()
            packed = {
                "shard": shards[starts],
                "shingles": [
                    part.tobytes()
                    for part in np.split(shingles[order].astype(np.uint32), starts[1:])
                ],
                "owners": [
                    part.tobytes() for part in np.split(owners[order], starts[1:])
                ],
                "tally": packed_counts,
            }
            yield pa.record_batch(packed)


def _count_shard(shard: pa.Table, n_shards: int) -> pa.Table:
    *_, partial_counts = _merge_owners(
        _unpack(shard["shingles"], np.uint32), _unpack(shard["owners"], np.int64)
    )
    partial_counts = np.concatenate(
        [partial_counts, _unpack(shard["tally"], np.int64).reshape(-1, 2)]
    )
    partial_counts = partial_counts[np.argsort(partial_counts[:, 0] % n_shards)]
    starts = run_starts(target_shards := partial_counts[:, 0] % n_shards)
    packed = [part.tobytes() for part in np.split(partial_counts, starts)[1:]]
    return pa.table(
        {"shard": target_shards[starts], "tally": pa.array(packed, pa.binary())}
    )


def _sum_partial_counts(shard: pa.Table) -> pa.Table:
    nodes, counts = _unpack(shard["tally"], np.int64).reshape(-1, 2).T
    unique_nodes, node_indices = np.unique(nodes, return_inverse=True)
    return pa.table(
        {
            "node": unique_nodes,
            "n_shared": np.bincount(node_indices, counts).astype(np.int64),
        }
    )


def _unpack(packed: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.concatenate([np.frombuffer(part.as_buffer(), dtype) for part in packed])


def _merge_owners(
    shingles: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Deduplicate shingles, assigning shared ones to ``_MULTIPLE_OWNERS``.

    Return the sorted distinct shingles, their owners, and rows of (owner, shared shingle count).
    """
    order = np.argsort(shingles)
    shingles, owners = shingles[order], owners[order]
    duplicates = np.flatnonzero(shingles[1:] == shingles[:-1]) + 1
    shared_shingles = shingles[duplicates[owners[duplicates] != owners[duplicates - 1]]]
    shared_shingles = shared_shingles[run_starts(shared_shingles)]
    # Each shared shingle is a contiguous range of the sorted array, marked by +1 and -1 in a difference array.
    deltas = np.zeros(len(shingles) + 1, np.int8)
    deltas[np.searchsorted(shingles, shared_shingles, "left")] += 1
    deltas[np.searchsorted(shingles, shared_shingles, "right")] -= 1
    is_shared = np.cumsum(deltas[:-1], dtype=np.int8) > 0
    partial_counts = np.column_stack(
        np.unique(owners[is_shared & (owners != _MULTIPLE_OWNERS)], return_counts=True)
    )
    owners[is_shared] = _MULTIPLE_OWNERS
    return (
        np.delete(shingles, duplicates),
        np.delete(owners, duplicates),
        partial_counts,
    )
