"""Exact Jaccard similarity self-join on word shingles using PartEnum signatures.

Similar sets differ in few shingles. Shingles are hash-partitioned into groups and each group into parts. A
signature encodes a set's shingles in one subset of a group's parts (Arasu, Ganti and Kaushik, "Efficient
exact set-similarity joins", VLDB 2006). Each size band has enough groups to guarantee that similar sets share
at least one signature. Four optimizations reduce the work without introducing false negatives:

- Texts with too many shingles found in no other text cannot match, so they get no signatures.
- A text is pruned from a bucket if its maximum possible overlap is too small for even the best candidate there.
  This avoids comparing pages that fill the same template with unique content.
- Each set has more signatures than the guarantee requires, so its empty and most frequent ones are dropped.
  This prevents boilerplate from generating candidates.
- A first pass clusters near-duplicates on a few signatures. Only the remaining links need all signatures.

Texts and shingles are compared by 64-bit hashes.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablemates.llm.batches import (
    to_list_array,
    to_flat_view,
    map_slices,
    lengths_to_offsets,
    splitmix64,
    limit_batch_bytes,
)
from tablemates.llm.columns import text_key, sanitized_text
from tablemates.llm.linking import (
    SetOverlaps,
    label_within_blocks,
    find_remaining_links,
    with_classes,
)
from tablemates.llm.shingles import shared_shingle_counts, shingle_sets
from tablemates.llm.sieve import filter_by_keys, prefilter_by_keys
from tablemates.scaling.components import relabel
from tablemates.scaling.joins import skew_join
from tablemates.scaling.lineage import Scratch, write_scratch_table

# Band b covers the set sizes below 2 ** b that are not covered by a lower band.
FIRST_BAND = 5
# Multiplier on the minimum group count that guarantees a shared signature, plus extra groups for very small sets.
GROUP_SURPLUS, EXTRA_GROUPS = 1.5, 32
QUICK_SIGNATURES = 8
_SHINGLES_PER_SLICE = 1 << 19
_SIGNED_BANDS = "array<struct<spare:long,buckets:array<long>>>"


@dataclass(frozen=True)
class PartEnum:
    """PartEnum signature scheme for shingles of ``shingle_words`` words.

    Two sets match if their Jaccard similarity is at least ``threshold_pct`` percent. Each group has ``parts``
    parts and one signature for every way of omitting ``left_out`` of them. These two settings do not affect the
    result. Thresholds below about 65 are still exact but generate many candidates.
    """

    threshold_pct: int = 75
    shingle_words: int = 5
    parts: int = 3
    left_out: int = 1

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold_pct <= 100
            and self.shingle_words > 0
            and 0 <= self.left_out < self.parts
        ):
            raise ValueError(f"Impossible settings: {self}")

    def bands(self, size: int) -> range:
        """Return the size bands of a set and its possible smaller matches. Pairs are found in the smaller set's band."""
        min_size = -(-size * self.threshold_pct // 100)
        return range(
            max(min_size.bit_length(), FIRST_BAND),
            max(size.bit_length(), FIRST_BAND) + 1,
        )

    def max_difference(self, size: int) -> int:
        """Return the maximum symmetric difference of two matching sets when one has at most ``size`` shingles."""
        return size * (100 - self.threshold_pct) // self.threshold_pct

    def may_link(
        self,
        size: Column,
        n_unshared: Column,
        other_size: Column,
        other_unshared: Column,
    ) -> Column:
        """Return false if a set cannot match any set whose counts are at least ``other_size`` and ``other_unshared``."""
        max_overlap = size - n_unshared
        return 100 * max_overlap >= self.threshold_pct * F.greatest(
            size + other_unshared, other_size + n_unshared
        )

    def signatures(self, shingles: np.ndarray, band: int) -> tuple[np.ndarray, int]:
        """Return a set's signatures in one band and the number that can be safely pruned."""
        max_size = 2**band - 1
        n_groups = (
            math.ceil(
                GROUP_SURPLUS
                * (self.max_difference(max_size) + 1)
                / (self.left_out + 1)
            )
            + EXTRA_GROUPS
        )
        part_hashes = np.zeros((n_groups, self.parts), np.uint64)
        np.add.at(
            part_hashes.ravel(), (shingles % part_hashes.size).astype(np.intp), shingles
        )
        subset_hashes = (
            part_hashes[
                :, list(combinations(range(self.parts), self.parts - self.left_out))
            ]
            .sum(axis=2)
            .ravel()
        )
        keys = (
            subset_hashes
            + splitmix64(np.arange(len(subset_hashes), dtype=np.uint64) + (band << 48))
        ).view(np.int64)
        # To miss all non-empty signatures in a group, a set must differ in all non-empty parts or in left_out + 1 parts.
        min_diffs_to_miss = int(
            np.minimum(np.count_nonzero(part_hashes, axis=1), self.left_out + 1).sum()
        )
        n_prunable = (
            min_diffs_to_miss - self.max_difference(min(len(shingles), max_size)) - 1
        )
        return (keys[subset_hashes != 0], n_prunable) if n_prunable >= 0 else (keys, 0)

    def comparer(
        self, sets: pa.Array
    ) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        """Return a function that checks the exact Jaccard similarity of pairs of ``sets`` against the threshold."""
        overlaps = SetOverlaps(sets)

        def meets_threshold(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            rows, inverse = np.unique(left, return_inverse=True)
            n_common = np.array([overlaps.of(row) for row in rows])[inverse, right]
            return 100 * n_common >= self.threshold_pct * (
                overlaps.sizes[left] + overlaps.sizes[right] - n_common
            )

        return meets_threshold


def jaccard_components(docs: DataFrame, scheme: PartEnum = PartEnum()) -> DataFrame:
    """Cluster documents into connected components by Jaccard similarity.

    Returns one row per input row with ``doc_id``, ``text_key``, ``n_shingles``, ``component_id`` and ``is_first``.
    ``component_id`` is the minimum ``doc_id`` in the component, including the row's own. The threshold is inclusive.

    Null or blank texts have no shingles and never match. Duplicate rows are handled like any other duplicate text,
    null ids are ignored when taking the minimum, empty input yields empty output, and other columns are not read.
    Texts are never split, so a task needs memory for a few dozen times the longest text.
    """
    with Scratch() as scratch, limit_batch_bytes(docs.sparkSession):
        rows, sets = _build_candidate_sets(docs, scheme, scratch)
        first_pass_members = scratch.write(
            _compute_signatures(sets, scheme, QUICK_SIGNATURES).select(
                "bucket", "node", "n_bytes"
            )
        )
        labels = label_within_blocks(first_pass_members, sets, scheme.comparer)
        members = _prune_signatures(relabel(sets, "label", labels), scheme, scratch)
        clustered = with_classes(
            rows,
            labels,
            find_remaining_links(members, sets, scheme.comparer, scratch),
            "lowest_id",
        )
        return write_scratch_table(
            clustered.selectExpr(
                "doc_id",
                "node AS text_key",
                "n_shingles",
                "if(n_shingles > 0, lowest_id, doc_id) AS component_id",
                "is_first OR n_shingles = 0 AS is_first",
            )
        )


def jaccard_pairs(
    docs: DataFrame, scheme: PartEnum = PartEnum()
) -> tuple[DataFrame, DataFrame]:
    """Return all matching pairs of distinct texts and a document-to-text mapping.

    Each text is identified by ``text_id``, the minimum ``doc_id`` with that text. The first DataFrame has
    ``text_id_a`` and ``text_id_b``, with the lower id first. The second has one row per input row with ``doc_id``,
    ``text_id`` and ``n_links``, the number of other rows it matches. Unlike ``jaccard_components``, this is
    quadratic in the size of a near-duplicate cluster.
    """
    with Scratch() as scratch, limit_batch_bytes(docs.sparkSession):
        rows, sets = _build_candidate_sets(docs, scheme, scratch)
        members = _prune_signatures(sets, scheme, scratch)
        links = scratch.write(
            find_remaining_links(
                members, sets, scheme.comparer, scratch, every_link=True
            )
        )
        texts = rows.groupBy("node").agg(
            F.min("doc_id").alias("text_id"), F.count("*").alias("copies")
        )
        directed_edges = links.union(links.select("b", "a")).toDF("node", "other")
        directed_edges = skew_join(
            directed_edges, texts.toDF("other", "other_id", "other_copies"), "other"
        )
        pairs = skew_join(
            directed_edges.filter("node < other"), texts, "node"
        ).selectExpr(
            "least(text_id, other_id) AS text_id_a",
            "greatest(text_id, other_id) AS text_id_b",
        )
        match_counts = directed_edges.groupBy("node").agg(
            F.sum("other_copies").alias("partners")
        )
        membership = skew_join(
            rows, skew_join(texts, match_counts, "node", "left"), "node"
        ).selectExpr(
            "doc_id",
            "text_id",
            "if(n_shingles > 0, copies - 1 + coalesce(partners, 0), 0) AS n_links",
        )
        return write_scratch_table(pairs), write_scratch_table(membership)


def drop_near_duplicates(docs: DataFrame, scheme: PartEnum = PartEnum()) -> DataFrame:
    """Keep the row with the minimum ``doc_id`` in each of the ``jaccard_components``, preserving all columns.

    If several rows share that id and text, an arbitrary one is kept.
    """
    join_key = F.struct("doc_id", text_key().alias("text_key"))
    key_counts = (
        jaccard_components(docs, scheme)
        .groupBy(F.struct("doc_id", "text_key").alias("key"), "is_first")
        .count()
    )
    duplicate_keys = write_scratch_table(key_counts.filter("count > 1 OR NOT is_first"))
    unique_docs = docs.join(
        duplicate_keys, join_key.eqNullSafe(duplicate_keys["key"]), "left_anti"
    )
    if (tied_keys := duplicate_keys.filter("is_first").select("key")).isEmpty():
        return unique_docs
    return unique_docs.union(
        filter_by_keys(docs, join_key, tied_keys).dropDuplicates(["doc_id", "text"])
    )


def _build_candidate_sets(
    docs: DataFrame, scheme: PartEnum, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``node`` and shingle count, plus the shingle sets of nodes with enough overlap to match."""
    width, text = scheme.shingle_words, F.col("text")

    def count_shingles(texts: pa.Array) -> pa.Array:
        return pa.array(np.diff(shingle_sets(texts, width)[1]))

    def list_shingles(texts: pa.Array) -> pa.Array:
        shingles, offsets = shingle_sets(texts, width)
        return to_list_array(shingles.view(np.int64), offsets)

    texts = docs.select(
        "doc_id", text_key().alias("node"), sanitized_text().alias("text")
    )
    n_shingles = map_slices(text, lambda: count_shingles, "long")
    rows = scratch.write(texts.select("doc_id", "node", n_shingles.alias("n_shingles")))
    shared_counts = shared_shingle_counts(
        texts.drop("doc_id"), width, rows.agg(F.sum("n_shingles")).first()[0] or 0
    )
    eligible_nodes = skew_join(
        rows.select("node", "n_shingles").distinct(), shared_counts, "node"
    )
    eligible_nodes = eligible_nodes.filter(
        100 * F.col("n_shared") >= scheme.threshold_pct * F.col("n_shingles")
    )
    eligible_nodes = scratch.write(
        eligible_nodes.selectExpr(
            "node", "n_shingles", "greatest(n_shingles - n_shared, 0) AS n_own"
        )
    )
    candidates = prefilter_by_keys(
        texts.drop("doc_id"), F.col("node"), eligible_nodes.select("node")
    ).dropDuplicates(["node"])
    sets = (
        candidates.join(eligible_nodes, "node")
        .select(
            *eligible_nodes.columns,
            map_slices(text, lambda: list_shingles, "array<long>").alias("payload"),
        )
        .withColumns({"label": F.col("node"), "n_bytes": 8 * F.col("n_shingles")})
    )
    return rows, scratch.write(sets)


def _compute_signatures(
    sets: DataFrame, scheme: PartEnum, lowest: int | None = None
) -> DataFrame:
    """Return one row per set, band and signature, with the signature in ``bucket``.

    If ``lowest`` is set, keep only that many of the smallest signatures per set and band.
    """

    def compute_batch(payloads: pa.Array) -> pa.Array:
        shingles, offsets = to_flat_view(payloads)
        rows = [
            shingles[start:end].view(np.uint64)
            for start, end in pairwise(offsets.tolist())
        ]
        keys, n_prunable = zip(
            *(
                scheme.signatures(row, band)
                for row in rows
                for band in scheme.bands(len(row))
            )
        )
        keys = [np.sort(band_keys)[:lowest] for band_keys in keys] if lowest else keys
        buckets = to_list_array(
            np.concatenate(keys), lengths_to_offsets([*map(len, keys)])
        )
        bands = pa.StructArray.from_arrays(
            [pa.array(n_prunable), buckets], ["spare", "buckets"]
        )
        return to_list_array(
            bands, lengths_to_offsets([len(scheme.bands(len(row))) for row in rows])
        )

    bands = map_slices(
        F.col("payload"), lambda: compute_batch, _SIGNED_BANDS, _SHINGLES_PER_SLICE
    )
    metadata_cols = sets.drop("payload").columns
    by_band = sets.select(*metadata_cols, bands.alias("bands")).select(
        *metadata_cols, F.posexplode("bands").alias("band", "signed")
    )
    return (
        by_band.select(*metadata_cols, "band", "signed.*")
        .withColumn("bucket", F.explode("buckets"))
        .drop("buckets")
    )


def _prune_signatures(sets: DataFrame, scheme: PartEnum, scratch: Scratch) -> DataFrame:
    """Keep signatures shared across labels, dropping up to ``spare`` of the most frequent per set and band.

    All sets use the same global ordering, so two matching sets both keep their rarest shared signature.
    """
    signatures = _compute_signatures(sets, scheme)
    has_multiple_labels = F.min("label") < F.max("label")
    min_aggs = F.min("n_shingles").alias("least_size"), F.min("n_own").alias(
        "least_own"
    )
    bucket_stats = signatures.groupBy("bucket").agg(
        F.count("*").alias("holders"), has_multiple_labels.alias("mixed"), *min_aggs
    )
    shared_buckets = scratch.write(bucket_stats.filter("mixed").drop("mixed"))
    members = skew_join(
        prefilter_by_keys(signatures, F.col("bucket"), shared_buckets.select("bucket")),
        shared_buckets,
        "bucket",
    )
    frequency_rank = F.row_number().over(
        Window.partitionBy("node", "band").orderBy(F.desc("holders"), "bucket")
    )
    may_link = scheme.may_link(
        *map(F.col, ["n_shingles", "n_own", "least_size", "least_own"])
    )
    retained_members = (
        members.filter(may_link)
        .withColumn("place", frequency_rank)
        .filter("place > spare")
    )
    return scratch.write(retained_members.select("bucket", "node", "label", "n_bytes"))
