"""Embed edit distance into Hamming distance and cluster near-duplicate texts.

The CGK embedding is a random walk over a text. At each step, the walk emits the character at its cursor, and a
random bit that depends only on the step and that character decides whether the cursor advances. Walks over two
texts quickly realign after an edit and emit the same output from then on (Chakraborty, Goldenberg and Koucký,
STOC 2016). A fingerprint samples the output of several walks. Texts that match on an entire LSH band of samples
become candidate pairs, which are verified by exact edit distance (Zhang and Zhang, KDD 2017).

Bands from full-text walks only match very similar texts. Pairs with long insertions or many edits are found
through the short walks that ``anchors`` starts throughout each text, which are sampled in the same pass.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tablemates.llm.anchors import PARTS, AnchoredWalkSketcher
from tablemates.llm.banding import merge_saturated_buckets, find_shared_bands
from tablemates.llm.batches import (
    FlatView,
    code_points,
    map_slices,
    lengths_to_offsets,
    splitmix64,
    iter_slices,
    limit_batch_bytes,
    utf8_bytes,
)
from tablemates.llm.columns import text_key, sanitized_text, with_fields
from tablemates.llm.edit_distance import EditDistanceChecker
from tablemates.llm.linking import (
    label_within_blocks,
    find_remaining_links,
    with_classes,
)
from tablemates.llm.sieve import prefilter_by_keys, anti_prefilter_by_keys
from tablemates.scaling.components import relabel
from tablemates.scaling.lineage import Scratch, write_scratch_table

# Each sample is a SAMPLE_BYTES-byte hash of the last SAMPLE_CHARS characters emitted by the walk.
SAMPLE_BYTES, SAMPLE_CHARS = 2, 4
# Walks are vectorized across a batch, so larger batches amortize the per-step overhead.
BATCH_BYTES = 19 << 20
# Sentinel scale that distinguishes the full-text fingerprint from the sketches produced by ``anchors``.
WHOLE_WALKS = -1
# Bands per sketch in the first pass, which finds most links. The second pass uses all bands to find the rest.
QUICK_BANDS = 12
_TEXTS_AT_ONCE, _CHARS_AT_ONCE = 1024, 96
_SKETCH = pa.struct({"scale": pa.int32(), "samples": pa.binary()})
_SKETCHED = pa.struct({"fingerprint": pa.binary(), "sketches": pa.list_(_SKETCH)})


@dataclass(frozen=True)
class EditEmbedding:
    """CGK embedding configuration. Fingerprints are only comparable if computed with the same settings."""

    walks: int = 8
    bands_per_walk: int = 4
    samples_per_band: int = 4
    seed: int = 0

    @property
    def n_samples(self) -> int:
        """The number of samples in a fingerprint."""
        return self.walks * self.bands_per_walk * self.samples_per_band

    def fingerprint(self, text: Column) -> Column:
        """Compute the binary fingerprint of a non-null text."""
        return map_slices(text, lambda: self._embed, "binary", 5 * BATCH_BYTES // 4)

    def likeness(self, first: Column, second: Column) -> Column:
        """Return the fraction of matching fingerprint samples: 1 for identical texts, near 0 for unrelated ones."""

        def compare(left: pa.Array, right: pa.Array) -> pa.Array:
            a, b = (
                utf8_bytes(side)[0].view(f"<u{SAMPLE_BYTES}") for side in (left, right)
            )
            return pa.array((a == b).reshape(len(left), self.n_samples).mean(axis=1))

        placeholder = F.lit(bytes(self.n_samples * SAMPLE_BYTES))
        similarity = F.arrow_udf(compare, "double")(
            F.coalesce(first, placeholder), F.coalesce(second, placeholder)
        )
        return F.when(first.isNotNull() & second.isNotNull(), similarity)

    def bands(self, samples: np.ndarray) -> np.ndarray:
        """Hash each row of samples into one key per LSH band."""
        by_band = samples.reshape(len(samples), -1, self.samples_per_band)
        keys = ~np.arange(by_band.shape[1], dtype=np.uint64)
        for sample_idx in range(self.samples_per_band):
            keys = splitmix64(keys) + by_band[:, :, sample_idx]
        return splitmix64(keys)

    def _embed(self, texts: pa.Array) -> pa.Array:
        return _pack_samples(self.samples(*text_symbols(texts)))

    def samples(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute one row of fingerprint samples per text from the output of ``text_symbols``."""
        longest_first = np.argsort(-np.diff(offsets), kind="stable")[
            : np.count_nonzero(np.diff(offsets))
        ]
        samples = np.zeros((len(offsets) - 1, self.n_samples), f"<u{SAMPLE_BYTES}")
        for chunk_start in range(0, len(longest_first), _TEXTS_AT_ONCE):
            rows = longest_first[chunk_start : chunk_start + _TEXTS_AT_ONCE]
            starts = offsets[rows]
            lengths = offsets[rows + 1] - offsets[rows]
            steps = self._sampled_steps(lengths)
            # A walk that runs past the end of its text keeps emitting the last character.
            positions = np.minimum(
                self._walk(symbols, starts, lengths, steps), lengths[:, None] - 1
            )
            hashes = steps.astype(np.uint64)
            for lag in range(SAMPLE_CHARS):
                emitted = symbols.take(starts[:, None] + np.maximum(positions - lag, 0))
                hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + emitted.view(
                    np.uint16
                )
            samples[rows] = splitmix64(hashes)
        return samples

    def _walk(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        steps: np.ndarray,
    ) -> np.ndarray:
        """Return the cursor position at each sampled step of each text. Texts must be sorted longest first."""
        target_steps, positions = steps.reshape(
            len(starts) * self.walks, -1
        ), lengths.repeat(self.n_samples)
        steps_taken = np.zeros((len(target_steps), 1), np.int64)
        walk_seeds = splitmix64(
            splitmix64(np.arange(self.walks, dtype=np.uint64)) + np.uint64(self.seed)
        )
        counters = np.tile(walk_seeds.astype(np.uint16), len(starts))
        for chunk_start in range(0, lengths[0], _CHARS_AT_ONCE):
            cursors = (
                starts[lengths > chunk_start]
                + np.arange(chunk_start, chunk_start + _CHARS_AT_ONCE)[:, None]
            )
            chunk = (
                symbols.take(cursors, mode="clip")
                .view(np.uint16)
                .repeat(self.walks, axis=1)
            )
            target_steps, steps_taken, counters = (
                arr[: chunk.shape[1]] for arr in (target_steps, steps_taken, counters)
            )
            cum_steps = _advance_walks(chunk, counters)
            steps_left = target_steps - steps_taken
            reached = np.flatnonzero(
                steps_left.view(np.uint64) < cum_steps[-1, :, None]
            )
            consumed = cum_steps.take(
                reached // target_steps.shape[1], axis=1
            ) <= steps_left.take(reached).astype(np.uint16)
            positions[reached] = chunk_start + consumed.sum(
                axis=0, dtype=np.uint8
            ).astype(np.int64)
            steps_taken += cum_steps[-1, :, None]
        return positions.reshape(steps.shape)

    def _sampled_steps(self, lengths: np.ndarray) -> np.ndarray:
        """Choose a walk step for each text and sample by reservoir sampling with a reservoir of size one.

        The step is uniformly distributed for any walk length and is usually the same for texts of similar length.
        """
        # A walk averages 1.8 steps per character; the extra margin lets slower walks reach the end too.
        max_steps = 9 * lengths[:, None] // 5 + 2 * np.sqrt(lengths[:, None]).astype(
            np.int64
        )
        reservoirs = np.zeros((len(lengths), self.n_samples), np.int64)
        steps = np.zeros(self.n_samples, np.int64)
        rng_state = splitmix64(np.arange(self.n_samples, dtype=np.uint64)) - np.uint64(
            self.seed + 1
        )
        while steps.min() < max_steps.max():
            np.copyto(reservoirs, steps, where=steps < max_steps)
            rng_state = splitmix64(rng_state)
            steps = np.minimum(
                (steps + 1) * 2.0**53 / ((rng_state >> 11) + 1), max_steps.max()
            ).astype(np.int64)
        return reservoirs


def _advance_walks(chunk: np.ndarray, counters: np.ndarray) -> np.ndarray:
    """Advance each walk through its column of ``chunk`` and return the cumulative steps after each character.

    The step ``counters`` are updated in place. Within each run of four steps, two hash bits select the first step
    at which a symbol lets the cursor advance, so the walk can skip directly to it. The few longest texts account
    for most iterations of this loop, so it reuses preallocated buffers.
    """
    cum_steps, current_step, (run_end, advance_step) = (
        np.empty_like(chunk),
        counters,
        np.zeros((2, len(counters)), np.uint16),
    )
    one, run_mask, hash_shift = (np.full_like(counters, value) for value in (1, 3, 14))
    for symbols, out_row in zip(chunk, cum_steps):
        np.multiply(
            np.bitwise_or(current_step, run_mask, run_end), symbols, advance_step
        )
        np.subtract(
            run_end,
            np.right_shift(advance_step, hash_shift, advance_step),
            advance_step,
        )
        current_step = np.add(
            np.maximum(current_step, advance_step, out=advance_step), one, out_row
        )
    cum_steps -= counters
    counters += cum_steps[-1]
    return cum_steps


def with_fingerprints(
    docs: DataFrame, embedding: EditEmbedding = EditEmbedding()
) -> DataFrame:
    """Add a full-text ``fingerprint`` column without a shuffle. Null texts are treated as empty strings."""
    return docs.withColumn("fingerprint", embedding.fingerprint(sanitized_text()))


def edit_classes(
    docs: DataFrame,
    max_edit_share: float = 0.1,
    embedding: EditEmbedding = EditEmbedding(),
) -> DataFrame:
    """Cluster near-duplicate documents by edit distance.

    Returns one row per input row with ``doc_id``, ``text_key``, ``fingerprint`` and ``class_id``, the minimum
    ``doc_id`` in the row's connected component.

    Two texts are linked if they share a band and their edit distance is at most ``max_edit_share`` of the longer
    text's length. There are no false positives, and no pair that shares a band is overlooked. Banding scales with
    the text length and the threshold. It misses a few percent of pairs with the maximum allowed edits at random
    positions, and most pairs of long texts with that many evenly spaced insertions and deletions.

    Null and empty texts are treated as equal and form one class. Duplicate rows are handled like any other
    duplicate text, null ids are ignored when taking the minimum, empty input yields empty output, and other
    columns are not read. Texts are never split, so a task needs memory for about 50 times the longest text.
    """
    if not 0 <= max_edit_share < 1:
        raise ValueError("max_edit_share must be at least 0 and below 1")
    sketcher = AnchoredWalkSketcher(max_edit_share)
    make_checker = partial(EditDistanceChecker, max_edit_share=max_edit_share)

    def hash_bands(scale: int, samples: np.ndarray, band_slice: slice) -> np.ndarray:
        if scale == WHOLE_WALKS:
            return embedding.bands(samples)[:, band_slice]
        return sketcher.bands(
            samples.reshape(len(samples), PARTS, -1), scale, band_slice
        )

    texts = docs.select(
        "doc_id", text_key().alias("node"), sanitized_text().alias("text")
    )
    with Scratch() as scratch:
        with limit_batch_bytes(docs.sparkSession, BATCH_BYTES):
            rows = scratch.write(_compute_sketches(texts, embedding, sketcher))
        duplicate_keys = scratch.write(
            rows.groupBy("node").count().where("count > 1").select("node")
        )
        deduped = _deduplicate_texts(rows, duplicate_keys, scratch)
        members = find_shared_bands(
            _explode_sketches(deduped), hash_bands, scratch, QUICK_BANDS
        )
        labels = label_within_blocks(
            members,
            partial(_build_payloads, texts),
            lambda tile: make_checker(tile).plainly_close,
        )
        members = find_shared_bands(
            _explode_sketches(_colocate_by_label(deduped, labels, scratch)),
            hash_bands,
            scratch,
        )
        members = merge_saturated_buckets(
            members, deduped.select("node", "n_bytes").join(labels, "node"), scratch
        )
        links = scratch.write(
            find_remaining_links(
                members, partial(_build_payloads, texts), make_checker, scratch
            )
        )
        clustered = _with_class_id(
            rows.select("doc_id", "node", "fingerprint"), duplicate_keys, labels, links
        )
        return write_scratch_table(
            clustered.select(
                "doc_id", F.col("node").alias("text_key"), "fingerprint", "class_id"
            )
        )


def _compute_sketches(
    texts: DataFrame, embedding: EditEmbedding, sketcher: AnchoredWalkSketcher
) -> DataFrame:
    """Replace the ``text`` column with ``n_bytes``, ``fingerprint`` and the anchored-walk ``sketches``."""

    def sketch_batch(batch: pa.Array) -> pa.Array:
        symbols = text_symbols(batch)
        sketches = [[] for _ in range(len(batch))]
        for scale, rows, samples in sketcher.sketches(*symbols):
            for row, row_samples in zip(rows.tolist(), samples.astype("<u2")):
                sketches[row].append((scale, row_samples.tobytes()))
        columns = _pack_samples(embedding.samples(*symbols)), pa.array(
            sketches, pa.list_(_SKETCH)
        )
        return pa.StructArray.from_arrays(columns, fields=list(_SKETCHED))

    sketch_col = map_slices(
        F.col("text"),
        lambda: sketch_batch,
        from_arrow_type(_SKETCHED).simpleString(),
        5 * BATCH_BYTES // 4,
    )
    return with_fields(
        texts.withColumn("n_bytes", F.octet_length("text")), sketch_col
    ).drop("text")


def _deduplicate_texts(
    rows: DataFrame, copies: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return one row per text, with ``label`` set to its ``node``. Only rows that may match ``copies`` are shuffled."""
    texts = rows.drop("doc_id").withColumn("label", F.col("node"))
    node = F.col("node")
    deduped = scratch.write(
        prefilter_by_keys(texts, node, copies).dropDuplicates(["node"])
    )
    return deduped.unionByName(anti_prefilter_by_keys(texts, node, copies))


def _colocate_by_label(
    texts: DataFrame, labels: DataFrame, scratch: Scratch
) -> DataFrame:
    """Relabel distinct texts and colocate them by label. Only rows that may match ``labels`` are shuffled."""
    nodes = labels.select("node")
    labelled = relabel(prefilter_by_keys(texts, F.col("node"), nodes), "label", labels)
    return scratch.write(labelled.orderBy("label", "node")).unionByName(
        anti_prefilter_by_keys(texts, F.col("node"), nodes)
    )


def _explode_sketches(texts: DataFrame) -> DataFrame:
    """Explode each text into one labelled row per sketch, including the full-text fingerprint."""
    fingerprint_expr = f"({WHOLE_WALKS} AS scale, fingerprint AS samples)"
    return texts.selectExpr(
        "node",
        "label",
        "n_bytes",
        f"inline(array_append(sketches, {fingerprint_expr}))",
    )


def _with_class_id(
    rows: DataFrame, copies: DataFrame, labels: DataFrame, links: DataFrame
) -> DataFrame:
    """Add ``class_id``. Rows with no duplicates or links form singleton classes and skip the shuffle."""
    matched_nodes = copies.union(labels.select("node")).union(
        links.select(F.explode(F.array("a", "b")))
    )
    clustered = with_classes(
        prefilter_by_keys(rows, F.col("node"), matched_nodes), labels, links, "class_id"
    ).drop("is_first")
    return clustered.unionByName(
        anti_prefilter_by_keys(rows, F.col("node"), matched_nodes).withColumn(
            "class_id", F.col("doc_id")
        )
    )


def _build_payloads(texts: DataFrame, nodes: DataFrame) -> DataFrame:
    payloads = prefilter_by_keys(
        texts.select("node", F.col("text").alias("payload")), F.col("node"), nodes
    )
    return payloads.dropDuplicates(["node"])


def _pack_samples(samples: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in samples], pa.binary())


def text_symbols(texts: pa.Array) -> FlatView:
    """Hash each character to an odd 16-bit value and return the flattened hashes with per-text offsets."""
    offsets = lengths_to_offsets(pc.utf8_length(texts))
    symbols = np.empty(offsets[-1], np.int16)
    for rows in iter_slices(texts):
        characters = code_points(texts[rows])[0] + np.uint32(1)
        characters *= characters * np.uint32(0x85EBCA6B) + np.uint32(0x9E3779B1)
        symbols[offsets[rows.start] : offsets[rows.stop]] = (characters >> 16).astype(
            np.int16
        ) | 1
    return symbols, offsets
