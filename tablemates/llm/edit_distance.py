"""Exact edit distance threshold checks for batches of text pairs.

Cheap bounds resolve most pairs: a greedy alignment accepts close pairs, and n-gram or segment filters reject
distant ones. The edit distance is computed only for the remaining candidates.
"""

from collections import defaultdict
from collections.abc import Callable
from functools import cached_property
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tablemates.llm.batches import (
    code_points,
    lengths_to_offsets,
    offsets_to_row_indices,
    window_hashes,
)

# Segment length (one character per bit of a machine word) and the number of classes characters are bucketed into.
_SEGMENT, _CLASSES = 64, 128
# Below this many segments per batch of pairs, computing the lower bound costs more than it saves.
_MIN_SEGMENTS_FOR_BOUND = 200
_BULK_PAIR_THRESHOLD = 64
# Unrelated texts share few n-grams of this size, while texts within 10% edit distance share at least 30%.
_NGRAM_SIZE = 7
_ALIGNED_BLOCK = 12
_COLUMNS_AT_ONCE = 128
_LANES_AT_ONCE = 1 << 13
# Takes a text and the first text it is paired with, and returns the start offsets of the segments to check.
_SegmentSelector = Callable[[str, str], np.ndarray]


class EditDistanceChecker:
    """Check which text pairs have an edit distance of at most ``max_edit_share`` times the longer text's length."""

    def __init__(self, texts: pa.Array, max_edit_share: float):
        self._array = texts
        self._texts = texts.to_pylist()
        self._share = max_edit_share
        self._lengths = pc.utf8_length(texts).to_numpy().astype(np.int64)
        self._starts = lengths_to_offsets(self._lengths)[:-1]
        self._grams: dict[int, np.ndarray] = {}
        self._n_compared = self._n_found = 0

    def __call__(self, ones: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the row index pairs that are within their edit limit."""
        candidates, pairs = self._of_like_length(ones, others)
        is_match = np.zeros(len(ones), bool)
        # Skip greedy alignment when almost no pairs have matched so far, as it is unlikely to pay off.
        if self._n_compared < _BULK_PAIR_THRESHOLD * (1 + self._n_found / 8):
            is_match[candidates] = self._align(*pairs[:, candidates])
        candidates = candidates[~is_match[candidates]]
        candidates = candidates[self._may_be_within(*pairs[:, candidates])]
        is_match[candidates] = self._within(*pairs[:, candidates])
        self._n_compared, self._n_found = self._n_compared + len(
            is_match
        ), self._n_found + np.count_nonzero(is_match)
        return is_match

    def plainly_close(self, ones: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the pairs that greedy alignment alone proves to be within their edit limit."""
        candidates, pairs = self._of_like_length(ones, others)
        is_match = np.zeros(len(ones), bool)
        is_match[candidates] = self._align(*pairs[:, candidates])
        return is_match

    @cached_property
    def _characters(self) -> np.ndarray:
        return code_points(self._array)[0]

    def _of_like_length(
        self, ones: np.ndarray, others: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return pair indices passing the length filter, by ascending limit, and (longer, shorter, limit) per pair."""
        longer, shorter = np.where(
            self._lengths[ones] >= self._lengths[others], [ones, others], [others, ones]
        )
        limits = (self._share * self._lengths[longer]).astype(int)
        mask = self._lengths[longer] - self._lengths[shorter] <= limits
        return np.flatnonzero(mask)[np.argsort(limits[mask], kind="stable")], np.stack(
            [longer, shorter, limits]
        )

    def _align(
        self, longer: np.ndarray, shorter: np.ndarray, limits: np.ndarray
    ) -> list[bool]:
        pairs = zip(longer, shorter, limits.tolist())
        return [
            aligns_within(self._texts[a], self._texts[b], limit)
            for a, b, limit in pairs
        ]

    def _within(
        self, longer: np.ndarray, shorter: np.ndarray, limits: np.ndarray
    ) -> list[bool]:
        pairs = zip(longer, shorter, limits.tolist())
        return [
            bounded_distance(
                *_strip_common_affixes(self._texts[a], self._texts[b]), limit
            )
            <= limit
            for a, b, limit in pairs
        ]

    def _may_be_within(
        self, longer: np.ndarray, shorter: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        # For large batches of short texts, the segment lower bound is cheaper than counting n-grams.
        is_candidate = (limits <= 6 * _SEGMENT) & (len(limits) >= _BULK_PAIR_THRESHOLD)
        ngram_pairs = np.flatnonzero(~is_candidate)
        is_candidate[ngram_pairs] = [
            self._share_enough_grams(longer[i], shorter[i], limits[i])
            for i in ngram_pairs
        ]
        for selector in (_unmatched_segments, _all_segments):
            if (
                self._lengths[longer[is_candidate]] // _SEGMENT
            ).sum() >= _MIN_SEGMENTS_FOR_BOUND:
                bounds = self._lower_bounds(
                    longer[is_candidate],
                    shorter[is_candidate],
                    limits[is_candidate],
                    selector,
                )
                is_candidate[is_candidate] = bounds <= limits[is_candidate]
        return is_candidate

    def _share_enough_grams(self, longer: int, shorter: int, limit: int) -> bool:
        """Reject only pairs over the limit: an edit alters up to ``_NGRAM_SIZE`` n-grams and shifts the rest by one."""
        if self._lengths[shorter] < _NGRAM_SIZE:
            return True
        max_left_shift = (limit + self._lengths[longer] - self._lengths[shorter]) // 2
        queries = self._placed_grams(longer) - np.uint64(max_left_shift)
        targets = self._placed_grams(shorter)
        is_unmatched = targets.take(
            np.searchsorted(targets, queries), mode="clip"
        ) - queries > np.uint64(limit)
        return np.count_nonzero(is_unmatched) <= _NGRAM_SIZE * limit

    def _placed_grams(self, row: int) -> np.ndarray:
        """Return a text's sorted positional n-grams, packed as hash (high 32 bits) and position (low 32 bits)."""
        if row not in self._grams:
            chars = self._characters[self._starts[row] :][: self._lengths[row]]
            hashes = window_hashes(chars.astype(np.uint64), _NGRAM_SIZE)
            self._grams[row] = np.sort(
                (hashes >> 32 | 1) << 32 | np.arange(len(hashes), dtype=np.uint64)
            )
        return self._grams[row]

    def _lower_bounds(
        self,
        longer: np.ndarray,
        shorter: np.ndarray,
        limits: np.ndarray,
        selector: _SegmentSelector,
    ) -> np.ndarray:
        """Sum the minimum edit distances of the longer text's segments, each within the window the limit allows.

        Any subset of segments gives a valid lower bound. Skipping those found in the first paired text makes it
        cheap to reject pairs that share a long passage.
        """
        rows, first_pairs, pair_to_row = np.unique(
            longer, return_index=True, return_inverse=True
        )
        selected_starts = [
            selector(self._texts[a], self._texts[b])
            for a, b in zip(rows, shorter[first_pairs])
        ]
        positions = np.concatenate(selected_starts)
        offsets = lengths_to_offsets([*map(len, selected_starts)])
        masks = np.zeros((len(positions), _CLASSES), np.uint64)
        starts = self._starts[rows[offsets_to_row_indices(offsets)]] + positions
        for bit in range(_SEGMENT):
            masks[
                np.arange(len(positions)), self._characters[starts + bit] % _CLASSES
            ] |= np.uint64(1 << bit)

        # Each vector lane processes one segment of one pair.
        lane_offsets = lengths_to_offsets(np.diff(offsets)[pair_to_row])
        shifts = (
            self._starts[shorter]
            - (limits + self._lengths[longer] - self._lengths[shorter]) // 2
        )
        classes = (self._characters % _CLASSES).astype(np.uint8)
        totals = np.zeros(len(longer), np.int64)
        for batch_start in range(0, lane_offsets[-1], _LANES_AT_ONCE):
            lane_ids = np.arange(
                batch_start, min(batch_start + _LANES_AT_ONCE, lane_offsets[-1])
            )
            pairs = np.searchsorted(lane_offsets, lane_ids, "right") - 1
            segments = offsets[pair_to_row[pairs]] + lane_ids - lane_offsets[pairs]
            width = _SEGMENT + limits[pairs].max()
            np.add.at(
                totals,
                pairs,
                _min_segment_distances(
                    masks, segments, classes, shifts[pairs] + positions[segments], width
                ),
            )
        return totals


def aligns_within(a: str, b: str, limit: int) -> bool:
    """Return whether a greedy block alignment of ``a`` to ``b`` needs at most ``limit`` edits."""
    gaps, pos_a, pos_b = [], 0, 0
    for start in range(0, len(a) - _ALIGNED_BLOCK + 1, _ALIGNED_BLOCK):
        # Scale the search window with the gap, so that a spurious match far ahead cannot derail the alignment.
        if (gap := start - pos_a) > 2 * limit + 4 * _ALIGNED_BLOCK:
            return False
        match_pos = b.find(
            a[start : start + _ALIGNED_BLOCK],
            pos_b,
            pos_b + 3 * gap + 2 * _ALIGNED_BLOCK,
        )
        if match_pos >= 0:
            if gap or match_pos > pos_b:
                gaps.append(_strip_common_affixes(a[pos_a:start], b[pos_b:match_pos]))
            pos_a = start + _ALIGNED_BLOCK
            pos_b = match_pos + _ALIGNED_BLOCK
    gaps.append(_strip_common_affixes(a[pos_a:], b[pos_b:]))
    upper_bound = sum(len(longer) for longer, _ in gaps)
    lower_bound = upper_bound - sum(len(shorter) for _, shorter in gaps)
    for longer, shorter in sorted(gaps, key=lambda gap: -len(gap[1])):
        if lower_bound <= limit < upper_bound:
            edits_saved = len(longer) - bounded_distance(
                longer, shorter, min(len(longer), limit)
            )
            upper_bound = upper_bound - edits_saved
            lower_bound = lower_bound + len(shorter) - edits_saved
    return upper_bound <= limit


def bounded_distance(longer: str, shorter: str, limit: int) -> int:
    """Return the edit distance if it is at most ``limit``, otherwise a value greater than ``limit``.

    The lengths must differ by at most ``limit``. Each column of the dynamic programming matrix is stored as bit
    vectors of positive and negative deltas (Myers, JACM 1999), restricted to the band of rows reachable within
    the limit (Ukkonen, 1985).
    """
    length_diff = len(longer) - len(shorter)
    slack, masks = (limit - length_diff) // 2, defaultdict(int)
    top = bottom = top_score = v_pos = v_neg = 0
    for batch_start in range(0, len(shorter), _COLUMNS_AT_ONCE):
        if shift := max(batch_start - slack, 0) - top:
            dropped_mask = (1 << shift) - 1
            top_score += (v_pos & dropped_mask).bit_count() - (
                v_neg & dropped_mask
            ).bit_count()
            top = top + shift
            v_pos = v_pos >> shift
            v_neg = v_neg >> shift
            masks = defaultdict(
                int, {char: mask >> shift for char, mask in masks.items() if mask}
            )
        bit = first_new_bit = 1 << bottom - top
        for char in longer[
            bottom : batch_start + _COLUMNS_AT_ONCE + length_diff + slack
        ]:
            masks[char] |= bit
            bit <<= 1
        bottom = top + bit.bit_length() - 1
        band_mask = bit - 1
        v_pos = v_pos | bit - first_new_bit
        for char in shorter[batch_start : batch_start + _COLUMNS_AT_ONCE]:
            eq_mask = masks[char] | v_neg
            d_zero = (((eq_mask & v_pos) + v_pos) ^ v_pos) | eq_mask
            h_pos = (v_neg | band_mask ^ (d_zero | v_pos)) << 1 | 1
            v_pos = ((v_pos & d_zero) << 1 | band_mask ^ (d_zero | h_pos)) & band_mask
            v_neg = h_pos & d_zero & band_mask
    return (
        len(shorter)
        + top_score
        + v_pos.bit_count()
        - v_neg.bit_count()
        + len(longer)
        - bottom
    )


def _strip_common_affixes(a: str, b: str) -> list[str]:
    """Strip the common prefix and suffix, which preserves edit distance, and return the longer text first."""
    prefix_len = len(commonprefix([a, b]))
    suffix_len = len(commonprefix([a[prefix_len:][::-1], b[prefix_len:][::-1]]))
    return sorted(
        [a[prefix_len : len(a) - suffix_len], b[prefix_len : len(b) - suffix_len]],
        key=len,
        reverse=True,
    )


def _all_segments(text: str, other: str) -> np.ndarray:
    return np.arange(0, len(text) - _SEGMENT + 1, _SEGMENT)


def _unmatched_segments(text: str, other: str) -> np.ndarray:
    """Return offsets of segments missing from ``other``, or none if most are missing, as that would save little."""
    starts = range(0, len(text) - _SEGMENT + 1, _SEGMENT)
    unmatched = [
        start for start in starts if text[start : start + _SEGMENT] not in other
    ]
    return np.array(unmatched if 2 * len(unmatched) <= len(starts) else [], np.int64)


def _min_segment_distances(
    masks: np.ndarray,
    segments: np.ndarray,
    classes: np.ndarray,
    starts: np.ndarray,
    width: int,
) -> np.ndarray:
    """Compute each segment's minimum edit distance to any substring of its window (bit-parallel; Myers, JACM 1999)."""
    v_pos = np.full(len(starts), ~np.uint64(0))
    v_neg = np.zeros(len(starts), np.uint64)
    score, min_score = np.full((2, len(starts)), _SEGMENT, np.uint64)
    mask_offsets = segments * _CLASSES
    for step in range(width):
        eq_mask = (
            masks.take(mask_offsets + classes.take(starts + step, mode="clip")) | v_neg
        )
        d_zero = (((eq_mask & v_pos) + v_pos) ^ v_pos) | eq_mask
        h_pos = v_neg | ~(d_zero | v_pos)
        h_neg = v_pos & d_zero
        score += (h_pos >> 63) - (h_neg >> 63)
        np.minimum(min_score, score, out=min_score)
        h_pos <<= 1
        v_pos = (h_neg << 1) | ~(d_zero | h_pos)
        v_neg = h_pos & d_zero
    return min_score.astype(np.int64)
