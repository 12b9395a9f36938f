"""Edit-distance sketches built from shared random walks that start at content-defined, shift-invariant anchors.

A walk from the start of a text needs about d * d steps to realign after a shift of d characters, so it only
matches very similar texts. Instead, each text is split into three parts, with many short walks per part. Each
position is mapped onto a hash ring by its character n-gram, and a walk starts at the first position after each of
a set of fixed ring points. Each walk produces one sample of the text's sketch. An LSH band combines one sample from
each part, so a shared header or footer alone cannot produce a matching band. Longer texts use longer walks, more
samples and more bands.

Edits every few characters misalign all of these walks. To still match near duplicates that differ only by
substitutions, texts are also sketched with a straight walk, which advances at every step and outputs the text itself.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np

from tablemates.llm.batches import FlatView, lengths_to_offsets, splitmix64

PARTS = 3
# Scale reserved for the straight walk. Every other scale is the bit length of a text's character count.
STRAIGHT = 0
# Expected matching samples per part and matching bands for a pair with the maximum number of edits, placed at random.
SHARED_SAMPLES, SHARED_BANDS = 15, 8
_STRAIGHT_CHARS, _CHARS_AT_ONCE = 5, 1 << 16
_MIXER = np.uint32(0x9E3779B1)
_NO_PLACE = np.iinfo(np.uint64).max


@dataclass(frozen=True)
class AnchoredWalkSketcher:
    """Build sketches and LSH bands for pairs whose edit distance is at most ``max_edit_share`` of the longer length."""

    max_edit_share: float
    _dealt: dict[int, np.ndarray] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def anchor_chars(self, scale: int) -> int:
        """Return the length of the character n-grams used to select anchors."""
        return max(round(0.6 * self.reach(scale)), 1)

    def reach(self, scale: int) -> float:
        """Return the average number of characters per sample. High edit rates leave only short spans intact."""
        edit_penalty = max(10 * self.max_edit_share, 1)
        return max(
            (
                _STRAIGHT_CHARS // edit_penalty
                if scale == STRAIGHT
                else 1.2 * (scale - 2) / edit_penalty
            ),
            1,
        )

    def agreement(self, scale: int) -> float:
        """Return the probability that a sample's anchor and the rest of its walk survive the maximum allowed edits."""
        anchor_match_prob = (
            1
            if scale == STRAIGHT
            else math.exp(-self.max_edit_share * self.anchor_chars(scale))
        )
        return math.exp(-self.max_edit_share * self.reach(scale)) / (
            2 - anchor_match_prob
        )

    def n_samples(self, scale: int) -> int:
        """Return the number of samples per part."""
        return math.ceil(SHARED_SAMPLES / self.agreement(scale))

    def n_bands(self, scale: int) -> int:
        """Return the number of bands per sketch."""
        return math.ceil(SHARED_BANDS / self.agreement(scale) ** PARTS)

    def sketches(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield ``(scale, row indices, samples by part)`` for the texts sketched at each scale.

        A pair is matched at the scale of its shorter text, so each text is also sketched at the scales of any shorter
        texts it could match. Texts too short to allow a single edit match only exact duplicates.
        """
        lengths = np.diff(offsets)
        min_scales, max_scales = np.frexp(
            [lengths - (self.max_edit_share * lengths).astype(int), lengths]
        )[1]
        if len(rows := np.flatnonzero(self.max_edit_share * lengths >= 1)):
            yield STRAIGHT, rows, self._straight_samples(
                symbols, offsets[rows], lengths[rows]
            )
        for scale in range(1, max_scales.max(initial=0) + 1):
            rows = np.flatnonzero(
                (min_scales <= scale)
                & (scale <= max_scales)
                & (self.max_edit_share * 2**scale >= 1)
            )
            for start in range(
                0, len(rows), batch_size := max(_CHARS_AT_ONCE >> scale - 1, 1)
            ):
                batch_rows = rows[start : start + batch_size]
                texts = np.concatenate(
                    [symbols[offsets[row] : offsets[row + 1]] for row in batch_rows]
                )
                yield scale, batch_rows, self._walk(
                    (texts, lengths_to_offsets(lengths[batch_rows])), scale
                )

    def bands(
        self, samples: np.ndarray, scale: int, band_slice: slice = slice(None)
    ) -> np.ndarray:
        """Return the 64-bit keys of the bands in ``band_slice``, with one row per sketch at the given scale."""
        salts = (
            np.arange(samples[0].size, dtype=np.uint64).reshape(PARTS, -1) << 24
            | scale << 16
        )
        hashes = splitmix64(salts | samples)
        slots_by_part = self._slots(scale)
        return sum(
            hashes[:, part].take(slots[band_slice], axis=1)
            for part, slots in enumerate(slots_by_part)
        )

    def _slots(self, scale: int) -> np.ndarray:
        """Return the cached sample index for each part and distinct band. Samples are used about equally often."""
        if scale not in self._dealt:
            sort_keys = splitmix64(
                np.arange(PARTS * self.n_bands(scale), dtype=np.uint64)
            ).reshape(PARTS, -1)
            slots = np.argsort(sort_keys) % self.n_samples(scale)
            unique_indices = np.unique(
                np.ravel_multi_index(slots, [self.n_samples(scale)] * PARTS),
                return_index=True,
            )[1]
            self._dealt[scale] = slots[:, np.sort(unique_indices)]
        return self._dealt[scale]

    def _walk(self, texts: FlatView, scale: int) -> np.ndarray:
        symbols, offsets = texts
        cursors = _anchors(texts, self.anchor_chars(scale), self.n_samples(scale))
        n_steps = round(2 * self.reach(scale) - 1)
        last_positions = offsets[1:, None, None] - 1
        random_factors = splitmix64(
            np.arange(n_steps * cursors[0].size, dtype=np.uint64)
        ).astype(np.int16)
        samples = np.zeros(cursors.shape, np.uint32)
        for step_factors in random_factors.reshape(n_steps, PARTS, -1):
            step_symbols = symbols.take(np.minimum(cursors, last_positions))
            samples = (samples + step_symbols.view(np.uint16)) * _MIXER
            cursors += step_symbols * step_factors < 0
        return (samples >> 16).astype(np.uint16)

    def _straight_samples(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Hash stratified samples of each part's characters, at positions that depend only on the text length."""
        shape = int(self.reach(STRAIGHT)), PARTS, self.n_samples(STRAIGHT)
        draws = (
            splitmix64(np.arange(math.prod(shape), dtype=np.uint64)).reshape(shape)
            / 2.0**64
        )
        samples = lengths[:, None, None].astype(np.uint32) * _MIXER
        for stratum, draw in enumerate(draws):
            fractions = (
                np.arange(PARTS)[:, None] + (stratum + draw) / len(draws)
            ) / PARTS
            positions = (lengths[:, None, None] * fractions).astype(np.int64)
            samples = (
                samples
                + symbols.take(starts[:, None, None] + positions).view(np.uint16)
            ) * _MIXER
        return (samples >> 16).astype(np.uint16)


def _anchors(texts: FlatView, width: int, n_points: int) -> np.ndarray:
    """Return the anchors for each text and part: the first position after each point on the hash ring."""
    symbols, offsets = texts
    hashes = np.zeros(len(symbols), np.uint32)
    symbols_u32 = symbols.view(np.uint16).astype(np.uint32)
    for shift in range(min(width, len(symbols_u32))):
        hashes[: len(hashes) - shift] += symbols_u32[shift:]
        hashes *= _MIXER
    hashes ^= hashes >> 15
    hashes *= np.uint32(0x85EBCA6B)
    # Move positions whose n-gram crosses into the next text to the end of the ring.
    hashes[np.maximum(offsets[1:, None] - np.arange(1, width), offsets[:-1, None])] = (
        np.iinfo(np.uint32).max
    )
    starts = (
        offsets[:-1, None]
        + np.maximum(np.diff(offsets) - width + 1, 0)[:, None]
        * np.arange(PARTS)
        // PARTS
    )
    ring_keys = hashes.astype(np.uint64)
    bins = (ring_keys * n_points >> 32).view(np.int64)
    bins += np.repeat(
        np.arange(starts.size) * n_points, np.diff(starts.ravel(), append=offsets[-1])
    )
    ring_keys <<= 32
    ring_keys |= np.arange(len(ring_keys), dtype=np.uint64)
    min_keys = np.full((*starts.shape, n_points), _NO_PLACE, np.uint64)
    np.minimum.at(min_keys.ravel(), bins, ring_keys)
    # An empty bin falls back to the next position on the ring, and an empty part to its start offset.
    min_keys = np.minimum.accumulate(min_keys[..., ::-1], axis=2)
    min_keys = np.where(min_keys == _NO_PLACE, min_keys[..., -1:], min_keys)
    return np.where(
        min_keys == _NO_PLACE, starts[..., None], min_keys.astype(np.uint32)
    )
