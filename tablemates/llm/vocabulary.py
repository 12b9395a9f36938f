"""Build lattices of scored pieces from a SentencePiece model, whose best path matches the tokenizer's segmentation.

A unigram model stores log-probabilities, while a BPE model stores merge ranks. BPE pieces are assigned
log-probabilities by Zipf's law, and edges that BPE would not produce are capped just low enough to stay off
the best path. BPE produces a sequence of pieces if and only if it leaves every adjacent pair unmerged, so those
edges can be identified by pairwise checks alone. With ``as_unigram``, a BPE model is converted to a unigram model
that segments using only those log-probabilities.

BPE matches user-defined symbols atomically before merging. A unigram model treats them as pieces with a score bonus.
"""

import heapq
import math
import os
import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import chain, groupby, islice, pairwise
from pathlib import Path
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece

from tablemates.llm.batches import lengths_to_offsets
from tablemates.llm.model_file import parse_model_metadata, with_unigram_scores

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_MARK = "▁"
# SentencePiece scores an unknown character this far below the rarest piece.
UNKNOWN_PENALTY = 10.0
# SentencePiece gives a user-defined symbol this score for each byte after the first.
USER_SYMBOL_BONUS = 0.1
# Rank-based scores are quantised to this step so that sums and tie comparisons are exact.
SCORE_STEP = 1 / 64
MAX_CACHE_ENTRIES = 200_000
# Larger than any piece id, and prime so that packed pair keys hash evenly.
_ID_RANGE = 10_000_019
_EDGES_PER_BATCH = 1000
# Any piece outscores its characters as unknowns, so one unknown edge on the best path spans few piece boundaries.
_CUTS_IN_A_RUN = 16
_CONTINUATION_BYTES = slice(0x80, 0xC0)

# A lattice edge: (length in characters, score, emitted ids).
Edge = tuple[int, float, tuple[int, ...]]


def read_model(path: str | None = None, as_unigram: bool = False) -> bytes:
    """Read a model file as bytes, defaulting to ``DEFAULT_MODEL`` in ``TOKENIZER_DIR``.

    ``as_unigram`` converts a BPE model to a unigram model with the same ids and fixed scores derived from piece ranks,
    without any training data. The result can be saved to a file and loaded by the SentencePiece library.
    """
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            "Give the path of a SentencePiece model, or name its folder in TOKENIZER_DIR"
        )
    model = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)).read_bytes()
    if as_unigram and (metadata := parse_model_metadata(model)).is_bpe:
        return with_unigram_scores(
            model,
            dict(zip(metadata.ordinary_ids, _zipf_scores(len(metadata.ordinary_ids)))),
        )
    return model


class DictionaryEncodedWords(NamedTuple):
    """Dictionary-encoded texts: a flat view of ``codes`` that index into the ``distinct`` words."""

    distinct: list[str]
    codes: np.ndarray
    offsets: np.ndarray


class BoundedCache(dict):
    """Memoises ``compute(key)`` for integer and short string keys. Stops adding entries when full and never evicts."""

    def __init__(self, compute: Callable):
        self._solve = compute

    def __missing__(self, key: str | int):
        result = self._solve(key)
        if len(self) < MAX_CACHE_ENTRIES and (isinstance(key, int) or len(key) <= 32):
            self[key] = result
        return result


class MergeOrder:
    """Checks whether BPE leaves two adjacent pieces unmerged. Merges apply by highest priority, then left to right."""

    def __init__(self, texts: Mapping[int, str], priorities: Iterable[float]):
        self._texts = texts
        self._priorities = dict(zip(texts.values(), priorities))
        self._histories = BoundedCache(self._history)
        self.leaves_apart = BoundedCache(self._leaves_apart)

    def _leaves_apart(self, pair_key: int) -> bool:
        """Replay the merges of the id pair ``left * _ID_RANGE + right`` and check that none crosses the boundary."""
        left = iter(self._histories[pair_key // _ID_RANGE])
        right = iter(self._histories[pair_key % _ID_RANGE])
        (left_priority, _, suffix), (right_priority, prefix, _) = next(left), next(
            right
        )
        while True:
            boundary_priority = (
                self._priorities.get(suffix + prefix, -math.inf)
                if suffix and prefix
                else -math.inf
            )
            if (
                boundary_priority > left_priority
                and boundary_priority >= right_priority
            ):
                return False
            if right_priority > left_priority:
                right_priority, prefix, _ = next(right)
            elif left_priority > -math.inf:
                left_priority, _, suffix = next(left)
            else:
                return prefix == self._texts.get(pair_key % _ID_RANGE, "")

    def _history(self, piece_id: int) -> tuple[tuple[float, str, str], ...]:
        """Return (next merge priority, first part, last part) for each step of merging a piece's characters."""
        parts = list(self._texts.get(piece_id, [""]))
        steps = []
        while True:
            pair_priorities = [
                self._priorities.get(a + b, -math.inf) for a, b in pairwise(parts)
            ]
            steps.append(
                (
                    best_priority := max(pair_priorities, default=-math.inf),
                    parts[0],
                    parts[-1],
                )
            )
            if best_priority == -math.inf:
                return tuple(steps)
            pos = pair_priorities.index(best_priority)
            parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]


class PieceVocabulary:
    """A model's vocabulary, with an Aho-Corasick automaton for finding all piece matches."""

    def __init__(self, model: bytes):
        self._processor = processor = sentencepiece.SentencePieceProcessor(
            model_proto=model
        )
        ids = list(range(processor.get_piece_size()))
        pieces = [
            piece.replace(SPACE_MARK, " ") for piece in processor.id_to_piece(ids)
        ]
        is_byte = processor.is_byte(ids)
        is_control = processor.is_control(ids)
        self.unknown_id = processor.unk_id()
        self.adds_leading_space = processor.normalize("a").startswith(SPACE_MARK)
        is_bpe, ordinary_ids, user_ids = parse_model_metadata(model)
        self._texts = {i: pieces[i] for i in ordinary_ids}

        self._byte_ids = {int(pieces[i][1:-1], 16): i for i in ids if is_byte[i]}
        self.surfaces = [b"" if is_control[i] else pieces[i].encode() for i in ids]
        self.surfaces[self.unknown_id] = processor.decode([self.unknown_id]).encode()
        for value, i in self._byte_ids.items():
            self.surfaces[i] = bytes([value])

        scores = (
            _zipf_scores(len(ordinary_ids))
            if is_bpe
            else processor.get_score(ordinary_ids)
        )
        self._unknown_score = min(scores) - UNKNOWN_PENALTY
        self._merges = None
        self._symbols = {}
        if is_bpe:
            self._merges = MergeOrder(self._texts, processor.get_score(ordinary_ids))
            self._symbols = {
                pieces[i]: i for i in sorted(user_ids, key=lambda i: -len(pieces[i]))
            }
        else:
            self._texts |= {i: pieces[i] for i in user_ids}
            scores += [
                USER_SYMBOL_BONUS * (len(processor.id_to_piece(i).encode()) - 1)
                for i in user_ids
            ]
        self._alphabet = frozenset(
            text for text in self._texts.values() if len(text) == 1
        )
        self._may_cut = self._cuttable_pairs()
        self._automaton = ahocorasick.Automaton()
        for i, score in zip(self._texts, scores):
            self._automaton.add_word(pieces[i], (len(pieces[i]), score, (i,)))
        self._automaton.make_automaton()

    def split(self, texts: pa.Array) -> DictionaryEncodedWords:
        """Normalise texts using the model's rules and split them into words at boundaries that no piece can span.

        A text's lattice is then the concatenation of its word lattices. Most models allow a split before a space
        and around punctuation and newlines, so scripts without spaces are split too.
        """
        normalized = [
            self._processor.normalize(text).replace(SPACE_MARK, " ").encode()
            for text in texts.to_pylist()
        ]
        data = b"".join(normalized)
        text_offsets = lengths_to_offsets([*map(len, normalized)])
        byte_values = np.frombuffer(data, np.uint8)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._may_cut.take(
            byte_values[:-1].astype(np.uint16) << 8 | byte_values[1:]
        )
        for start, end in self._symbol_spans(data, text_offsets):
            is_boundary[start:end] = False
            is_boundary[[start, end]] = True
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
        )
        dict_array = words.dictionary_encode()
        distinct = dict_array.dictionary.to_numpy(zero_copy_only=False).tolist()
        return DictionaryEncodedWords(
            distinct,
            dict_array.indices.to_numpy(),
            np.searchsorted(word_offsets, text_offsets),
        )

    def matches(self, word: str) -> Iterable[tuple[int, Edge]]:
        """Return a word's lattice as (last character index, edge) pairs, ordered by index, then longest first."""
        if word in self._symbols:
            return [(len(word) - 1, (len(word), 0.0, (self._symbols[word],)))]
        edges = self._automaton.iter(word)
        if not self._alphabet.issuperset(word):
            edges = heapq.merge(
                edges,
                self._unknown_matches(word),
                key=lambda match: (match[0], -match[1][0]),
            )
        return (
            chain.from_iterable(self._favouring_merges(edges, len(word)))
            if self._merges
            else edges
        )

    def _symbol_spans(
        self, data: bytes, text_offsets: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield the byte spans of atomic user-defined symbols in each text, using leftmost-longest matching."""
        if self._symbols:
            pattern = re.compile(
                b"|".join(re.escape(symbol.encode()) for symbol in self._symbols)
            )
            for text_span in pairwise(text_offsets.tolist()):
                yield from (
                    match.span() for match in pattern.finditer(data, *text_span)
                )

    def _favouring_merges(
        self, matches: Iterator[tuple[int, Edge]], n_chars: int
    ) -> Iterator[list[tuple[int, Edge]]]:
        """Lower the score of any non-BPE edge that would tie or beat the BPE path ending at the same position."""
        # Entry i describes the BPE segmentation of the prefix ending at character i; entry -1 is the empty prefix.
        last_ids = [None] * n_chars + [(self.unknown_id,)]
        path_scores = [0.0] * (n_chars + 1)
        stays_unmerged = self._merges.leaves_apart
        pending = []
        while batch := list(islice(matches, _EDGES_PER_BATCH)):
            for pos, (length, score, ids) in batch:
                if (
                    last_ids[pos] is None
                    and stays_unmerged[last_ids[pos - length][0] * _ID_RANGE + ids[0]]
                ):
                    last_ids[pos], path_scores[pos] = (
                        ids,
                        path_scores[pos - length] + score,
                    )
            batch[:0], pending = pending, []
            while last_ids[batch[-1][0]] is None:
                pending.insert(0, batch.pop())
            for i, (pos, (length, score, ids)) in enumerate(batch):
                if ids is not last_ids[pos] and score >= (
                    tie_score := path_scores[pos] - path_scores[pos - length]
                ):
                    batch[i] = pos, (length, tie_score - SCORE_STEP, ids)
            yield batch

    def _cuttable_pairs(self) -> np.ndarray:
        """Return a mask of byte pairs that can be split without breaking a piece, character or run of unknowns."""
        is_known = np.array(
            [byte < 128 and chr(byte) in self._alphabet for byte in range(256)]
        )
        can_split = is_known[:, None] | is_known | bool(self._byte_ids)
        can_split[:, _CONTINUATION_BYTES] = False
        for pair in {
            pair for text in self._texts.values() for pair in pairwise(text.encode())
        }:
            can_split[pair] = False
        return can_split

    def _unknown_matches(self, word: str) -> Iterable[tuple[int, Edge]]:
        """Yield edges for out-of-vocabulary characters: byte fallback if available, else one unknown id per run."""
        boundaries = set() if self._byte_ids else self._piece_borders(word)
        for is_known, run in groupby(
            range(len(word)), lambda pos: word[pos] in self._alphabet
        ):
            positions = [] if is_known else list(run)
            if self._byte_ids:
                for pos in positions:
                    yield pos, (
                        1,
                        self._unknown_score,
                        tuple(map(self._byte_ids.get, word[pos].encode())),
                    )
            elif positions:
                # A user-defined symbol may contain unknown characters, so it can start or end within the run.
                split_points = [
                    positions[0],
                    *(pos for pos in positions[1:] if pos in boundaries),
                    positions[-1] + 1,
                ]
                for i, end in enumerate(split_points):
                    for start in split_points[max(i - _CUTS_IN_A_RUN, 0) : i]:
                        yield end - 1, (
                            end - start,
                            (end - start) * self._unknown_score,
                            (self.unknown_id,),
                        )

    def _piece_borders(self, word: str) -> set[int]:
        return {
            pos + 1 - offset
            for pos, (length, _, _) in self._automaton.iter(word)
            for offset in (0, length)
        }


def _zipf_scores(n_pieces: int) -> list[float]:
    weights = 1 / np.arange(1, n_pieces + 1)
    return (
        np.round(np.log(weights / weights.sum()) / SCORE_STEP) * SCORE_STEP
    ).tolist()
