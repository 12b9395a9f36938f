"""SentencePiece N-best encoding of full documents, and decoding.

A forward Viterbi pass computes the best score of every prefix. A backward A* search uses those scores as
an exact heuristic, so it produces paths in descending order of likelihood (Nagata, COLING 1994).

The forward pass also computes each word's margin: the score gap between its best and second-best paths.
The N - 1 words with the smallest margins already yield N - 1 alternatives that no change elsewhere can
beat, so only their lattices are searched and all other words keep their Viterbi path.
"""

import math
from array import array
from bisect import bisect_left, insort
from collections.abc import Sequence
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tablemates.llm.batches import (
    to_list_array,
    to_flat_view,
    map_slices,
    lengths_to_offsets,
    row_sums,
)
from tablemates.llm.columns import record, sanitized_text, with_fields
from tablemates.llm.vocabulary import BoundedCache, PieceVocabulary, read_model

_IDS_TYPE = pa.list_(pa.int32())
_ALTERNATIVES_TYPE = pa.list_(
    pa.struct(
        {
            "score": pa.float64(),
            "start": pa.int32(),
            "end": pa.int32(),
            "piece_ids": _IDS_TYPE,
        }
    )
)
_ENCODED_TYPE = pa.struct(
    {
        "piece_ids": _IDS_TYPE,
        "score": pa.float64(),
        "alternatives": _ALTERNATIVES_TYPE,
        "round_trip": pa.bool_(),
    }
)
ENCODED_COLUMNS = _ENCODED_TYPE.names


def encode_pieces(
    docs: DataFrame,
    model_path: str | None = None,
    n_best: int = 4,
    as_unigram: bool = False,
) -> DataFrame:
    """Add up to ``n_best`` of the most likely segmentations of each full text.

    ``piece_ids`` and ``score`` hold the best segmentation, which matches the tokenizer's output, including
    tie-breaking. ``alternatives`` holds the rest, best first, each as a replacement for ``piece_ids[start:end]``.
    Use ``explode_segmentations`` to expand them. ``round_trip`` indicates whether decoding reproduces the text
    exactly. It is false when the model's normalisation is lossy, e.g. when U+2581 is read as a space. With
    ``as_unigram``, the tokenizer is the unigram model that ``read_model`` builds from the file, and merges are ignored.

    Null and empty texts get no pieces, a score of 0 and no alternatives. Rows are encoded independently
    without a shuffle, so duplicate rows, null ids and empty tables need no special handling.
    """
    if n_best < 1:
        raise ValueError("n_best must be at least 1")
    encoder_factory = partial(_Encoder, read_model(model_path, as_unigram), n_best)
    return with_fields(
        docs,
        map_slices(
            sanitized_text(),
            encoder_factory,
            from_arrow_type(_ENCODED_TYPE).simpleString(),
        ),
    )


def explode_segmentations(encoded: DataFrame) -> DataFrame:
    """Explode ``encode_pieces`` output to one row per segmentation: 1-based ``rank``, ``score`` and full ``piece_ids``."""
    best_ids = F.col("piece_ids")

    def expand_alternative(alt: Column, index: Column) -> Column:
        prefix = F.slice(best_ids, 1, alt["start"])
        suffix = F.slice(best_ids, alt["end"] + 1, F.size(best_ids))
        return record(
            rank=index + 2,
            score=alt["score"],
            piece_ids=F.concat(prefix, alt["piece_ids"], suffix),
        )

    best_segmentation = record(rank=F.lit(1), score=F.col("score"), piece_ids=best_ids)
    ranked = F.explode(
        F.concat(
            F.array(best_segmentation), F.transform("alternatives", expand_alternative)
        )
    )
    return with_fields(encoded, ranked).drop("alternatives")


def decode_pieces(encoded: DataFrame, model_path: str | None = None) -> DataFrame:
    """Decode ``piece_ids`` into a ``decoded`` text column.

    A null list decodes to an empty string, a null or out-of-vocabulary id to the model's unknown marker,
    and invalid UTF-8 byte pieces to the replacement character. Control ids produce no output.
    """
    model = read_model(model_path)
    decoded = map_slices(
        F.col("piece_ids"), lambda: partial(_decode, PieceVocabulary(model)), "string"
    )
    return encoded.withColumn("decoded", decoded)


def viterbi(vocabulary: PieceVocabulary, word: str) -> bytes:
    """Return the score of a word's best path, its margin over the second best, and its ids, packed as doubles."""
    # Index i covers the paths ending at character i; index -1 holds the empty path.
    second_best = [-math.inf] * len(word)
    backpointers = [None] * len(word)
    best = second_best + [0.0]
    for pos, edge in vocabulary.matches(word):
        score = best[pos - edge[0]] + edge[1]
        if score > best[pos]:
            second_best[pos], best[pos], backpointers[pos] = best[pos], score, edge
        elif score > second_best[pos]:
            second_best[pos] = score
    pos, margin, ids = len(word) - 1, math.inf, []
    while pos >= 0:
        if best[pos] - second_best[pos] < margin:
            margin = best[pos] - second_best[pos]
        length, _, edge_piece_ids = backpointers[pos]
        ids += edge_piece_ids[::-1]
        pos -= length
    return array("d", [best[len(word) - 1], margin, *ids[::-1]]).tobytes()


def best_paths(
    vocabulary: PieceVocabulary, words: Sequence[str], n_best: int
) -> list[tuple[float, list[list[int]]]]:
    """Return the N best paths through ``words``, best first, as (score gap to the best path, ids per word)."""
    # Edges into node p begin at edge_offsets[p]. Each stores its start node, its path score at p and its piece ids.
    forward = array("d", [0])
    edge_offsets = [0]
    edge_starts = array("q")
    edge_scores = array("d")
    edge_piece_ids = []
    word_ends = []
    for word in words:
        word_offset = len(forward)
        for pos, (length, score, ids) in vocabulary.matches(word):
            path_score = forward[word_offset + pos - length] + score
            while word_offset + pos >= len(forward):
                forward.append(-math.inf)
                edge_offsets.append(len(edge_starts))
            if path_score > forward[-1]:
                forward[-1] = path_score
            edge_starts.append(word_offset + pos - length)
            edge_scores.append(path_score)
            edge_piece_ids.append(ids)
        word_ends.append(len(forward) - 1)
    edge_offsets.append(len(edge_starts))

    # Break ties in LIFO order, so equally scored paths are expanded depth-first rather than breadth-first.
    # The heuristic is exact, so the queue needs only as many entries as there are paths left to find.
    tie_breaker, paths = count(0, -1), []
    queue = [(0.0, next(tie_breaker), len(forward) - 1, None)]
    while queue:
        loss, _, end, suffix = queue.pop(0)
        for edge in reversed(range(edge_offsets[end], edge_offsets[end + 1])):
            extended_suffix = end, edge_piece_ids[edge], suffix
            insort(
                queue,
                (
                    loss + (forward[end] - edge_scores[edge]),
                    next(tie_breaker),
                    edge_starts[edge],
                    extended_suffix,
                ),
            )
        if end == 0:
            paths.append((loss, [[] for _ in words]))
            while suffix:
                end, ids, suffix = suffix
                paths[-1][1][bisect_left(word_ends, end)] += ids
        del queue[n_best - len(paths) :]
    return paths


class _Encoder:
    def __init__(self, model: bytes, n_best: int):
        self._vocabulary = PieceVocabulary(model)
        self._memo = BoundedCache(partial(viterbi, self._vocabulary))
        self._n_best = n_best

    def __call__(self, texts: pa.Array) -> pa.Array:
        words = self._vocabulary.split(texts)
        packed_paths = [self._memo[word] for word in words.distinct]
        values = np.frombuffer(b"".join(packed_paths))
        offsets = lengths_to_offsets([*map(len, packed_paths)]) // 8
        header_offsets = offsets[:-1]
        word_piece_ids = np.delete(
            values, np.concatenate([header_offsets, header_offsets + 1])
        ).astype(np.int32)
        ids, bounds = to_flat_view(
            to_list_array(word_piece_ids, offsets - 2 * np.arange(len(offsets))).take(
                words.codes
            )
        )
        scores = row_sums(values[header_offsets][words.codes], words.offsets)
        margins = values[header_offsets + 1][words.codes]

        alternatives = []
        for score, (start, end) in zip(
            scores.tolist(), pairwise(words.offsets.tolist())
        ):
            positions = start + np.sort(
                np.argsort(margins[start:end], kind="stable")[: self._n_best - 1]
            )
            spans = list(
                zip(
                    (bounds[positions] - bounds[start]).tolist(),
                    (bounds[positions + 1] - bounds[start]).tolist(),
                )
            )
            candidate_words = [
                words.distinct[code] for code in words.codes[positions].tolist()
            ]
            (_, best_path), *alt_paths = best_paths(
                self._vocabulary, candidate_words, self._n_best
            )
            doc_piece_ids = ids[bounds[start] : bounds[end]]
            alternatives.append(
                [
                    (score - loss, *_splice(doc_piece_ids, spans, best_path, path))
                    for loss, path in alt_paths
                ]
            )

        piece_ids = to_list_array(ids, bounds[words.offsets])
        round_trip = pc.equal(_decode(self._vocabulary, piece_ids), texts)
        columns = [
            piece_ids,
            pa.array(scores),
            pa.array(alternatives, _ALTERNATIVES_TYPE),
            round_trip,
        ]
        return pa.StructArray.from_arrays(columns, fields=list(_ENCODED_TYPE))


def _splice(
    ids: np.ndarray, spans: list[tuple[int, int]], best_path: list, path: list
) -> tuple[int, int, list[int]]:
    """Return the range of ``ids`` that ``path`` changes and its replacement. ``spans`` holds each word's range in ``ids``."""
    changed = [
        (span, new) for span, old, new in zip(spans, best_path, path) if old != new
    ]
    splice_start = cursor = changed[0][0][0]
    replacement = []
    for (start, end), new in changed:
        replacement += ids[cursor:start].tolist() + new
        cursor = end
    return splice_start, cursor, replacement


def _decode(vocabulary: PieceVocabulary, piece_ids: pa.Array) -> pa.Array:
    ids = piece_ids.flatten().fill_null(-1).to_numpy()
    ids = np.where(
        (ids >= 0) & (ids < len(vocabulary.surfaces)), ids, vocabulary.unknown_id
    )
    offsets = lengths_to_offsets(pc.list_value_length(piece_ids).fill_null(0))
    text_bytes = pc.binary_join(
        to_list_array(pa.array(vocabulary.surfaces, pa.binary()).take(ids), offsets),
        b"",
    )
    prefix = " " * vocabulary.adds_leading_space
    return pa.array(
        [
            text.decode(errors="replace").removeprefix(prefix)
            for text in text_bytes.to_pylist()
        ],
        pa.string(),
    )
