"""Count tokens with a Viterbi pass that tracks only a score and a count, without materializing the tokens."""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tablemates.llm.batches import BatchTransform, map_slices, row_sums
from tablemates.llm.columns import sanitized_text
from tablemates.llm.vocabulary import BoundedCache, PieceVocabulary, read_model


def with_token_counts(
    docs: DataFrame, model_path: str | None = None, as_unigram: bool = False
) -> DataFrame:
    """Add ``n_tokens``, the number of token ids a SentencePiece model (unigram or BPE) produces for each full text.

    The count matches the number of ids from ``pieces.encode_pieces``. As in SentencePiece, ties between
    segmentations are broken in favor of the longer last piece. Null and empty texts have 0 tokens. Rows are
    counted independently without a shuffle, so duplicate rows, null ids and empty tables need no special handling.
    If ``as_unigram`` is set, ``read_model`` converts the model file to a unigram model.
    """
    counter_factory = partial(_make_token_counter, read_model(model_path, as_unigram))
    return docs.withColumn(
        "n_tokens", map_slices(sanitized_text(), counter_factory, "long")
    )


def count_pieces(vocabulary: PieceVocabulary, word: str) -> int:
    """Return the number of token ids on the best path through a word's lattice."""
    # Index i describes the best path ending at character i; index -1 describes the empty path.
    best_scores = [-math.inf] * len(word) + [0.0]
    token_counts = [0] * (len(word) + 1)
    for end, (length, score, ids) in vocabulary.matches(word):
        score += best_scores[end - length]
        if score > best_scores[end]:
            best_scores[end], token_counts[end] = score, token_counts[
                end - length
            ] + len(ids)
    return token_counts[len(word) - 1]


def _make_token_counter(model: bytes) -> BatchTransform:
    vocabulary = PieceVocabulary(model)
    cache = BoundedCache(partial(count_pieces, vocabulary))

    def count_tokens(texts: pa.Array) -> pa.Array:
        words = vocabulary.split(texts)
        counts = np.array([cache[word] for word in words.distinct], np.int64)
        return pa.array(row_sums(counts[words.codes], words.offsets))

    return count_tokens
