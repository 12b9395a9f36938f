"""Encode text to token ids using a ``tokenizers`` file, caching the result for each distinct word."""

import json
import os
import string
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tablemates.llm.batches import (
    FlatView,
    to_list_array,
    to_flat_view,
    lengths_to_offsets,
    utf8_bytes,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
# An encoder stops caching new words once the cached words and ids reach this size.
MAX_CACHE_BYTES = 48 << 20
# In UTF-8, every non-ASCII whitespace character starts with one of these bytes.
UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
WORD_ENDINGS = b".,;:!?\n"
_WORDS_PER_BATCH = 5000


def read_tokenizer(path: str | None = None) -> str:
    """Read a tokenizer file as text, defaulting to ``DEFAULT_TOKENIZER`` in ``TOKENIZER_DIR``."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            "Give the path of a tokenizer file, or name its folder in TOKENIZER_DIR"
        )
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)).read_text(
        encoding="utf-8"
    )


class IdEncoder:
    """Caching encoder that matches the tokenizer's output, without adding special tokens, truncating or padding.

    The byte-level pre-tokenizer always splits at a space followed by a visible character, and at punctuation
    after a letter, so texts are split into words at those positions. Other tokenizers receive the texts unsplit.
    """

    def __init__(self, definition: str):
        # Spark gives each task one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        added_lead_bytes = bytes(
            token["content"].encode()[0] for token in config["added_tokens"]
        )
        self._starts_word = ~_byte_mask(
            bytes(range(ord("!"))) + UNICODE_SPACE_LEAD_BYTES + added_lead_bytes
        )
        self._is_letter = _byte_mask(string.ascii_letters.encode())
        self._ends_word = _byte_mask(WORD_ENDINGS)
        self._may_cut = _splits_at_words(config)
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.list_(pa.uint32()))
        # Byte-level pieces are stored as one character per byte; added tokens are stored as literal text.
        byte_lengths = {
            token_id: len(piece)
            for piece, token_id in self._tokenizer.get_vocab().items()
        }
        byte_lengths |= {
            token["id"]: len(token["content"].encode())
            for token in config["added_tokens"]
        }
        self._id_bytes = np.bincount(
            list(byte_lengths), list(byte_lengths.values())
        ).astype(np.int64)
        self.highest_id = max(byte_lengths)

    def __call__(self, texts: pa.Array) -> FlatView:
        """Encode ``texts`` to token ids. The input must not contain nulls."""
        data, text_offsets = utf8_bytes(texts)
        word_offsets = self._cuts(data, text_offsets)
        words = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
        )
        dict_array = words.dictionary_encode()
        ids, token_offsets = to_flat_view(
            self._ids_of(dict_array.dictionary).take(dict_array.indices)
        )
        return ids, token_offsets[np.searchsorted(word_offsets, text_offsets)]

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._may_cut and len(data) > 2:
            previous = data[:-2]
            current = data[1:-1]
            following = data[2:]
            is_boundary[1:-2] = (current == ord(" ")) & self._starts_word[
                following
            ] | self._is_letter[previous] & self._ends_word[current]
            # Don't split at a text's last byte, since the lookahead byte belongs to the next text.
            is_boundary[text_offsets - 1] = False
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _ids_of(self, words: pa.Array) -> pa.Array:
        word_indices = pc.index_in(self._words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            word_indices.is_valid()
        )
        misses = np.flatnonzero(cache_indices < 0)
        is_standalone = self._stand_alone(words.take(misses))
        misses_by_encoder = {
            self._encode_joined: misses[is_standalone],
            self._encode_each: misses[~is_standalone],
        }
        misses = np.concatenate([*misses_by_encoder.values()])
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        encoded = (
            encode(words.take(indices[start : start + _WORDS_PER_BATCH]))
            for encode, indices in misses_by_encoder.items()
            for start in range(0, len(indices), _WORDS_PER_BATCH)
        )
        all_words = pa.concat_arrays([self._words, words.take(misses)])
        ids = pa.concat_arrays([self._ids, *encoded])
        if all_words.nbytes + ids.nbytes <= MAX_CACHE_BYTES:
            self._words, self._ids = all_words, ids
        return ids.take(cache_indices)

    def _stand_alone(self, words: pa.Array) -> np.ndarray:
        """Return a mask of the words that start a new piece regardless of the preceding text."""
        data, offsets = utf8_bytes(words)
        first_byte = data[offsets[:-1]]
        second_byte = data[np.minimum(offsets[:-1] + 1, len(data) - 1)]
        return (
            self._may_cut
            & (np.diff(offsets) > 1)
            & (first_byte == ord(" "))
            & self._starts_word[second_byte]
        )

    def _encode_joined(self, words: pa.Array) -> pa.Array:
        """Encode the words as one string, which is a third cheaper, then split per word using token byte lengths."""
        ids = (
            self._encode_each(pa.array([utf8_bytes(words)[0].tobytes().decode()]))
            .flatten()
            .to_numpy()
        )
        return to_list_array(
            ids,
            np.searchsorted(
                lengths_to_offsets(self._id_bytes[ids]),
                lengths_to_offsets(pc.binary_length(words)),
            ),
        )

    def _encode_each(self, words: pa.Array) -> pa.Array:
        encodings = self._tokenizer.encode_batch_fast(
            words.to_numpy(False).tolist(), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], self._ids.type)


def _splits_at_words(config: dict) -> bool:
    """Return whether the vocabulary covers every byte and only the byte-level pre-tokenizer sets word boundaries."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    is_byte_level_bpe = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and model.get("type") == "BPE"
        and model["vocab"].keys() >= set(ByteLevel.alphabet())
        and not (
            model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")
        )
    )
    delimiters = set(b" " + WORD_ENDINGS)
    may_span_words = any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or delimiters & set(token["content"].encode())
        for token in config["added_tokens"]
    )
    return is_byte_level_bpe and not (
        pre_tokenizer["add_prefix_space"] or config["normalizer"] or may_span_words
    )


def _byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))
