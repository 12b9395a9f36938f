"""Tokenize text into terms: maximal runs of ASCII letters, non-ASCII characters and, optionally, digits.

Only A to Z are lowercased, so tokenization does not depend on any Unicode table.
"""

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tablemates.llm.batches import run_starts, iter_slices, utf8_bytes

TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
LETTER_TERM_PATTERN = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"
# Bytes of text per slice when counting terms. Larger slices emit each common term fewer times.
COUNT_SLICE_BYTES = 12 << 20


class TermCounts(NamedTuple):
    """Sparse term frequencies per (term, text) pair, ordered by term code and then row. ``codes`` index ``terms``."""

    terms: pa.Array
    codes: np.ndarray
    rows: np.ndarray
    counts: np.ndarray


def extract_terms(text: Column) -> Column:
    """Extract a text's terms in order, including digits and keeping duplicates."""
    return F.regexp_extract_all(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase),
        F.lit(TERM_PATTERN),
        0,
    )


def sorted_slices(
    batches: Iterator[pa.RecordBatch], *sort_columns: str
) -> Iterator[pa.RecordBatch]:
    """Yield slices with about ``COUNT_SLICE_BYTES`` of ``text``, each sorted by ``sort_columns``, nulls last."""
    for batch in batches:
        for rows in iter_slices(batch["text"], 5 * COUNT_SLICE_BYTES // 4):
            yield batch[rows].sort_by(
                [(column, "ascending") for column in sort_columns]
            )


def count_terms(texts: pa.Array, with_digits: bool) -> TermCounts:
    """Count term frequencies in each text. ``texts`` must not contain nulls."""
    data, offsets = utf8_bytes(texts)
    normalized = pa.py_buffer(data.tobytes().translate(_case_fold_table(with_digits)))
    token_lists = pc.ascii_split_whitespace(
        pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets), normalized)
    )
    tokens = token_lists.flatten()
    encoded = tokens.dictionary_encode()
    packed_keys = (
        encoded.indices.to_numpy().astype(np.int64) << 32
        | pc.list_parent_indices(token_lists).to_numpy()
    )
    packed_keys = np.sort(packed_keys[pc.binary_length(tokens).to_numpy() > 0])
    starts = run_starts(packed_keys)
    rows = packed_keys[starts].astype(np.int32)
    counts = np.diff(starts, append=len(packed_keys))
    return TermCounts(
        encoded.dictionary.cast(pa.string()), packed_keys[starts] >> 32, rows, counts
    )


def _case_fold_table(with_digits: bool) -> bytes:
    """Build a byte translation table that lowercases ASCII letters and maps non-term bytes to spaces."""
    term_bytes = (string.ascii_letters + string.digits * with_digits).encode()
    return bytes(
        byte if byte > 127 or byte in term_bytes else ord(" ") for byte in range(256)
    ).lower()
