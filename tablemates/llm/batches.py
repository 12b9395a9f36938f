"""Executor-side helpers for splitting Arrow text batches into size-bounded slices and flat NumPy views.

A flat view is a ``(values, offsets)`` pair in which row ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tablemates.session import session_settings

FlatView = tuple[np.ndarray, np.ndarray]
BatchTransform = Callable[[pa.Array], pa.Array]

SLICE_BYTES = 2 << 20
_BYTES_PER_ROW = 64


def map_slices(
    column: Column,
    transform_factory: Callable[[], BatchTransform],
    result_type: str,
    limit: int = SLICE_BYTES,
) -> Column:
    """Apply a transform, built once per task by ``transform_factory``, to row-aligned slices of ``column``."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transform = None
        for batch in batches:
            transform = transform or transform_factory()
            yield from (
                transform(batch[row_slice]) for row_slice in iter_slices(batch, limit)
            )

    # The UDF is deterministic, but marking it nondeterministic stops Spark from duplicating the call in filters.
    return F.arrow_udf(apply, result_type).asNondeterministic()(column)


def limit_batch_bytes(
    spark: SparkSession, n_bytes: int = 7 * SLICE_BYTES // 2
) -> AbstractContextManager:
    """Limit Arrow batches to about ``n_bytes`` inside a ``with`` block, keeping JVM and Python buffers small."""
    return session_settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(n_bytes)}
    )


def iter_slices(values: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices of a string or list array, each about ``limit`` bytes or elements plus its last row."""
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_nested(values.type)
        else pc.binary_length(values)
    )
    starts = lengths_to_offsets(lengths.fill_null(0).to_numpy() + _BYTES_PER_ROW)[:-1]
    split_points = np.flatnonzero(np.diff(starts // limit, prepend=-1)).tolist()
    return (slice(*bounds) for bounds in pairwise([*split_points, len(values)]))


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert row lengths to flat view offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value in a flat view."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each row, returning 0 for empty rows."""
    sums = np.zeros(len(offsets) - 1, np.result_type(values, np.int64))
    is_nonempty = np.diff(offsets) > 0
    sums[is_nonempty] = np.add.reduceat(
        values, offsets[:-1][is_nonempty], dtype=sums.dtype
    )
    return sums


def run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values in a sorted array."""
    return np.flatnonzero(
        np.concatenate([[True], sorted_values[1:] != sorted_values[:-1]])[
            : len(sorted_values)
        ]
    )


def to_list_array(values, offsets: np.ndarray) -> pa.ListArray:
    """Convert a flat view to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_flat_view(lists: pa.Array) -> FlatView:
    """Convert a numeric Arrow list array to a flat view."""
    return lists.flatten().to_numpy(), lengths_to_offsets(
        pc.list_value_length(lists).fill_null(0)
    )


def code_points(texts: pa.Array) -> FlatView:
    """Return a flat view of the Unicode code points in ``texts``, which must not contain nulls."""
    strings = texts.to_pylist()
    return np.frombuffer(
        "".join(strings).encode("utf-32-le"), np.uint32
    ), lengths_to_offsets([*map(len, strings)])


def utf8_bytes(texts: pa.Array) -> FlatView:
    """Return a flat view of the bytes in ``texts``, which must not contain nulls."""
    offsets = lengths_to_offsets(pc.binary_length(texts))
    joined = pc.binary_join(
        to_list_array(texts.cast(pa.binary()), np.array([0, len(texts)])), b""
    )
    return np.frombuffer(joined[0].as_buffer(), np.uint8), offsets


def word_hashes(texts: pa.Array) -> FlatView:
    """Split texts on ASCII whitespace and return a flat view of 64-bit word hashes."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.cast(pa.binary()).dictionary_encode()
    hashes = np.fromiter(
        map(
            xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)
        ),
        np.uint64,
    )
    word_counts = row_sums(
        is_word, lengths_to_offsets(pc.list_value_length(token_lists))
    )
    return hashes[encoded.indices.to_numpy()[is_word]], lengths_to_offsets(word_counts)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply one SplitMix64 step, a bijection on unsigned 64-bit integers with pseudorandom output."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Compute a polynomial hash of each full sliding window of ``width`` values."""
    n_windows = max(len(values) - width + 1, 0)
    hashes = np.zeros(n_windows, np.uint64)
    for shift in range(width):
        hashes += values[shift : shift + n_windows]
        hashes *= np.uint64(0x9E3779B97F4A7C15)
    return hashes


def pad_rows(
    values: np.ndarray, offsets: np.ndarray, prefix: list[int], suffix: list[int]
) -> FlatView:
    """Pad every row of a flat view with the given ``prefix`` and ``suffix`` values."""
    pad_length = len(prefix) + len(suffix)
    insert_positions = np.column_stack(
        [offsets[:-1]] * len(prefix) + [offsets[1:]] * len(suffix)
    ).ravel()
    padding = np.tile(np.array(prefix + suffix, values.dtype), len(offsets) - 1)
    return np.insert(
        values, insert_positions, padding
    ), offsets + pad_length * np.arange(len(offsets))
