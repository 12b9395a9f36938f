"""Elias-Fano encoding of sorted integers, with random access and just over two bits per value above their entropy.

Each value's low bits are stored verbatim. Its high bits are unary-coded: value i sets bit ``high + i`` of a shared
bit vector, so the position of the i-th set bit recovers them (Elias, JACM 1974; Vigna, WSDM 2013).
To find that bit, select searches the cumulative popcounts of the vector's blocks, then scans a single block.
"""

from dataclasses import dataclass
from typing import BinaryIO

import numpy as np

BLOCK_BYTES = 64
# Lookup table of set bit positions for each byte value, least significant first.
_SET_BIT_POSITIONS = np.argsort(
    np.arange(256)[:, None] >> np.arange(8) & 1 == 0, axis=1, kind="stable"
)


@dataclass(frozen=True)
class EliasFano:
    """``count`` integers stored as ``low_width`` low bits each, unary-coded high bits and a select index."""

    count: int
    low_width: int
    lows: np.ndarray
    highs: np.ndarray
    ones_before: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        """Encode a non-decreasing sequence of fewer than 2 ** 32 unsigned 64-bit integers. Duplicates are allowed."""
        values = np.ascontiguousarray(values, "<u8")
        if (values[1:] < values[:-1]).any():
            raise ValueError("The numbers must be in ascending order")
        count = len(values)
        low_width = max(
            (int(values.max(initial=0)) // max(count, 1)).bit_length() - 1, 0
        )
        low_bits = np.unpackbits(
            values.view(np.uint8).reshape(count, 8), axis=1, bitorder="little"
        )[:, :low_width]
        set_positions = (values >> low_width).astype(np.int64) + np.arange(count)
        n_blocks = int(set_positions.max(initial=0)) // (8 * BLOCK_BYTES) + 1
        unary = np.zeros(n_blocks * 8 * BLOCK_BYTES, bool)
        unary[set_positions] = True
        ones_before = np.searchsorted(
            set_positions, np.arange(n_blocks) * 8 * BLOCK_BYTES
        ).astype("<u4")
        lows, highs = (
            np.packbits(bits, bitorder="little") for bits in (low_bits, unary)
        )
        return cls(count, low_width, lows, highs, ones_before)

    @classmethod
    def read(cls, stream: BinaryIO) -> "EliasFano":
        """Deserialize the output of ``to_bytes``, leaving the stream positioned immediately after it."""
        count, low_width, n_blocks = np.frombuffer(stream.read(12), "<u4").tolist()
        lows = np.frombuffer(stream.read(-(-count * low_width // 8)), np.uint8)
        highs = np.frombuffer(stream.read(n_blocks * BLOCK_BYTES), np.uint8)
        return cls(
            count,
            low_width,
            lows,
            highs,
            np.frombuffer(stream.read(4 * n_blocks), "<u4", n_blocks),
        )

    def to_bytes(self) -> bytes:
        """Serialize as a header of 32-bit integers (count, low width, block count) followed by the three arrays."""
        header = np.array([self.count, self.low_width, len(self.ones_before)], "<u4")
        return b"".join(
            part.tobytes() for part in (header, self.lows, self.highs, self.ones_before)
        )

    def select(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at the given zero-based indices without decoding the rest."""
        indices = np.asarray(indices, np.int64)
        if ((indices < 0) | (indices >= self.count)).any():
            raise IndexError(f"There are only {self.count} numbers")
        bit_offsets = indices[:, None] * self.low_width + np.arange(self.low_width)
        low_bits = (self.lows[bit_offsets >> 3] >> (bit_offsets & 7) & 1).astype(
            np.uint64
        )
        lows = (low_bits << np.arange(self.low_width, dtype=np.uint64)).sum(
            axis=1, dtype=np.uint64
        )
        return (self._place_of_one(indices) - indices).astype(
            np.uint64
        ) << self.low_width | lows

    def _place_of_one(self, ranks: np.ndarray) -> np.ndarray:
        blocks = np.searchsorted(self.ones_before, ranks, "right") - 1
        local_ranks = ranks - self.ones_before[blocks]
        row_idx = np.arange(len(ranks))
        block_bytes = self.highs.reshape(-1, BLOCK_BYTES)[blocks]
        cumulative_popcounts = np.bitwise_count(block_bytes).cumsum(
            axis=1, dtype=np.int16
        )
        byte_idx = (cumulative_popcounts > local_ranks[:, None]).argmax(axis=1)
        byte_values = block_bytes[row_idx, byte_idx]
        local_ranks -= cumulative_popcounts[row_idx, byte_idx] - np.bitwise_count(
            byte_values
        )
        return (
            8 * (blocks * BLOCK_BYTES + byte_idx)
            + _SET_BIT_POSITIONS[byte_values, local_ranks]
        )
