"""A fixed-size bitmap (a single-hash Bloom filter) that drops most unmatched rows before a join's shuffle.

It has no false negatives and is always followed by the exact join, so it never changes the result. It uses
2 ** 25 bits regardless of the key count; beyond a few tens of millions of keys it saturates and stops filtering.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITMAP_WORDS = 1 << 19


def filter_by_keys(df: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """Return the rows of ``df`` whose ``key`` appears in the single-column DataFrame ``keys``."""
    join_keys = keys.toDF("wanted")
    return prefilter_by_keys(df, key, keys).join(
        join_keys, key.eqNullSafe(join_keys["wanted"]), "left_semi"
    )


def prefilter_by_keys(df: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """Return the ``filter_by_keys`` rows plus any false positives, without shuffling ``df``. Key types must match."""
    return _join_bitmap(df, key, keys, "left_semi")


def anti_prefilter_by_keys(df: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """Return exactly the rows that ``prefilter_by_keys`` drops."""
    return _join_bitmap(df, key, keys, "left_anti")


def collect_bitmap(hashes: DataFrame) -> np.ndarray:
    """Collect the bitmap of a single-column DataFrame of 64-bit hashes as a NumPy array for use in tasks."""
    sparse_bitmap = _build_bitmap(hashes).toArrow()
    bitmap = np.zeros(BITMAP_WORDS, np.int64)
    bitmap[sparse_bitmap["word"].to_numpy()] = sparse_bitmap["bits"].to_numpy()
    return bitmap


def might_contain(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Test signed hashes against a bitmap from ``collect_bitmap``. False means the hash is definitely absent."""
    return (bitmap[(hashes >> 6) & (BITMAP_WORDS - 1)] >> (hashes & 63)) & 1 == 1


def _join_bitmap(df: DataFrame, key: Column, keys: DataFrame, how: str) -> DataFrame:
    bitmap = _build_bitmap(keys.toDF("key").select(F.xxhash64("key")))
    key_hash = F.xxhash64(key)
    is_bit_set = (_word_index(key_hash) == bitmap["word"]) & (
        F.bit_get(bitmap["bits"], _bit_index(key_hash)) == 1
    )
    return df.join(F.broadcast(bitmap), is_bit_set, how)


def _build_bitmap(hashes: DataFrame) -> DataFrame:
    key_hash = F.col("hash")
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("long"), _bit_index(key_hash))
    return (
        hashes.toDF("hash")
        .groupBy(_word_index(key_hash).alias("word"))
        .agg(F.bit_or(bit_mask).alias("bits"))
    )


def _word_index(key_hash: Column) -> Column:
    return F.shiftright(key_hash, 6).bitwiseAND(BITMAP_WORDS - 1)


def _bit_index(key_hash: Column) -> Column:
    return key_hash.bitwiseAND(63).cast("int")
