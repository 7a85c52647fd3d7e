"""A DataFrame-backed Bloom filter for pre-filtering the large side of a join before the shuffle.

Each key sets three bits in one of 2 ** 20 words. The table therefore has at most that many rows of
two longs and can be broadcast regardless of the number of keys. The false positive rate is about
1 in 1,000 at one million keys and 1 in 17 at ten million.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WORD_BITS = 20
_BITS_PER_KEY = 3
_BIT_INDEX_BITS = 6


def _word_index(key_hash: Column) -> Column:
    return F.shiftrightunsigned(key_hash, 64 - _WORD_BITS)


def _bit_mask(key_hash: Column) -> Column:
    mask = F.lit(0).cast("long")
    for i in range(_BITS_PER_KEY):
        bit_index = (
            F.shiftright(key_hash, i * _BIT_INDEX_BITS)
            .bitwiseAND(2**_BIT_INDEX_BITS - 1)
            .cast("int")
        )
        mask = mask.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
        )
    return mask


def _apply_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key_col: str, join_type: str
) -> DataFrame:
    hashes = keys_df.select(F.col(key_col).alias("hashed"))
    words = hashes.groupBy(_word_index(hashes["hashed"]).alias("word"))
    words = words.agg(F.bit_or(_bit_mask(hashes["hashed"])).alias("bits"))
    mask = _bit_mask(df[key_col])
    might_contain = (_word_index(df[key_col]) == words["word"]) & (
        words["bits"].bitwiseAND(mask) == mask
    )
    return df.join(F.broadcast(words), might_contain, join_type)


def filter_maybe_present(df: DataFrame, keys_df: DataFrame, key_col: str) -> DataFrame:
    """Return all rows whose ``key_col``, a 64-bit hash, is in ``keys_df``, plus false positives.

    ``df`` is not shuffled. Null keys never match.
    """
    return _apply_bloom_filter(df, keys_df, key_col, "left_semi")


def filter_definitely_absent(
    df: DataFrame, keys_df: DataFrame, key_col: str
) -> DataFrame:
    """Return exactly the rows that :func:`filter_maybe_present` drops."""
    return _apply_bloom_filter(df, keys_df, key_col, "left_anti")
