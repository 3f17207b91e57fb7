"""Selective semi joins on large tables, using only built-in functions.

Key sets that are too large to broadcast are summarised in a Bloom filter of bounded size. The
filter is a table of 64-bit words, so a broadcast join applies it before the rows are shuffled.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.llm.scratch import is_small

# Maximum rows in the two-column filter table, which takes about 80 MB when broadcast.
_MAX_FILTER_WORDS = 1 << 21
# A key's low bits select its word. The six bits at each of these offsets select a bit in that word.
_HASH_BIT_OFFSETS = (32, 38, 44, 50)


def semi_join_on_hash(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Return exactly the rows whose 64-bit hash ``key`` is in the materialised ``lookup_df``."""
    keys_df = lookup_df.select(key)
    if is_small(lookup_df):
        return df.join(F.broadcast(keys_df), key, "left_semi")
    return apply_bloom_filter(df, keys_df, key).join(keys_df, key, "left_semi")


def apply_bloom_filter(
    df: DataFrame, lookup_df: DataFrame, key: str, max_words: int = _MAX_FILTER_WORDS
) -> DataFrame:
    """Return rows whose hash is in ``lookup_df``, plus false positives, without shuffling ``df``.

    The false positive rate is about 0.02% for up to ``max_words`` keys. It grows with more keys,
    reaching 1% at five keys per word.
    """
    n_words = min(max_words, 1 << lookup_df.count().bit_length())
    word_index = F.col(key).bitwiseAND(n_words - 1)
    mask = _bits(F.col(key))
    bloom_df = lookup_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        mask.bitwiseAND(F.bitwise_not("_bits")) == 0
    )
    return df.join(F.broadcast(bloom_df), might_contain, "left_semi")


def _bits(key: Column) -> Column:
    one = F.lit(1).cast("bigint")
    positions = (
        F.shiftright(key, offset).bitwiseAND(63).cast("int")
        for offset in _HASH_BIT_OFFSETS
    )
    bits = (F.call_function("shiftleft", one, position) for position in positions)
    return reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
