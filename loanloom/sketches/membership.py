"""A split-block Bloom filter of master account numbers, stored as a table to scale to any size.

Each account hashes to one block of eight 64-bit words and sets one bit per word. Each block is a
row, so building the filter is an aggregation and probing it is a join.
"""

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.columns import ACCOUNT

_WORDS = [f"word_{i}" for i in range(8)]
_WORD_BITS = 64
# Gives a false positive rate of about 0.2%.
BITS_PER_ACCOUNT = 14


def _block(num_blocks: int) -> Column:
    return F.pmod(F.xxhash64(ACCOUNT), F.lit(num_blocks))


def _bit(word: str) -> Column:
    bit_index = F.pmod(F.xxhash64(F.lit(word), ACCOUNT), F.lit(_WORD_BITS)).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)


def build_account_bloom_filter(accounts: DataFrame) -> DataFrame:
    """Build a Bloom filter of the account numbers, with one row per non-empty block."""
    accounts = accounts.select(ACCOUNT).dropna()
    cardinality = accounts.agg(F.approx_count_distinct(ACCOUNT)).first()[0]
    num_blocks = max(
        1, math.ceil(cardinality * BITS_PER_ACCOUNT / (len(_WORDS) * _WORD_BITS))
    )
    return (
        accounts.groupBy(_block(num_blocks).alias("block"))
        .agg(*(F.bit_or(_bit(word)).alias(word) for word in _WORDS))
        .withColumn("blocks", F.lit(num_blocks).cast("bigint"))
    )


def screen_accounts(loans: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Return each account's row count and ``maybe_known``, false only if definitely absent."""
    first_row = bloom_filter.select("blocks").first()
    num_blocks = first_row["blocks"] if first_row else 1
    all_bits_set = reduce(
        and_, (F.col(word).bitwiseAND(_bit(word)) != 0 for word in _WORDS)
    )
    return (
        loans.dropna(subset=[ACCOUNT])
        .groupBy(ACCOUNT)
        .agg(F.count("*").alias("row_count"))
        .withColumn("block", _block(num_blocks))
        .join(bloom_filter, "block", "left")
        .select(
            ACCOUNT,
            "row_count",
            F.coalesce(all_bits_set, F.lit(False)).alias("maybe_known"),
        )
    )
