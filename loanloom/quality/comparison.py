"""Order-independent comparison of two copies of a dataset."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.columns import BALANCE, BATCH, CONFORMED_TYPES, quoted
from loanloom.errors import InputError
from loanloom.functions.money import TOTAL_TYPE, total

_HASH_DIGITS = 15


def _encode_field(name: str) -> Column:
    is_amount = CONFORMED_TYPES[name].startswith("decimal")
    text = (F.col(name).cast(TOTAL_TYPE) if is_amount else F.col(name)).cast("string")
    return F.coalesce(F.concat(F.length(text), F.lit(":"), text), F.lit("-"))


def hash_totals(loans: DataFrame) -> DataFrame:
    """Compute the row count, total balance and checksum for each batch of conformed loans.

    Consumers can recompute the checksum in any SQL database. Each column is encoded as
    ``length:text`` (amounts with two decimals), or ``-`` for null. The first 15 hex digits of the
    concatenated row's MD5 are parsed as an integer, and these integers are summed.
    """
    digest = F.md5(F.concat(*map(_encode_field, CONFORMED_TYPES)))
    row_hash = F.conv(F.substring(digest, 1, _HASH_DIGITS), 16, 10).cast(
        "decimal(28,0)"
    )
    return loans.groupBy(BATCH).agg(
        F.count("*").alias("row_count"),
        total(BALANCE).alias("balance_total"),
        F.sum(row_hash).alias("hash_total"),
    )


def diff_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the distinct rows whose occurrence counts, ``in_old`` and ``in_new``, differ."""
    if sorted(map(str.lower, old.columns)) != sorted(map(str.lower, new.columns)):
        raise InputError(f"the columns differ: {old.columns} against {new.columns}")
    is_new = F.col("_is_new")
    return (
        old.withColumn("_is_new", F.lit(False))
        .unionByName(new.withColumn("_is_new", F.lit(True)))
        .groupBy(*map(quoted, old.columns))
        .agg(F.count_if(~is_new).alias("in_old"), F.count_if(is_new).alias("in_new"))
        .where(F.col("in_old") != F.col("in_new"))
    )
