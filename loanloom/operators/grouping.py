"""Deduplication to one row per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanloom.functions.keys import key_hash


def last_in_group(
    df: DataFrame, group_by: Sequence[Column | str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``order_by`` values in each group.

    Spark reduces each task's rows to one per group before the shuffle, so the reducer for a
    skewed group receives one row per task rather than the whole group.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*group_by).orderBy(*map(F.desc, order_by))
    )
    return (
        df.withColumn("_place", row_number).where(F.col("_place") == 1).drop("_place")
    )


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Apply ``last_in_group`` with a leading key hash, for keys that are slow to sort."""
    return last_in_group(df, [key_hash(keys), *keys], order_by)
