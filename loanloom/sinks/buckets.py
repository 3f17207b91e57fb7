"""Tables partitioned by hash bucket of a key, so small loads read only the buckets they need."""

import re
from collections.abc import Callable
from functools import cache

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from loanloom.columns import quoted
from loanloom.runtime import filesystem
from loanloom.runtime.sizes import shuffle_partitions
from loanloom.runtime.workspace import new_working_folder

# Safe to change at any time: each folder name records the bucket count it was written with.
BUCKETS_SETTING = "spark.loanloom.stateBuckets"
DEFAULT_BUCKETS = 16

_FOLDER_NAME = re.compile(r"bucket_of_([0-9]+)=([0-9]+)")

# Given a bucket count, returns the IDs of the buckets that a set of keys hashes to.
BucketSelector = Callable[[int], set[int]]


def _bucket(key: str, num_buckets: int) -> Column:
    """Compute the same bucket ID as Spark's built-in bucketing."""
    return F.pmod(F.hash(key), F.lit(num_buckets))


def bucket_selector_for(df: DataFrame, key: str) -> BucketSelector:
    """Return a selector that lazily computes and caches the bucket IDs of column ``key``."""

    @cache
    def get_bucket_ids(num_buckets: int) -> set[int]:
        return {
            bucket
            for (bucket,) in df.select(_bucket(key, num_buckets)).distinct().collect()
        }

    return get_bucket_ids


def writer_by_bucket(rows: DataFrame, key: str) -> DataFrameWriter:
    """Return a writer that partitions ``rows`` by bucket, splitting large buckets across tasks."""
    num_buckets = int(rows.sparkSession.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS)))
    bucket_col = f"bucket_of_{num_buckets}"
    bucketed_df = rows.withColumn(bucket_col, _bucket(key, num_buckets))
    return bucketed_df.hint("rebalance", bucket_col).write.partitionBy(bucket_col)


def bucket_folders(
    spark: SparkSession, folder: str, selector: BucketSelector | None
) -> list[str]:
    """List bucket folders, pruned by ``selector`` if given, or ``folder`` itself if it has none."""
    matches = [
        *filter(
            None, map(_FOLDER_NAME.fullmatch, filesystem.child_names(spark, folder))
        )
    ]
    selected = (m for m in matches if not selector or int(m[2]) in selector(int(m[1])))
    return [f"{folder}/{m[0]}" for m in selected] if matches else [folder]


class BucketedCopy:
    """A bucketed copy of a large table, shuffled once to support repeated key lookups.

    Only catalog tables can store bucketing metadata, so the copy is registered as ``name``.
    """

    def __init__(self, rows: DataFrame, key: str, name: str) -> None:
        spark = rows.sparkSession
        self._key, self._columns = key, rows.columns
        self._buckets = shuffle_partitions(spark)
        (
            rows.dropna(subset=[key])
            .withColumn("_bucket", _bucket(key, self._buckets))
            .hint("rebalance", "_bucket")
            .write.partitionBy("_bucket")
            .bucketBy(self._buckets, key)
            .saveAsTable(
                name,
                "parquet",
                "overwrite",
                path=new_working_folder(spark, "keyed-copy"),
            )
        )
        self._table = spark.table(name)

    def matching(self, rows: DataFrame) -> DataFrame:
        """Return the table rows that match the keys in ``rows``. Only those keys are shuffled."""
        keys = rows.select(self._key).dropna().distinct()
        bucket_ids = bucket_selector_for(rows, self._key)(self._buckets)
        pruned_df = self._table.where(F.col("_bucket").isin(bucket_ids))
        return pruned_df.join(keys, self._key, "left_semi").select(
            *map(quoted, self._columns)
        )
