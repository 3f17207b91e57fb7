"""Detection and salting of hot keys, which have too many rows for one task.

Sampling affects only how work is partitioned. Every row is processed regardless of the sample.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from loanloom.columns import quoted
from loanloom.functions.keys import KEY_HASH, key_hash
from loanloom.runtime.sizes import shuffle_partitions
from loanloom.runtime.workspace import materialize

_log = logging.getLogger(__name__)

# A key is hot when it has more rows than this setting allows per salt value.
ROWS_PER_SALT_SETTING = "spark.loanloom.rowsPerPiece"
DEFAULT_ROWS_PER_SALT = 20_000
SALT_COUNT = "_pieces"

_SAMPLED_ROWS_PER_SALT = 20
_SALTS_PER_PARTITION = 4
# Hot keys are tracked by hash bucket, so the table can be broadcast however many there are. A
# non-hot key that shares a bucket with a hot key is salted too, which does not affect results.
_BUCKETS = 1 << 20
_BUCKET = "_key_bucket"


def get_rows_per_salt(spark: SparkSession) -> int:
    """Return the configured maximum number of rows per key for a single task."""
    return int(spark.conf.get(ROWS_PER_SALT_SETTING, str(DEFAULT_ROWS_PER_SALT)))


def _bucket(hash_value: Column) -> Column:
    return F.pmod(hash_value, F.lit(_BUCKETS)).alias(_BUCKET)


@dataclass(frozen=True)
class HotKeys:
    """Salt counts for the hot values of ``keys``. ``table`` is None if there are no hot keys."""

    keys: Sequence[str]
    table: DataFrame | None = None

    @classmethod
    def find(cls, df: DataFrame, keys: Sequence[str]) -> "HotKeys":
        """Detect hot keys by sampling the key columns in a single pass."""
        spark = df.sparkSession
        rows_per_salt = get_rows_per_salt(spark)
        max_salts = _SALTS_PER_PARTITION * shuffle_partitions(spark)
        samples_per_salt = min(rows_per_salt, _SAMPLED_ROWS_PER_SALT)
        salt_count = F.least(
            F.ceil(F.max("count") / samples_per_salt), F.lit(max_salts)
        )
        metrics = Observation()
        table = materialize(
            df.select(*keys)
            .sample(samples_per_salt / rows_per_salt, seed=0)
            .groupBy(key_hash(keys).alias(KEY_HASH))
            .count()
            .where(F.col("count") > samples_per_salt)
            .groupBy(_bucket(F.col(KEY_HASH)))
            .agg(salt_count.cast("int").alias(SALT_COUNT))
            .observe(metrics, F.count("*").alias("keys")),
            "hot-keys",
        )
        _log.info("%d values of %s are hot", metrics.get["keys"], keys)
        return cls(keys, table if metrics.get["keys"] else None)

    def __bool__(self) -> bool:
        return self.table is not None

    def with_pieces(self, df: DataFrame) -> DataFrame:
        """Add the ``SALT_COUNT`` for each row's key, which is 1 unless the key is hot."""
        if not self:
            return df.withColumn(SALT_COUNT, F.lit(1))
        bucketed = df.select("*", _bucket(key_hash(self.keys)))
        joined = bucketed.join(F.broadcast(self.table), _BUCKET, "left").drop(_BUCKET)
        return joined.withColumn(SALT_COUNT, F.coalesce(SALT_COUNT, F.lit(1)))

    def scatter(
        self, df: DataFrame, output_column: str, salt: Sequence[str] = ()
    ) -> DataFrame:
        """Assign each row a salt value that is deterministic across task retries.

        The value is hashed from the ``salt`` columns, which should vary within a hot key. Without
        them it is hashed from the whole row and its input partition ID. That distributes even
        identical rows, but blocks predicate pushdown for downstream filters.
        """
        if not self:
            return df.withColumn(output_column, F.lit(0))
        salt_hash = F.xxhash64(
            *(salt or [F.spark_partition_id(), *map(quoted, df.columns)])
        )
        return (
            self.with_pieces(df)
            .withColumn(output_column, F.pmod(salt_hash, SALT_COUNT))
            .drop(SALT_COUNT)
        )

    def replicate(self, df: DataFrame, output_column: str) -> DataFrame:
        """Replicate each row once per salt value of its key."""
        if not self:
            return df.withColumn(output_column, F.lit(0))
        all_salts = F.explode(F.sequence(F.lit(0), F.col(SALT_COUNT) - 1))
        return (
            self.with_pieces(df).withColumn(output_column, all_salts).drop(SALT_COUNT)
        )
