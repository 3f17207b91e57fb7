"""Persist all snapshots as a table so that multiple views can reuse them without recomputation.

The table has the conformed record schema, so it can replace those records in any snapshot-based
job. It is bucketed by account, which lets such jobs process account histories without a shuffle.
Buckets are not skewed because an account has at most one snapshot per batch date.
"""

from pyspark.sql import DataFrame

from loanloom.columns import ACCOUNT, BATCH, CONFORMED_COLUMNS
from loanloom.operators.conform import PUBLICATION_COLUMNS
from loanloom.operators.snapshots import LOAN_COLUMNS, snapshots
from loanloom.runtime.filesystem import qualify_path
from loanloom.runtime.sizes import shuffle_partitions


def store_snapshots(records: DataFrame, table_name: str, path: str) -> DataFrame:
    """Overwrite the table at ``path``, using one bucket per shuffle partition, and return it."""
    spark = records.sparkSession
    num_buckets = shuffle_partitions(spark)
    (
        snapshots(records, *LOAN_COLUMNS)
        .select(*PUBLICATION_COLUMNS, *CONFORMED_COLUMNS)
        .repartition(num_buckets, ACCOUNT)
        .write.partitionBy(BATCH)
        .bucketBy(num_buckets, ACCOUNT)
        .saveAsTable(
            table_name,
            format="parquet",
            mode="overwrite",
            path=qualify_path(spark, path),
        )
    )
    return spark.table(table_name)
