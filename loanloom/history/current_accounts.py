"""Persisted table holding the latest record for each account."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.columns import (
    ACCOUNT,
    BATCH,
    CONFORMED_COLUMNS,
    PUBLISHED_AT,
    build_schema_ddl,
)
from loanloom.functions.keys import KEY_HASH
from loanloom.operators.conform import PUBLICATION_COLUMNS
from loanloom.operators.snapshots import (
    LOAN_COLUMNS,
    PUBLICATION_ORDER,
    key_by_account,
    drop_null_accounts,
)
from loanloom.sinks.versioned_table import VersionedTable

# A later batch date takes precedence, regardless of publication time.
RECENCY_ORDER = (BATCH, *PUBLICATION_ORDER)

_SHARE = "_share"


class CurrentAccounts:
    """Current accounts table stored under ``path``. Merges are idempotent and order-independent."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = build_schema_ddl(
            *PUBLICATION_COLUMNS, *CONFORMED_COLUMNS, first_seen="date"
        )
        self._table = VersionedTable(spark, f"{path}/accounts", schema, key=[ACCOUNT])
        self.quarantine_path = f"{path}/quarantine"

    def merge(self, load_no: int, records: DataFrame) -> None:
        """Upsert a load by account number and quarantine rows with a null account number.

        A load contains full batches and affects most accounts, so the whole table is rewritten.
        """
        quarantine_df = records.where(F.col(ACCOUNT).isNull())
        quarantine_df.write.parquet(
            f"{self.quarantine_path}/load_no={load_no}", mode="overwrite"
        )
        incoming_df = records.withColumn("first_seen", F.col(BATCH))
        combined_df = drop_null_accounts(self._table.read().unionByName(incoming_df))
        # Max over a struct forces a sort aggregate, so rebalance first to bound partition size.
        # Spark can only split skewed partitions if the rebalance column is not a grouping key.
        rebalanced_df = combined_df.withColumn(_SHARE, F.hash(ACCOUNT)).hint(
            "rebalance", _SHARE
        )
        merged_df = (
            key_by_account(rebalanced_df)
            .groupBy(KEY_HASH, ACCOUNT)
            .agg(
                F.max(F.struct(*RECENCY_ORDER, *LOAN_COLUMNS)).alias("newest"),
                F.min("first_seen").alias("first_seen"),
            )
            .select(ACCOUNT, "newest.*", "first_seen")
        )
        self._table.write_full(self._table.next_version(), merged_df)

    def read(self) -> DataFrame:
        """Return each account's latest record and the batch date on which it was first seen."""
        return self._table.read().drop(PUBLISHED_AT)
