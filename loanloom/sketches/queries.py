"""Approximate queries over a data directory.

Sketches are written to the new directory ``store`` if given, otherwise to a working directory.
"""

from pyspark.sql import DataFrame, SparkSession

from loanloom.operators.lookups import MASTER
from loanloom.runtime.workspace import materialize
from loanloom.sketches import membership, summaries
from loanloom.sources.tables import read_accepted, read_lookup, read_records


def approx_distinct_holders(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Persist sketches per batch and site, then estimate distinct accounts and customers."""
    sketches = summaries.holder_sketches(read_accepted(spark, data_dir))
    return summaries.holder_estimates(materialize(sketches, "holder-sketches", store))


def approx_balance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of accepted balances per batch and finance type."""
    return summaries.balance_quantiles(read_accepted(spark, data_dir))


def approx_frequent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters in the extract, such as placeholder accounts and dominant customers."""
    return summaries.frequent_keys(read_records(spark, data_dir))


def master_membership_screen(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Persist a Bloom filter of the master and check extract accounts using only the filter."""
    bloom_filter = membership.build_account_bloom_filter(
        read_lookup(spark, data_dir, MASTER).entries
    )
    persisted_filter = materialize(bloom_filter, "master-summary", store)
    return membership.screen_accounts(read_records(spark, data_dir), persisted_filter)
