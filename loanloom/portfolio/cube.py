"""Aggregate the report by site, canonical status and product, with all subtotals.

A cube expands each input row once per grouping set. To limit that cost, loans are pre-aggregated
by code before the lookup joins and the expansion, and the full report is never built.
"""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.columns import (
    ACCOUNT,
    BALANCE,
    BATCH,
    DUE,
    FINANCE_TYPE,
    PRODUCT,
    SITE,
    STATUS,
    TYPE_CODE,
)
from loanloom.functions.keys import key_hash
from loanloom.functions.money import zero_if_null, total
from loanloom.operators.lookups import (
    ACCOUNT_STATUS,
    PRODUCT_CODES,
    REPORT_ROWS,
    Tables,
    enrich,
    with_report_row_count,
)

DIMENSIONS = (SITE, "account_status_code", "product_sub_code")
_CODES = (SITE, STATUS, TYPE_CODE, FINANCE_TYPE, PRODUCT)


def _amounts(accepted: DataFrame, fanout_tables: Tables) -> DataFrame:
    """Aggregate row count, balance and arrears by batch and codes, weighted by join fan-out."""
    weight = F.col(REPORT_ROWS)
    return (
        with_report_row_count(accepted, fanout_tables, [BATCH, *_CODES, BALANCE, DUE])
        .groupBy(BATCH, *_CODES, weight)
        .agg(
            (weight * F.count("*")).alias("row_count"),
            (weight * total(BALANCE)).alias("balance"),
            (weight * total(DUE)).alias("due"),
        )
        .drop(REPORT_ROWS)
    )


def _account_groups(accepted: DataFrame) -> DataFrame:
    """Group accounts that map to the same cube cells, with one row per batch, group and codes.

    Accounts with a single code combination form one group per combination. The few accounts with
    multiple combinations each form their own group.
    """
    key = [BATCH, ACCOUNT]
    multi_code_account = F.col("alone")
    return (
        accepted.dropna(subset=[ACCOUNT])
        .groupBy(key_hash(key), *key)
        # The set size is bounded by the code tables, regardless of the account's record count.
        .agg(F.collect_set(F.struct(*_CODES)).alias("codes"))
        .withColumn("alone", F.when(F.size("codes") > 1, F.col(ACCOUNT)))
        .select(BATCH, multi_code_account, F.inline("codes"))
        .groupBy(BATCH, *_CODES, multi_code_account)
        .agg(F.count("*").alias("accounts"))
        .withColumn(
            "shared_codes", F.when(multi_code_account.isNull(), F.struct(*_CODES))
        )
    )


def report_cube(accepted: DataFrame, tables: Tables) -> DataFrame:
    """Compute row count, distinct accounts, balance and arrears per batch and grouping set.

    ``rolled_up`` is a bitmask of the rolled-up dimensions: 4 for site, 2 for status, 1 for product.
    """
    dim_tables = {lookup: tables[lookup] for lookup in (ACCOUNT_STATUS, PRODUCT_CODES)}
    fanout_tables = {
        lookup: table for lookup, table in tables.items() if lookup not in dim_tables
    }
    pre_aggregated = _amounts(accepted, fanout_tables).unionByName(
        _account_groups(accepted), allowMissingColumns=True
    )
    keys = (BATCH, "alone", "shared_codes")
    sizes = range(len(DIMENSIONS) + 1)
    grouping_sets = [
        [*keys, *dims] for size in sizes for dims in combinations(DIMENSIONS, size)
    ]
    return (
        enrich(pre_aggregated, dim_tables)
        .groupingSets(grouping_sets, *keys, *DIMENSIONS)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            # Use max to avoid double counting an account group that has several rows in one cell.
            F.max("accounts").alias("accounts"),
            *(F.sum(name).alias(name) for name in ("row_count", "balance", "due")),
        )
        .groupBy(BATCH, "rolled_up", *DIMENSIONS)
        .agg(
            F.sum("row_count").alias("row_count"),
            zero_if_null(F.sum("accounts")).alias("accounts"),
            total("balance").alias("balance_total"),
            total("due").alias("due_total"),
        )
    )
