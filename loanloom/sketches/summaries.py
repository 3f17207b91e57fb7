"""Single-pass distinct counts, quantiles and frequent keys that shuffle only sketches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.columns import (
    ACCOUNT,
    BALANCE,
    BATCH,
    CONFORMED_TYPES,
    CUSTOMER,
    FINANCE_TYPE,
    SITE,
)

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_LOG_REGISTERS = 14
_LEVEL_BY_GROUPING_ID = ["date_site", "date", "site", "all"]

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Bounds a quantile's rank error at 1/5,000 of the group size.
_QUANTILE_ACCURACY = 5_000

# Tracking 1,500 keys bounds the count error at 0.2% of the rows. A reporting threshold of
# 0.75% therefore includes every key with at least 1% of the rows and none with under 0.5%.
_KEYS_TRACKED = 1_500
_LISTED_SHARE = 0.0075
_MERGE_GROUPS = 256


def holder_sketches(loans: DataFrame) -> DataFrame:
    """Compute the row count and HLL sketches of accounts and customers per batch and site."""
    return loans.groupBy(BATCH, SITE).agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg(ACCOUNT, _LOG_REGISTERS).alias("accounts"),
        F.hll_sketch_agg(CUSTOMER, _LOG_REGISTERS).alias("customers"),
    )


def holder_estimates(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct accounts and customers over a cube of date and site."""
    measures = {
        "row_count": F.sum("row_count"),
        "accounts_estimate": F.hll_sketch_estimate(F.hll_union_agg("accounts")),
        "customers_estimate": F.hll_sketch_estimate(F.hll_union_agg("customers")),
    }
    level = F.get(F.lit(_LEVEL_BY_GROUPING_ID), F.grouping_id().cast("int"))
    return (
        sketches.cube(BATCH, SITE)
        .agg(
            level.alias("level"),
            *(measure.alias(name) for name, measure in measures.items()),
        )
        .select("level", BATCH, SITE, *measures)
    )


def balance_quantiles(loans: DataFrame) -> DataFrame:
    """Estimate the median and upper quantiles of balances per batch and finance type.

    The sketch stores doubles, so balances are converted to integer cents to avoid precision loss.
    """
    cents = (F.col(BALANCE) * 100).cast("bigint")
    estimates = F.percentile_approx(cents, list(QUANTILES.values()), _QUANTILE_ACCURACY)
    amounts = (
        (F.col("cents")[i].cast("decimal(19,0)") / 100).cast(CONFORMED_TYPES[BALANCE])
        for i in range(len(QUANTILES))
    )
    return (
        loans.dropna(subset=[BALANCE])
        .groupBy(BATCH, FINANCE_TYPE)
        .agg(F.count("*").alias("row_count"), estimates.alias("cents"))
        .withColumns(dict(zip(QUANTILES, amounts, strict=True)))
        .drop("cents")
    )


def _top_keys(phase: str, column_name: str, size: int) -> Column:
    return F.call_function(f"approx_top_k_{phase}", F.col(column_name), F.lit(size))


def frequent_keys(loans: DataFrame) -> DataFrame:
    """Return the account numbers and customer keys that occur in about 1% of the rows or more.

    Partial sketches are merged in two stages so that no single task reads all of them.
    """
    return (
        loans.unpivot([], [ACCOUNT, CUSTOMER], "field", "key")
        .withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("field", "merge_group")
        .agg(
            _top_keys("accumulate", "key", _KEYS_TRACKED).alias("sketch"),
            F.count("*").alias("n"),
        )
        .groupBy("field")
        .agg(
            _top_keys("combine", "sketch", _KEYS_TRACKED).alias("sketch"),
            F.sum("n").alias("total_rows"),
        )
        .select(
            "field",
            F.inline(_top_keys("estimate", "sketch", _KEYS_TRACKED)),
            "total_rows",
        )
        .toDF("field", "key_value", "rows_estimate", "total_rows")
        .dropna(subset=["key_value"])
        .where(F.col("rows_estimate") >= _LISTED_SHARE * F.col("total_rows"))
    )
