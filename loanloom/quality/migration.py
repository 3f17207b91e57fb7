"""Impact analysis for consumers migrating from the legacy report to the current one."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanloom.columns import (
    ACCOUNT,
    BALANCE,
    BATCH,
    CLOSED_DATE,
    FINANCE_TYPE,
    PRODUCT,
    STATUS,
    TYPE_CODE,
)
from loanloom.functions.keys import strip_leading_zeros
from loanloom.functions.money import total
from loanloom.functions.status import ACCEPTED, route
from loanloom.operators.conform import current_layout, legacy_layout
from loanloom.operators.lookups import LookupTable


def compare_layouts(extract: DataFrame) -> DataFrame:
    """Count rows that differ between the legacy and current layouts, per batch and status."""
    legacy_struct = F.struct(
        *(column.alias(name) for name, column in legacy_layout(extract).items())
    )
    combined = extract.withColumns({**current_layout(extract), "legacy": legacy_struct})
    legacy = F.col("legacy")

    def count_mismatches(current_col: Column, legacy_col: Column) -> Column:
        return F.count_if(~current_col.eqNullSafe(legacy_col))

    account_numbers = (
        strip_leading_zeros(F.col(ACCOUNT)),
        strip_leading_zeros(legacy[ACCOUNT]),
    )
    finance_types = (F.col(FINANCE_TYPE).cast("string"), legacy[FINANCE_TYPE])
    return combined.groupBy(BATCH, STATUS).agg(
        F.count("*").alias("row_count"),
        F.count_if(route() != ACCEPTED).alias("dropped_rows"),
        count_mismatches(F.col(BALANCE), legacy[BALANCE]).alias("balance_differs"),
        count_mismatches(F.col(CLOSED_DATE), legacy[CLOSED_DATE]).alias(
            "closed_date_differs"
        ),
        count_mismatches(*account_numbers).alias("number_differs"),
        count_mismatches(*finance_types).alias("finance_type_differs"),
        total(F.col(BALANCE) - legacy[BALANCE]).alias("balance_gap"),
    )


def compare_products(
    extract: DataFrame, legacy: LookupTable, current: LookupTable
) -> DataFrame:
    """Count rows per legacy and current product pair, with their share of the legacy product.

    Null means no product. Rows are pre-aggregated by code combination before the lookup joins.
    """
    current_cols = current_layout(extract)
    legacy_cols = legacy_layout(extract)
    legacy_keys = (legacy_cols[name] for name in legacy.lookup.loan_keys)
    code_counts = extract.groupBy(
        *legacy_keys, current_cols[FINANCE_TYPE].alias("finance_number")
    ).count()
    with_legacy_product = legacy.attach(code_counts).select(
        F.col(legacy.lookup.payload[0]).alias("legacy_product"),
        TYPE_CODE,
        F.col("finance_number").alias(FINANCE_TYPE),
        current_cols[PRODUCT],
        "count",
    )
    legacy_product_total = F.sum("row_count").over(Window.partitionBy("legacy_product"))
    return (
        current.attach(with_legacy_product)
        .groupBy(
            "legacy_product", F.col(current.lookup.payload[0]).alias("current_product")
        )
        .agg(F.sum("count").alias("row_count"))
        .withColumn("share", F.col("row_count") / legacy_product_total)
    )
