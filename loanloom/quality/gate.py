"""Pass/fail data quality checks for blocking invalid batches."""

from collections.abc import Mapping
from types import MappingProxyType

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanloom.columns import ACCOUNT, BALANCE, BATCH
from loanloom.functions.money import total
from loanloom.functions.publication import is_late
from loanloom.functions.status import ACCEPTED, EXCEPTION, ROUTE, route

# *_change is relative to the previous batch; *_share is a fraction of the current batch's rows.
DEFAULT_LIMITS = MappingProxyType(
    {
        "row_change": 0.1,
        "balance_change": 0.1,
        "exception_share": 0.15,
        "unrouted_share": 0.1,
        "no_account_share": 0.02,
        "no_balance_share": 0.05,
        "late_share": 0.1,
    }
)


def _measures() -> dict[str, Column]:
    def share_of_rows(condition: Column) -> Column:
        return F.count_if(condition) / F.count("*")

    route_col = F.col(ROUTE)
    return {
        "row_change": F.count("*"),
        "balance_change": total(F.when(route_col == ACCEPTED, F.col(BALANCE))),
        "exception_share": share_of_rows(route_col == EXCEPTION),
        "unrouted_share": share_of_rows(~route_col.isin(EXCEPTION, ACCEPTED)),
        "no_account_share": share_of_rows(F.isnull(ACCOUNT)),
        "no_balance_share": share_of_rows(F.isnull(BALANCE)),
        "late_share": share_of_rows(is_late()),
    }


def check_batches(
    records: DataFrame, limits: Mapping[str, float] = DEFAULT_LIMITS
) -> DataFrame:
    """Run each check in ``limits`` per batch, returning ``value``, ``allowed`` and ``passed``.

    Change checks pass with a null value in the first batch. A change from 0 to a non-zero amount
    also has a null value, but fails.
    """
    measures = _measures()
    current = F.col("measured")
    previous = F.col("before")
    value = F.col("value")
    is_change = F.col("check_name").endswith("_change")
    limit_map = F.create_map(
        *(F.lit(part) for entry in limits.items() for part in entry)
    )
    change = F.when(current == previous, 0.0).otherwise(
        F.abs(F.try_divide(current - previous, previous))
    )
    return (
        records.withColumn(ROUTE, route())
        .groupBy(BATCH)
        .agg(*(measures[name].cast("double").alias(name) for name in limits))
        .unpivot(BATCH, list(limits), "check_name", "measured")
        .withColumn(
            "before",
            F.lag(current).over(Window.partitionBy("check_name").orderBy(BATCH)),
        )
        .withColumn("value", F.when(is_change, change).otherwise(current))
        .withColumn("allowed", limit_map[F.col("check_name")].cast("double"))
        .withColumn("passed", F.coalesce(value <= F.col("allowed"), previous.isNull()))
        .drop("measured", "before")
    )
