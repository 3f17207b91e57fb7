"""Exact row numbers, running totals and lags within groups that are too large for one task.

Rows are range-partitioned by sort order. Each range is processed by one task, and a summary with
one row per group and range propagates results across partition boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanloom.functions.keys import KEY_HASH, key_hash
from loanloom.operators.joins import left_join
from loanloom.operators.skew import SALT_COUNT, HotKeys
from loanloom.runtime.workspace import materialize

ROW_NUMBER = "place"
GROUP_SIZE = "group_size"
RUNNING_TOTAL = "running_total"
GROUP_TOTAL = "group_total"
PREVIOUS = "previous"

_RANGE_ID = "_slice"


def _partition_by_range(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Assign range partition IDs, materialized because Spark resamples the bounds in every plan."""
    partitioned = df.repartitionByRange(*order_by).withColumn(
        _RANGE_ID, F.spark_partition_id()
    )
    return materialize(partitioned, "slices")


def _range_totals(
    partitioned: DataFrame, group_by: Sequence[str], value: Column, *aggregates: Column
) -> DataFrame:
    """For each group and range, sum ``value`` over preceding ranges and over the whole group."""
    group_window = Window.partitionBy(*group_by)
    offset = F.sum("_own").over(group_window.orderBy(_RANGE_ID)) - F.col("_own")
    return (
        partitioned.groupBy(_RANGE_ID, *group_by)
        .agg(F.sum(value).alias("_own"), *aggregates)
        .withColumns({"_before": offset, GROUP_TOTAL: F.sum("_own").over(group_window)})
        .drop("_own")
    )


def with_row_number(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add the 1-based row number within each group as ``place``, along with ``group_size``.

    The group columns must not be null, and ``order_by`` must have no ties, so that numbering is
    deterministic across task retries. Rows are numbered in sort order without a window function.
    """
    partitioned = materialize(
        df.repartitionByRange(*group_by, *order_by)
        .sortWithinPartitions(*group_by, *order_by)
        .withColumns(
            {_RANGE_ID: F.spark_partition_id(), "_row": F.monotonically_increasing_id()}
        ),
        "slices",
    )
    offsets = _range_totals(
        partitioned, group_by, F.lit(1), F.min("_row").alias("_first_row")
    )
    row_number = F.col("_before") + (F.col("_row") - F.col("_first_row")) + 1
    return left_join(
        partitioned,
        materialize(offsets, "offsets"),
        [_RANGE_ID, *group_by],
        unique=True,
    ).select(
        *df.columns, row_number.alias(ROW_NUMBER), F.col(GROUP_TOTAL).alias(GROUP_SIZE)
    )


def with_running_total(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    value: Column,
) -> DataFrame:
    """Add the ``running_total`` of ``value``, including the current row, and its ``group_total``.

    The group columns and the value must not be null, and ``order_by`` must have no ties.
    """
    partitioned = _partition_by_range(df, [*group_by, *order_by])
    running_window = (
        Window.partitionBy(_RANGE_ID, *group_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        partitioned.withColumn("_within", F.sum(value).over(running_window))
        .join(_range_totals(partitioned, group_by, value), [_RANGE_ID, *group_by])
        .withColumn(RUNNING_TOTAL, F.col("_before") + F.col("_within"))
        .select(*df.columns, RUNNING_TOTAL, GROUP_TOTAL)
    )


def with_previous_row(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return distinct rows with the preceding row as ``previous``, omitting each group's first.

    The group columns must not be null, and rows that tie on ``order_by`` must be exact duplicates.
    Only skewed groups are range-partitioned; all others need a single shuffle.
    """
    hot = HotKeys.find(df, group_by)
    with_salt_counts = hot.with_pieces(df)
    is_hot = F.col(SALT_COUNT) > 1
    row_struct = F.struct(*(name for name in df.columns if name not in group_by))
    group_window = Window.partitionBy(KEY_HASH, *group_by).orderBy(*order_by)
    lagged = (
        with_salt_counts.where(~is_hot)
        .withColumn(KEY_HASH, key_hash(group_by))
        .select(*df.columns, F.lag(row_struct).over(group_window).alias(PREVIOUS))
    )
    if hot:
        skewed = with_salt_counts.where(is_hot).drop(SALT_COUNT).distinct()
        lagged = lagged.unionByName(
            _lag_across_ranges(skewed, group_by, order_by, row_struct)
        )
    return lagged.where(F.col(PREVIOUS) != row_struct)


def _lag_across_ranges(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], row_struct: Column
) -> DataFrame:
    partitioned = _partition_by_range(df, [*group_by, *order_by])
    group_window = Window.partitionBy(*group_by).orderBy(_RANGE_ID)
    boundaries = (
        partitioned.groupBy(_RANGE_ID, *group_by)
        .agg(F.max_by(row_struct, F.struct(*order_by)).alias("_last"))
        .select(
            _RANGE_ID, *group_by, F.lag("_last").over(group_window).alias("_before")
        )
    )
    partition_window = Window.partitionBy(_RANGE_ID, *group_by).orderBy(*order_by)
    return (
        partitioned.withColumn("_within", F.lag(row_struct).over(partition_window))
        .join(boundaries, [_RANGE_ID, *group_by])
        .select(*df.columns, F.coalesce("_within", "_before").alias(PREVIOUS))
    )
