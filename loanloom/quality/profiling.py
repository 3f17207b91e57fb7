"""Per-batch profiling and drift metrics for detecting corrupt or recoded source data."""

from collections import defaultdict
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from loanloom.columns import BATCH, FINANCE_TYPE, SITE, STATUS, TYPE_CODE
from loanloom.functions.money import zero_if_null
from loanloom.operators.conform import current_layout
from loanloom.operators.snapshots import (
    PREVIOUS_DATE,
    build_timeline,
    batch_calendar,
    compare_consecutive_batches,
)

SOURCE_FIELD_SUFFIX = "121"
DRIFT_FIELDS = (STATUS, TYPE_CODE, FINANCE_TYPE, SITE)


def _value_counts(df: DataFrame, fields: Sequence[str], is_string: bool) -> DataFrame:
    """Count rows per batch, field and distinct value. All ``fields`` must share a data type."""
    value, row_count = F.col("value"), F.col("count")
    blank_rows = (
        F.when(F.trim(value) == "", row_count).otherwise(0)
        if is_string
        else F.lit(None)
    )
    length = F.length(value) if is_string else F.lit(None)
    return (
        df.unpivot(BATCH, list(fields), "field", "value")
        .groupBy(BATCH, "field", value)
        .count()
        .select(
            BATCH,
            "field",
            row_count,
            value.isNull().alias("is_null"),
            blank_rows.cast("bigint").alias("blank_rows"),
            length.cast("int").alias("length"),
        )
    )


def profile_fields(extract: DataFrame) -> DataFrame:
    """Compute row, null, exact distinct and blank counts and max length per source field and batch.

    Fields of the same data type are unpivoted together to avoid casting values to strings.
    """
    fields_by_type = defaultdict(list)
    for field in extract.schema:
        if field.name.endswith(SOURCE_FIELD_SUFFIX):
            fields_by_type[field.dataType].append(field.name)
    with_batch_date = extract.withColumn(BATCH, current_layout(extract)[BATCH])
    counts = (
        _value_counts(with_batch_date, fields, isinstance(data_type, StringType))
        for data_type, fields in fields_by_type.items()
    )
    return (
        reduce(DataFrame.unionByName, counts)
        .groupBy(BATCH, "field")
        .agg(
            F.sum("count").alias("row_count"),
            zero_if_null(F.sum(F.when(F.col("is_null"), F.col("count")))).alias(
                "null_count"
            ),
            F.count_if(~F.col("is_null")).alias("distinct_count"),
            F.sum("blank_rows").alias("blank_count"),
            F.max("length").alias("max_length"),
        )
        .withColumn("field", F.lower("field"))
    )


def _stability_index(current: Column, previous: Column) -> Column:
    """Compute the population stability index, sum((p - q) ln(p / q)), from per-value counts.

    Both distributions sum to 1, so the batch totals inside the logarithm cancel out. The index is
    then a difference of two weighted means, which takes only a single aggregation.
    """
    log_ratio = F.log(current / previous)
    current_mean, previous_mean = (
        F.sum(n * log_ratio) / F.sum(n) for n in (current, previous)
    )
    return F.greatest(current_mean - previous_mean, F.lit(0.0))


def code_drift(loans: DataFrame, fields: Sequence[str] = DRIFT_FIELDS) -> DataFrame:
    """Compute each field's batch-over-batch population stability index, with add-one smoothing."""
    category_keys = ["field", "value"]
    counts = (
        loans.select(BATCH, *(F.col(name).cast("string") for name in fields))
        .unpivot(BATCH, list(fields), *category_keys)
        .groupBy(BATCH, *category_keys)
        .count()
    )
    timeline = build_timeline(counts, batch_calendar(loans), category_keys)
    return (
        compare_consecutive_batches(timeline, F.col("count"), category_keys)
        .where(F.col(PREVIOUS_DATE).isNotNull())
        .groupBy(BATCH, "field")
        .agg(
            F.count("*").alias("categories"),
            F.count_if(F.col("before").isNull()).alias("new_categories"),
            _stability_index(
                zero_if_null("after") + 1, zero_if_null("before") + 1
            ).alias("stability_index"),
        )
    )
