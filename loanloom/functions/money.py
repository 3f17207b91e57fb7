"""Exact decimal aggregation of monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

TOTAL_TYPE = "decimal(38,2)"


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def total(amount: Column | str) -> Column:
    """Sum amounts to two decimal places, ignoring nulls. Return 0 if there are no values."""
    return zero_if_null(F.sum(amount)).cast(TOTAL_TYPE)
