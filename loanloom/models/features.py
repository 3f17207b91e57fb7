"""Feature engineering helpers for conformed loans, shared by the models."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanloom.columns import CAPITAL, INTEREST


def share_of_capital(amount_col: str = INTEREST) -> Column:
    """Divide an amount by the outstanding capital; null if the capital is zero or null."""
    return F.try_divide(F.col(amount_col).cast("double"), F.col(CAPITAL).cast("double"))


def band(value: Column, upper_bounds: Sequence[float]) -> Column:
    """Return the value's 0-based bin index, given ascending, inclusive ``upper_bounds``."""
    return sum((value > bound).cast("int") for bound in upper_bounds)


def signed_log_bin(value: Column, bins_per_doubling: float = 1) -> Column:
    """Bin the value on a signed logarithmic scale. Only zero maps to bin 0."""
    magnitude = F.abs(value.cast("double"))
    return (F.signum(value) * F.ceil(bins_per_doubling * F.log2(1 + magnitude))).cast(
        "int"
    )


def as_categories(features: Mapping[str, Column]) -> dict[str, Column]:
    """Cast each feature to a string, treating null as its own category."""
    return {
        name: F.coalesce(value.cast("string"), F.lit("?"))
        for name, value in features.items()
    }
