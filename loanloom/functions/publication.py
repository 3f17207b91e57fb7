"""Publication delay of a record relative to its batch date."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanloom.columns import BATCH, PUBLISHED_AT

ON_TIME_DAYS = 2


def delay_days() -> Column:
    """Return the calendar days from a record's batch date to its publication date."""
    return F.datediff(F.col(PUBLISHED_AT).cast("date"), BATCH)


def is_late() -> Column:
    """Return whether a record was published too late for its batch's regular load."""
    return delay_days() > ON_TIME_DAYS
