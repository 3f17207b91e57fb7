"""Loan age and term in calendar months, ignoring the day of the month."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanloom.columns import BATCH, EXPIRY_DATE, OPEN_DATE


def calendar_months_between(start: str, end: str) -> Column:
    """Return the number of calendar months between two date columns."""
    return 12 * (F.year(end) - F.year(start)) + F.month(end) - F.month(start)


def months_on_book() -> Column:
    """Return the months from the open date to the batch date."""
    return calendar_months_between(OPEN_DATE, BATCH)


def months_to_expiry() -> Column:
    """Return the months from the batch date to the expiry date; negative after the expiry month."""
    return calendar_months_between(BATCH, EXPIRY_DATE)


def term_months() -> Column:
    """Return the months from the open date to the expiry date."""
    return calendar_months_between(OPEN_DATE, EXPIRY_DATE)
