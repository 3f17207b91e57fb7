"""Strict parsers for string fields. Unparseable values become null instead of failing the job.

Spark's casts accept more than the feed's formats allow (``1e3`` as an amount, ``2024`` as a
date), so each value is validated against a regex before it is cast.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(15,2)"

_INTEGER_PATTERN = r"[+-]?[0-9]+"
_AMOUNT_PATTERN = _INTEGER_PATTERN + r"(?:\.[0-9]+)?"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"
_TIME_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def _read(text: Column, pattern: str, data_type: str) -> Column:
    return F.when(text.rlike(rf"\A\s*{pattern}\s*\z"), text).try_cast(data_type)


def parse_integer(text: Column) -> Column:
    """Parse a 32-bit integer from ASCII digits, allowing a sign and surrounding whitespace."""
    return _read(text, _INTEGER_PATTERN, "int")


def parse_amount(text: Column) -> Column:
    """Parse an amount with optional sign and fraction, rounding to cents, half away from zero."""
    return _read(text, _AMOUNT_PATTERN, AMOUNT_TYPE)


def parse_date(text: Column) -> Column:
    """Parse a valid year-month-day date. A valid trailing time is accepted and discarded."""
    return _read(text, rf"{_DATE_PATTERN}(?:[ T]{_TIME_PATTERN})?", "date")
