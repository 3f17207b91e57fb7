"""Split a historical extract into loads to backfill an incremental job."""

from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.columns import PUBLISHED_AT

# Half-yearly loads, with mid-month cutoffs to avoid splitting a month-end publication.
DEFAULT_CUTOFFS = (date(2024, 7, 15), date(2025, 1, 15))


def published_between(
    extract: DataFrame, start: date | None, end: date | None
) -> DataFrame:
    """Return the rows published in ``[start, end)``. Pass None to leave either side unbounded."""
    day = F.col(PUBLISHED_AT).cast("date")
    if start is not None:
        extract = extract.where(day >= start)
    return extract if end is None else extract.where(day < end)


def split_into_loads(
    extract: DataFrame, cutoffs: Sequence[date]
) -> dict[int, DataFrame]:
    """Split the extract into loads numbered from 1: one before each cutoff and one for the rest."""
    date_ranges = pairwise([None, *sorted(cutoffs), None])
    return {
        i: published_between(extract, *bounds)
        for i, bounds in enumerate(date_ranges, 1)
    }
