"""Routing of extract rows into exceptions and accepted loans.

The rule filters on raw fields before conforming, so that it is pushed down to the Parquet scan.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import DataFrame

from loanloom.functions.status import EXCLUDED_STATUSES, Routing
from loanloom.operators.conform import ExtractFields, conform, conform_narrow


def extract_routing(extract: DataFrame) -> Routing:
    """Return the routing rule over the raw fields of ``extract``."""
    return _routing(ExtractFields.of(extract, ("acstd121", "efdcd121")))


@cache
def _routing(raw: ExtractFields) -> Routing:
    return Routing(raw.has_status(EXCLUDED_STATUSES), raw.date("efdcd121"))


def exception_loans(extract: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return conformed loans that have an excluded status and were never opened."""
    return conform(extract.where(extract_routing(extract).exception), keep)


def accepted_loans(
    extract: DataFrame, keep: Sequence[str] = (), narrow: bool = False
) -> DataFrame:
    """Return conformed loans that have a non-excluded status and a valid opening date.

    If ``narrow`` is set, the caller is responsible for applying ``widen_amounts``.
    """
    accepted = extract.where(extract_routing(extract).accepted)
    return conform_narrow(accepted, keep) if narrow else conform(accepted, keep)
