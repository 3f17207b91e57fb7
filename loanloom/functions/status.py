"""Routing and loan state classification based on status codes and dates."""

from dataclasses import dataclass
from datetime import date
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanloom.columns import EXPIRY_DATE, OPEN_DATE, STATUS

# Source system status codes, in order: applied or cancelled, closed, closed in the legacy schema.
EXCLUDED_STATUSES = ("0", "2", "3", "4", "5", "6", "7", "8")
CLOSED_STATUSES = ("10", "97", "98", "99")
LEGACY_CLOSED_STATUSES = ("2",)
# Sentinel open date for loans that were never opened.
NEVER_OPENED = "9999-01-01"
# Sentinel for a closed or expiry date that is unknown in the source system.
UNKNOWN_DATE = date(1900, 1, 1)
# Year of the other sentinel used for unknown expiry dates.
_SENTINEL_YEAR = 9999

# Route column and values. Rows that are neither exceptions nor accepted go to staging only.
ROUTE = "route"
ACCEPTED = "accepted"
EXCEPTION = "exception"

STATE = "loan_state"
LIVE = "live"
CLOSED = "closed"
OTHER = "other"


@dataclass(frozen=True, eq=False)
class Routing:
    """Routing predicates built from an excluded-status condition and an open date.

    ``exception`` and ``accepted`` are not complements: an exception is both excluded and
    unopened, while an accepted row is neither.
    """

    excluded: Column
    open_date: Column

    @classmethod
    @cache
    def of_conformed(cls) -> "Routing":
        """Build the rule for conformed columns. Status codes are matched as exact strings."""
        return cls(F.col(STATUS).isin(*EXCLUDED_STATUSES), F.col(OPEN_DATE))

    @property
    def unopened(self) -> Column:
        return self.open_date == F.lit(NEVER_OPENED).cast("date")

    @property
    def exception(self) -> Column:
        return self.excluded & self.unopened

    @property
    def accepted(self) -> Column:
        return ~self.excluded & ~self.unopened


@cache
def route() -> Column:
    """Return a conformed row's route: accepted, exception, or the reason it is neither."""
    rule = Routing.of_conformed()
    return (
        F.when(rule.excluded.isNull() | rule.open_date.isNull(), "null_field")
        .when(rule.exception, EXCEPTION)
        .when(rule.excluded, "excluded_status")
        .when(rule.unopened, "unopened")
        .otherwise(ACCEPTED)
    )


def has_closed_status() -> Column:
    """Return whether a conformed row has a closed status code."""
    return F.col(STATUS).isin(*CLOSED_STATUSES)


def known_expiry() -> Column:
    """Return a conformed row's expiry date, or null if it falls in the sentinel year."""
    return F.when(F.year(EXPIRY_DATE) != _SENTINEL_YEAR, F.col(EXPIRY_DATE))


@cache
def loan_state() -> Column:
    """Classify accepted loans as live or closed, and all remaining rows as "other"."""
    accepted_state = F.when(has_closed_status(), CLOSED).otherwise(LIVE)
    return F.when(Routing.of_conformed().accepted, accepted_state).otherwise(OTHER)


def in_state(*states: str) -> Column:
    """Return whether a snapshot's loan state is one of ``states``."""
    return F.col(STATE).isin(*states)
