"""Joins to the account master: all of an account's rows, or its state as of a date."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.columns import ACCOUNT, BATCH, quoted
from loanloom.operators.joins import asof_join
from loanloom.operators.lookups import LookupTable


def with_master_rows(loans: DataFrame, master: LookupTable) -> DataFrame:
    """Left join all master rows; ``in_master`` distinguishes no match from an all-null payload."""
    payload = map(quoted, master.payload)
    flagged = master.entries.select(ACCOUNT, F.lit(True).alias("in_master"), *payload)
    return replace(master, entries=flagged).attach(loans).fillna({"in_master": False})


def with_master_state(
    loans: DataFrame, master: LookupTable, one_row_per_day: bool = False
) -> DataFrame:
    """Return one row per loan with the latest master state as of its batch date.

    If several states share an effective date, the maximum status value is used.
    """
    states = (
        master.entries.groupBy(ACCOUNT, "dm9_status_date")
        .agg(F.max("dm9_status").alias("dm9_status"))
        .select(ACCOUNT, "dm9_status", "dm9_status_date")
    )
    return asof_join(loans, states, ACCOUNT, BATCH, "dm9_status_date", one_row_per_day)
