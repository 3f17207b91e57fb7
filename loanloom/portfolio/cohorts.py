"""Maturity and vintage analysis of the loan portfolio."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanloom.columns import ACCOUNT, BALANCE, BATCH, DUE, FINANCE_TYPE, OPEN_DATE
from loanloom.functions.money import total
from loanloom.functions.status import CLOSED, LIVE, in_state, known_expiry
from loanloom.operators.snapshots import snapshots

# Inclusive upper bound of each band, in days to expiry.
MATURITY_BANDS = {
    "past_expiry": -1,
    "within_quarter": 90,
    "within_year": 365,
    "within_five_years": 1825,
}


def _maturity_band() -> Column:
    expiry = known_expiry()
    band = F.when(expiry.isNull(), "undated")
    for name, max_days in MATURITY_BANDS.items():
        band = band.when(F.datediff(expiry, BATCH) <= max_days, name)
    return band.otherwise("later")


def ladder(records: DataFrame) -> DataFrame:
    """Sum live balances by maturity band for each batch and finance type."""
    bands = (*MATURITY_BANDS, "later", "undated")
    return (
        snapshots(records, FINANCE_TYPE, BALANCE, _maturity_band().alias("band"))
        .where(in_state(LIVE))
        .groupBy(BATCH, FINANCE_TYPE)
        .agg(
            F.count("*").alias("loans"),
            *(
                total(F.when(F.col("band") == band, F.col(BALANCE))).alias(band)
                for band in bands
            ),
        )
    )


def vintages(records: DataFrame) -> DataFrame:
    """Count live loans, loans in arrears and cumulative closures per opening quarter and batch.

    Live loans are fully aggregated in the first step. Only closed snapshots are also grouped by
    account, to identify each account's first closed snapshot.
    """
    quarter = F.when(F.col(OPEN_DATE) <= F.col(BATCH), F.trunc(OPEN_DATE, "quarter"))
    cohort_snapshots = snapshots(
        records,
        BALANCE,
        quarter.alias("open_quarter"),
        (F.col(DUE) > 0).alias("behind"),
    ).where(in_state(LIVE, CLOSED) & F.col("open_quarter").isNotNull())
    group_keys = ["open_quarter", BATCH]
    is_live = in_state(LIVE)
    closure_window = Window.partitionBy("open_quarter", "closed_account").orderBy(BATCH)
    newly_closed = F.when(
        F.row_number().over(closure_window) == 1, F.col("closed_account")
    )
    cumulative_window = Window.partitionBy("open_quarter").orderBy(BATCH)
    return (
        cohort_snapshots.groupBy(
            *group_keys, F.when(~is_live, F.col(ACCOUNT)).alias("closed_account")
        )
        .agg(
            F.count_if(is_live).alias("live_loans"),
            F.count_if(is_live & F.col("behind")).alias("arrears_loans"),
            F.sum(F.when(is_live, F.col(BALANCE))).alias("live_balance"),
        )
        .withColumn("newly_closed", newly_closed)
        .groupBy(*group_keys)
        .agg(
            F.sum("live_loans").alias("live_loans"),
            F.sum("arrears_loans").alias("arrears_loans"),
            total("live_balance").alias("live_balance"),
            F.sum(F.count("newly_closed"))
            .over(cumulative_window)
            .alias("closed_to_date"),
        )
    )
