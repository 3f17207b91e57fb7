"""Scheduled capital repayments and early settlements."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanloom.columns import BATCH, CAPITAL, EXPIRY_DATE, FINANCE_TYPE
from loanloom.functions.money import TOTAL_TYPE, zero_if_null, total
from loanloom.functions.months import months_to_expiry
from loanloom.functions.status import (
    CLOSED,
    LIVE,
    STATE,
    UNKNOWN_DATE,
    in_state,
    known_expiry,
)
from loanloom.operators.snapshots import (
    NEXT_DATE,
    account_timeline,
    filter_latest_batch,
    next_batch_value,
    snapshots,
)

_CENT = Decimal("0.01")


def early_settlements(records: DataFrame, threshold_days: int = 31) -> DataFrame:
    """Compute the share of capital settled early by the next batch, per batch and finance type.

    Includes live loans with outstanding capital that are live or closed on the next batch date. A
    loan is settled early if it is closed by then with more than ``threshold_days`` left to expiry.
    """
    capital = F.col(CAPITAL)
    next_state = F.col("next_state")
    is_prepaid = (next_state == CLOSED) & (
        F.datediff(known_expiry(), NEXT_DATE) > threshold_days
    )
    settled_share = F.sum(F.when(is_prepaid, capital)).cast("double") / F.sum(
        capital
    ).cast("double")
    return (
        account_timeline(records, FINANCE_TYPE, CAPITAL, EXPIRY_DATE)
        .withColumn("next_state", next_batch_value(STATE))
        .where(in_state(LIVE) & (capital > 0) & next_state.isin(LIVE, CLOSED))
        .groupBy(BATCH, FINANCE_TYPE)
        .agg(
            F.count("*").alias("loans"),
            total(capital).alias("capital"),
            F.count_if(is_prepaid).alias("settled_loans"),
            total(F.when(is_prepaid, capital)).alias("settled_capital"),
            F.coalesce(settled_share, F.lit(0.0)).alias("settled_share"),
        )
    )


def scheduled_repayments(records: DataFrame) -> DataFrame:
    """Project monthly capital repayments for live loans in the latest batch.

    Each loan amortises in equal whole-cent instalments through its expiry month, which also takes
    the rounding remainder. A loan in or past its expiry month repays in full next month. Loans with
    a missing or placeholder expiry get a null ``month_end``. Loans are aggregated by remaining term
    before being exploded into months.
    """
    term = F.col("term")
    cents = (100 * F.col(CAPITAL)).cast("bigint")
    months_left = F.when(
        known_expiry() != UNKNOWN_DATE, F.greatest(months_to_expiry(), F.lit(1))
    )
    instalment_count = F.coalesce(term, F.lit(1))
    totals_by_term = (
        snapshots(
            filter_latest_batch(records),
            FINANCE_TYPE,
            CAPITAL,
            months_left.alias("term"),
        )
        .where(in_state(LIVE) & (F.col(CAPITAL) > 0))
        .groupBy(BATCH, FINANCE_TYPE, term)
        .agg(
            F.count("*").alias("loans"),
            total(F.call_function("div", cents, instalment_count) * _CENT).alias(
                "instalments"
            ),
            total(cents % instalment_count * _CENT).alias("odd_cents"),
        )
    )
    term_window = Window.partitionBy(FINANCE_TYPE, term.isNull()).orderBy(term.desc())
    start_month = F.lead(term, default=0).over(term_window) + 1
    schedule_columns = {
        "months": F.sequence(start_month, term),
        "loans": F.sum("loans").over(term_window),
        "instalments": F.sum("instalments").over(term_window),
    }
    month_end = F.last_day(F.add_months(BATCH, "month")).alias("month_end")
    repayment = F.col("instalments") + zero_if_null(
        F.when(F.col("month") == term, F.col("odd_cents"))
    )
    return (
        totals_by_term.withColumns(schedule_columns)
        .withColumn("month", F.explode_outer("months"))
        .select(
            FINANCE_TYPE,
            month_end,
            "loans",
            repayment.cast(TOTAL_TYPE).alias("repayment"),
        )
    )
