"""Balance movements, status transitions and arrears across consecutive batches."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanloom.columns import ACCOUNT, BALANCE, BATCH, DUE, FINANCE_TYPE, STATUS
from loanloom.functions.keys import KEY_HASH
from loanloom.functions.money import TOTAL_TYPE, zero_if_null, total
from loanloom.functions.status import CLOSED, LIVE, in_state
from loanloom.operators.snapshots import (
    BATCH_NO,
    NEXT_DATE,
    PREVIOUS_DATE,
    account_timeline,
    batch_calendar,
    compare_consecutive_batches,
    history_window,
    next_batch_value,
    previous_batch_value,
    drop_null_accounts,
)

GONE = "gone"
UNKNOWN = "unknown"


def status_or_unknown() -> Column:
    """Return the status code, or ``UNKNOWN`` if it is null."""
    return F.coalesce(STATUS, F.lit(UNKNOWN))


def roll_forward(records: DataFrame) -> DataFrame:
    """Compute the balance roll-forward of live loans for each batch.

    The amounts reconcile as: opening + entered + increases - decreases - exited = closing.
    """
    live_loans = account_timeline(records, BALANCE).where(in_state(LIVE))
    before, after = F.col("before"), F.col("after")
    amounts = {
        "opening": before,
        "entered": F.when(before.isNull(), after),
        "increases": F.when(after > before, after - before),
        "decreases": F.when(after < before, before - after),
        "exited": F.when(after.isNull(), before),
        "closing": after,
    }
    calendar = batch_calendar(drop_null_accounts(records)).select(BATCH, PREVIOUS_DATE)
    return (
        compare_consecutive_batches(live_loans, zero_if_null(BALANCE))
        .unionByName(calendar, allowMissingColumns=True)
        .where(F.col(PREVIOUS_DATE).isNotNull())
        .groupBy(BATCH, PREVIOUS_DATE)
        .agg(*(total(amount).alias(name) for name, amount in amounts.items()))
    )


def with_status_transitions(records: DataFrame, *columns: str) -> DataFrame:
    """Return each snapshot's ``from_status`` and ``to_status`` (null in the latest batch)."""
    next_status = F.coalesce(next_batch_value(status_or_unknown()), F.lit(GONE))
    return account_timeline(records, STATUS, *columns).select(
        BATCH,
        status_or_unknown().alias("from_status"),
        F.when(F.col(NEXT_DATE).isNotNull(), next_status).alias("to_status"),
        *columns,
    )


def roll_rates(records: DataFrame) -> DataFrame:
    """Count accounts per batch and status transition, with their share of the source status."""
    from_status_total = F.sum("accounts").over(Window.partitionBy(BATCH, "from_status"))
    return (
        with_status_transitions(records, BALANCE)
        .dropna(subset=["to_status"])
        .groupBy(BATCH, "from_status", "to_status")
        .agg(F.count("*").alias("accounts"), total(BALANCE).alias("balance_total"))
        .withColumn("share", F.col("accounts") / from_status_total)
    )


def spells_in_arrears(records: DataFrame) -> DataFrame:
    """Return each run of consecutive batches a live loan spent in arrears, with its outcome."""
    due = F.col(DUE)
    resolution = F.when(in_state(CLOSED), "closed").when(
        in_state(LIVE) & (due <= 0), "cured"
    )
    outcome = F.when(F.col(NEXT_DATE).isNull(), "ongoing").otherwise(
        F.coalesce(next_batch_value(resolution), F.lit(UNKNOWN))
    )
    # Gaps and islands: batch number minus row number is constant across consecutive batches.
    spell_id = F.col(BATCH_NO) - F.row_number().over(history_window())
    return (
        account_timeline(records, DUE)
        .withColumn("outcome", outcome)
        .where(in_state(LIVE) & (due > 0))
        .withColumn("spell", spell_id)
        .groupBy(KEY_HASH, ACCOUNT, "spell")
        .agg(
            F.min(BATCH).alias("first_date"),
            F.max(BATCH).alias("last_date"),
            F.count("*").alias("batches"),
            F.max(due).cast(TOTAL_TYPE).alias("peak_due"),
            F.max_by("outcome", BATCH).alias("outcome"),
        )
        .drop(KEY_HASH, "spell")
    )


def arrears_by_age(records: DataFrame, oldest_bucket: int = 4) -> DataFrame:
    """Aggregate live loans by batch, finance type and number of consecutive batches in arrears.

    ``batches_behind`` is 0 for loans not in arrears and is capped at ``oldest_bucket``.
    """
    in_arrears = F.coalesce(in_state(LIVE) & (F.col(DUE) > 0), F.lit(False))
    is_arrears_start = in_arrears & ~previous_batch_value(in_arrears).eqNullSafe(True)
    age = F.col(BATCH_NO) - F.max("fell_behind").over(history_window()) + 1
    bucket = F.when(in_arrears, F.least(age, F.lit(oldest_bucket))).otherwise(0)
    return (
        account_timeline(records, FINANCE_TYPE, BALANCE, DUE)
        .withColumn("fell_behind", F.when(is_arrears_start, F.col(BATCH_NO)))
        .withColumn("batches_behind", bucket)
        .where(in_state(LIVE))
        .groupBy(BATCH, FINANCE_TYPE, "batches_behind")
        .agg(
            F.count("*").alias("loans"),
            total(BALANCE).alias("balance_total"),
            total(DUE).alias("due_total"),
        )
    )
