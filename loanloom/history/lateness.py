"""Batch publication delays and the impact of late-arriving records on delivered batches."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanloom.columns import BALANCE, BATCH, RECORD_ID
from loanloom.functions.money import total
from loanloom.functions.publication import delay_days, is_late
from loanloom.functions.status import LIVE, STATE, loan_state
from loanloom.operators.snapshots import PUBLICATION_ORDER, SNAPSHOT_KEY, key_by_account


def compute_daily_completeness(records: DataFrame) -> DataFrame:
    """Return the published row count and cumulative share of rows per batch and delay in days."""
    batch_window = Window.partitionBy(BATCH)
    cumulative_rows = F.sum("row_count").over(batch_window.orderBy("delay_days"))
    return (
        records.groupBy(BATCH, delay_days().alias("delay_days"))
        .agg(F.count("*").alias("row_count"))
        .withColumn(
            "share_known", cumulative_rows / F.sum("row_count").over(batch_window)
        )
    )


def summarise_late_revisions(records: DataFrame) -> DataFrame:
    """Summarise, per batch, how late records changed the snapshots built from on-time records.

    A single aggregation selects both the delivered and the final snapshot of each account.
    """
    version = F.struct(*PUBLICATION_ORDER, loan_state().alias(STATE), BALANCE)
    delivered = F.col("delivered")
    final = F.col("final")

    def sum_live_balance(snapshot: Column) -> Column:
        return total(F.when(snapshot[STATE] == LIVE, snapshot[BALANCE]))

    return (
        key_by_account(records)
        .select(*SNAPSHOT_KEY, version.alias("version"), is_late().alias("late"))
        .groupBy(SNAPSHOT_KEY)
        .agg(
            F.max(F.when(~F.col("late"), F.col("version"))).alias("delivered"),
            F.max("version").alias("final"),
        )
        .groupBy(BATCH)
        .agg(
            F.count("*").alias("accounts"),
            F.count_if(delivered.isNull()).alias("added_accounts"),
            F.count_if(delivered[RECORD_ID] != final[RECORD_ID]).alias(
                "restated_accounts"
            ),
            F.count_if(delivered[STATE] != final[STATE]).alias("changed_states"),
            sum_live_balance(delivered).alias("delivered_balance"),
            sum_live_balance(final).alias("final_balance"),
        )
    )
