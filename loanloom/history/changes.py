"""Change detection across batches and across record versions within a batch."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanloom.columns import (
    ACCOUNT,
    BALANCE,
    BATCH,
    CONFORMED_COLUMNS,
    PUBLISHED_AT,
    RECORD_ID,
    STATUS,
)
from loanloom.functions.keys import KEY_HASH
from loanloom.functions.money import TOTAL_TYPE
from loanloom.functions.status import CLOSED, LIVE, STATE, Routing, in_state
from loanloom.operators.ordering import PREVIOUS, with_previous_row
from loanloom.operators.snapshots import (
    BATCH_NO,
    BATCHES_LEFT,
    LOAN_COLUMNS,
    PREVIOUS_DATE,
    PUBLICATION_ORDER,
    SNAPSHOT_KEY,
    account_timeline,
    compare_consecutive_batches,
    find_conflicting_snapshots,
    history_window,
    snapshots,
    drop_null_accounts,
)


def build_full_snapshots(records: DataFrame) -> DataFrame:
    """Return each snapshot with all conformed columns and its number of candidate ``versions``."""
    version_count = F.coalesce("versions", F.lit(1)).alias("versions")
    return (
        snapshots(records, *LOAN_COLUMNS)
        .join(
            find_conflicting_snapshots(records, RECORD_ID, "versions"),
            SNAPSHOT_KEY,
            "left",
        )
        .select(RECORD_ID, *CONFORMED_COLUMNS, version_count, STATE)
    )


def build_change_feed(records: DataFrame) -> DataFrame:
    """Build a CDC feed of the inserts, updates and deletes between consecutive full batches.

    An account that skips a batch produces a delete followed by an insert.
    """
    timeline_df = account_timeline(records, *LOAN_COLUMNS)
    before, after = F.col("before"), F.col("after")
    changed_cols = (
        F.when(~before[c].eqNullSafe(after[c]), c) for c in sorted(LOAN_COLUMNS)
    )
    operation = (
        F.when(before.isNull(), "insert")
        .when(after.isNull(), "delete")
        .otherwise("update")
    )
    return (
        compare_consecutive_batches(timeline_df, F.struct(RECORD_ID, *LOAN_COLUMNS))
        .where(F.col(PREVIOUS_DATE).isNotNull())
        .select(
            BATCH,
            ACCOUNT,
            operation.alias("change_type"),
            F.when(operation == "update", F.concat_ws(",", *changed_cols)).alias(
                "changed_columns"
            ),
            before[RECORD_ID].alias("old_record_id"),
            after[RECORD_ID].alias("new_record_id"),
        )
        .where(~F.col("changed_columns").eqNullSafe(""))
    )


def find_restatements(records: DataFrame) -> DataFrame:
    """Return records that supersede another for the same account and batch, with their changes."""
    versions_df = drop_null_accounts(records).select(
        ACCOUNT, BATCH, *PUBLICATION_ORDER, BALANCE, STATUS
    )
    previous = F.col(PREVIOUS)
    days_later = F.datediff(
        F.col(PUBLISHED_AT).cast("date"), previous[PUBLISHED_AT].cast("date")
    )
    return with_previous_row(versions_df, [ACCOUNT, BATCH], PUBLICATION_ORDER).select(
        RECORD_ID,
        previous[RECORD_ID].alias("replaced_record_id"),
        ACCOUNT,
        BATCH,
        days_later.alias("days_later"),
        (F.col(BALANCE) - previous[BALANCE]).cast(TOTAL_TYPE).alias("balance_change"),
        (~F.col(STATUS).eqNullSafe(previous[STATUS])).alias("status_changed"),
    )


def snapshot_gaps(records: DataFrame) -> DataFrame:
    """Find each gap where a live account is missing from the next batch, and when it reappears."""
    gap_size = F.lead(BATCH_NO).over(history_window()) - F.col(BATCH_NO) - 1
    return (
        account_timeline(records, BALANCE)
        .withColumns(
            {
                "back_on": F.lead(BATCH).over(history_window()),
                "batches_missed": F.coalesce(gap_size, BATCHES_LEFT),
            }
        )
        .where(in_state(LIVE) & (F.col("batches_missed") > 0))
        .select(
            ACCOUNT,
            F.col(BATCH).alias("last_seen"),
            "back_on",
            "batches_missed",
            BALANCE,
        )
    )


def summarise_exception_history(records: DataFrame) -> DataFrame:
    """Return the date range, batch count and outcome for each account ever routed to exceptions."""
    timeline_df = account_timeline(
        records, STATUS, Routing.of_conformed().exception.alias("excepted")
    )
    exception_date = F.when(F.col("excepted"), F.col(BATCH))
    is_resolved = in_state(LIVE, CLOSED) & (F.col(BATCH) > F.col("last_date"))
    outcome = (
        F.when(F.col("resolved_on").isNotNull(), "resolved")
        .when(F.col("batches_since") == 0, "open")
        .otherwise("dropped")
    )
    return (
        timeline_df.withColumn(
            "last_date",
            F.max(exception_date).over(Window.partitionBy(KEY_HASH, ACCOUNT)),
        )
        .where(F.col("last_date").isNotNull())
        .groupBy(KEY_HASH, ACCOUNT)
        .agg(
            F.min(exception_date).alias("first_date"),
            F.max(exception_date).alias("last_date"),
            F.count(exception_date).alias("batches"),
            F.max_by(STATUS, exception_date).alias("last_status"),
            F.min(F.when(is_resolved, F.col(BATCH))).alias("resolved_on"),
            F.max_by(BATCHES_LEFT, exception_date).alias("batches_since"),
        )
        .withColumn("outcome", outcome)
        .drop(KEY_HASH, "batches_since")
    )
