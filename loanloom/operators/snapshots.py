"""Deduplication to one record per account and batch date, and windows over account history.

The source re-sends and restates records. The *snapshot* of an account on a batch date is its
most recently published record. Deduplication happens before any window runs, so a window over an
account sees at most one row per batch date regardless of how many records the account has.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from loanloom.columns import ACCOUNT, BATCH, CONFORMED_COLUMNS, PUBLISHED_AT, RECORD_ID
from loanloom.functions.keys import KEY_HASH, key_hash
from loanloom.functions.status import STATE, loan_state
from loanloom.operators.grouping import last_in_group

PUBLICATION_ORDER = (PUBLISHED_AT, RECORD_ID)
SNAPSHOT_KEY = [KEY_HASH, ACCOUNT, BATCH]
# The conformed columns, excluding the two key columns that identify a snapshot.
LOAN_COLUMNS = tuple(name for name in CONFORMED_COLUMNS if name not in (ACCOUNT, BATCH))

BATCH_NO = "batch_no"
BATCHES_LEFT = "batches_left"
PREVIOUS_DATE = "previous_date"
NEXT_DATE = "next_date"


def drop_null_accounts(records: DataFrame) -> DataFrame:
    """Drop records with a null account number, since they cannot be tracked over time."""
    return records.where(F.col(ACCOUNT).isNotNull())


def key_by_account(df: DataFrame) -> DataFrame:
    """Drop null accounts and add the key hash that ``history_window`` partitions by."""
    return drop_null_accounts(df).withColumn(KEY_HASH, key_hash([ACCOUNT]))


def snapshots(records: DataFrame, *columns: Column | str) -> DataFrame:
    """Deduplicate to the latest published record per account and batch date.

    The result contains the snapshot key, publication columns, ``loan_state`` and ``columns``.
    """
    projected_df = key_by_account(records).select(
        *SNAPSHOT_KEY, *PUBLICATION_ORDER, loan_state().alias(STATE), *columns
    )
    return last_in_group(projected_df, SNAPSHOT_KEY, PUBLICATION_ORDER)


def find_conflicting_snapshots(
    records: DataFrame, column: str, count_alias: str
) -> DataFrame:
    """Return snapshot keys with multiple distinct values of ``column``, and the distinct count.

    The result is co-partitioned with ``snapshots``, so joining the two needs no extra shuffle.
    """
    return (
        key_by_account(records)
        .groupBy(SNAPSHOT_KEY)
        .agg(F.count_distinct(column).alias(count_alias))
        .where(F.col(count_alias) > 1)
    )


def batch_dates(records: DataFrame) -> list[date]:
    """Return the distinct batch dates that have snapshots, in ascending order."""
    dates_df = drop_null_accounts(records).select(BATCH).dropna().distinct()
    return sorted(row[BATCH] for row in dates_df.collect())


def filter_latest_batch(records: DataFrame) -> DataFrame:
    """Filter to the latest batch date with snapshots. The predicate is pushed down to the scan."""
    latest_date = drop_null_accounts(records).agg(F.max(BATCH)).first()[0]
    return records.where(F.col(BATCH) == F.lit(latest_date))


def batch_calendar(df: DataFrame) -> DataFrame:
    """Return one row per batch date, with its zero-based index and previous and next dates."""
    batch_no, dates = F.col(BATCH_NO), F.col("dates")
    return (
        df.select(BATCH)
        .distinct()
        .agg(F.sort_array(F.collect_list(BATCH)).alias("dates"))
        .select(dates, F.posexplode(dates).alias(BATCH_NO, BATCH))
        .select(
            BATCH,
            BATCH_NO,
            (F.size(dates) - 1 - batch_no).alias(BATCHES_LEFT),
            F.get(dates, batch_no - 1).alias(PREVIOUS_DATE),
            F.get(dates, batch_no + 1).alias(NEXT_DATE),
        )
    )


def _with_calendar(df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Join the calendar, which is safe to broadcast as it has at most one small row per day."""
    return df.join(F.broadcast(calendar), BATCH)


def build_timeline(
    df: DataFrame, calendar: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add the calendar columns and key hash for use with ``history_window(keys)``.

    ``df`` must be unique by ``keys`` and batch date.
    """
    return _with_calendar(df, calendar).withColumn(KEY_HASH, key_hash(keys))


def account_timeline(records: DataFrame, *columns: Column | str) -> DataFrame:
    """Join ``snapshots`` to ``batch_calendar`` for use with ``history_window``."""
    return _with_calendar(
        snapshots(records, *columns), batch_calendar(drop_null_accounts(records))
    )


def history_window(keys: Sequence[str] = (ACCOUNT,)) -> WindowSpec:
    """Return a window partitioned by ``keys`` (default: account) and ordered by batch date."""
    return Window.partitionBy(KEY_HASH, *keys).orderBy(BATCH)


def next_batch_value(value: Column | str, keys: Sequence[str] = (ACCOUNT,)) -> Column:
    """Return the key's value in the next batch, or null if the key is absent from it."""
    window = history_window(keys)
    return F.when(
        F.lead(BATCH).over(window) == F.col(NEXT_DATE), F.lead(value).over(window)
    )


def previous_batch_value(
    value: Column | str, keys: Sequence[str] = (ACCOUNT,)
) -> Column:
    """Return the key's value in the previous batch, or null if the key is absent from it."""
    window = history_window(keys)
    return F.when(
        F.lag(BATCH).over(window) == F.col(PREVIOUS_DATE), F.lag(value).over(window)
    )


def compare_consecutive_batches(
    timeline: DataFrame, value: Column, keys: Sequence[str] = (ACCOUNT,)
) -> DataFrame:
    """Compare each batch with the previous one, like a full outer join but in a single pass.

    Returns one row per key that is present on a batch date or on its ``previous_date``.
    ``before`` and ``after`` contain ``value``, which must not be null, and are null where the key
    is absent. ``previous_date`` is null for the first batch.
    """

    def build_transition(
        previous_date_col: str, batch_col: str, before: Column, after: Column
    ) -> Column:
        return F.struct(
            F.col(batch_col).alias(BATCH),
            F.col(previous_date_col).alias(PREVIOUS_DATE),
            before.alias("before"),
            after.alias("after"),
        )

    windowed_df = timeline.withColumn("_value", value).withColumns(
        {
            "_earlier": previous_batch_value("_value", keys),
            "_leaves": F.col(NEXT_DATE).isNotNull()
            & next_batch_value(BATCH, keys).isNull(),
        }
    )
    current_row = build_transition(
        PREVIOUS_DATE, BATCH, F.col("_earlier"), F.col("_value")
    )
    removal_row = build_transition(BATCH, NEXT_DATE, F.col("_value"), F.lit(None))
    transitions = F.when(F.col("_leaves"), F.array(current_row, removal_row)).otherwise(
        F.array(current_row)
    )
    return windowed_df.select(*keys, F.inline(transitions))
