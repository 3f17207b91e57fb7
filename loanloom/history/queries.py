"""Account history queries over a data directory."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from loanloom.history import changes, lateness
from loanloom.history.current_accounts import CurrentAccounts
from loanloom.history.derived_tables import STATUS_HISTORY, DerivedTable
from loanloom.history.trusted_report import build_loan_report
from loanloom.operators.lookups import REPORT_LOOKUPS
from loanloom.runtime.workspace import new_working_folder
from loanloom.sources.loads import DEFAULT_CUTOFFS, split_into_loads
from loanloom.sources.tables import read_lookups, read_records


def account_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate re-sent and restated records to one snapshot per account and batch."""
    return changes.build_full_snapshots(read_records(spark, data_dir))


def trusted_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report with one row per opened loan and batch, so balances are safe to sum."""
    tables = read_lookups(spark, data_dir, REPORT_LOOKUPS)
    return build_loan_report(read_records(spark, data_dir), tables)


def publication_timeliness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return batch completeness by days since the batch date, to help schedule delivery."""
    return lateness.compute_daily_completeness(read_records(spark, data_dir))


def late_record_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how late records changed each delivered batch, to help decide whether to reload."""
    return lateness.summarise_late_revisions(read_records(spark, data_dir))


def batch_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert consecutive full batches into a change feed of inserts, updates and deletes."""
    return changes.build_change_feed(read_records(spark, data_dir))


def restated_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an audit trail of records that superseded another for the same account and batch."""
    return changes.find_restatements(read_records(spark, data_dir))


def missing_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts that left the extract without closing, temporarily or permanently."""
    return changes.snapshot_gaps(read_records(spark, data_dir))


def exception_ageing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how long each account remained an exception and whether it was resolved."""
    return changes.summarise_exception_history(read_records(spark, data_dir))


def current_accounts_upsert(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[date] = DEFAULT_CUTOFFS
) -> DataFrame:
    """Upsert each incremental load into a table of current records and return the table."""
    accounts = CurrentAccounts(spark, new_working_folder(spark, "current-accounts"))
    for load_no, records in split_into_loads(
        read_records(spark, data_dir), cutoffs
    ).items():
        accounts.merge(load_no, records)
    return accounts.read()


def status_history_merge(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[date] = DEFAULT_CUTOFFS
) -> DataFrame:
    """Merge each incremental load into an SCD Type 2 status history and return the table."""
    history = DerivedTable(
        spark, new_working_folder(spark, "status-history"), STATUS_HISTORY
    )
    for records in split_into_loads(read_records(spark, data_dir), cutoffs).values():
        history.merge(records)
    return history.table.read()
