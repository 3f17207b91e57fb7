"""CLI subcommands other than the three reporting jobs.

Positional parameters after ``spark`` become CLI arguments, and keyword-only parameters become
options. Each command returns the message to print. ``tables`` is always a data directory
containing the master table and the four current lookup tables.
"""

import inspect
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from loanloom.catalog import all_queries
from loanloom.columns import BATCH
from loanloom.errors import CheckError, InputError
from loanloom.history.current_accounts import CurrentAccounts
from loanloom.history.derived_tables import STATUS_HISTORY, DerivedTable
from loanloom.models import risk
from loanloom.operators.conform import conform_records
from loanloom.operators.lookups import MASTER, REPORT_LOOKUPS
from loanloom.operators.report import DEFAULT_SOURCE_CODE, build_batch_report
from loanloom.plans.incremental import IncrementalReport
from loanloom.plans.month_end import write_pack
from loanloom.plans.paths import validate_no_path_overlap
from loanloom.plans.recovery import audit_delivery, expected_totals
from loanloom.plans.upkeep import (
    ROWS_PER_FILE,
    TableMaintenance,
    accounts_past_retention,
)
from loanloom.plans.views import register_views
from loanloom.quality.comparison import diff_rows
from loanloom.quality.gate import check_batches
from loanloom.quality.rules import records_with_unparseable_values
from loanloom.runtime.workspace import materialize
from loanloom.sinks.control_files import ControlFiles
from loanloom.sinks.files import write_parquet
from loanloom.sinks.report_table import ReportTable
from loanloom.sketches.membership import screen_accounts, build_account_bloom_filter
from loanloom.sources.tables import read_extract, read_lookups
from loanloom.streaming.closures import ClosureEvents
from loanloom.streaming.exposure import CustomerExposure
from loanloom.streaming.first_arrivals import DeduplicationStream
from loanloom.streaming.monitors import (
    ControlTotals,
    HourlyArrivals,
    PublishingSessions,
)
from loanloom.streaming.reporting import ReportingStream
from loanloom.streaming.runner import StreamJob, read_inbox

STREAM_JOBS = {
    "first-arrivals": DeduplicationStream,
    "control-totals": ControlTotals,
    "arrivals": HourlyArrivals,
    "sessions": PublishingSessions,
    "exposure": CustomerExposure,
    "closures": ClosureEvents,
}


def _read_conformed_records(spark: SparkSession, extract: str) -> DataFrame:
    return conform_records(spark.read.parquet(extract))


def query(
    spark: SparkSession, name: str, data_dir: str, output: str, *, store: str = ""
) -> str:
    """Run a named query against a data directory and write it to a new Parquet directory."""
    queries = all_queries()
    if name not in queries:
        raise InputError(f"there is no query {name}; see the command list")
    if store and "store" not in inspect.signature(queries[name]).parameters:
        raise InputError(f"{name} stores no model, summary or quarantine")
    options = {"store": store} if store else {}
    row_count = write_parquet(
        queries[name](spark, data_dir, **options), output, overwrite=False
    )
    return f"rows written: {row_count}"


def sql(spark: SparkSession, statement: str, data_dir: str, output: str) -> str:
    """Run Spark SQL against the reporting stage views and write the result to a new directory."""
    register_views(
        read_extract(spark, data_dir), read_lookups(spark, data_dir, REPORT_LOOKUPS)
    )
    return (
        f"rows written: {write_parquet(spark.sql(statement), output, overwrite=False)}"
    )


def quarantine(spark: SparkSession, text_extract: str, output: str) -> str:
    """Write text feed records with unparseable values, unchanged, to a new directory."""
    invalid_df = records_with_unparseable_values(spark.read.parquet(text_extract))
    return f"records quarantined: {write_parquet(invalid_df, output, overwrite=False)}"


def summarise_master(spark: SparkSession, master: str, summary: str) -> str:
    """Write a Bloom filter of the master table's account numbers to a new directory."""
    accounts_df = MASTER.bind(spark.read.parquet(master)).entries
    block_count = write_parquet(
        build_account_bloom_filter(accounts_df), summary, overwrite=False
    )
    return f"blocks written: {block_count}"


def screen(spark: SparkSession, extract: str, summary: str, output: str) -> str:
    """Write extract accounts definitely absent from the master Bloom filter to a new directory."""
    screened_df = screen_accounts(
        _read_conformed_records(spark, extract), spark.read.parquet(summary)
    )
    unknown_df = screened_df.where(~screened_df["maybe_known"]).drop("maybe_known")
    return f"unknown accounts: {write_parquet(unknown_df, output, overwrite=False)}"


def gate(spark: SparkSession, extract: str, batch: date) -> str:
    """Run data quality checks on one batch; fail if it is empty or any check fails."""
    checks_df = check_batches(_read_conformed_records(spark, extract))
    results = checks_df.where(checks_df[BATCH] == batch).collect()
    if not results:
        raise CheckError(f"{extract} has no rows of {batch}")
    if failures := [
        f"{r.check_name} {r.value} > {r.allowed}" for r in results if not r.passed
    ]:
        raise CheckError(f"{batch} failed: {', '.join(failures)}")
    return f"{batch} passed {len(results)} checks"


def control_totals(
    spark: SparkSession, extract: str, tables: str, exceptions: str
) -> str:
    """Add the report's expected row count and balance to a delivery's control files."""
    lookups = read_lookups(spark, tables, REPORT_LOOKUPS)
    row_count, balance = expected_totals(spark.read.parquet(extract), lookups)
    ControlFiles(spark, exceptions).write_totals(row_count, balance)
    return f"{row_count} rows, balance {balance}"


def audit(spark: SparkSession, staging: str, exceptions: str, report: str) -> str:
    """Reconcile each delivery output's row count with its count file; fail on a mismatch."""
    outputs = audit_delivery(spark, staging, exceptions, report).collect()
    summary = ", ".join(
        f"{o.output_name} {o.rows_found} of {o.rows_declared}" for o in outputs
    )
    if any(output.rows_found != output.rows_declared for output in outputs):
        raise CheckError(f"the delivery is incomplete: {summary}")
    return f"the delivery is complete: {summary}"


def compare(spark: SparkSession, old: str, new: str, output: str) -> str:
    """Compare two Parquet reports, write the differing rows and fail if there are any."""
    diff_df = diff_rows(spark.read.parquet(old), spark.read.parquet(new))
    if diff_count := write_parquet(diff_df, output, overwrite=False):
        raise CheckError(f"{diff_count} rows differ; they are in {output}")
    return "the reports hold the same rows"


def load_batch(
    spark: SparkSession,
    extract: str,
    tables: str,
    table: str,
    batch: date,
    *,
    name: str = "",
    source_code: str = DEFAULT_SOURCE_CODE,
    legacy_decimals: bool = False,
) -> str:
    """Add or overwrite one batch of a report table; register the table if a name is given."""
    lookups = read_lookups(spark, tables, REPORT_LOOKUPS)
    report_df = build_batch_report(
        spark.read.parquet(extract), batch, lookups, source_code
    )
    report_table = ReportTable(spark, table, name or None, legacy_decimals)
    row_count = report_table.replace_batch(report_df, batch)
    report_table.refresh()
    return f"rows written for {batch}: {row_count}"


def compact(
    spark: SparkSession, table: str, *, rows_per_file: int = ROWS_PER_FILE
) -> str:
    """Compact each date partition of a report table into as few files as the row limit allows."""
    maintenance = TableMaintenance(spark, table)
    files_before = sum(
        row.files_before for row in maintenance.compact(rows_per_file).collect()
    )
    return f"{files_before} files became {maintenance.files().count()}"


def purge(spark: SparkSession, extract: str, table: str, closed_before: date) -> str:
    """Delete accounts from a report table if the extract shows them closed before a cutoff date."""
    expired_df = accounts_past_retention(
        _read_conformed_records(spark, extract), closed_before
    )
    purge_stats = TableMaintenance(spark, table).purge(expired_df).collect()
    return f"rows deleted: {sum(row.rows_purged for row in purge_stats)}"


def append_report(
    spark: SparkSession,
    extract: str,
    tables: str,
    table: str,
    load_no: int,
    *,
    source_code: str = DEFAULT_SOURCE_CODE,
) -> str:
    """Append one load's report rows to a table, skipping loads already recorded in its ledger."""
    lookups = read_lookups(spark, tables, REPORT_LOOKUPS)
    report = IncrementalReport(spark, table, lookups, source_code)
    was_appended = report.append(load_no, spark.read.parquet(extract))
    return f"load {load_no} was {'added' if was_appended else 'complete already'}"


def merge_accounts(spark: SparkSession, extract: str, table: str, load_no: int) -> str:
    """Upsert one load into the current accounts table."""
    CurrentAccounts(spark, table).merge(
        load_no, _read_conformed_records(spark, extract)
    )
    return f"load {load_no} was merged"


def merge_history(spark: SparkSession, extract: str, table: str) -> str:
    """Merge one load into the SCD Type 2 history of account status, customer and site."""
    DerivedTable(spark, table, STATUS_HISTORY).merge(
        _read_conformed_records(spark, extract)
    )
    return "the load was merged"


def month_end(
    spark: SparkSession, extract: str, output: str, *, name: str = "snapshots"
) -> str:
    """Overwrite the snapshot table and the month-end views in the output directory."""
    validate_no_path_overlap(spark, [extract], [output])
    row_counts = write_pack(_read_conformed_records(spark, extract), output, name)
    return "rows written: " + ", ".join(
        f"{view} {count}" for view, count in row_counts.items()
    )


def _load_risk_features(spark: SparkSession, event: str, extract: str) -> DataFrame:
    if event not in risk.RISKS:
        raise InputError(f"the events are {', '.join(risk.RISKS)}")
    return risk.build_risk_features(
        _read_conformed_records(spark, extract), risk.RISKS[event]
    )


def train_risk(spark: SparkSession, event: str, extract: str, model: str) -> str:
    """Train a "closure" or "arrears" probability model and save it to a new directory."""
    features_df = materialize(_load_risk_features(spark, event, extract), "features")
    if features_df.isEmpty():
        raise InputError(f"{extract} has no loan to learn {event} from")
    risk.train(features_df).write().save(model)
    return f"the model is in {model}"


def score_risk(
    spark: SparkSession, event: str, extract: str, model: str, output: str
) -> str:
    """Score the extract's latest batch with a saved model and write scores to a new directory."""
    scores_df = risk.score(_load_risk_features(spark, event, extract), model)
    return f"accounts scored: {write_parquet(scores_df, output, overwrite=False)}"


def _run_stream(job: StreamJob, inbox: str, max_files: int, every: str) -> str:
    stream_df = read_inbox(job.spark, inbox, max_files or None)
    if every:
        job.start(stream_df, processingTime=every).awaitTermination()
    else:
        job.catch_up(stream_df)
    return f"{job.path} is up to date with {inbox}"


def stream_report(
    spark: SparkSession,
    inbox: str,
    tables: str,
    output: str,
    *,
    source_code: str = DEFAULT_SOURCE_CODE,
    max_files: int = 0,
    every: str = "",
) -> str:
    """Stream extract files from an inbox directory into staging, exceptions and the report."""
    job = ReportingStream(
        spark, output, read_lookups(spark, tables, REPORT_LOOKUPS), source_code
    )
    return _run_stream(job, inbox, max_files, every)


def stream(
    spark: SparkSession,
    job: str,
    inbox: str,
    output: str,
    *,
    max_files: int = 0,
    every: str = "",
) -> str:
    """Run a named streaming job on the extract files arriving in an inbox directory."""
    if job not in STREAM_JOBS:
        raise InputError(f"the streaming jobs are {', '.join(STREAM_JOBS)}")
    return _run_stream(STREAM_JOBS[job](spark, output), inbox, max_files, every)


COMMANDS = (
    query,
    sql,
    quarantine,
    summarise_master,
    screen,
    gate,
    control_totals,
    audit,
    compare,
    load_batch,
    compact,
    purge,
    append_report,
    merge_accounts,
    merge_history,
    month_end,
    train_risk,
    score_risk,
    stream_report,
    stream,
)
