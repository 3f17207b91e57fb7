"""Reporting job entry points that read a data directory and write to a new working directory."""

import logging
import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.columns import ACCOUNT, BALANCE, BATCH, RECORD_ID
from loanloom.functions.money import TOTAL_TYPE, zero_if_null, total
from loanloom.functions.publication import is_late
from loanloom.functions.status import ROUTE, route
from loanloom.operators.conform import PUBLICATION_COLUMNS, batch_date, conform
from loanloom.operators.lookups import REPORT_LOOKUPS
from loanloom.operators.report import build_batch_report, loan_report, report_rows
from loanloom.operators.routing import accepted_loans
from loanloom.plans.data_folder import legacy_paths, reporting_paths
from loanloom.plans.incremental import IncrementalReport
from loanloom.plans.legacy import run_legacy_job
from loanloom.plans.month_end import summarise_pack, write_pack
from loanloom.plans.paths import TWO_FILES, JobOptions
from loanloom.plans.recovery import (
    audit_delivery,
    expected_counts,
    expected_totals,
    rebuild_report,
)
from loanloom.plans.release_history import report_by_release
from loanloom.plans.reporting import (
    ReportingJob,
    export_exceptions,
    export_staging,
    read_report_tables,
    run_reporting_job,
)
from loanloom.plans.upkeep import (
    ROWS_PER_FILE,
    TableMaintenance,
    accounts_past_retention,
)
from loanloom.runtime.workspace import new_working_folder
from loanloom.sinks.control_files import (
    EXCEPTION_COUNT,
    REPORT_COUNT,
    SOURCE_COUNT,
    ControlFiles,
)
from loanloom.sinks.files import write_parquet
from loanloom.sinks.report_table import ReportTable
from loanloom.sources.delimited import read_delivery
from loanloom.sources.loads import DEFAULT_CUTOFFS, published_between, split_into_loads
from loanloom.sources.lookup_files import read_file_folder, write_file_folder
from loanloom.sources.tables import (
    LOOKUP_FILES,
    TEXT_EXTRACT,
    read_extract,
    read_lookups,
    read_records,
    read_table,
)

_log = logging.getLogger(__name__)


def _latest_batch_date(extract: DataFrame) -> date | None:
    return conform(extract).agg(F.max(BATCH)).first()[0]


def loan_reporting_job(
    spark: SparkSession, data_dir: str, options: JobOptions = JobOptions()
) -> DataFrame:
    """Run the current job end to end and return the written report."""
    paths = reporting_paths(spark, data_dir, new_working_folder(spark, "reporting"))
    run_reporting_job(spark, paths, options)
    return spark.read.parquet(paths.report)


def legacy_reporting_job(
    spark: SparkSession, data_dir: str, options: JobOptions = JobOptions()
) -> DataFrame:
    """Run the legacy job end to end and return the written report."""
    paths = legacy_paths(spark, data_dir, new_working_folder(spark, "legacy-reporting"))
    run_legacy_job(spark, paths, options)
    return spark.read.parquet(paths.report)


def staging_export(
    spark: SparkSession, data_dir: str, options: JobOptions = TWO_FILES
) -> DataFrame:
    """Stage all conformed loans as CSV and read them back."""
    output_dir = new_working_folder(spark, "staging")
    export_staging(read_extract(spark, data_dir), output_dir, options)
    return read_delivery(spark, output_dir)


def exception_export(
    spark: SparkSession, data_dir: str, options: JobOptions = TWO_FILES
) -> DataFrame:
    """Export the exception rows as CSV with their control count, and read the rows back."""
    output_dir = new_working_folder(spark, "exceptions")
    export_exceptions(read_extract(spark, data_dir), output_dir, options)
    return read_delivery(spark, output_dir)


def control_count_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the current job and return the contents of its three control count files."""
    paths = reporting_paths(spark, data_dir, new_working_folder(spark, "reporting"))
    run_reporting_job(spark, paths)
    return ControlFiles(spark, paths.exceptions).counts(
        SOURCE_COUNT, EXCEPTION_COUNT, REPORT_COUNT
    )


def control_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the current job's three control counts as a dry run, without writing anything."""
    tables = read_lookups(spark, data_dir, REPORT_LOOKUPS)
    return expected_counts(read_records(spark, data_dir), tables)


def control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the report's expected row count and balance to a control file and read it back."""
    control_files = ControlFiles(spark, new_working_folder(spark, "exceptions"))
    tables = read_lookups(spark, data_dir, REPORT_LOOKUPS)
    control_files.write_totals(*expected_totals(read_extract(spark, data_dir), tables))
    return control_files.totals()


def reporting_job_restart(
    spark: SparkSession, data_dir: str, previous_run_cutoff: date = DEFAULT_CUTOFFS[0]
) -> DataFrame:
    """Simulate a previous run, an interrupted run and a full restart, then audit the outputs."""
    paths = reporting_paths(spark, data_dir, new_working_folder(spark, "restart"))
    extract = spark.read.parquet(paths.extract)
    tables = read_report_tables(spark, paths)
    ReportingJob(
        published_between(extract, None, previous_run_cutoff), tables, paths
    ).run()
    job = ReportingJob(extract, tables, paths)
    job.write_exceptions()
    job.run()
    return audit_delivery(spark, paths.staging, paths.exceptions, paths.report)


def report_from_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the extract, rebuild the report from the staged files alone, and return it."""
    paths = reporting_paths(spark, data_dir, new_working_folder(spark, "rebuild"))
    staging_count = export_staging(read_extract(spark, data_dir), paths.staging)
    ControlFiles(spark, paths.exceptions).write_count(SOURCE_COUNT, staging_count)
    rebuild_report(spark, paths)
    return spark.read.parquet(paths.report)


def report_table_publish(
    spark: SparkSession, data_dir: str, legacy_decimals: bool = False
) -> DataFrame:
    """Publish earlier batches as a catalog table, add the latest, and summarise by batch date."""
    extract = read_extract(spark, data_dir)
    tables = read_lookups(spark, data_dir, REPORT_LOOKUPS)
    latest_date = _latest_batch_date(extract)
    name = f"loan_report_{uuid.uuid4().hex}"
    table = ReportTable(
        spark, new_working_folder(spark, "report-table"), name, legacy_decimals
    )
    table.publish(
        loan_report(extract.where(batch_date(extract) < F.lit(latest_date)), tables)
    )
    _log.info(
        "%s holds %d rows before %s is added",
        name,
        spark.table(name).count(),
        latest_date,
    )
    if latest_date is not None:
        table.replace_batch(
            build_batch_report(extract, latest_date, tables), latest_date
        )
        table.refresh()
    return (
        spark.table(name)
        .groupBy(BATCH)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct(ACCOUNT).alias("accounts"),
            total(BALANCE).alias("balance_total"),
        )
    )


def batch_date_reload(
    spark: SparkSession, data_dir: str, batch: date | None = None
) -> DataFrame:
    """Load on-time records, fully reload ``batch`` (default: latest), and summarise by batch date.

    The reload runs twice to simulate a scheduler retry, and must be idempotent.
    """
    extract = read_extract(spark, data_dir)
    tables = read_lookups(spark, data_dir, REPORT_LOOKUPS)
    table = ReportTable(spark, new_working_folder(spark, "report-table"))
    on_time_df = accepted_loans(extract, PUBLICATION_COLUMNS).where(~is_late())
    report = report_rows(on_time_df.drop(*PUBLICATION_COLUMNS), tables)
    table.publish(report)
    if batch := batch or _latest_batch_date(extract):
        batch_report = build_batch_report(extract, batch, tables)
        table.replace_batch(batch_report, batch)
        table.replace_batch(batch_report, batch)
    stored_df = spark.read.schema(report.schema).parquet(table.path)
    return stored_df.groupBy(BATCH).agg(
        F.count("*").alias("row_count"), total(BALANCE).alias("balance_total")
    )


def report_table_compaction(
    spark: SparkSession, data_dir: str, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Write the report as simulated daily loads, compact it, and summarise by batch date."""
    tables = read_lookups(spark, data_dir, REPORT_LOOKUPS)
    extract = read_extract(spark, data_dir)
    report = loan_report(extract, tables, keep=PUBLICATION_COLUMNS)
    table = ReportTable(spark, new_working_folder(spark, "report-table"))
    table.publish_by_day(report, extract)
    maintenance = TableMaintenance(
        spark, table.path, report.drop(*PUBLICATION_COLUMNS).schema
    )
    stats_before = maintenance.compact(rows_per_file)
    metrics = {
        "row_count": F.count("*"),
        "balance_total": total(BALANCE),
        "files_after": F.count_distinct("_metadata.file_path"),
    }
    stats_after = (
        maintenance.rows()
        .groupBy(BATCH)
        .agg(*(m.alias(name) for name, m in metrics.items()))
    )
    return stats_after.join(stats_before, BATCH).select(
        BATCH, "row_count", "balance_total", "files_before", "files_after"
    )


def report_retention_purge(
    spark: SparkSession, data_dir: str, closed_before: date = date(2024, 7, 1)
) -> DataFrame:
    """Write the report, purge accounts past retention, and return purge stats per batch date."""
    tables = read_lookups(spark, data_dir, REPORT_LOOKUPS)
    report = loan_report(read_extract(spark, data_dir), tables)
    table = ReportTable(spark, new_working_folder(spark, "report-table"))
    table.publish(report)
    maintenance = TableMaintenance(spark, table.path, report.schema)
    purge_stats = maintenance.purge(
        accounts_past_retention(read_records(spark, data_dir), closed_before)
    )
    stats_after = (
        maintenance.rows()
        .groupBy(BATCH)
        .agg(F.count("*").alias("rows"), total(BALANCE).alias("sum"))
    )
    return purge_stats.join(stats_after, BATCH, "left").select(
        BATCH,
        "rows_before",
        "rows_purged",
        "accounts_purged",
        zero_if_null("rows").alias("rows_after"),
        "balance_purged",
        zero_if_null("sum").cast(TOTAL_TYPE).alias("balance_after"),
    )


def lookup_release_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return the report, using the lookup files effective on each batch date."""
    output_dir = new_working_folder(spark, "backfill")
    write_file_folder(
        read_table(spark, data_dir, LOOKUP_FILES), f"{output_dir}/releases"
    )
    report = report_by_release(
        accepted_loans(read_extract(spark, data_dir)),
        read_lookups(spark, data_dir, REPORT_LOOKUPS),
        read_file_folder(spark, f"{output_dir}/releases"),
    )
    write_parquet(report, f"{output_dir}/report")
    return spark.read.parquet(f"{output_dir}/report")


def incremental_report_load(
    spark: SparkSession, data_dir: str, cutoffs: tuple[date, date] = DEFAULT_CUTOFFS
) -> DataFrame:
    """Append three loads, simulating an interrupted and a duplicate load; return the ledger."""
    tables = read_lookups(spark, data_dir, REPORT_LOOKUPS)
    report = IncrementalReport(spark, new_working_folder(spark, "incremental"), tables)
    loads = split_into_loads(read_extract(spark, data_dir), cutoffs)
    report.append(1, loads[1])
    report.write_rows(2, loads[2])
    for load_no in (2, 1, 3):
        report.append(load_no, loads[load_no])
    return report.ledger()


def text_extract_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform and route the all-string extract. Unparseable values become null."""
    extract = read_table(spark, data_dir, TEXT_EXTRACT)
    return conform(extract, keep=[RECORD_ID]).withColumn(ROUTE, route())


def month_end_pack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the snapshots once, write the month-end views, and return each view's row count."""
    output_dir = new_working_folder(spark, "month-end")
    write_pack(
        read_records(spark, data_dir), output_dir, f"loan_snapshots_{uuid.uuid4().hex}"
    )
    return summarise_pack(spark, output_dir)
