"""Reconciliation of job outputs, and report recovery from staging without the extract."""

from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.columns import BALANCE
from loanloom.errors import InputError
from loanloom.functions.money import zero_if_null, total
from loanloom.functions.status import ACCEPTED, EXCEPTION, ROUTE, Routing, route
from loanloom.operators.lookups import REPORT_ROWS, Tables, with_report_row_count
from loanloom.operators.report import report_rows
from loanloom.operators.routing import accepted_loans
from loanloom.plans.paths import JobOptions, ReportingPaths, validate_no_path_overlap
from loanloom.plans.reporting import read_report_tables
from loanloom.runtime.workspace import materialize
from loanloom.sinks.control_files import (
    EXCEPTION_COUNT,
    REPORT_COUNT,
    SOURCE_COUNT,
    ControlFiles,
)
from loanloom.sinks.files import (
    observe_row_count,
    repartition_evenly,
    decimal_layout,
    write_parquet,
)
from loanloom.sources.delimited import read_delivery


def rebuild_report(
    spark: SparkSession, paths: ReportingPaths, options: JobOptions = JobOptions()
) -> int:
    """Rebuild the report and its control count from the staging CSV, master and lookups.

    The CSV is parsed once. A header mismatch, a malformed line or a row count that differs from
    the control count fails the job before the existing report is overwritten.
    """
    validate_no_path_overlap(spark, paths.inputs, paths.outputs)
    control_files = ControlFiles(spark, paths.exceptions)
    expected = control_files.read_count(SOURCE_COUNT)
    tables = read_report_tables(spark, paths)
    staging_df, observation = observe_row_count(read_delivery(spark, paths.staging))
    accepted_df = materialize(
        staging_df.where(Routing.of_conformed().accepted), "accepted"
    )
    if (actual := observation.get["rows"]) != expected:
        raise InputError(
            f"{paths.staging} holds {actual} rows, but {expected} were staged"
        )
    report = report_rows(
        repartition_evenly(accepted_df, options.tasks), tables, options.source_code
    )
    control_files.withdraw(REPORT_COUNT)
    with decimal_layout(spark, options.legacy_decimals):
        count = write_parquet(report, paths.report, options.files)
    control_files.write_count(REPORT_COUNT, count)
    return count


def audit_delivery(
    spark: SparkSession, staging_path: str, exceptions_path: str, report_path: str
) -> DataFrame:
    """Return the actual row count, control count and total balance of each output.

    ``rows_declared`` is null if the control count is missing, e.g. after an interrupted run.
    """
    outputs = {
        EXCEPTION_COUNT: ("exceptions", read_delivery(spark, exceptions_path)),
        SOURCE_COUNT: ("staging", read_delivery(spark, staging_path)),
        REPORT_COUNT: ("report", spark.read.parquet(report_path)),
    }
    output_stats = (
        df.agg(
            F.lit(count_file).alias("file_name"),
            F.lit(name).alias("output_name"),
            F.count("*").alias("rows_found"),
            total(BALANCE).alias("balance_total"),
        )
        for count_file, (name, df) in outputs.items()
    )
    control_counts = ControlFiles(spark, exceptions_path).counts(*outputs)
    return (
        reduce(DataFrame.unionByName, output_stats)
        .join(
            control_counts.withColumnRenamed("row_count", "rows_declared"),
            "file_name",
            "left",
        )
        .select("output_name", "rows_found", "rows_declared", "balance_total")
    )


def expected_counts(loans: DataFrame, tables: Tables) -> DataFrame:
    """Return one row with the three expected control counts for the conformed ``loans``."""
    route_col = F.col(ROUTE)
    return with_report_row_count(
        loans.withColumn(ROUTE, route()), tables, keep=[ROUTE]
    ).agg(
        F.count("*").alias("source_rows"),
        F.count_if(route_col == EXCEPTION).alias("exception_rows"),
        zero_if_null(F.sum(F.when(route_col == ACCEPTED, F.col(REPORT_ROWS)))).alias(
            "report_rows"
        ),
    )


def expected_totals(extract: DataFrame, tables: Tables) -> tuple[int, Decimal | None]:
    """Return the expected row count and total balance of the report for ``extract``.

    Both are derived from each loan's lookup match count, so they are independent of the report
    they validate.
    """
    weighted_df = with_report_row_count(accepted_loans(extract), tables, keep=[BALANCE])
    totals = weighted_df.agg(
        zero_if_null(F.sum(REPORT_ROWS)), F.sum(F.col(BALANCE) * F.col(REPORT_ROWS))
    )
    count, balance = totals.first()
    return count, balance
