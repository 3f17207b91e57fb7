"""The current reporting job, which writes exceptions, staging, the report and control counts.

Each output takes one pass over the extract, and its rows are counted during the write.

The write order makes restarts safe. The exceptions directory is overwritten first, which also
deletes the previous run's control counts. The report count is written last and acts as the success
marker: a run is complete if and only if it exists, and an interrupted run needs no cleanup.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from loanloom.operators.conform import conform
from loanloom.operators.lookups import CODE_LOOKUPS, MASTER, Tables
from loanloom.operators.report import loan_report
from loanloom.operators.routing import exception_loans
from loanloom.plans.paths import (
    TWO_FILES,
    JobOptions,
    ReportingPaths,
    validate_no_path_overlap,
)
from loanloom.runtime.session import run_together
from loanloom.sinks.control_files import (
    EXCEPTION_COUNT,
    REPORT_COUNT,
    SOURCE_COUNT,
    ControlFiles,
)
from loanloom.sinks.files import (
    repartition_evenly,
    decimal_layout,
    write_csv,
    write_parquet,
)


@dataclass(frozen=True)
class DeliveryCounts:
    """Row counts per output. They may not add up, since some rows appear only in staging."""

    source_rows: int
    exception_rows: int
    report_rows: int


def read_report_tables(spark: SparkSession, paths: ReportingPaths) -> Tables:
    """Read the Parquet master and the four CSV lookups, in report column order."""
    master = MASTER.bind(spark.read.parquet(paths.master))
    return {MASTER: master, **paths.read_code_tables(spark, CODE_LOOKUPS)}


def export_exceptions(
    extract: DataFrame, folder: str, options: JobOptions = TWO_FILES
) -> int:
    """Overwrite ``folder`` with the exception rows as CSV, then add their control count file."""
    count = write_csv(exception_loans(extract), folder, options.files)
    ControlFiles(extract.sparkSession, folder).write_count(EXCEPTION_COUNT, count)
    return count


def export_staging(
    extract: DataFrame, folder: str, options: JobOptions = TWO_FILES
) -> int:
    """Overwrite ``folder`` with all conformed rows as CSV, regardless of route."""
    return write_csv(
        conform(repartition_evenly(extract, options.tasks)), folder, options.files
    )


class ReportingJob:
    """A single run over ``extract``. Inputs are validated before anything is overwritten."""

    def __init__(
        self,
        extract: DataFrame,
        tables: Tables,
        paths: ReportingPaths,
        options: JobOptions = JobOptions(),
    ) -> None:
        self._spark = extract.sparkSession
        validate_no_path_overlap(self._spark, paths.inputs, paths.outputs)
        self._extract = extract
        self._report = loan_report(
            repartition_evenly(extract, options.tasks), tables, options.source_code
        )
        self._paths = paths
        self._options = options
        self._controls = ControlFiles(self._spark, paths.exceptions)

    def write_exceptions(self) -> int:
        """Write the exceptions. This first step also deletes any previous run's control counts."""
        return export_exceptions(self._extract, self._paths.exceptions, self._options)

    def _write_staging(self) -> int:
        count = export_staging(self._extract, self._paths.staging, self._options)
        self._controls.write_count(SOURCE_COUNT, count)
        return count

    def _write_report(self) -> int:
        with decimal_layout(self._spark, self._options.legacy_decimals):
            return write_parquet(self._report, self._paths.report, self._options.files)

    def run(self) -> DeliveryCounts:
        """Overwrite the three outputs and their control counts."""
        exception_count = self.write_exceptions()
        staging_count, report_count = run_together(
            self._spark, [self._write_staging, self._write_report]
        )
        self._controls.write_count(REPORT_COUNT, report_count)
        return DeliveryCounts(staging_count, exception_count, report_count)


def run_reporting_job(
    spark: SparkSession, paths: ReportingPaths, options: JobOptions = JobOptions()
) -> DeliveryCounts:
    """Read the inputs from ``paths`` and run the current reporting job."""
    extract = spark.read.parquet(paths.extract)
    return ReportingJob(extract, read_report_tables(spark, paths), paths, options).run()
