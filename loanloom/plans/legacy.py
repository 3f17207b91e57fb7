"""Legacy reporting job: all loans in the old schema, with no filter, master or control counts."""

from pyspark.sql import SparkSession

from loanloom.operators.conform import conform_legacy
from loanloom.operators.lookups import LEGACY_LOOKUPS
from loanloom.operators.report import report_rows
from loanloom.plans.paths import JobOptions, LegacyPaths, validate_no_path_overlap
from loanloom.runtime.session import run_together
from loanloom.sinks.files import (
    repartition_evenly,
    decimal_layout,
    write_csv,
    write_parquet,
)


def run_legacy_job(
    spark: SparkSession, paths: LegacyPaths, options: JobOptions = JobOptions()
) -> tuple[int, int]:
    """Overwrite the staging and report outputs and return their row counts."""
    validate_no_path_overlap(spark, paths.inputs, paths.outputs)
    extract = spark.read.parquet(paths.extract)
    tables = paths.read_code_tables(spark, LEGACY_LOOKUPS)
    loans = conform_legacy(repartition_evenly(extract, options.tasks))
    report = report_rows(loans, tables, options.source_code)
    write_tasks = [
        lambda: write_csv(loans, paths.staging, options.files),
        lambda: write_parquet(report, paths.report, options.files),
    ]
    with decimal_layout(spark, options.legacy_decimals):
        staging_count, report_count = run_together(spark, write_tasks)
    return staging_count, report_count
