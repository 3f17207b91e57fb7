"""Input and output path resolution for running the reporting jobs on a data directory."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import SparkSession

from loanloom.operators.lookups import CODE_LOOKUPS, LEGACY_LOOKUPS, MASTER, Lookup
from loanloom.plans.paths import LegacyPaths, ReportingPaths
from loanloom.runtime.session import run_together
from loanloom.sinks.files import write_code_table
from loanloom.sources.tables import LOAN_EXTRACT, code_table_csv, read_table, table_path


def _export_code_tables(
    spark: SparkSession, data_dir: str, lookups: Sequence[Lookup], output_dir: str
) -> list[str]:
    """Return each lookup's CSV path, exporting Parquet lookups because the jobs require CSV."""

    def ensure_csv(lookup: Lookup) -> str:
        if existing_path := code_table_csv(spark, data_dir, lookup):
            return existing_path
        path = f"{output_dir}/lookups/{lookup.name}"
        write_code_table(read_table(spark, data_dir, lookup.name), path)
        return path

    return run_together(spark, (partial(ensure_csv, lookup) for lookup in lookups))


def reporting_paths(
    spark: SparkSession, data_dir: str, output_dir: str
) -> ReportingPaths:
    """Build the current job's paths for reading ``data_dir`` and writing to ``output_dir``."""
    return ReportingPaths(
        table_path(data_dir, LOAN_EXTRACT),
        *_export_code_tables(spark, data_dir, CODE_LOOKUPS, output_dir),
        staging=f"{output_dir}/staging",
        exceptions=f"{output_dir}/exceptions",
        report=f"{output_dir}/report",
        master=table_path(data_dir, MASTER.name),
    )


def legacy_paths(spark: SparkSession, data_dir: str, output_dir: str) -> LegacyPaths:
    """Build the legacy job's paths for reading ``data_dir`` and writing to ``output_dir``."""
    return LegacyPaths(
        table_path(data_dir, LOAN_EXTRACT),
        *_export_code_tables(spark, data_dir, LEGACY_LOOKUPS, output_dir),
        staging=f"{output_dir}/staging",
        report=f"{output_dir}/report",
    )
