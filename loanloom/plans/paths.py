"""Paths and options for the reporting jobs."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import SparkSession

from loanloom.errors import InputError
from loanloom.operators.lookups import Lookup, LookupTable, Tables
from loanloom.operators.report import DEFAULT_SOURCE_CODE
from loanloom.runtime import filesystem
from loanloom.runtime.session import run_together
from loanloom.sources.delimited import read_code_table


@dataclass(frozen=True)
class JobOptions:
    """Options that control how a job writes its outputs.

    Attributes:
        source_code: Source identifier written to the report's last column.
        files: Number of files per output. Defaults to one per task, which avoids a shuffle.
        legacy_decimals: Whether to write the report in the legacy Parquet decimal format, for
            older Hive readers.
        tasks: Repartition the extract into this many partitions first. Only worthwhile when the
            extract has fewer row groups than there are cores.
    """

    source_code: str = DEFAULT_SOURCE_CODE
    files: int | None = None
    legacy_decimals: bool = False
    tasks: int | None = None

    def __post_init__(self) -> None:
        if any(count is not None and count < 1 for count in (self.files, self.tasks)):
            raise InputError("an output needs at least one file and one task")


# Downstream loaders expect two files per standalone export by default.
TWO_FILES = JobOptions(files=2)


@dataclass(frozen=True)
class _InputPaths:
    """Paths to the Parquet extract and the four CSV lookups."""

    extract: str
    account_status: str
    account_type: str
    source_status: str
    product: str

    @property
    def code_tables(self) -> tuple[str, ...]:
        return (
            self.account_status,
            self.account_type,
            self.source_status,
            self.product,
        )

    def read_code_tables(
        self, spark: SparkSession, lookups: Sequence[Lookup]
    ) -> Tables:
        """Read the four CSV lookups and validate them against the definitions in ``lookups``."""

        def read_lookup(lookup: Lookup, path: str) -> LookupTable:
            return lookup.bind(read_code_table(spark, path))

        read_tasks = (
            partial(read_lookup, *pair)
            for pair in zip(lookups, self.code_tables, strict=True)
        )
        return dict(zip(lookups, run_together(spark, read_tasks), strict=True))


@dataclass(frozen=True)
class ReportingPaths(_InputPaths):
    """The current job's nine paths, in command-line argument order."""

    staging: str
    exceptions: str
    report: str
    master: str

    @property
    def inputs(self) -> tuple[str, ...]:
        return (self.extract, *self.code_tables, self.master)

    @property
    def outputs(self) -> tuple[str, ...]:
        return (self.staging, self.exceptions, self.report)


@dataclass(frozen=True)
class LegacyPaths(_InputPaths):
    """The legacy job's seven paths, in command-line argument order."""

    staging: str
    report: str

    @property
    def inputs(self) -> tuple[str, ...]:
        return (self.extract, *self.code_tables)

    @property
    def outputs(self) -> tuple[str, ...]:
        return (self.staging, self.report)


def validate_no_path_overlap(
    spark: SparkSession, inputs: Sequence[str], outputs: Sequence[str]
) -> None:
    """Refuse an output that would overwrite another path of the job, or end up inside an input."""
    input_dirs, output_dirs = (
        [f"{filesystem.qualify_path(spark, path).rstrip('/')}/" for path in paths]
        for paths in (inputs, outputs)
    )
    for output in output_dirs:
        if (
            sum(directory.startswith(output) for directory in input_dirs + output_dirs)
            > 1
        ):
            raise InputError(f"the output {output} is or holds another path of the job")
        if output.startswith(tuple(input_dirs)):
            raise InputError(f"the output {output} lies inside an input of the job")
