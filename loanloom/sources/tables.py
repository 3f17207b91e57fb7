"""Readers for a data directory with one ``<name>.parquet`` file or directory per input table.

A code table may instead be stored as ``<name>.csv``, as supplied by its maintainers.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from loanloom.columns import RECORD_ID
from loanloom.operators.conform import conform_records
from loanloom.operators.lookups import Lookup, LookupTable, Tables
from loanloom.operators.routing import accepted_loans
from loanloom.runtime import filesystem
from loanloom.runtime.session import run_together
from loanloom.sources.delimited import read_code_table

LOAN_EXTRACT = "loan_extract"
TEXT_EXTRACT = "loan_extract_text"
LOOKUP_FILES = "lookup_files"


def table_path(data_dir: str, name: str) -> str:
    """Return the Parquet path of the named table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table, inferring the schema from its files."""
    return spark.read.parquet(table_path(data_dir, name))


def read_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw loan extract."""
    return read_table(spark, data_dir, LOAN_EXTRACT)


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and conform all rows of the loan extract, keeping their publication metadata."""
    return conform_records(read_extract(spark, data_dir))


def read_accepted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and conform the accepted rows of the loan extract, keeping their record IDs."""
    return accepted_loans(read_extract(spark, data_dir), keep=[RECORD_ID])


def code_table_csv(spark: SparkSession, data_dir: str, lookup: Lookup) -> str | None:
    """Return the path of a code table's CSV, or None if the data directory has none."""
    path = f"{data_dir}/{lookup.name}.csv"
    return path if lookup.hand_kept and filesystem.exists(spark, path) else None


def read_lookup(spark: SparkSession, data_dir: str, lookup: Lookup) -> LookupTable:
    """Read the account master or a code table and prepare it for joining."""
    if path := code_table_csv(spark, data_dir, lookup):
        return lookup.bind(read_code_table(spark, path))
    return lookup.bind(read_table(spark, data_dir, lookup.name))


def read_lookups(
    spark: SparkSession, data_dir: str, lookups: Sequence[Lookup]
) -> Tables:
    """Read several lookups concurrently and return them in the order given."""
    reads = (partial(read_lookup, spark, data_dir, lookup) for lookup in lookups)
    return dict(zip(lookups, run_together(spark, reads), strict=True))
