"""Queries that read and validate the inputs in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from loanloom.columns import EXTRACT_TYPES, require_columns
from loanloom.operators.lookups import MASTER
from loanloom.sources import lookup_files
from loanloom.sources.tables import LOAN_EXTRACT, LOOKUP_FILES, read_lookup, read_table


def scan_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the declared columns of the raw loan extract, raising an error if any is missing."""
    extract = read_table(spark, data_dir, LOAN_EXTRACT)
    require_columns(extract, EXTRACT_TYPES, LOAN_EXTRACT)
    return extract.select(*EXTRACT_TYPES)


def scan_account_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the account master as used in loan joins: the account number, then the payload."""
    return read_lookup(spark, data_dir, MASTER).entries


def lookup_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the header of each submitted lookup file."""
    return lookup_files.check_headers(read_table(spark, data_dir, LOOKUP_FILES))


def lookup_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all valid lookup files, resolving columns by header name regardless of order or case."""
    return lookup_files.load_entries(read_table(spark, data_dir, LOOKUP_FILES))
