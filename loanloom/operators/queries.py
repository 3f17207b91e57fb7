"""Standalone queries that run each step of the reporting pipeline against a data directory.

The column traces show raw fields alongside their conformed values, to help explain how a
record's value was derived.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from loanloom.columns import (
    ACCOUNT,
    BALANCE,
    BATCH,
    CAPITAL,
    CLOSED_DATE,
    CUSTOMER,
    DUE,
    EXPIRY_DATE,
    FINANCE_TYPE,
    INTEREST,
    OPEN_DATE,
    PRODUCT,
    RECORD_ID,
    SITE,
    STATUS,
    TYPE_CODE,
)
from loanloom.functions.status import ROUTE, route
from loanloom.operators.conform import (
    LEGACY_BALANCE_FIELDS,
    conform,
    conform_legacy,
    source_fields,
)
from loanloom.operators.lookups import (
    ACCOUNT_STATUS,
    ACCOUNT_TYPE,
    CODE_LOOKUPS,
    LEGACY_LOOKUPS,
    MASTER,
    PRODUCT_CODES,
    REPORT_LOOKUPS,
    SOURCE_STATUS,
    Lookup,
    enrich,
)
from loanloom.operators.master import with_master_rows, with_master_state
from loanloom.operators.report import (
    DEFAULT_SOURCE_CODE,
    build_combined_report,
    loan_report,
    report_rows,
)
from loanloom.operators.routing import accepted_loans, exception_loans
from loanloom.sources.tables import (
    TEXT_EXTRACT,
    read_accepted,
    read_extract,
    read_lookup,
    read_lookups,
    read_records,
    read_table,
)

Layout = Callable[[DataFrame, Sequence[str]], DataFrame]


def conform_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform every extract row to the current 19-column schema."""
    return conform(read_extract(spark, data_dir))


def legacy_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform every extract row to the legacy 15-column schema."""
    return conform_legacy(read_extract(spark, data_dir))


def route_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each extract row goes and why, including the rows that are only staged."""
    records = read_records(spark, data_dir)
    return records.select(
        RECORD_ID, ACCOUNT, BATCH, STATUS, OPEN_DATE, route().alias(ROUTE)
    )


def exceptions_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the conformed loans that have an excluded status and were never opened."""
    return exception_loans(read_extract(spark, data_dir))


def accepted_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the conformed loans accepted for the report."""
    return accepted_loans(read_extract(spark, data_dir))


def join_account_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join every loan, regardless of route, to all master rows for its account."""
    loans = read_records(spark, data_dir).select(RECORD_ID, ACCOUNT, BATCH, BALANCE)
    return with_master_rows(loans, read_lookup(spark, data_dir, MASTER))


def master_asof_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per accepted loan with the master state as of its batch date."""
    loans = read_accepted(spark, data_dir).select(RECORD_ID, ACCOUNT, BATCH)
    return with_master_state(loans, read_lookup(spark, data_dir, MASTER))


def _decode(
    spark: SparkSession,
    data_dir: str,
    lookups: Sequence[Lookup],
    conform_fn: Layout = conform,
) -> DataFrame:
    """Return each row's record ID and codes, followed by the matching ``lookups`` payloads."""
    loans = conform_fn(read_extract(spark, data_dir), [RECORD_ID])
    keys = dict.fromkeys(key for lookup in lookups for key in lookup.loan_keys)
    codes = loans.select(RECORD_ID, *(key for key in keys if key in loans.columns))
    return enrich(codes, read_lookups(spark, data_dir, lookups))


def enrich_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode status, type and product for every loan, including those excluded from the report."""
    return _decode(spark, data_dir, CODE_LOOKUPS).drop(PRODUCT)


def lookup_account_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each loan's canonical status."""
    return _decode(spark, data_dir, [ACCOUNT_STATUS])


def lookup_account_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each loan's account type description by type code and finance type."""
    return _decode(spark, data_dir, [ACCOUNT_TYPE])


def lookup_source_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each loan's source status description."""
    return _decode(spark, data_dir, [SOURCE_STATUS])


def lookup_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each loan's product sub-code."""
    return _decode(spark, data_dir, [PRODUCT_CODES])


def legacy_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode status, type and product for every loan using the legacy lookups."""
    return _decode(spark, data_dir, LEGACY_LOOKUPS, conform_legacy)


def reporting_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the current report as a single lazy plan without writing output."""
    return loan_report(
        read_extract(spark, data_dir), read_lookups(spark, data_dir, REPORT_LOOKUPS)
    )


def combined_feeds_report(
    spark: SparkSession, data_dir: str, text_tag: str = "TXT"
) -> DataFrame:
    """Build the current report from the typed and text feeds, distinguished by source tag."""
    feeds = {
        DEFAULT_SOURCE_CODE: read_extract(spark, data_dir),
        text_tag: read_table(spark, data_dir, TEXT_EXTRACT),
    }
    return build_combined_report(feeds, read_lookups(spark, data_dir, REPORT_LOOKUPS))


def legacy_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the legacy report as a single lazy plan without writing output."""
    loans = conform_legacy(read_extract(spark, data_dir))
    return report_rows(loans, read_lookups(spark, data_dir, LEGACY_LOOKUPS))


def _trace_columns(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    raw_columns = [RECORD_ID, *source_fields(columns)]
    return conform(read_extract(spark, data_dir), raw_columns).select(
        *raw_columns, *columns
    )


def _trace_legacy_column(
    spark: SparkSession, data_dir: str, column: str, *fields: str
) -> DataFrame:
    raw_columns = [RECORD_ID, *fields]
    return conform_legacy(read_extract(spark, data_dir), raw_columns).select(
        *raw_columns, column
    )


def finance_type_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace the finance type, which defaults to 0 when the field is null or unparseable."""
    return _trace_columns(spark, data_dir, FINANCE_TYPE)


def code_casts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace the status, type and site codes, which are cast to string with nulls preserved."""
    return _trace_columns(spark, data_dir, STATUS, TYPE_CODE, SITE)


def account_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace the balance, the exact sum of five amounts."""
    return _trace_columns(spark, data_dir, BALANCE)


def decimal_widen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace the five amounts, which are widened to the reporting decimal type."""
    amount_columns = [
        CAPITAL,
        "SUPPLEMENTRY_CAPITAL_OUTSTANDING",
        DUE,
        INTEREST,
        "SUPPLEMENTARY_INTEREST_OUTSTANDING",
    ]
    return _trace_columns(spark, data_dir, *amount_columns)


def account_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace the account number, padded or truncated to 25 characters."""
    return _trace_columns(spark, data_dir, ACCOUNT)


def customer_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace the customer key, built from the name code and the sequence number."""
    return _trace_columns(spark, data_dir, CUSTOMER)


def normalise_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace the batch, opening and expiry dates, which are truncated to the day."""
    return _trace_columns(spark, data_dir, BATCH, OPEN_DATE, EXPIRY_DATE)


def closed_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace the closing date, which is set only for closed statuses."""
    return _trace_columns(spark, data_dir, CLOSED_DATE)


def legacy_account_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace the legacy balance, which excludes interest and is null on overflow."""
    return _trace_legacy_column(spark, data_dir, BALANCE, *LEGACY_BALANCE_FIELDS)


def legacy_account_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace the legacy account number, padded or truncated to 16 characters."""
    return _trace_legacy_column(spark, data_dir, ACCOUNT, "acnod121")


def legacy_closed_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace the legacy closing date, which is set only for status 2."""
    return _trace_legacy_column(spark, data_dir, CLOSED_DATE, "acstd121", "dtscd121")
