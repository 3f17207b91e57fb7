"""Column names and schema definitions for the extract and conformed loan records."""

from collections import Counter
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.errors import InputError

# Metadata columns added to every record on publication.
RECORD_ID = "record_id"
PUBLISHED_AT = "published_at"

# Conformed columns used by downstream jobs.
ACCOUNT = "ACCOUNT_NUMBER"
BALANCE = "ACCOUNT_BALANCE"
BATCH = "INFORMATION_DATE"
CAPITAL = "CAPITAL_OUSTANDING"
CLOSED_DATE = "CLOSED_DATE"
CUSTOMER = "CIF_CUSTOMER_KEY"
DUE = "BALANCE_DUE"
EXPIRY_DATE = "EXPIRY_DATE"
FINANCE_TYPE = "FINANCE_TYPE"
INTEREST = "INTEREST_OUSTANDING"
OPEN_DATE = "OPEN_DATE"
PRODUCT = "PRODUCT_CODE"
SITE = "SITE_CODE"
STATUS = "SOURCE_ACCOUNT_STATUS_CODE"
TYPE_CODE = "SOURCE_ACCOUNT_TYPE_CODE"

# Identifies the source system. Always the last column of a report.
SOURCE_CODE = "SOURCE_CODE"

# Schema of the typed loan extract, as published.
EXTRACT_TYPES = {
    "record_id": "bigint",
    "acnod121": "string",
    "fintd121": "string",
    "acstd121": "bigint",
    "actpd121": "bigint",
    "clcad121": "string",
    "clcnd121": "string",
    "capod121": "decimal(15,2)",
    "scpod121": "decimal(15,2)",
    "baldd121": "decimal(15,2)",
    "intod121": "decimal(15,2)",
    "sinod121": "decimal(15,2)",
    "siald121": "int",
    "dtscd121": "timestamp_ntz",
    "efdcd121": "timestamp_ntz",
    "dtlid121": "timestamp_ntz",
    "flind121": "string",
    "enceladus_info_date": "timestamp_ntz",
    "published_at": "timestamp_ntz",
}

# Schema of staging and exceptions. Consumers depend on the column order and the misspelled names.
CONFORMED_TYPES = {
    "FINANCE_TYPE": "int",
    "ACCOUNT_BALANCE": "decimal(19,2)",
    "ACCOUNT_NUMBER": "string",
    "SOURCE_ACCOUNT_STATUS_CODE": "string",
    "SOURCE_ACCOUNT_TYPE_CODE": "string",
    "CLOSED_DATE": "date",
    "CIF_CUSTOMER_KEY": "string",
    "INFORMATION_DATE": "date",
    "OPEN_DATE": "date",
    "SITE_CODE": "string",
    "CAPITAL_OUSTANDING": "decimal(38,10)",
    "SUPPLEMENTRY_CAPITAL_OUTSTANDING": "decimal(38,10)",
    "BALANCE_DUE": "decimal(38,10)",
    "INTEREST_OUSTANDING": "decimal(38,10)",
    "SUPPLEMENTARY_INTEREST_OUTSTANDING": "decimal(38,10)",
    "EXPIRY_DATE": "date",
    "PRE_PAYMENT_AMOUNT": "decimal(38,10)",
    "PRODUCT_CODE": "string",
    "PRODUCT_SUB_STATUS": "string",
}
CONFORMED_COLUMNS = tuple(CONFORMED_TYPES)


def build_schema_ddl(*names: str, **extra_types: str) -> str:
    """Build a DDL schema from the named extract or conformed columns, then ``extra_types``."""
    known_types = EXTRACT_TYPES | CONFORMED_TYPES
    types = {name: known_types[name] for name in names} | extra_types
    return ", ".join(f"{name} {data_type}" for name, data_type in types.items())


EXTRACT_SCHEMA = build_schema_ddl(*EXTRACT_TYPES)
CONFORMED_SCHEMA = build_schema_ddl(*CONFORMED_COLUMNS)


def quoted(name: str) -> str:
    """Backtick-quote a column name that may contain spaces, dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def transform_string_columns(
    df: DataFrame, transform: Callable[[Column], Column]
) -> DataFrame:
    """Apply ``transform`` to every string column of ``df``."""
    string_columns = (name for name, data_type in df.dtypes if data_type == "string")
    return df.withColumns(
        {name: transform(F.col(quoted(name))) for name in string_columns}
    )


def find_duplicate_names(names: Iterable[str]) -> list[str]:
    """Return the case-insensitive duplicates in ``names``, lowercased and sorted."""
    counts = Counter(name.lower() for name in names)
    return sorted(name for name, count in counts.items() if count > 1)


def require_columns(df: DataFrame, names: Iterable[str], table_name: str) -> None:
    """Raise ``InputError`` if ``df`` is missing any required column (case-insensitive)."""
    present = {name.lower() for name in df.columns}
    missing = [name for name in names if name.lower() not in present]
    if missing:
        raise InputError(
            f"{table_name} lacks the required columns: {', '.join(missing)}"
        )
