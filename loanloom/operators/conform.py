"""Conform the raw loan extract to the current and legacy reporting layouts.

Each is a single projection: one output row per input row, and invalid values never fail the job.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cache, reduce
from operator import add
from types import MappingProxyType

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from loanloom.columns import (
    BALANCE,
    CONFORMED_TYPES,
    PUBLISHED_AT,
    RECORD_ID,
    require_columns,
)
from loanloom.functions.keys import LEGACY_ACCOUNT_WIDTH, account_number, customer_key
from loanloom.functions.money import zero_if_null
from loanloom.functions.parsing import (
    AMOUNT_TYPE,
    parse_amount,
    parse_date,
    parse_integer,
)
from loanloom.functions.status import CLOSED_STATUSES, LEGACY_CLOSED_STATUSES

# Extract fields that sum to the balance. The legacy layout excludes interest.
LEGACY_BALANCE_FIELDS = ("capod121", "scpod121", "baldd121")
BALANCE_FIELDS = (*LEGACY_BALANCE_FIELDS, "intod121", "sinod121")
DATE_FIELDS = ("dtscd121", "efdcd121", "dtlid121", "enceladus_info_date")
CODE_FIELDS = (
    "acnod121",
    "fintd121",
    "acstd121",
    "actpd121",
    "clcad121",
    "clcnd121",
    "siald121",
)
CURRENT_FIELDS = (*CODE_FIELDS, *BALANCE_FIELDS, *DATE_FIELDS)
LEGACY_FIELDS = (*CODE_FIELDS, "flind121", *LEGACY_BALANCE_FIELDS, *DATE_FIELDS)

# Source fields in the extract for each non-constant column of the current layout.
_LINEAGE = {
    "FINANCE_TYPE": ("fintd121",),
    "ACCOUNT_BALANCE": BALANCE_FIELDS,
    "ACCOUNT_NUMBER": ("acnod121",),
    "SOURCE_ACCOUNT_STATUS_CODE": ("acstd121",),
    "SOURCE_ACCOUNT_TYPE_CODE": ("actpd121",),
    "CLOSED_DATE": ("acstd121", "dtscd121"),
    "CIF_CUSTOMER_KEY": ("clcad121", "clcnd121"),
    "INFORMATION_DATE": ("enceladus_info_date",),
    "OPEN_DATE": ("efdcd121",),
    "SITE_CODE": ("siald121",),
    "CAPITAL_OUSTANDING": ("capod121",),
    "SUPPLEMENTRY_CAPITAL_OUTSTANDING": ("scpod121",),
    "BALANCE_DUE": ("baldd121",),
    "INTEREST_OUSTANDING": ("intod121",),
    "SUPPLEMENTARY_INTEREST_OUTSTANDING": ("sinod121",),
    "EXPIRY_DATE": ("dtlid121",),
}

LOAN_PRODUCT = "LOAN"
WIDE_AMOUNT_TYPE = "decimal(38,10)"
PUBLICATION_COLUMNS = (RECORD_ID, PUBLISHED_AT)

# Maps each balance component column to its source field in the extract.
_AMOUNT_SOURCE_FIELDS = {
    name: field
    for field in BALANCE_FIELDS
    for name in _LINEAGE
    if _LINEAGE[name] == (field,)
}


@dataclass(frozen=True)
class ExtractFields:
    """Builds column expressions for extract fields, whether they are typed or stored as strings.

    Instances with the same string fields compare equal. Building a layout's expressions takes
    hundreds of JVM calls, so they are cached with the instance as the key.
    """

    text_fields: frozenset[str]

    @classmethod
    def of(cls, extract: DataFrame, required: Sequence[str]) -> "ExtractFields":
        """Create an instance from the extract's schema; raise if a required field is missing."""
        require_columns(extract, required, "the loan extract")
        string_cols = {
            f.name.lower() for f in extract.schema if isinstance(f.dataType, StringType)
        }
        return cls(frozenset(string_cols.intersection(required)))

    def text(self, name: str) -> Column:
        return F.col(name) if name in self.text_fields else F.col(name).cast("string")

    def integer(self, name: str) -> Column:
        field = F.col(name)
        return (
            parse_integer(field) if name in self.text_fields else field.try_cast("int")
        )

    def date(self, name: str) -> Column:
        field = F.col(name)
        return parse_date(field) if name in self.text_fields else field.cast("date")

    def plain_amount(self, name: str) -> Column:
        return parse_amount(F.col(name)) if name in self.text_fields else F.col(name)

    def amount(self, *names: str, as_type: str) -> Column:
        """Sum the fields, returning null if any is null or the sum overflows ``as_type``."""
        return reduce(add, map(self.plain_amount, names)).try_cast(as_type)

    def has_status(self, codes: Sequence[str]) -> Column:
        """Match the status against ``codes`` in its source type, for Parquet predicate pushdown."""
        source_type = str if "acstd121" in self.text_fields else int
        return F.col("acstd121").isin(*map(source_type, codes))


def source_fields(columns: Iterable[str]) -> list[str]:
    """Return the extract fields that the given columns of the current layout are derived from."""
    return list(
        dict.fromkeys(field for name in columns for field in _LINEAGE.get(name, ()))
    )


def current_layout(extract: DataFrame) -> Mapping[str, Column]:
    """Return the 19 reporting columns as expressions over ``extract``."""
    return _current_layout(ExtractFields.of(extract, CURRENT_FIELDS))


def batch_date(extract: DataFrame) -> Column:
    """Return the batch date of a raw row, for filtering batches before any other transformation."""
    return ExtractFields.of(extract, CURRENT_FIELDS).date("enceladus_info_date")


def legacy_layout(extract: DataFrame) -> Mapping[str, Column]:
    """Return the 15 columns of the legacy layout, in which INITIAL_INTEREST holds the capital."""
    return _legacy_layout(ExtractFields.of(extract, LEGACY_FIELDS))


def _alias_columns(layout: dict[str, Column]) -> Mapping[str, Column]:
    return MappingProxyType(
        {name: column.alias(name) for name, column in layout.items()}
    )


@cache
def _current_layout(raw: ExtractFields) -> Mapping[str, Column]:
    layout = {
        "FINANCE_TYPE": zero_if_null(raw.integer("fintd121")),
        "ACCOUNT_BALANCE": raw.amount(*BALANCE_FIELDS, as_type="decimal(19,2)"),
        "ACCOUNT_NUMBER": account_number(raw.text("acnod121")),
        "SOURCE_ACCOUNT_STATUS_CODE": raw.text("acstd121"),
        "SOURCE_ACCOUNT_TYPE_CODE": raw.text("actpd121"),
        "CLOSED_DATE": F.when(raw.has_status(CLOSED_STATUSES), raw.date("dtscd121")),
        "CIF_CUSTOMER_KEY": customer_key(raw.text("clcad121"), raw.text("clcnd121")),
        "INFORMATION_DATE": raw.date("enceladus_info_date"),
        "OPEN_DATE": raw.date("efdcd121"),
        "SITE_CODE": raw.text("siald121"),
        "CAPITAL_OUSTANDING": raw.amount("capod121", as_type=WIDE_AMOUNT_TYPE),
        "SUPPLEMENTRY_CAPITAL_OUTSTANDING": raw.amount(
            "scpod121", as_type=WIDE_AMOUNT_TYPE
        ),
        "BALANCE_DUE": raw.amount("baldd121", as_type=WIDE_AMOUNT_TYPE),
        "INTEREST_OUSTANDING": raw.amount("intod121", as_type=WIDE_AMOUNT_TYPE),
        "SUPPLEMENTARY_INTEREST_OUTSTANDING": raw.amount(
            "sinod121", as_type=WIDE_AMOUNT_TYPE
        ),
        "EXPIRY_DATE": raw.date("dtlid121"),
        "PRE_PAYMENT_AMOUNT": F.lit(None).cast(WIDE_AMOUNT_TYPE),
        "PRODUCT_CODE": F.lit(LOAN_PRODUCT),
        "PRODUCT_SUB_STATUS": F.lit(None).cast("string"),
    }
    return _alias_columns(layout)


@cache
def _narrow_layout(raw: ExtractFields) -> Mapping[str, Column]:
    amounts = _alias_columns(
        {name: raw.plain_amount(field) for name, field in _AMOUNT_SOURCE_FIELDS.items()}
    )
    return MappingProxyType({**_current_layout(raw), **amounts})


@cache
def _legacy_layout(raw: ExtractFields) -> Mapping[str, Column]:
    layout = {
        "FINANCE_TYPE": raw.text("fintd121"),
        "FLEXI_LOAN_FLAG": raw.text("flind121"),
        "ACCOUNT_BALANCE": raw.amount(*LEGACY_BALANCE_FIELDS, as_type=AMOUNT_TYPE),
        "ACCOUNT_NUMBER": account_number(raw.text("acnod121"), LEGACY_ACCOUNT_WIDTH),
        "SOURCE_ACCOUNT_STATUS_CODE": raw.text("acstd121"),
        "SOURCE_ACCOUNT_TYPE_CODE": raw.text("actpd121"),
        "CLOSED_DATE": F.when(
            raw.has_status(LEGACY_CLOSED_STATUSES), raw.date("dtscd121")
        ),
        "CUSTOMER_KEY": customer_key(raw.text("clcad121"), raw.text("clcnd121")),
        "INFORMATION_DATE": raw.date("enceladus_info_date"),
        "OPEN_DATE": raw.date("efdcd121"),
        "SITE_CODE": raw.text("siald121"),
        "INITIAL_INTEREST": raw.amount("capod121", as_type=AMOUNT_TYPE),
        "SUPPL_CAPITAL_OUTSTANDING": raw.amount("scpod121", as_type=AMOUNT_TYPE),
        "BALANCE_DUE": raw.amount("baldd121", as_type=AMOUNT_TYPE),
        "CONTRACT_TERM_CLOSE_DATE": raw.date("dtlid121"),
    }
    return _alias_columns(layout)


def _project(
    extract: DataFrame, keep: Sequence[str], layout: Mapping[str, Column]
) -> DataFrame:
    require_columns(extract, keep, "the loan extract")
    return extract.select(*keep, *layout.values())


def conform(extract: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the extract columns named in ``keep``, followed by the current layout."""
    return _project(extract, keep, current_layout(extract))


def conform_narrow(extract: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Like ``conform``, but keep amounts in their source types, which are cheaper to shuffle."""
    return _project(
        extract, keep, _narrow_layout(ExtractFields.of(extract, CURRENT_FIELDS))
    )


def widen_amounts(df: DataFrame) -> DataFrame:
    """Cast the amounts from ``conform_narrow`` to their conformed types.

    The balance is recomputed from its components, so it does not need to be shuffled.
    """
    amounts = {name: F.col(name) for name in _AMOUNT_SOURCE_FIELDS}
    amounts[BALANCE] = reduce(add, amounts.values())
    return df.withColumns(
        {n: value.try_cast(CONFORMED_TYPES[n]) for n, value in amounts.items()}
    )


def conform_legacy(extract: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the extract columns named in ``keep``, followed by the legacy layout."""
    return _project(extract, keep, legacy_layout(extract))


def conform_records(extract: DataFrame) -> DataFrame:
    """Return conformed rows with their publication metadata: the *records* used by history jobs."""
    return conform(extract, keep=PUBLICATION_COLUMNS)
