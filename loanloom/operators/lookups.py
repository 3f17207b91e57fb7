"""Definitions of the account master and code lookups, and their joins to loans."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import mul

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.columns import (
    ACCOUNT,
    BALANCE,
    BATCH,
    CUSTOMER,
    FINANCE_TYPE,
    OPEN_DATE,
    PRODUCT,
    STATUS,
    TYPE_CODE,
    quoted,
    find_duplicate_names,
    require_columns,
)
from loanloom.errors import InputError
from loanloom.functions.money import zero_if_null
from loanloom.functions.parsing import parse_integer
from loanloom.operators.joins import left_join
from loanloom.runtime.sizes import fits_broadcast
from loanloom.runtime.workspace import materialize

# Manually maintained code tables are a few kilobytes. Above this limit, use a shuffle join.
CODE_TABLE_BROADCAST_BYTES = 16 * 1024 * 1024
# These columns vary across the many loans that share a placeholder account or a code.
_SALT_COLUMNS = (BATCH, CUSTOMER, OPEN_DATE, BALANCE)


@dataclass(frozen=True, eq=False)
class Lookup:
    """Specification for joining a table to loans. Non-key columns are payload for the report.

    Attributes:
        name: The table's name.
        keys: Mapping from each join key in the table to the corresponding loan column.
        payload: The payload columns that checks and summaries expect; a table may have others.
        withheld: Columns excluded from the report.
        also_required: Required columns in addition to the join keys.
        integer_key: A key that is compared as a number, so that " 03" matches 3.
        hand_kept: Whether this is a small all-string code table that treats empty strings as null.
    """

    name: str
    keys: Mapping[str, str]
    payload: tuple[str, ...]
    withheld: tuple[str, ...] = ("source", "fintd121")
    also_required: tuple[str, ...] = ()
    integer_key: str | None = None
    hand_kept: bool = True

    @property
    def required(self) -> tuple[str, ...]:
        return (*self.keys, *self.also_required)

    @property
    def loan_keys(self) -> list[str]:
        return list(self.keys.values())

    def bind(self, table: DataFrame) -> "LookupTable":
        """Validate ``table`` and prepare it for joining. Column names are case-insensitive."""
        require_columns(table, self.required, self.name)
        excluded_columns = {*self.keys, *self.withheld}
        payload = [
            name for name in table.columns if name.lower() not in excluded_columns
        ]
        entries = table.select(
            *(self._key(name).alias(loan_key) for name, loan_key in self.keys.items()),
            *(self._value(name).alias(name) for name in payload),
        )
        return LookupTable(self, entries, payload)

    def _value(self, name: str) -> Column:
        value = F.col(quoted(name))
        return F.nullif(value.cast("string"), F.lit("")) if self.hand_kept else value

    def _key(self, name: str) -> Column:
        text = self._value(name).cast("string")
        return parse_integer(text) if name == self.integer_key else text


@dataclass(frozen=True, eq=False)
class LookupTable:
    """A lookup bound to its data: join keys aliased to the loan column names, then the payload."""

    lookup: Lookup
    entries: DataFrame
    payload: list[str]

    @property
    def _broadcast_limit(self) -> int | None:
        return CODE_TABLE_BROADCAST_BYTES if self.lookup.hand_kept else None

    def _join(
        self, loans: DataFrame, right: DataFrame, unique: bool = False
    ) -> DataFrame:
        salt = _SALT_COLUMNS if set(_SALT_COLUMNS) <= set(loans.columns) else ()
        return left_join(
            loans, right, self.lookup.loan_keys, self._broadcast_limit, unique, salt
        )

    def _key_counts(self, count_column: str) -> DataFrame:
        return self.entries.groupBy(*self.lookup.loan_keys).agg(
            F.count("*").alias(count_column)
        )

    def attach(self, loans: DataFrame) -> DataFrame:
        """Left join the payload to loans, one row per match. Unmatched loans get a null payload."""
        duplicates = find_duplicate_names([*loans.columns, *self.payload])
        if duplicates:
            raise InputError(
                f"{self.lookup.name} would repeat the columns: {', '.join(duplicates)}"
            )
        return self._join(loans, self.entries)

    def count_matches(self, loans: DataFrame, count_column: str) -> DataFrame:
        """Return one row per loan with its number of matching lookup entries."""
        with_counts = self._join(loans, self._key_counts(count_column), unique=True)
        return with_counts.withColumn(count_column, zero_if_null(count_column))

    def count_repeats(self, loans: DataFrame, count_column: str) -> DataFrame:
        """Return one row per loan with its match count if greater than one, otherwise null.

        Duplicate keys are rare. For a large table, materializing them reveals their actual size,
        which may allow a broadcast join where the full table would require shuffling the loans.
        """
        duplicate_keys = self._key_counts(count_column).where(F.col(count_column) > 1)
        if not fits_broadcast(duplicate_keys, self._broadcast_limit):
            duplicate_keys = materialize(duplicate_keys, "repeated-keys")
        return self._join(loans, duplicate_keys, unique=True)

    def unambiguous(self) -> "LookupTable":
        """Deduplicate the table to one entry per key, replacing conflicting values with null."""

        def unique_value_or_null(name: str) -> Column:
            min_value = F.min(quoted(name))
            max_value = F.max(quoted(name))
            return F.when(min_value == max_value, min_value).alias(name)

        keys = self.lookup.loan_keys
        entries = self.entries.groupBy(*keys).agg(
            F.count("*"), *map(unique_value_or_null, self.payload)
        )
        return replace(self, entries=entries.select(*keys, *map(quoted, self.payload)))


MASTER = Lookup(
    "account_master",
    keys={"dm9_account_number": ACCOUNT},
    payload=("dm9_status", "dm9_status_date", "dm9_prior_account", "dm9_note"),
    hand_kept=False,
)
ACCOUNT_STATUS = Lookup(
    "account_status_lookup",
    keys={"source_account_status_code": STATUS},
    payload=("account_status_code",),
    also_required=("source",),
)
ACCOUNT_TYPE = Lookup(
    "source_account_type_lookup",
    keys={"source_account_type_code": TYPE_CODE, "finance_type": FINANCE_TYPE},
    payload=("source_account_type",),
    integer_key="finance_type",
)
SOURCE_STATUS = Lookup(
    "source_account_status_lookup",
    keys={"source_account_status_code": STATUS},
    payload=("source_account_status",),
)
PRODUCT_CODES = Lookup(
    "product_code_lookup",
    keys={
        "source_account_type_code": TYPE_CODE,
        "fintd121": FINANCE_TYPE,
        "product_code": PRODUCT,
    },
    payload=("product_sub_code",),
    integer_key="fintd121",
)

CODE_LOOKUPS = (ACCOUNT_STATUS, ACCOUNT_TYPE, SOURCE_STATUS, PRODUCT_CODES)
# In report column order. Joining the master first keeps descriptions out of the only shuffle.
REPORT_LOOKUPS = (MASTER, *CODE_LOOKUPS)

# Legacy lookup keys are excluded from the legacy report, whichever table they appear in.
_LEGACY_EXCLUDED_COLUMNS = (
    "source",
    "if_account_status_code",
    "if_account_type_code_source",
    "actpd121",
    "fintd121",
    "flind121",
)
LEGACY_STATUS = Lookup(
    "legacy_account_status_lookup",
    keys={"if_account_status_code": STATUS},
    payload=("account_status_code",),
    withheld=_LEGACY_EXCLUDED_COLUMNS,
    also_required=("account_status_code",),
)
LEGACY_TYPE = Lookup(
    "legacy_type_lookup",
    keys={"if_account_type_code_source": TYPE_CODE},
    payload=("source_account_type",),
    withheld=_LEGACY_EXCLUDED_COLUMNS,
)
# Chained lookup: joins on the canonical status supplied by the legacy status lookup.
LEGACY_STATUS_TEXT = Lookup(
    "legacy_source_status_lookup",
    keys={"if_account_status_code": "account_status_code"},
    payload=("account_status_desc",),
    withheld=_LEGACY_EXCLUDED_COLUMNS,
)
LEGACY_PRODUCT = Lookup(
    "legacy_product_lookup",
    keys={
        "actpd121": TYPE_CODE,
        "fintd121": FINANCE_TYPE,
        "flind121": "FLEXI_LOAN_FLAG",
    },
    payload=("product_code",),
    withheld=_LEGACY_EXCLUDED_COLUMNS,
)
LEGACY_LOOKUPS = (LEGACY_STATUS, LEGACY_TYPE, LEGACY_STATUS_TEXT, LEGACY_PRODUCT)

# Table aliases used in the column names of check outputs.
SHORT_NAMES = {
    MASTER: "master",
    ACCOUNT_STATUS: "status",
    ACCOUNT_TYPE: "type",
    SOURCE_STATUS: "source_status",
    PRODUCT_CODES: "product",
}
REPORT_ROWS = "report_rows"

Tables = Mapping[Lookup, LookupTable]


def enrich(loans: DataFrame, tables: Tables) -> DataFrame:
    """Left join each table's payload in order. Duplicate keys fan out; no loan is dropped."""
    for table in tables.values():
        loans = table.attach(loans)
    return loans


def matches_in(lookup: Lookup) -> str:
    """Return the name of the count column that ``with_match_counts`` adds for ``lookup``."""
    return f"{SHORT_NAMES[lookup]}_matches"


def _prune_columns(loans: DataFrame, tables: Tables, keep: Iterable[str]) -> DataFrame:
    join_keys = (key for lookup in tables for key in lookup.loan_keys)
    return loans.select(*dict.fromkeys([*keep, *join_keys]))


def _report_row_count(tables: Tables) -> Column:
    return reduce(mul, (F.greatest(matches_in(lookup), F.lit(1)) for lookup in tables))


def with_match_counts(
    loans: DataFrame, tables: Tables, keep: Iterable[str]
) -> DataFrame:
    """Return one row per loan with its match count per table and its fan-out as ``report_rows``.

    Loan columns are pruned to the join keys and ``keep``.
    """
    loans = _prune_columns(loans, tables, keep)
    for lookup, table in tables.items():
        loans = table.count_matches(loans, matches_in(lookup))
    return loans.withColumn(REPORT_ROWS, _report_row_count(tables))


def with_report_row_count(
    loans: DataFrame, tables: Tables, keep: Sequence[str]
) -> DataFrame:
    """Return each loan's ``keep`` columns and its fan-out as ``report_rows``.

    Report totals can be weighted by this count instead of duplicating rows.
    """
    loans = _prune_columns(loans, tables, keep)
    for lookup, table in tables.items():
        loans = table.count_repeats(loans, matches_in(lookup))
    return loans.select(*keep, _report_row_count(tables).alias(REPORT_ROWS))
