"""Record-level checks for parse failures, rule violations, changed terms and key collisions."""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanloom.columns import (
    ACCOUNT,
    BALANCE,
    BATCH,
    CLOSED_DATE,
    CUSTOMER,
    EXPIRY_DATE,
    FINANCE_TYPE,
    OPEN_DATE,
    RECORD_ID,
    TYPE_CODE,
    require_columns,
)
from loanloom.functions import keys
from loanloom.functions.parsing import parse_amount, parse_date, parse_integer
from loanloom.functions.status import CLOSED, LIVE, has_closed_status, in_state
from loanloom.operators.conform import BALANCE_FIELDS, DATE_FIELDS
from loanloom.operators.snapshots import history_window, snapshots

_PARSERS = {
    "fintd121": parse_integer,
    **dict.fromkeys(BALANCE_FIELDS, parse_amount),
    **dict.fromkeys(DATE_FIELDS, parse_date),
}


def _is_unparseable(field: str) -> Column:
    return F.col(field).isNotNull() & _PARSERS[field](F.col(field)).isNull()


def records_with_unparseable_values(text_extract: DataFrame) -> DataFrame:
    """Return the distinct full records in which conforming would silently null out a value."""
    require_columns(text_extract, [RECORD_ID, *_PARSERS], "the text extract")
    return text_extract.where(reduce(or_, map(_is_unparseable, _PARSERS))).distinct()


def unparseable_values(records: DataFrame) -> DataFrame:
    """Return one row per record and field whose value is non-null but cannot be parsed."""
    failures = (
        F.when(_is_unparseable(field), F.col(field)).alias(field) for field in _PARSERS
    )
    return (
        records.select(RECORD_ID, *failures)
        .unpivot(RECORD_ID, list(_PARSERS), "field", "raw_value")
        .dropna(subset=["raw_value"])
        .withColumn(
            "reason", F.when(F.trim("raw_value") == "", "blank").otherwise("unreadable")
        )
    )


def standard_rules() -> dict[str, Column]:
    """Map rule names to violation predicates on conformed loans. A null result is no violation."""
    account = F.col(ACCOUNT)
    open_date = F.col(OPEN_DATE)
    closed_date = F.col(CLOSED_DATE)
    return {
        "no_account_number": account.isNull() | (account == "0" * keys.ACCOUNT_WIDTH),
        "no_customer_key": ~keys.is_valid_customer_key(F.col(CUSTOMER)),
        "no_balance": F.col(BALANCE).isNull(),
        "closed_without_date": has_closed_status() & closed_date.isNull(),
        "closed_before_open": closed_date < open_date,
        "closed_after_batch": closed_date > F.col(BATCH),
        "opens_after_batch": open_date > F.col(BATCH),
        "expires_before_open": F.col(EXPIRY_DATE) < open_date,
    }


def find_rule_violations(loans: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Return one row per record and violated rule, deduplicating re-sent records."""
    violations = F.array(
        *(F.when(predicate, name) for name, predicate in rules.items())
    )
    return (
        loans.where(reduce(or_, rules.values()))
        .select(RECORD_ID, F.explode(violations).alias("rule"), ACCOUNT, BATCH)
        .dropna(subset=["rule"])
        .distinct()
    )


def changed_terms(records: DataFrame) -> DataFrame:
    """Return each change to an opened loan's open date, finance type or account type.

    These fields should be immutable once a loan is opened. A missing value does not count as a
    change: the next value is compared with the last non-null one.
    """
    terms = {
        OPEN_DATE: F.col(OPEN_DATE),
        FINANCE_TYPE: F.nullif(FINANCE_TYPE, F.lit(0)),
        TYPE_CODE: F.col(TYPE_CODE),
    }
    prior_window = history_window().rowsBetween(Window.unboundedPreceding, -1)
    snapshots_df = snapshots(
        records, *(value.alias(name) for name, value in terms.items())
    )
    comparisons = (
        F.struct(
            F.lit(name).alias("field"),
            F.last(name, ignorenulls=True)
            .over(prior_window)
            .cast("string")
            .alias("old_value"),
            F.col(name).cast("string").alias("new_value"),
        )
        for name in terms
    )
    return (
        snapshots_df.where(in_state(LIVE, CLOSED))
        .withColumn("comparisons", F.array(*comparisons))
        .select(ACCOUNT, BATCH, RECORD_ID, F.inline("comparisons"))
        .where(F.col("old_value") != F.col("new_value"))
    )


def find_key_collisions(extract: DataFrame) -> DataFrame:
    """Find conformed keys shared by multiple raw values, flagging whether any was truncated."""
    number, name, sequence = (
        F.col(f).cast("string") for f in ("acnod121", "clcad121", "clcnd121")
    )

    def build_variant(kind: str, key: Column, was_cut: Column) -> Column:
        return F.struct(
            F.lit(kind).alias("key_kind"), key.alias("key_value"), was_cut.alias("cut")
        )

    def build_account_variant(kind: str, width: int) -> Column:
        return build_variant(
            kind, keys.account_number(number, width), F.length(number) > width
        )

    def count_by_raw_value(fields: list[str], *variants: Column) -> DataFrame:
        raw_values = extract.dropna(subset=fields).groupBy(*fields).count()
        return raw_values.select("count", F.inline(F.array(*variants)))

    name_too_long = F.length(F.ltrim(name)) > keys.NAME_WIDTH
    seq_too_long = F.length(F.ltrim(sequence)) > keys.SEQUENCE_WIDTH
    accounts = count_by_raw_value(
        ["acnod121"],
        build_account_variant("account", keys.ACCOUNT_WIDTH),
        build_account_variant("legacy_account", keys.LEGACY_ACCOUNT_WIDTH),
    )
    customers = count_by_raw_value(
        ["clcad121", "clcnd121"],
        build_variant(
            "customer", keys.customer_key(name, sequence), name_too_long | seq_too_long
        ),
    )
    return (
        accounts.unionByName(customers)
        .groupBy("key_kind", "key_value")
        .agg(
            F.count("*").alias("raw_variants"),
            F.sum("count").alias("row_count"),
            F.bool_or("cut").alias("was_cut"),
        )
        .where(F.col("raw_variants") > 1)
    )
