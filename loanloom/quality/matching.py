"""Join quality checks for the master and lookup tables. Matches are counted without fan-out."""

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.columns import ACCOUNT, BALANCE, BATCH, FINANCE_TYPE, RECORD_ID, SITE
from loanloom.functions.money import TOTAL_TYPE, total
from loanloom.operators.lookups import (
    REPORT_ROWS,
    SHORT_NAMES,
    Lookup,
    LookupTable,
    Tables,
    matches_in,
    with_match_counts,
)
from loanloom.runtime.workspace import materialize

_KEY_COLUMNS = ("key_1", "key_2", "key_3")


def find_fanout_loans(accepted: DataFrame, tables: Tables) -> DataFrame:
    """Find records that produce multiple report rows, with match counts and overstated balance."""
    id_columns = [RECORD_ID, ACCOUNT, BATCH]
    overstated_balance = F.col(BALANCE) * (F.col(REPORT_ROWS) - 1)
    return (
        with_match_counts(accepted, tables, [*id_columns, BALANCE])
        .where(F.col(REPORT_ROWS) > 1)
        .select(
            *id_columns,
            *map(matches_in, tables),
            REPORT_ROWS,
            overstated_balance.cast(TOTAL_TYPE).alias("overstated_balance"),
        )
        .distinct()
    )


def match_coverage(accepted: DataFrame, tables: Tables) -> DataFrame:
    """Count the loans with a match in each table, and in all tables, per batch and site."""
    has_match = {
        SHORT_NAMES[lookup]: F.col(matches_in(lookup)) > 0 for lookup in tables
    }
    has_match["all"] = reduce(and_, has_match.values())
    return (
        with_match_counts(accepted, tables, [BATCH, SITE])
        .groupBy(BATCH, SITE)
        .agg(
            F.count("*").alias("accepted_rows"),
            *(
                F.count_if(condition).alias(f"with_{name}")
                for name, condition in has_match.items()
            ),
        )
    )


def missing_codes(accepted: DataFrame, tables: Tables) -> DataFrame:
    """Find loan codes missing from a lookup, with the rows, accounts and balance affected."""

    def unmatched_key(lookup: Lookup) -> Column:
        finance_type = (
            F.col(FINANCE_TYPE) if FINANCE_TYPE in lookup.loan_keys else F.lit(None)
        )
        key = F.struct(
            F.lit(lookup.name).alias("lookup_name"),
            F.col(lookup.loan_keys[0]).alias("code"),
            finance_type.cast("int").alias("finance_type"),
        )
        return F.when(F.col(matches_in(lookup)) == 0, key)

    return (
        with_match_counts(accepted, tables, [ACCOUNT, BATCH, BALANCE])
        .select(ACCOUNT, BATCH, BALANCE, F.inline(F.array(*map(unmatched_key, tables))))
        .dropna(subset=["lookup_name"])
        .groupBy("lookup_name", "code", "finance_type")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct(ACCOUNT).alias("accounts"),
            F.min(BATCH).alias("first_seen"),
            F.max(BATCH).alias("last_seen"),
            total(BALANCE).alias("balance_total"),
        )
    )


def _lookup_key_columns(lookup: Lookup) -> list[Column]:
    """Return the table name and join key columns in a schema common to all lookups."""
    key = F.array(*(F.col(name).cast("string") for name in lookup.loan_keys))
    key_columns = (
        F.get(key, index).alias(name) for index, name in enumerate(_KEY_COLUMNS)
    )
    return [F.lit(lookup.name).alias("table_name"), *key_columns]


def find_unused_entries(loans: DataFrame, tables: Tables) -> DataFrame:
    """Find lookup keys that match no loan, with the number of entries per key.

    ``reason`` is "unusable_key" if part of the key is empty or unparseable, else "no_loans".
    """
    join_keys = dict.fromkeys(name for lookup in tables for name in lookup.loan_keys)
    used_codes = materialize(loans.select(*join_keys).distinct(), "codes-in-use")

    def find_unmatched(table: LookupTable) -> DataFrame:
        keys = table.lookup.loan_keys
        reason = F.when(reduce(or_, map(F.isnull, keys)), "unusable_key").otherwise(
            "no_loans"
        )
        unmatched = table.entries.join(used_codes, keys, "left_anti")
        return unmatched.select(
            *_lookup_key_columns(table.lookup), reason.alias("reason")
        )

    return (
        reduce(DataFrame.unionByName, map(find_unmatched, tables.values()))
        .groupBy("table_name", *_KEY_COLUMNS, "reason")
        .agg(F.count("*").alias("row_count"))
    )


def _keyed_payloads(table: LookupTable) -> DataFrame:
    lookup = table.lookup
    payload = F.array(*(F.col(name).cast("string") for name in lookup.payload))
    valid_entries = table.entries.dropna(subset=lookup.loan_keys)
    return valid_entries.select(*_lookup_key_columns(lookup), payload.alias("payload"))


def repeated_keys(tables: Tables) -> DataFrame:
    """Find duplicate keys in each table. More than one distinct payload indicates a conflict."""
    return (
        reduce(DataFrame.unionByName, map(_keyed_payloads, tables.values()))
        .groupBy("table_name", *_KEY_COLUMNS)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("payload").alias("payload_variants"),
        )
        .where(F.col("row_count") > 1)
    )
