"""Impact analysis for replacing a current lookup with a candidate lookup file.

Loans are aggregated by key once. Each file's impact is then derived from its own entries and the
current lookup's totals, so the cost does not scale with files times loans.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.columns import FINANCE_TYPE
from loanloom.functions.parsing import parse_integer
from loanloom.operators.lookups import Lookup, Tables
from loanloom.runtime.workspace import materialize
from loanloom.sources.lookup_files import (
    KEY_COLUMNS,
    check_headers,
    load_entries,
    per_lookup,
)

_ENTRY_KEY = ["lookup_name", "key"]


def _key(lookup: Lookup) -> Column:
    return F.array(*(F.col(name).cast("string") for name in lookup.loan_keys))


def _summarise(entries: DataFrame, prefix: str, *group_cols: str) -> DataFrame:
    """Return the entry count and distinct payloads (including null) for each fully non-null key."""
    return (
        entries.where(F.forall("key", F.isnotnull))
        .groupBy(*group_cols, *_ENTRY_KEY)
        .agg(
            F.count("*").alias(f"{prefix}_entries"),
            F.sort_array(F.collect_set(F.struct("payload"))).alias(
                f"{prefix}_payloads"
            ),
        )
    )


def _current_entries(tables: Tables) -> DataFrame:
    entries = (
        table.entries.select(
            F.lit(lookup.name).alias("lookup_name"),
            _key(lookup).alias("key"),
            F.col(lookup.payload[0]).alias("payload"),
        )
        for lookup, table in tables.items()
    )
    return _summarise(reduce(DataFrame.unionByName, entries), "old")


def _candidate_entries(files: DataFrame) -> DataFrame:
    keys = {loan_key: F.col(name) for loan_key, name in KEY_COLUMNS.items()}
    keys[FINANCE_TYPE] = parse_integer(keys[FINANCE_TYPE])
    entries = load_entries(files).withColumns(keys).withColumn("key", per_lookup(_key))
    return _summarise(entries, "new", "file_id")


def _loans_per_key(accepted: DataFrame, tables: Tables) -> DataFrame:
    key_cols = dict.fromkeys(name for lookup in tables for name in lookup.loan_keys)
    keys = F.create_map(
        *(expr for lookup in tables for expr in (F.lit(lookup.name), _key(lookup)))
    )
    return (
        accepted.groupBy(*key_cols)
        .count()
        .select("count", F.explode(keys).alias(*_ENTRY_KEY))
        .groupBy(*_ENTRY_KEY)
        .agg(F.sum("count").alias("loans"))
    )


def release_impact(accepted: DataFrame, tables: Tables, files: DataFrame) -> DataFrame:
    """Count gained, lost and changed loan matches per usable file, plus rows before and after."""
    used_keys = _loans_per_key(accepted, tables).join(
        _current_entries(tables), _ENTRY_KEY, "left"
    )
    used_keys = materialize(used_keys, "keys-in-use")
    loan_count = F.col("loans")
    matched_before = F.col("old_entries").isNotNull()
    current_totals = used_keys.groupBy("lookup_name").agg(
        F.sum(loan_count).alias("all_loans"),
        F.sum(F.when(matched_before, loan_count)).alias("matched"),
        F.sum(loan_count * F.coalesce("old_entries", F.lit(1))).alias("rows_before"),
    )
    payloads_differ = F.col("old_payloads") != F.col("new_payloads")
    candidate_totals = (
        _candidate_entries(files)
        .join(used_keys, _ENTRY_KEY)
        .groupBy("file_id")
        .agg(
            F.sum(F.when(~matched_before, loan_count)).alias("gained_rows"),
            F.sum(F.when(matched_before, loan_count)).alias("still_matched"),
            F.sum(F.when(payloads_differ, loan_count)).alias("changed_rows"),
            F.sum(loan_count * (F.col("new_entries") - 1)).alias("extra_rows"),
        )
    )
    return (
        check_headers(files)
        .where("usable")
        .join(current_totals, "lookup_name", "left")
        .join(candidate_totals, "file_id", "left")
        .fillna(0)
        .select(
            "file_id",
            "lookup_name",
            "gained_rows",
            (F.col("matched") - F.col("still_matched")).alias("lost_rows"),
            "changed_rows",
            "rows_before",
            (F.col("all_loans") + F.col("extra_rows")).alias("rows_after"),
        )
    )
