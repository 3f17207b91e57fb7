"""Tests for customer identity resolution and unnumbered record linkage. The names are synthetic."""

from itertools import combinations
from random import Random
from string import ascii_uppercase

from loanloom.linkage.identity import resolve_customer_identities
from loanloom.linkage.unnumbered import suggest_accounts
from tests.rows import FEB, JAN, MAR, padded, record, records, to_sorted_tuples


def test_keys_are_merged_only_on_spelling_or_shared_account(spark):
    def build_history(account, *names):
        return [
            record(account, batch, clcad121=name)
            for batch, name in zip((JAN, FEB, MAR), names)
        ]

    placeholder_rows = [
        record("99999999999", JAN, clcad121=name) for name in ("ONE", "TWO", "PARKER")
    ]
    loans_df = records(
        spark,
        *build_history("1", "OBRIEN", "OBRIEN", "OBRIEN"),
        *build_history("2", "o'brien"),
        *build_history("3", "\tÓBRIEN", "OBRIAN"),
        *build_history("4", "OBRIEL"),
        *build_history("5", "SELLER", "BUYER"),
        *build_history("6", "", None),
        record("7", clcad121="OBRIEN", clcnd121="2"),
        *placeholder_rows,
        record("99999999999", FEB, clcad121="BARKER"),
    )
    identities = to_sorted_tuples(
        resolve_customer_identities(loans_df),
        "CIF_CUSTOMER_KEY",
        "customer_id",
        "matched_by",
    )
    assert [row for row in identities if row[2] != "self"] == [
        ("\tÓBRIEN001", "OBRIEN 001", "spelling"),
        ("OBRIAN 001", "OBRIEN 001", "shared_account"),
        ("o'brien001", "OBRIEN 001", "spelling"),
    ]
    assert len(identities) == 12


def test_matches_names_with_injected_truncations_tabs_and_typos(spark):
    rng, rows, customer_by_key = Random(1), [], {}

    def add_record(customer, account, name, batch=JAN):
        rows.append(record(account, batch, clcad121=name))
        customer_by_key[f"{name:7.7}001"] = customer

    for n in range(200):
        name = "".join(rng.choices(ascii_uppercase, k=7))
        misspelled_name = (
            name[:3] + ascii_uppercase.replace(name[3], "")[n % 25] + name[4:]
        )
        add_record(n, f"1{n:03d}", name)
        if n % 5 == 0:
            add_record(n, f"1{n:03d}", name[:5], FEB)
        elif n % 5 == 1:
            # Three spellings in one batch; only the last is kept in the snapshot.
            add_record(n, f"1{n:03d}", misspelled_name)
            add_record(n, f"1{n:03d}", name[1:])
        elif n % 5 == 2:
            add_record(n, f"2{n:03d}", f"\t{name[1:]}")
        elif n % 5 == 3:
            add_record(n, f"2{n:03d}", f"\t{name}")
        else:
            add_record(f"namesake of {n}", f"2{n:03d}", misspelled_name)
            add_record(f"either {n}", f"3{n:03d}", f"{name[:3]}\t{name[4:]}")

    def get_linked_pairs(groups):
        return {
            (a, b) for a, b in combinations(sorted(groups), 2) if groups[a] == groups[b]
        }

    matched = to_sorted_tuples(
        resolve_customer_identities(records(spark, *rows)),
        "CIF_CUSTOMER_KEY",
        "customer_id",
    )
    predicted_pairs = get_linked_pairs(dict(matched))
    true_pairs = get_linked_pairs(customer_by_key)
    assert len(predicted_pairs & true_pairs) / len(predicted_pairs) == 1
    assert len(predicted_pairs & true_pairs) / len(true_pairs) >= 0.98


def test_account_is_suggested_only_for_unique_match(spark):
    suspense_record = record("99999999999", MAR, record_id=1)
    loans_df = records(
        spark,
        *(record("1", batch) for batch in (JAN, FEB)),
        *(record(account, clcad121="TWINS") for account in "23"),
        suspense_record,
        suspense_record,
        record(None, MAR, record_id=2, clcad121="TWINS"),
        record("", MAR, record_id=3, dtlid121=None),
    )
    assert to_sorted_tuples(
        suggest_accounts(loans_df), "record_id", "candidates", "suggested_account"
    ) == [
        (1, 1, padded("1")),
        (2, 2, None),
        (3, 0, None),
    ]
