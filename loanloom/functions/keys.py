"""Fixed-width account and customer keys used in the report schemas."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Key widths in characters. Padding truncates longer values, keeping the leading characters.
ACCOUNT_WIDTH = 25
LEGACY_ACCOUNT_WIDTH = 16
NAME_WIDTH = 7
SEQUENCE_WIDTH = 3

# Account numbers that do not identify a loan: empty or zero, and the suspense account.
PLACEHOLDER_NUMBERS = ("0", "99999999999")

KEY_HASH = "_key_hash"


def account_number(raw: Column, width: int = ACCOUNT_WIDTH) -> Column:
    """Left-pad the account number with zeros, without trimming it first."""
    return F.lpad(raw, width, "0")


def customer_key(name_code: Column, sequence: Column) -> Column:
    """Concatenate the space-padded name code and the zero-padded sequence number."""
    name_part = F.rpad(F.ltrim(name_code), NAME_WIDTH, " ")
    sequence_part = F.lpad(F.ltrim(sequence), SEQUENCE_WIDTH, "0")
    return F.concat(name_part, sequence_part)


def is_valid_account_number(
    account: Column, placeholders: Sequence[str] = PLACEHOLDER_NUMBERS
) -> Column:
    """Return whether a conformed account number is non-null and not a placeholder. Never null."""
    padded_placeholders = [number.rjust(ACCOUNT_WIDTH, "0") for number in placeholders]
    return account.isNotNull() & ~account.isin(padded_placeholders)


def is_valid_customer_key(key: Column) -> Column:
    """Return whether a customer key is non-null and has a non-blank name code. Never null."""
    return key.isNotNull() & ~key.startswith(" " * NAME_WIDTH)


def strip_leading_zeros(account: Column) -> Column:
    """Remove the zero padding from an account number."""
    return F.ltrim(account, F.lit("0"))


def key_hash(keys: Sequence[str]) -> Column:
    """Return a hash to use as the leading key in a group-by, join or window partition.

    Spark speeds up sorts by comparing an eight-byte prefix of the first key. For padded account
    numbers that prefix is all zeros, so every comparison would otherwise have to fetch both rows.
    """
    return F.xxhash64(*keys)
