"""Entity resolution for inconsistently spelled or truncated customer keys.

Name codes are short, so codes that differ by one letter usually belong to different people. Keys
are therefore never compared all-to-all, and are merged under only three rules:

* *spelling*: the keys are equal after normalising case, accents, punctuation and whitespace;
* *only fit*: a key has one invalid character, such as a tab, that replaces a letter or causes the
  last letter to be truncated, and exactly one clean key matches the remaining characters;
* *shared account*: both keys appear on records of the same valid account, their sequence numbers
  are equal, and the names are at edit distance 1 or one is a prefix of the other.
"""

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.columns import ACCOUNT, CUSTOMER
from loanloom.functions.keys import (
    NAME_WIDTH,
    SEQUENCE_WIDTH,
    is_valid_account_number,
    strip_leading_zeros,
)
from loanloom.operators.graphs import connected_components, replace_by_root
from loanloom.operators.joins import left_join
from loanloom.runtime.workspace import materialize

# Maps accented uppercase letters in the Unicode Latin blocks to their ASCII base letters.
_ACCENT_FOLDING_MAP = {
    letter: base
    for letter in map(chr, range(0xC0, 0x250))
    if (base := unicodedata.normalize("NFD", letter)[0]).isascii() and letter.isupper()
}
_MIN_FUZZY_NAME_LENGTH = 4
_WILDCARD_CHAR = "?"


def _normalise_name(key: Column) -> Column:
    name = F.upper(F.rtrim(F.substring(key, 1, NAME_WIDTH)))
    return F.translate(
        name, "".join(_ACCENT_FOLDING_MAP), "".join(_ACCENT_FOLDING_MAP.values())
    )


def normalise_customer_key(key: Column) -> Column:
    """Return the normalised ``name`` and ``sequence``, or null if the name has no alphanumerics."""
    name = F.regexp_replace(_normalise_name(key), r"[^\p{L}\p{N}]", "")
    sequence = strip_leading_zeros(
        F.trim(F.substring(key, NAME_WIDTH + 1, SEQUENCE_WIDTH))
    )
    return F.when(name != "", F.struct(name.alias("name"), sequence.alias("sequence")))


def _single_char_variants(name: Column, replacement: str) -> Column:
    positions = F.sequence(F.lit(1), F.length(name))
    return F.transform(
        positions, lambda pos: F.overlay(name, F.lit(replacement), pos, 1)
    )


def _find_unique_wildcard_matches(keys: DataFrame) -> DataFrame:
    """Map each key with one invalid character (``spelling``) to its only clean match (``fit``)."""
    name, spelling = F.col("name"), F.col("spelling")
    keys = keys.select(spelling, _normalise_name(F.col(CUSTOMER)).alias("name"))
    letters = F.regexp_replace(name, "[^A-Z]", "")
    num_invalid = F.length(name) - F.length(letters)
    truncated = F.when(
        F.length(name) == NAME_WIDTH, F.concat(letters, F.lit(_WILDCARD_CHAR))
    )
    search_patterns = F.array(
        letters, F.regexp_replace(name, "[^A-Z]", _WILDCARD_CHAR), truncated
    )

    def explode_patterns(
        df: DataFrame, patterns: Column, spelling_alias: str
    ) -> DataFrame:
        pattern = F.explode(patterns).alias("pattern")
        return df.select(spelling.alias(spelling_alias), "spelling.sequence", pattern)

    malformed_keys = keys.where(
        (num_invalid == 1) & (F.length(letters) > _MIN_FUZZY_NAME_LENGTH)
    )
    variants = F.array_append(_single_char_variants(name, _WILDCARD_CHAR), name)
    return (
        explode_patterns(malformed_keys, search_patterns, "spelling")
        .join(
            explode_patterns(keys.where(num_invalid == 0), variants, "fit"),
            ["sequence", "pattern"],
        )
        .groupBy(spelling)
        .agg(F.min("fit").alias("fit"), F.max("fit").alias("last_fit"))
        .where(F.col("fit") == F.col("last_fit"))
        .drop("last_fit")
    )


def _find_spelling_variants(records: DataFrame) -> DataFrame:
    """Find pairs of similar spellings on the same account, including in restated records.

    Similar names share a prefix or are equal after deleting at most one character from each. These
    variants serve as blocking keys (``trace``): within an account, each spelling is compared only
    with the smallest spelling in each of its blocks.
    """
    holders = (
        records.where(is_valid_account_number(F.col(ACCOUNT)))
        .select(ACCOUNT, CUSTOMER)
        .distinct()
    )
    shared_accounts = holders.groupBy(ACCOUNT).count().where(F.col("count") > 1)
    normalised = holders.join(shared_accounts, ACCOUNT, "left_semi").select(
        ACCOUNT, normalise_customer_key(F.col(CUSTOMER)).alias("spelling")
    )
    name = F.col("spelling.name")
    min_name = F.col("least.name")
    prefix = F.left(name, F.lit(_MIN_FUZZY_NAME_LENGTH))
    blocking_key = F.explode(
        F.array_union(F.array(name, prefix), _single_char_variants(name, ""))
    )
    # Materialize so that Spark does not push this filter down and normalise every record's key.
    candidates = (
        materialize(normalised, "shared-accounts")
        .where(F.length(name) >= _MIN_FUZZY_NAME_LENGTH)
        .select(ACCOUNT, "spelling.sequence", blocking_key.alias("trace"), "spelling")
    )
    join_keys = [ACCOUNT, "sequence", "trace"]
    min_spellings = candidates.groupBy(join_keys).agg(F.min("spelling").alias("least"))
    is_similar = (F.levenshtein(name, min_name) == 1) | name.startswith(min_name)
    return (
        candidates.join(min_spellings, join_keys)
        .where(is_similar)
        .select("spelling", "least")
    )


def resolve_customer_identities(records: DataFrame) -> DataFrame:
    """Map each customer key with a non-empty normalised name to the customer's canonical key.

    ``customer_id`` is the customer's most frequent key, or the smallest on a tie. ``keys`` counts
    the customer's keys, and ``matched_by`` is "self", "spelling", "only_fit" or "shared_account".
    """
    counts = records.groupBy(CUSTOMER).agg(F.count("*").alias("row_count"))
    normalised = materialize(
        counts.withColumn("spelling", normalise_customer_key(F.col(CUSTOMER))), "keys"
    )
    normalised = normalised.dropna()
    wildcard_matches = materialize(_find_unique_wildcard_matches(normalised), "fits")
    roots = connected_components(
        _find_spelling_variants(records).union(wildcard_matches)
    )
    with_matches = left_join(normalised, wildcard_matches, ["spelling"], unique=True)
    resolved_keys = materialize(
        replace_by_root(
            with_matches.withColumn("identity", F.col("spelling")), "identity", roots
        ),
        "identities",
    )
    identities = resolved_keys.groupBy("identity").agg(
        F.min(F.struct(-F.col("row_count"), CUSTOMER, "spelling", "fit")).alias("main"),
        F.count("*").alias("keys"),
    )
    canonical = F.col("main")
    matched_by = (
        F.when(F.col(CUSTOMER) == canonical[CUSTOMER], "self")
        .when(F.col("spelling") == canonical["spelling"], "spelling")
        .when(
            F.coalesce("fit", "spelling") == F.coalesce("main.fit", "main.spelling"),
            "only_fit",
        )
        .otherwise("shared_account")
    )
    return left_join(resolved_keys, identities, ["identity"], unique=True).select(
        CUSTOMER,
        canonical[CUSTOMER].alias("customer_id"),
        matched_by.alias("matched_by"),
        "keys",
        "row_count",
    )
