"""Match records that lack a valid account number to known accounts.

A loan's customer, opening date and expiry date are stable across batches and rarely all shared by
two loans, so they serve as a composite join key. Numbered records are aggregated to one row per
key before the join, which avoids comparing records pairwise.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.columns import ACCOUNT, BATCH, CUSTOMER, EXPIRY_DATE, OPEN_DATE, RECORD_ID
from loanloom.functions.keys import PLACEHOLDER_NUMBERS, is_valid_account_number
from loanloom.functions.money import zero_if_null
from loanloom.operators.joins import left_join

_MATCH_KEYS = [CUSTOMER, OPEN_DATE, EXPIRY_DATE]


def suggest_accounts(
    accepted: DataFrame, placeholders: Sequence[str] = PLACEHOLDER_NUMBERS
) -> DataFrame:
    """Suggest an account for each distinct record with a null or placeholder account number.

    ``candidates`` counts the matching accounts. ``suggested_account`` is null unless exactly one
    account matches.
    """
    is_unnumbered = ~is_valid_account_number(F.col(ACCOUNT), placeholders)
    id_columns = [RECORD_ID, ACCOUNT, BATCH]
    unnumbered = accepted.where(is_unnumbered).select(*id_columns, *_MATCH_KEYS)
    account_lookup = (
        accepted.where(~is_unnumbered)
        .select(*_MATCH_KEYS, ACCOUNT)
        .distinct()
        .groupBy(_MATCH_KEYS)
        .agg(F.count("*").alias("candidates"), F.min(ACCOUNT).alias("least_account"))
    )
    return (
        left_join(unnumbered, account_lookup, _MATCH_KEYS, unique=True)
        .select(
            *id_columns,
            zero_if_null("candidates").alias("candidates"),
            F.when(F.col("candidates") == 1, F.col("least_account")).alias(
                "suggested_account"
            ),
        )
        .distinct()
    )
