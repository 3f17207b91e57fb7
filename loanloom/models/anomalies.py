"""Anomaly ranking of records based on their amounts, dates and codes.

Each feature is coarsely binned, usually conditional on the codes that determine its normal range:
a large balance is normal for a truck but not for a motorcycle. The rarer a record's bins are, the
higher it scores (a histogram-based outlier score).
"""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.columns import (
    ACCOUNT,
    BALANCE,
    BATCH,
    CLOSED_DATE,
    DUE,
    FINANCE_TYPE,
    RECORD_ID,
    SITE,
    STATUS,
    TYPE_CODE,
)
from loanloom.functions.months import (
    calendar_months_between,
    months_on_book,
    months_to_expiry,
    term_months,
)
from loanloom.functions.status import has_closed_status
from loanloom.models.features import signed_log_bin, share_of_capital
from loanloom.operators.joins import left_join
from loanloom.operators.lookups import CODE_TABLE_BROADCAST_BYTES
from loanloom.operators.ordering import GROUP_SIZE, with_row_number
from loanloom.runtime.workspace import materialize

# Maps each scored feature to the features that its histogram is conditioned on.
CONTEXTS = {
    "balance": ("closed", "type"),
    "arrears": ("status",),
    "interest": ("closed",),
    "term": ("type",),
    "age": ("closed",),
    "expiry": ("closed",),
    "closing_date": ("closed",),
    "finance_type": ("type",),
    "status": (),
    "type": (),
    "site": (),
}


def _build_feature_bins() -> dict[str, Column]:
    return {
        "closed": has_closed_status(),
        "balance": signed_log_bin(F.col(BALANCE)),
        "arrears": signed_log_bin(F.col(DUE), 0.25),
        "interest": signed_log_bin(100 * share_of_capital()),
        "term": signed_log_bin(term_months()),
        "age": signed_log_bin(months_on_book(), 0.5),
        "expiry": signed_log_bin(months_to_expiry(), 0.5),
        "closing_date": signed_log_bin(
            calendar_months_between(CLOSED_DATE, BATCH), 0.5
        ),
        "finance_type": F.col(FINANCE_TYPE),
        "status": F.col(STATUS),
        "type": F.col(TYPE_CODE),
        "site": F.col(SITE),
    }


def _hash_feature_values(feature: str, cols: Sequence[str]) -> Column:
    """Hash ``feature`` and ``cols`` into one key, with null flags because xxhash64 skips nulls."""
    return F.xxhash64(
        F.lit(feature), *(part for name in cols for part in (F.isnull(name), name))
    )


def _cell(feature: str) -> Column:
    return _hash_feature_values(feature, [*CONTEXTS[feature], feature])


def _compute_surprisal(binned: DataFrame) -> DataFrame:
    """Compute each histogram cell's surprisal as log(max count in its context / its count)."""
    cells = (
        F.struct(
            _hash_feature_values(feature, context).alias("context"),
            _cell(feature).alias("cell"),
        )
        for feature, context in CONTEXTS.items()
    )
    counts = binned.select(F.inline(F.array(*cells))).groupBy("context", "cell").count()
    counts = materialize(counts, "cell-counts")
    max_counts = counts.groupBy("context").agg(F.max("count").alias("commonest"))
    surprisal = F.log(F.col("commonest") / F.col("count")).alias("surprise")
    joined = left_join(counts, max_counts, ["context"], unique=True)
    return materialize(joined.select("cell", surprisal), "cells")


def rank_anomalies(accepted: DataFrame) -> DataFrame:
    """Return one row per record with its ``score``, 1-based ``place`` and top-scoring feature."""
    id_cols = [RECORD_ID, ACCOUNT, BATCH]
    binned = accepted.select(
        *id_cols, *(value.alias(name) for name, value in _build_feature_bins().items())
    )
    binned = materialize(binned.distinct(), "binned-records")
    surprisals = _compute_surprisal(binned)
    scored = binned.select(
        *id_cols, *(_cell(name).alias(f"{name}_cell") for name in CONTEXTS)
    )
    for feature in CONTEXTS:
        join_key = f"{feature}_cell"
        lookup = surprisals.toDF(join_key, feature)
        scored = left_join(
            scored, lookup, [join_key], CODE_TABLE_BROADCAST_BYTES, unique=True
        )
    max_surprisal = F.greatest(*CONTEXTS)
    reasons = (
        F.when(F.col(feature) == F.col("greatest"), feature) for feature in CONTEXTS
    )
    scores = scored.withColumn(
        "greatest", F.when(max_surprisal > 0, max_surprisal)
    ).select(
        *id_cols,
        reduce(add, map(F.col, CONTEXTS)).alias("score"),
        F.coalesce(*reasons).alias("main_reason"),
    )
    return with_row_number(scores, [], [F.desc("score"), RECORD_ID]).drop(GROUP_SIZE)
