"""Models of the probability that a live loan closes, or falls into arrears, within three batches.

All features are coarse categoricals. Snapshots with identical features are aggregated into weighted
rows before a logistic regression is fitted, so its iteration cost is independent of portfolio size.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanloom.columns import ACCOUNT, BATCH, DUE, FINANCE_TYPE, STATUS, TYPE_CODE
from loanloom.functions.months import months_on_book, months_to_expiry
from loanloom.functions.status import CLOSED, LIVE, in_state
from loanloom.models.features import as_categories, band, share_of_capital
from loanloom.operators.snapshots import (
    BATCH_NO,
    BATCHES_LEFT,
    account_timeline,
    batch_dates,
    history_window,
    snapshots,
)
from loanloom.runtime.workspace import materialize

HORIZON = 3
FEATURES = [
    "status",
    "type",
    "finance",
    "expiry",
    "age",
    "interest",
    "due_sign",
    "past_arrears",
]

_HASHED_FEATURES = 2048
# Pseudocount added to both labels in every cell, so a history without events can still be fitted.
_PRIOR_WEIGHT = 0.001


@dataclass(frozen=True)
class RiskDefinition:
    """Snapshot predicates that define the at-risk population and the target event."""

    exposed: Callable[[], Column]
    event: Callable[[], Column]


CLOSURE = RiskDefinition(exposed=lambda: in_state(LIVE), event=lambda: in_state(CLOSED))
ARREARS = RiskDefinition(
    exposed=lambda: in_state(LIVE) & (F.col(DUE) <= 0),
    event=lambda: in_state(LIVE) & (F.col(DUE) > 0),
)
RISKS = {"closure": CLOSURE, "arrears": ARREARS}


def build_risk_features(records: DataFrame, risk: RiskDefinition) -> DataFrame:
    """Count at-risk snapshots by batch, features and label (``followed``: event within horizon).

    Rows of the latest batch keep their account number for scoring. Earlier ones are aggregated.
    """
    snapshot_features = {
        "status": F.col(STATUS),
        "type": F.col(TYPE_CODE),
        "finance": F.col(FINANCE_TYPE),
        "expiry": band(months_to_expiry(), (-1, 2, 3, 4, 12, 24)),
        "age": band(months_on_book(), (5, 11, 35)),
        "interest": band(share_of_capital(), (0.007, 0.009, 0.011)),
    }
    timeline = account_timeline(
        records, DUE, *(value.alias(name) for name, value in snapshot_features.items())
    )
    lookback = history_window().rowsBetween(Window.unboundedPreceding, -1)
    lookahead = history_window().rowsBetween(1, HORIZON)
    next_event_batch = F.min(F.when(risk.event(), F.col(BATCH_NO))).over(lookahead)
    scored_account = F.when(F.col(BATCHES_LEFT) == 0, F.col(ACCOUNT)).alias(ACCOUNT)
    return (
        timeline.withColumns(
            {
                "due_sign": F.signum(DUE),
                "past_arrears": band(
                    F.count_if(ARREARS.event()).over(lookback), (0, 1, 3)
                ),
                "followed": F.coalesce(
                    next_event_batch <= F.col(BATCH_NO) + HORIZON, F.lit(False)
                ),
            }
        )
        .where(risk.exposed())
        .groupBy(scored_account, BATCH_NO, BATCHES_LEFT, "followed", *FEATURES)
        .count()
        .withColumns(as_categories({name: F.col(name) for name in FEATURES}))
    )


def _with_feature_vector(df: DataFrame) -> DataFrame:
    hasher = FeatureHasher(
        inputCols=FEATURES, outputCol="features", numFeatures=_HASHED_FEATURES
    )
    return hasher.transform(df)


def train(features: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression to the snapshots whose outcome is known.

    If the history is shorter than the horizon, the horizon is truncated and events are upweighted
    in proportion.
    """
    horizon = F.greatest(
        F.least(F.col(BATCH_NO) + F.col(BATCHES_LEFT), F.lit(HORIZON)), F.lit(1)
    )
    is_labelled = F.col(BATCHES_LEFT) >= horizon
    has_event = F.col("followed")
    loan_count = F.when(is_labelled, F.col("count")).otherwise(0.0)
    negative_weight = F.sum(F.when(~has_event, loan_count).otherwise(0.0))
    positive_weight = F.sum(
        F.when(has_event, loan_count * HORIZON / horizon).otherwise(0.0)
    )
    training = (
        features.groupBy(*FEATURES)
        .agg(F.array(negative_weight, positive_weight).alias("weights"))
        .select(*FEATURES, F.posexplode("weights").alias("label", "weight"))
        .withColumn("weight", F.col("weight") + _PRIOR_WEIGHT)
    )
    regression = LogisticRegression(
        weightCol="weight", regParam=0.002, maxIter=25, tol=1e-5
    )
    return regression.fit(_with_feature_vector(materialize(training, "training-cells")))


def score(features: DataFrame, model_path: str) -> DataFrame:
    """Return the saved model's event probability for each at-risk account in the latest batch."""
    latest = _with_feature_vector(features.where(F.col(BATCHES_LEFT) == 0))
    scored = LogisticRegressionModel.load(model_path).transform(latest)
    return scored.select(
        ACCOUNT, vector_to_array(F.col("probability"))[1].alias("score")
    )


def back_test(records: DataFrame, risk: RiskDefinition, model_path: str) -> DataFrame:
    """Score the batch one horizon before the latest, pairing each ``score`` with its ``outcome``.

    Later records are excluded before features are computed, to prevent leakage. The model is saved
    to ``model_path``. If there are no accounts to score, the result is empty and no model is saved.
    """
    template = records.select(
        ACCOUNT, F.lit(False).alias("outcome"), F.lit(0.0).alias("score")
    )
    dates = batch_dates(records)
    if len(dates) <= HORIZON:
        return template.limit(0)
    in_training_period = F.col(BATCH) <= dates[-HORIZON - 1]
    features = materialize(
        build_risk_features(records.where(in_training_period), risk), "features"
    )
    if features.isEmpty():
        return template.limit(0)
    train(features).write().save(model_path)
    events = snapshots(records.where(~in_training_period), DUE).where(risk.event())
    outcomes = events.select(ACCOUNT, F.lit(True).alias("outcome")).distinct()
    return (
        score(features, model_path)
        .join(outcomes, ACCOUNT, "left")
        .fillna({"outcome": False})
        .select(*template.columns)
    )
